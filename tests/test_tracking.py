"""Forecast tracking, gains, drift and model choice: hand-made rows and laws over the tables."""

import math
from datetime import date, datetime

import pytest

from capstan.operators import rollups
from capstan.plans import capacity, propensity, series, tracking
from tests.conftest import tables_dir

AS_OF = datetime(2024, 6, 14)


@pytest.fixture(scope="module")
def tables():
    return tables_dir("sf0.001")


def test_forecast_errors_and_summary(spark):
    d1, d2, late = date(2024, 6, 1), date(2024, 6, 2), date(2024, 7, 1)
    published = spark.createDataFrame([
        (1, date(2024, 4, 1), d1, 10.0, 5.0, 1.0, 9.0, 3.0), (1, date(2024, 4, 2), d1, 12.0, 5.0, 1.0, 9.0, None),
        (1, date(2024, 4, 2), d1, 12.0, 5.0, 1.0, 9.0, None), (1, date(2024, 4, 1), d2, 4.0, 5.0, None, 0.0, None),
        (2, date(2024, 5, 1), late, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "batch_id long, published_date date, date date, daily_volume double, calls double, calls_lower double, "
        "calls_upper double, decisions double")
    actuals = spark.createDataFrame([(d1, 8, None, 2)], "date date, volume long, calls long, decisions long")
    errors = tracking.forecast_errors(published, actuals, AS_OF)
    assert sorted(map(tuple, errors.collect())) == [
        (1, d1, date(2024, 4, 2), 12.0, 8, 4.0, 5.0, 0, 5.0, False, None, 2, None),
        (1, d2, date(2024, 4, 1), 4.0, 0, 4.0, 5.0, 0, 5.0, None, None, 0, None)]
    assert sorted(map(tuple, tracking.error_summary(errors).collect())) == [
        (1, "calls", 2, 5.0, 5.0, None, 0.0), (1, "volume", 2, 4.0, 4.0, 1.0, None)]


def test_replay_equals_the_plan_of_its_day(spark, tables):
    rows = tracking.capacity_walk_forward(spark, tables).collect()
    assert rows and max(r["date"] for r in rows) <= AS_OF.date()
    batch = max(r["batch_id"] for r in rows)
    mine = sorted((r["date"], r["predicted_volume"], r["predicted_calls"], r["predicted_decisions"], r["predicted_staff"])
                  for r in rows if r["batch_id"] == batch)
    day = next(r["as_of"] for r in rows if r["batch_id"] == batch)
    plan = capacity.CapacityHistory(spark, tables, datetime(day.year, day.month, day.day))
    plan.plan_totals = rollups.batch_plans(plan.table("plan_forecasts")).where(f"batch_id = {batch}").drop("batch_id")
    days = plan.with_staffing(plan.baseline_decisions(plan.baseline_calls(plan.baseline_allocation())))
    expected = days.where("date <= '2024-06-14'").select("date", "daily_volume", "calls", "decisions", "daily_staff")
    for got, want in zip(mine, sorted(map(tuple, expected.collect())), strict=True):
        assert got[0] == want[0] and got[1:] == pytest.approx(want[1:])


def test_gains(spark):
    rows = [(i, 1 - (i // 2) / 20, float(i < 10 or i == 20)) for i in range(23)]
    found = sorted(propensity.gains(spark.createDataFrame(rows, "listing_id long, probability double, label double")).collect())
    assert [r["listings"] for r in found] == [sum(10 * i // 23 == t for i in range(23)) for t in range(10)]
    assert found[0]["lift"] == pytest.approx(23 / 11) and found[-1]["captured"] == 1
    none = spark.createDataFrame([(1, 0.5, 0.0)], "listing_id long, probability double, label double")
    assert tuple(propensity.gains(none).first()) == (1, 1, 0.5, 0, 0.0, None, None)


def test_feature_drift(spark):
    training = spark.createDataFrame([(1.0, 0.1), (3.0, 0.1)], "a double, b double")
    now = spark.createDataFrame([(4.0, 0.1), (2.0, 0.2)], "a double, b double")
    got = {r["feature"]: tuple(r)[1:] for r in propensity.feature_drift(training, now, ["a", "b"]).collect()}
    assert got["a"] == pytest.approx((2.0, math.sqrt(2), 3.0, 1 / math.sqrt(2), 0.5))
    assert got["b"][1] == 0 and got["b"][3] is None and got["b"][4] == 0.5
    empty = propensity.feature_drift(training, now.limit(0), ["a", "b"]).collect()
    assert len(empty) == 2 and {tuple(r)[3:] for r in empty} == {(None, None, None)}


def test_model_selection(spark, tables):
    rows = series.series_model_selection(spark, tables).collect()
    mse = {r["series_id"]: r for r in series.backtest_mse(spark, tables).collect()}
    for r in rows:
        if r["model"] == "ar5":
            assert (r["n_test"], r["n_predicted"]) == (mse[r["series_id"]]["n_test"], mse[r["series_id"]]["n_predicted"])
            assert r["mse"] == pytest.approx(mse[r["series_id"]]["mse"])
    assert len(rows) == 8 * len(mse) and sum(r["is_best"] for r in rows) == len(mse)


def test_year_forecast(spark, tables):
    rows = series.series_year_forecast(spark, tables).collect()
    report = {r["series_id"]: r for r in series.series_report_mle(spark, tables).collect() if r["status"] == "ok"}
    assert len(rows) == 12 * len(report)
    for r in rows:
        if r["step"] == 1:
            assert r["value"] == pytest.approx(report[r["series_id"]]["next_value"], rel=1e-6)
            assert r["std_error"] == pytest.approx(report[r["series_id"]]["sigma"], rel=1e-6)
