"""Jobs see new data, their own writes and odd series."""

import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from capstan.operators import arima_math, models, series
from capstan.plans import capacity, propensity
from capstan.session import build_session
from capstan.streaming.distinct_counts import make_batch_writer, result
from capstan.streaming import jobs as streams
from tests.conftest import tables_dir


@pytest.mark.parametrize("job", [capacity.call_forecast_baseline, capacity.call_model_forecast,
                                 propensity.propensity_ranking_baseline])
def test_no_job_leaves_a_cache(spark, job):
    spark.catalog.clearCache()
    job(spark, tables_dir("sf0.001")).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_new_files_are_seen_after_a_caching_job(spark, tmp_path):
    for name in ("loan_listings", "skill_calls", "plan_forecasts"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    count = lambda: capacity.daily_call_volume(spark, str(tmp_path)).agg(F.sum("calls")).first()[0]
    before = count()
    capacity.call_forecast_baseline(spark, str(tmp_path)).collect()
    calls = spark.read.parquet(f"{tmp_path}/skill_calls.parquet")
    one = calls.filter("skill = 'Verification Active Answer' and call_date < '2024-05-01'").limit(1)
    one.withColumn("call_id", F.lit(10**12)).write.parquet(f"{tmp_path}/more")
    for i, part in enumerate((tmp_path / "more").glob("part-*")):
        shutil.copy(part, tmp_path / "skill_calls.parquet" / f"part-new-{i}.parquet")
    spark.catalog.refreshByPath(f"{tmp_path}/skill_calls.parquet")
    assert count() == before + 1


def test_boosted_trees_use_every_row(spark):
    rows = spark.createDataFrame([(i, float(i % 7), float(i % 7 > 3)) for i in range(400)], "id long, x double, y double")
    model = models.fit_boosted(rows, ["x"], "y", "id", rounds=5)
    trees = model.stages[-1]
    assert isinstance(trees, GBTClassificationModel) and trees.getNumTrees == 5
    assert models.positive_probability(model, rows).filter("(probability > 0.5) <> (y = 1)").count() == 0


def test_streams_accept_batches_without_rows(spark, tmp_path):
    spec = streams.call_counts(dt.datetime(2024, 6, 14, 12, 30))
    write = make_batch_writer(spark, spec, str(tmp_path))
    day = spec.date_col
    pairs = lambda ids: spark.createDataFrame(
        [(dt.date(2024, 5, 1), m, i) for m in spec.counts for i in ids], f"{day} date, measure string, id long")
    for batch, ids in enumerate([[], [1, 2], [], [3]]):
        write(pairs(ids), batch)
    write(pairs([3]), 3)  # a replay after a stop
    assert [tuple(r)[1] for r in result(spark, spec, str(tmp_path)).collect()] == [3]


def test_gate_and_registry_see_earlier_runs(spark, tmp_path):
    tables, out = tables_dir("sf0.001"), str(tmp_path)
    assert capacity.capacity_batch_gate(spark, tables, out=out).count() == 1
    assert capacity.capacity_plan_publish(spark, tables, out=out).count() == 92
    assert capacity.capacity_batch_gate(spark, tables, out=out).count() == 0
    assert capacity.capacity_plan_publish(spark, tables, out=out).count() == 0
    new = propensity.model_registry_append(spark, tables, out=out).first()["model_id"]
    latest = {r.forecast_id: r.model_id for r in propensity.latest_model_id(spark, tables, out=out).collect()}
    assert latest[20] == new


def test_constant_series_have_no_autocorrelation(spark):
    rows = [("flat", dt.date(2000 + i // 12, i % 12 + 1, 1), 0.1) for i in range(30)]
    data = spark.createDataFrame(rows, "series_id string, ts date, value double")
    assert {r.acf for r in series.autocorrelation(data).collect()} == {None}


def test_exact_fits_do_not_depend_on_their_batch():
    rng = np.random.default_rng(3)
    plain = [np.cumsum(rng.normal(1, 1, 40)) for _ in range(3)]
    t = np.arange(40.0)
    alone = [arima_math.fit_exact_ar([s]) for s in plain]
    beside = arima_math.fit_exact_ar([*plain, 0.1 * t, t**2, 1.5**t])
    for i, fit in enumerate(alone):
        assert np.allclose(fit["loglik"][0], beside["loglik"][i], atol=1e-3)
    assert not beside["ok"][3]


def test_session_keeps_given_settings(spark):
    assert build_session().conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session().sparkContext.master == spark.sparkContext.master
