"""Operators on small hand-built rows, including awkward ones."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from capstan.functions import dates as fd
from capstan.operators import allocation as al
from capstan.operators import features as fe
from capstan.operators import rollups as ru
from capstan.operators.ranking import rank_positions
from capstan.plans import capacity, propensity


def test_period_labels(spark):
    df = spark.createDataFrame([("1-01",), ("3-12",), ("10-01",), ("caption text",), ("1-13",),
                                (" 1-01",), (None,)], "p string")
    got = [r[0] for r in df.select(fd.parse_period(F.col("p"))).collect()]
    assert got == [date(1901, 1, 1), date(1903, 12, 1), None, None, None, None, None]


def test_trailing_rate_leaves_out_the_latest_day(spark):
    daily = spark.createDataFrame(
        [(date(2023, 12, 31), 10, 10), (date(2024, 1, 1), 10, 5), (date(2024, 1, 28), 100, 10),
         (date(2024, 1, 29), 10, 10)], "approval_date date, volume long, manual_volume long")
    r = ru.trailing_rate(daily, "approval_date", "manual_volume", "volume").first()
    assert r["manual_rate"] == pytest.approx(0.3)
    assert r["days"] == 2
    assert r["window_start"] == date(2024, 1, 1) and r["window_end"] == date(2024, 1, 29)


def test_trailing_rate_of_empty_history(spark):
    daily = spark.createDataFrame([], "approval_date date, volume long, manual_volume long")
    r = ru.trailing_rate(daily, "approval_date", "manual_volume", "volume").collect()
    assert len(r) == 1 and r[0]["days"] == 0 and r[0]["manual_rate"] is None


def test_rescaled_shares(spark):
    df = spark.createDataFrame([(date(2024, 8, 1), 0.5), (date(2024, 8, 1), 0.4)],
                               "month_start date, p double")
    lin = [r["s"] for r in al.rescale_shares(df, "p", "s", "linear").orderBy(F.desc("p")).collect()]
    ex = [r["s"] for r in al.rescale_shares(df, "p", "s", "exact").orderBy(F.desc("p")).collect()]
    assert lin == pytest.approx([0.55, 0.44])
    assert ex == pytest.approx([0.5556, 0.4444], abs=1e-4)


@pytest.mark.parametrize("as_of,first,last,rows,feb", [
    (datetime(2022, 2, 17), date(2022, 4, 1), date(2022, 6, 30), 91, None),
    (datetime(2023, 11, 17), date(2024, 1, 1), date(2024, 3, 31), 91, 29),
    (datetime(2024, 6, 14, 12, 30), date(2024, 8, 1), date(2024, 10, 31), 92, None),
])
def test_horizon_calendar(spark, as_of, first, last, rows, feb):
    cal = al.horizon_calendar(spark, as_of).collect()
    days = sorted(r["date"] for r in cal)
    assert len(cal) == rows and days[0] == first and days[-1] == last
    if feb:
        assert {r["days_in_month"] for r in cal if r["date"].month == 2} == {feb}


def test_saturday_weeks(spark):
    df = spark.createDataFrame([(date(2021, 12, 31),), (date(2022, 1, 1),), (date(2022, 1, 7),),
                                (date(2022, 1, 8),)], "d date")
    rows = df.select(fd.shifted_week(F.col("d")), fd.week_start_saturday(F.col("d"))).collect()
    assert [r[0] for r in rows] == [52, 1, 1, 2]
    assert [r[1] for r in rows] == [date(2021, 12, 25), date(2022, 1, 1), date(2022, 1, 1),
                                    date(2022, 1, 8)]


def test_horizon_week_counts(spark):
    cal = al.horizon_calendar(spark, datetime(2024, 6, 14, 12, 30))
    weeks = cal.groupBy("week_start").agg(F.first("days_in_week").alias("n")).orderBy("week_start").collect()
    assert len(weeks) == 14 and weeks[0]["n"] == 2 and weeks[-1]["n"] == 6
    assert sum(w["n"] for w in weeks) == 92


def test_hour_boundaries(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 10, 59), datetime(2024, 1, 1, 12, 0)),
                                (datetime(2024, 1, 1, 11, 0), datetime(2024, 1, 1, 12, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(fd.hour_boundaries(F.col("a"), F.col("b"))).collect()] == [2, 1]


def test_prediction_bands(spark):
    df = spark.createDataFrame([("Sat", 1.0), ("Sun", 5.0), ("Mon", None)], "weekday string, calls double")
    rows = {r["weekday"]: r for r in al.prediction_bands(df, "calls", "lo", "hi").collect()}
    assert (rows["Sat"]["lo"], rows["Sat"]["hi"]) == pytest.approx((0.0, 5.6386), abs=1e-4)
    assert (rows["Sun"]["lo"], rows["Sun"]["hi"]) == pytest.approx((0.3614, 9.6386), abs=1e-4)
    assert rows["Mon"]["lo"] is None and rows["Mon"]["hi"] is None


def test_reviewer_productivity(spark):
    # Monday 2024-06-10: three reviewers, Tuesday one, Saturday one.
    rows = []
    for reviewer, n, day in [("a", 11, 10), ("b", 13, 10), ("c", 10, 10), ("a", 20, 11), ("d", 50, 8)]:
        for i in range(n):
            rows.append((datetime(2024, 6, day, 9, 0), day * 1000 + i, reviewer))
            rows.append((datetime(2024, 6, day, 10, 0), day * 1000 + i, reviewer))  # a second look
    rows.append((datetime(2024, 6, 10, 9, 0), 1, None))
    reviews = spark.createDataFrame(rows, "review_ts timestamp_ntz, listing_id long, reviewer string")
    load = ru.reviewer_days(reviews, datetime(2024, 6, 14, 12, 30))
    assert sorted((r["reviewer"], r["listings"]) for r in load.collect()) == [
        ("a", 11), ("a", 20), ("b", 13), ("d", 50)]
    daily = {r["review_date"]: r["listings_per_reviewer"] for r in ru.daily_productivity(load).collect()}
    assert daily == {date(2024, 6, 10): 12.0, date(2024, 6, 11): 20.0, date(2024, 6, 8): 50.0}
    assert ru.weekday_productivity(ru.daily_productivity(load)).first()["productivity"] == 16.0


def test_staffing_rounds_half_to_even(spark):
    week = date(2024, 8, 3)
    df = spark.createDataFrame([(week, 25.0, 10.0), (week, 35.0, 10.0), (week, 65.0, 10.0)],
                               "week_start date, decisions double, productivity double")
    rows = sorted(al.staffing(df).collect(), key=lambda r: r["decisions"])
    assert [r["daily_staff"] for r in rows] == [2.0, 4.0, 6.0]
    assert {r["weekly_decisions"] for r in rows} == {125.0}
    assert {r["weekly_staff"] for r in rows} == {2.0}


def test_training_rollup_and_fill_order(spark):
    training = spark.createDataFrame(
        [(1, 100.0, "ADDR", True), (1, None, "ADDR", False), (1, 200.0, "BANK-ST", None),
         (1, 200.0, "LEGACY-07", True), (2, None, None, None)],
        "listing_id long, amount double, code string, is_originated boolean")
    rows = {r["listing_id"]: r for r in fe.training_rollup(training, ["amount"], ["ADDR", "BANK-ST", "UTIL"]).collect()}
    assert rows[1]["amount"] == pytest.approx(500.0 / 3)
    assert (rows[1]["n_addr"], rows[1]["n_bank_st"], rows[1]["n_util"]) == (2, 1, 0)
    assert rows[1]["label"] == pytest.approx(2 / 3)
    assert (rows[2]["amount"], rows[2]["n_addr"], rows[2]["label"]) == (0.0, 0, 0.0)


def test_candidate_rollup_counts_codes_once(spark):
    cands = spark.createDataFrame([(1, 100.0, True), (2, None, None)],
                                  "listing_id long, amount double, is_fraud boolean")
    wf = spark.createDataFrame([(1, "ADDR"), (1, "ADDR"), (1, "inc-tr"), (1, None), (3, "ADDR")],
                               "listing_id long, code string")
    rows = {r["listing_id"]: r for r in fe.candidate_rollup(cands, wf, ["amount", "is_fraud"], ["ADDR", "INC-TR"]).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["amount"], rows[1]["is_fraud"], rows[1]["n_addr"], rows[1]["n_inc_tr"]) == (100.0, 1.0, 1, 0)
    assert (rows[2]["amount"], rows[2]["is_fraud"], rows[2]["n_addr"]) == (0.0, 0.0, 0)


def _listing(i, approved, attempts_ok=True, **kw):
    base = dict(listing_id=i, approval_date=approved, is_active=True, screening_complete=True,
                screening_flag=False, doc_status="None", screened_at=datetime(2024, 6, 1, 8, 0),
                amount=1000.0)
    base.update(kw)
    return base


def test_eligibility_windows(spark):
    as_of = datetime(2024, 6, 14, 12, 30)
    ten, three, thirty = date(2024, 6, 4), date(2024, 6, 11), date(2024, 5, 15)
    rows = [_listing(1, ten), _listing(2, ten), _listing(3, ten), _listing(4, three), _listing(5, thirty),
            _listing(6, three, doc_status="None "), _listing(7, three, doc_status=None),
            _listing(8, three, screened_at=datetime(2024, 6, 14, 11, 5)),
            _listing(9, three, screened_at=datetime(2024, 6, 14, 10, 59)),
            _listing(10, three, screened_at=None), _listing(11, date(2024, 6, 20))]
    schema = ("listing_id long, approval_date date, is_active boolean, screening_complete boolean, "
              "screening_flag boolean, doc_status string, screened_at timestamp_ntz, amount double")
    listings = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    attempts = spark.createDataFrame([(2, 1), (3, 2), (4, 5), (3, None)], "listing_id long, attempts long")
    got = {r["listing_id"] for r in fe.eligible_listings(listings, attempts, as_of).collect()}
    assert got == {1, 2, 4, 9}


def test_rank_positions_break_ties_by_id(spark):
    df = spark.createDataFrame([(2, 10000.0, 0.25), (1, 5000.0, 0.5), (3, 20000.0, 0.5)],
                               "listing_id long, amount double, probability double")
    ranked = propensity.ranked(propensity.with_gain(df)).collect()
    assert sorted((r["position"], r["listing_id"], r["expected_gain"]) for r in ranked) == [
        (0, 3, 500.0), (1, 1, 125.0), (2, 2, 125.0)]


def test_rank_positions_match_a_sort_over_many_partitions(spark):
    df = (spark.range(0, 5000, numPartitions=7)
          .withColumn("gain", (F.col("id") * 7919 % 13).cast("double"))
          .withColumnRenamed("id", "listing_id"))
    got = {r["listing_id"]: r["position"] for r in
           rank_positions(df, [F.col("gain").desc(), F.col("listing_id").asc()]).collect()}
    want = sorted(((-g, i) for i, g in ((r["listing_id"], r["gain"]) for r in df.collect())))
    assert [got[i] for _, i in want] == list(range(5000))


@pytest.mark.parametrize("latest,expect", [(2, []), (1, [(2, 1)]), (None, [(2, None)])])
def test_batch_gate(spark, latest, expect):
    plan = spark.createDataFrame([(1, False), (2, True), (2, True), (3, None)], "batch_id long, is_current boolean")
    log = [] if latest is None else [(latest, date(2024, 5, 1)), (0, date(2024, 4, 1))]
    pubs = spark.createDataFrame(log, "batch_id long, published_date date")
    got = [(r["batch_id"], r["latest_published"]) for r in capacity.batch_gate(plan, pubs).collect()]
    assert got == expect


def test_batch_gate_ties_go_to_the_highest_batch(spark):
    plan = spark.createDataFrame([(12, True)], "batch_id long, is_current boolean")
    pubs = spark.createDataFrame([(12, date(2024, 3, 17)), (11, date(2024, 3, 17)), (11, date(2024, 3, 17))],
                                 "batch_id long, published_date date")
    assert capacity.batch_gate(plan, pubs).count() == 0


def test_batch_gate_without_current_batch(spark):
    plan = spark.createDataFrame([(1, False), (2, None)], "batch_id long, is_current boolean")
    pubs = spark.createDataFrame([], "batch_id long, published_date date")
    assert capacity.batch_gate(plan, pubs).count() == 0


def test_align_features_fills_reorders_and_drops(spark):
    df = spark.createDataFrame([(1, 2.0, 5)], "listing_id long, b double, extra long")
    out = fe.align_features(df, ["a", "b"])
    assert out.columns == ["listing_id", "a", "b"]
    assert tuple(out.first()) == (1, 0, 2.0)


def test_one_hot_levels(spark):
    from capstan.functions.columns import one_hot
    df = spark.createDataFrame([("Fri",), ("Mon",), (None,)], "w string")
    rows = df.select(*one_hot(F.col("w"), ["Fri", "Mon", "Sat"], drop_first=True)).collect()
    assert [tuple(r) for r in rows] == [(0, 0), (1, 0), (0, 0)]


def test_training_rollup_fill_before(spark):
    training = spark.createDataFrame([(1, 100.0, "ADDR", True), (1, None, "ADDR", False)],
                                     "listing_id long, amount double, code string, is_originated boolean")
    after = fe.training_rollup(training, ["amount"], ["ADDR"]).first()
    before = fe.training_rollup(training, ["amount"], ["ADDR"], fill="before").first()
    assert after["amount"] == 100.0 and before["amount"] == 50.0


def test_share_forest_with_calendar_days(spark):
    from tests.conftest import tables_dir
    h = capacity.CapacityHistory(spark, tables_dir("sf0.001"))
    model, train = h.share_forest(days="calendar")
    assert {r[0] for r in train.select("observed_days").distinct().collect()} <= {28, 29, 30, 31}
