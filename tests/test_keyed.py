"""Operators that treat many keys at once equal one run per key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from capstan.operators import allocation as al
from capstan.operators.features import customer_segment
from capstan.operators.ranking import exact_quantiles, group_positions
from capstan.plans import keyed, propensity, sql
from capstan.plans.capacity import CapacityHistory
from tests.conftest import assert_same_rows, duck, run_sql, tables_dir


class OneSegment(CapacityHistory):
    """The history of a company that has no other segment."""

    segment = None

    def table(self, name):
        rows = super().table(name)
        listings = super().table("loan_listings").filter(customer_segment() == self.segment)
        if name == "loan_listings":
            return listings
        if name == "plan_forecasts":
            return rows.filter(F.col("segment") == self.segment)
        return rows.join(listings, "listing_id", "left_semi") if name == "review_decisions" else rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segment_plans_equal_single_plans(spark, folder):
    tables = tables_dir(folder)
    whole = CapacityHistory(spark, tables)
    plans = keyed.capacity_plan_by_segment(spark, tables)
    columns = plans.columns[1:]
    rows = plans.collect()
    segments = {r.segment for r in rows}
    current = spark.read.parquet(f"{tables}/plan_forecasts.parquet").filter("is_current and kpi_category = 'gross TILA #'")
    assert segments == {r.segment for r in current.collect()}
    for segment in segments:
        one = OneSegment(spark, tables)
        one.segment = segment
        one.productivity = whole.productivity
        days = one.baseline_allocation("exact")
        ratio = al.weekday_ratio(whole.call_matrix, "calls", "volume", "call_ratio")
        days = days.join(ratio, "weekday", "left").withColumn("calls", F.col("daily_volume") * F.col("call_ratio"))
        days = al.prediction_bands(days, "calls", "calls_lower", "calls_upper")
        expected = one.with_staffing(one.baseline_decisions(days)).select(*columns).collect()
        assert len(expected) == 92
        assert_same_rows([r for r in rows if r.segment == segment], columns, (columns, [tuple(r) for r in expected]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_horizon_calendar_matches_sql(spark, folder):
    days = keyed.horizon_calendar(spark, tables_dir(folder))
    assert_same_rows(days.collect(), days.columns, run_sql(duck(tables_dir(folder)), sql.load("horizon_calendar")))


def test_positions_and_quantiles_when_one_group_holds_most_rows(spark):
    """Half of all rows share a key; others have one row, NULL values or a NULL key."""
    rows = spark.range(3000).select(
        F.when(F.col("id") % 2 == 0, "large").when(F.col("id") % 7 > 0, (F.col("id") % 40).cast("string")).alias("team"),
        F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(500))).alias("score"), "id")
    rows = rows.union(spark.createDataFrame([("alone", 5, -1), ("empty", None, -2)], rows.schema)).repartition(5)
    order = [F.col("score").desc(), F.col("id").asc()]
    group = Window.partitionBy("team")
    expected = rows.withColumn("position", F.row_number().over(group.orderBy(*order)) - 1).withColumn("n", F.count("*").over(group))
    placed = group_positions(rows, ["team"], order)
    assert sorted(map(str, placed.collect())) == sorted(map(str, expected.withColumnRenamed("n", "group_size").collect()))
    wanted = {"q1": 0.25, "median": 0.5, "p95": 0.95}
    exact = rows.filter("score is not null").groupBy("team").agg(*[F.percentile("score", p).alias(n) for n, p in wanted.items()])
    found = exact_quantiles(rows, ["team"], "score", "id", wanted)
    assert_same_rows(found.collect(), exact.columns, (exact.columns, [tuple(r) for r in exact.collect()]))
    assert exact_quantiles(rows.limit(0), ["team"], "score", "id", wanted).count() == 0


def test_segment_rankings_are_the_ranking_cut_by_segment(spark):
    tables = tables_dir("sf0.01")
    segments = {r.listing_id: r.segment for r in spark.read.parquet(f"{tables}/loan_listings.parquet")
                .select("listing_id", customer_segment().alias("segment")).collect()}
    seen, expected = {}, set()
    for r in sorted(propensity.propensity_ranking_baseline(spark, tables).collect(), key=lambda r: r.position):
        place = seen[segments[r.listing_id]] = seen.get(segments[r.listing_id], -1) + 1
        expected.add((segments[r.listing_id], r.listing_id, place))
    rows = propensity.propensity_ranking_by_segment(spark, tables).collect()
    assert {(r.segment, r.listing_id, r.position) for r in rows} == expected and expected
