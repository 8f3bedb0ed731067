"""Many capacity plans in one job: one per customer segment, or one per past plan release.

The steps are those of the single plan with stand-in predictors. Statistics that
a single plan reads as one value are rows here, one per key, joined to the days.
Everything joined has one row per key and day or weekday, so adding keys adds
rows, not jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.config import RUN_AS_OF
from capstan.functions.dates import date_lit
from capstan.operators import allocation as al
from capstan.operators import rollups as ru
from capstan.operators.features import customer_segment
from capstan.plans.capacity import CapacityHistory
from capstan.sources.tables import read_table


def stand_in_plans(days: DataFrame, keys: Sequence[str], shares: DataFrame, manual_rate: DataFrame,
                   calls: DataFrame, decisions: DataFrame, method: str = "linear") -> DataFrame:
    """Fill the horizon ``days`` of every key: volume, calls, decisions and staff.

    ``days`` has the keys, the horizon calendar, plan_volume and productivity.
    ``shares`` holds daily_share by weekday and key, ``manual_rate`` one row per
    key, and ``calls`` and ``decisions`` the call_ratio and decision_ratio per
    weekday, with keys if they have their own.
    """
    days = days.join(al.weekday_mean(shares, "daily_share", "base_share", keys), [*keys, "weekday"], "left")
    days = al.rescale_shares(days, "base_share", "daily_share", method, keys)
    days = al.allocate(days.join(manual_rate.select(*keys, "manual_rate"), list(keys), "left"))
    for ratios in (calls, decisions):
        days = days.join(ratios, [c for c in ratios.columns if not c.endswith("_ratio")], "left")
    days = days.withColumns({"calls": F.col("daily_volume") * F.col("call_ratio"),
                             "decisions": F.col("manual_volume") * F.col("decision_ratio")})
    return al.staffing(al.prediction_bands(days, "calls", "calls_lower", "calls_upper", keys=keys), keys=keys)


ALL_DAYS = 100 * 366  # of reviews: each release looks back from its own day


def paired_days(volume: DataFrame, other: DataFrame, other_date: str, keys: Sequence[str]) -> DataFrame:
    """Days that both tables hold, by key, under the name ``date``."""
    return volume.withColumnRenamed("approval_date", "date").join(
        other.withColumnRenamed(other_date, "date"), [*keys, "date"])


# Segments.

def capacity_plan_by_segment(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """One capacity plan per customer segment, from the segment's own plan, listings and decisions.

    Shares are rescaled to sum to one, so a segment's days add up to its plan.
    Calls per listing and reviewer productivity are those of the whole
    operation. A segment without listings keeps its days, with NULL shares.
    """
    keys = ["segment"]
    whole = CapacityHistory(spark, tables, as_of)
    plan = ru.monthly_plan(whole.table("plan_forecasts"), keys=keys)
    segments = plan.select("segment", date_lit(as_of).alias("as_of")).distinct()
    days = (al.horizon_days(segments, "as_of", keys).join(plan, ["segment", "month_start"], "left")
            .withColumn("productivity", whole.productivity.select("productivity").scalar()))
    listings = whole.table("loan_listings").withColumn("segment", customer_segment()).filter("segment is not null")
    volume = ru.daily_volume(listings, as_of, keys=keys)
    reviewed = whole.table("review_decisions").join(listings.select("listing_id", "segment"), "listing_id")
    decided = paired_days(volume, ru.daily_decisions(reviewed, as_of, keys=keys), "submit_date", keys)
    return stand_in_plans(
        days, keys,
        ru.daily_share(volume, "approval_date", "volume", as_of.date().replace(day=1), keys),
        ru.trailing_rate(volume, "approval_date", "manual_volume", "volume", keys=keys),
        al.weekday_ratio(whole.call_matrix, "calls", "volume", "call_ratio"),
        al.weekday_ratio(decided, "decisions", "manual_volume", "decision_ratio", keys), "exact",
    ).select("segment", "date", "plan_volume", "daily_share", "daily_volume", "manual_rate", "manual_volume", "calls",
             "calls_lower", "calls_upper", "decisions", "daily_staff", "weekly_staff")


# Plan releases.

def release_days(spark: SparkSession, tables: str) -> DataFrame:
    """(batch_id, as_of) of every plan release: the day of its latest row."""
    return (read_table(spark, tables, "plan_forecasts").groupBy("batch_id")
            .agg(F.to_date(F.max("created_at")).alias("as_of")))


def horizon_calendar(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The days that each plan release is spread over, whatever ``as_of``: its release day decides."""
    return al.horizon_days(release_days(spark, tables), "as_of", ["batch_id"]).select(
        "batch_id", "as_of", "date", "month_start", "days_in_month", "weekday", "week", "days_in_week", "is_partial_week")


def replayed_plans(spark: SparkSession, tables: str, as_of: datetime) -> DataFrame:
    """The stand-in capacity plan of every plan release, from what was known on its day.

    Facts are rolled up to days once. Each day then goes to the releases that
    knew it, so all releases are planned together.
    """
    keys = ["batch_id"]
    releases = release_days(spark, tables)
    # A few releases a year.
    known = releases.agg(F.collect_list(F.struct("batch_id", "as_of"))).scalar()
    whole = CapacityHistory(spark, tables, as_of)

    def seen(daily: DataFrame, condition: Column) -> DataFrame:
        by = F.col("release.as_of")
        return (daily.withColumn("release", F.explode(known)).filter(condition & (by <= date_lit(as_of)))
                .withColumns({"batch_id": F.col("release.batch_id"), "as_of": by}).drop("release"))

    by = F.col("release.as_of")
    volume = seen(whole.volume, F.col("approval_date") <= by)
    calls = paired_days(volume, seen(whole.calls, F.col("call_date") <= by).drop("as_of"), "call_date", keys)
    decisions = paired_days(volume, seen(whole.decisions, F.col("submit_date") <= by).drop("as_of"), "submit_date", keys)
    reviews = ru.daily_productivity(ru.reviewer_days(whole.table("second_reviews"), as_of, days=ALL_DAYS))
    load = seen(reviews, (F.col("review_date") < by) & (F.col("review_date") >= F.date_sub(by, 182)))
    plan = ru.batch_plans(whole.table("plan_forecasts"))
    days = (al.horizon_days(releases, "as_of", keys).join(plan, ["batch_id", "month_start"], "left")
            .join(ru.weekday_productivity(load, keys).select("batch_id", "productivity"), keys, "left"))
    complete = volume.filter(F.col("approval_date") < F.trunc("as_of", "month"))
    return stand_in_plans(
        days, keys, ru.daily_share(complete, "approval_date", "volume", keys=keys),
        ru.trailing_rate(volume, "approval_date", "manual_volume", "volume", keys=keys),
        al.weekday_ratio(calls, "calls", "volume", "call_ratio", keys),
        al.weekday_ratio(decisions, "decisions", "manual_volume", "decision_ratio", keys)).filter(F.col("date") <= date_lit(as_of))
