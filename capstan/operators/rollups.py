"""Daily and monthly rollups of the operational facts.

Each rollup filters on raw columns against literal bounds (so the filter
reaches the Parquet scan), then aggregates with partial aggregation before
the shuffle. Distinct counts shuffle on (group, id), so one hot day or queue
is spread over many tasks. Every output has one row per calendar day, month
or week, so its size is bounded by the calendar, not by the fact tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.config import CALL_SKILL, DECISION_TYPES, PLAN_CATEGORY, VOLUME_SINCE
from capstan.functions.dates import (
    date_lit, month_start, shifted_week, timestamp_lit, week_start_saturday, weekday_name,
)


def monthly_plan(plan: DataFrame, category: str = PLAN_CATEGORY, keys: Sequence[str] = ()) -> DataFrame:
    """Planned total per month of one KPI from rows flagged current (NULL is not current).

    Columns: the keys, month_start, plan_volume.
    """
    return (plan.where((F.col("is_current") == F.lit(True)) & (F.col("kpi_category") == F.lit(category)))
            .groupBy(*keys, "month_start")
            .agg(F.sum("kpi_value").cast("double").alias("plan_volume")))


def batch_plans(plan: DataFrame, category: str = PLAN_CATEGORY) -> DataFrame:
    """Planned total per plan batch and month of one KPI, over segments, current or not.

    Columns: batch_id, month_start, plan_volume.
    """
    return (plan.where(F.col("kpi_category") == F.lit(category))
            .groupBy("batch_id", "month_start")
            .agg(F.sum("kpi_value").cast("double").alias("plan_volume")))


def current_batch(plan: DataFrame) -> DataFrame:
    """One row: the highest batch id among rows flagged current (NULL when none)."""
    return (plan.where(F.col("is_current") == F.lit(True))
            .agg(F.max("batch_id").alias("batch_id")))


def daily_volume(listings: DataFrame, as_of: datetime, since: date = VOLUME_SINCE, keys: Sequence[str] = ()) -> DataFrame:
    """Closed listings and their manual count per terms-approval day in ``[since, as_of]``.

    Columns: the keys, approval_date, volume, manual_volume.
    """
    return (listings
            .where((F.col("is_active") == F.lit(False))
                   & (F.col("approval_date") >= date_lit(since))
                   & (F.col("approval_date") <= date_lit(as_of)))
            .groupBy(*keys, "approval_date")
            .agg(F.count("listing_id").alias("volume"),
                 F.count_if(F.col("is_manual") == F.lit(True)).alias("manual_volume")))


def daily_calls(calls: DataFrame, as_of: datetime, skill: str = CALL_SKILL) -> DataFrame:
    """Distinct calls per day on one queue, up to ``as_of``. Columns: call_date, calls."""
    return (calls
            .where((F.col("skill") == F.lit(skill)) & (F.col("call_date") <= date_lit(as_of)))
            .groupBy("call_date")
            .agg(F.count_distinct("call_id").alias("calls")))


def daily_decisions(decisions: DataFrame, as_of: datetime,
                    types: list[str] = DECISION_TYPES, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct reviewed listings and distinct decisions per submission day.

    Columns: the keys, submit_date, listings, decisions.
    """
    return (decisions
            .where(F.col("submission_type").isin(*types) & (F.col("submit_date") <= date_lit(as_of)))
            .groupBy(*keys, "submit_date")
            .agg(F.count_distinct("listing_id").alias("listings"),
                 F.count_distinct("decision_id").alias("decisions")))


def month_totals(daily: DataFrame, date_col: str, sums: dict[str, str]) -> DataFrame:
    """Per month: sums of the given columns and the number of observed day rows.

    ``sums`` maps output name to input column. Columns: month_start, the
    sums, observed_days.
    """
    return (daily.groupBy(month_start(F.col(date_col)).alias("month_start"))
            .agg(*[F.sum(src).alias(out) for out, src in sums.items()],
                 F.count(F.lit(1)).alias("observed_days")))


def trailing_rate(daily: DataFrame, date_col: str, num: str, den: str,
                  days: int = 28, keys: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of the daily ``num / den`` over ``[M - days, M)``, M the latest day.

    One row, or one for each of the keys, with its own latest day: the keys,
    window_start, window_end, days, manual_rate. Without keys the latest day is
    found by a scalar subquery, so no join is needed.
    """
    if keys:
        daily = daily.withColumn("_latest", F.max(date_col).over(Window.partitionBy(*keys)))
    latest = F.col("_latest") if keys else daily.agg(F.max(date_col)).scalar()
    start = F.date_sub(latest, days)
    inside = (F.col(date_col) >= start) & (F.col(date_col) < latest)
    return daily.groupBy(*keys).agg(
        F.first(start).alias("window_start"),
        F.first(latest).alias("window_end"),
        F.count_if(inside).alias("days"),
        F.avg(F.when(inside, F.try_divide(F.col(num), F.col(den)))).alias("manual_rate"),
    )


def reviewer_days(reviews: DataFrame, as_of: datetime, days: int = 182,
                  more_than: int = 10) -> DataFrame:
    """Distinct listings per review day and reviewer over the ``days`` days before ``as_of``.

    Keeps pairs with strictly more than ``more_than`` listings. Logins compare
    exactly. Columns: review_date, reviewer, listings.
    """
    first = as_of.date() - timedelta(days=days)
    end = as_of.date()
    return (reviews
            .where(F.col("reviewer").isNotNull()
                   & (F.col("review_ts") >= timestamp_lit(first))
                   & (F.col("review_ts") < timestamp_lit(end)))
            .groupBy(F.to_date("review_ts").alias("review_date"), "reviewer")
            .agg(F.count_distinct("listing_id").alias("listings"))
            .where(F.col("listings") > more_than))


def daily_productivity(load: DataFrame) -> DataFrame:
    """Per review day: reviewers kept, their listings and listings per reviewer."""
    return (load.groupBy("review_date")
            .agg(F.count(F.lit(1)).alias("reviewers"), F.sum("listings").alias("listings"))
            .withColumn("listings_per_reviewer",
                        F.col("listings").cast("double") / F.col("reviewers")))


def weekday_productivity(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each of the keys: mean listings per reviewer over Monday-to-Friday days, and the day count."""
    weekday = F.weekday("review_date") < 5
    return daily.groupBy(*keys).agg(
        F.avg(F.when(weekday, F.col("listings_per_reviewer"))).alias("productivity"),
        F.count_if(weekday).alias("days"),
    )


def daily_share(daily: DataFrame, date_col: str, value: str, before: date | None = None,
                keys: Sequence[str] = ()) -> DataFrame:
    """Each day's share of its month's total, with the month's observed day count.

    ``before`` drops days from that date on (an unfinished month). The month
    window holds at most 31 rows. Columns: the keys, the date, month_start,
    observed_days, weekday, the value, daily_share.
    """
    if before is not None:
        daily = daily.where(F.col(date_col) < date_lit(before))
    month = Window.partitionBy(*keys, "month_start")
    return (daily.withColumn("month_start", month_start(F.col(date_col)))
            .select(*keys, date_col, "month_start",
                    F.count(F.lit(1)).over(month).alias("observed_days"),
                    weekday_name(F.col(date_col)).alias("weekday"),
                    value,
                    (F.col(value) / F.sum(value).over(month)).alias("daily_share")))


def weekly_totals(daily: DataFrame, date_col: str, value: str) -> DataFrame:
    """Per Saturday-to-Friday week: sum, observed days and a partial-week flag.

    Columns: week_start, week, the summed value, days, is_partial_week.
    """
    return (daily.groupBy(week_start_saturday(F.col(date_col)).alias("week_start"))
            .agg(F.sum(value).alias(value), F.count(F.lit(1)).alias("days"))
            .select("week_start", shifted_week(F.col("week_start")).alias("week"), value, "days",
                    F.when(F.col("days") < 7, 1).otherwise(0).alias("is_partial_week")))
