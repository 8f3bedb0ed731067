"""Spreading a monthly plan over days and turning workload into headcount.

Everything here works on the forecast horizon (about 92 rows) or on daily
history (one row per day), so windows over a month, a week or a weekday
group hold a bounded number of rows. With ``keys``, such as a segment or a plan
release, every function treats each key as if it were alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstan.config import BAND_Z
from capstan.functions.columns import floor_at_zero, weekday_indicators
from capstan.functions.dates import (
    date_lit, days_in_month, month_start, shifted_week, week_start_saturday, weekday_name,
)


def horizon_calendar(spark: SparkSession, as_of: datetime, lead_months: int = 2,
                     months: int = 3) -> DataFrame:
    """Every day from the first of month ``as_of + lead_months`` through ``months`` months.

    For ``as_of`` in June this is August 1 to October 31. Columns: date,
    days_in_month (calendar length), weekday, month_start, week_start (the
    Saturday of its Saturday-to-Friday week), week (ISO week of week_start + 2
    days, no year), days_in_week (horizon days in that week) and
    is_partial_week (1 when fewer than 7).
    """
    return horizon_days(spark.range(1).select(date_lit(as_of).alias("_as_of")), "_as_of", (), lead_months, months).drop("_as_of")


def horizon_days(rows: DataFrame, as_of: str, keys: Sequence[str], lead_months: int = 2, months: int = 3) -> DataFrame:
    """The horizon calendar of every row of (keys, date ``as_of``), whose columns stay."""
    first = F.add_months(F.trunc(as_of, "month"), lead_months)
    last = F.last_day(F.add_months(first, months - 1))
    days = rows.select("*", F.explode(F.sequence(first, last)).alias("date"))
    week = Window.partitionBy(*keys, "week_start")
    return (days.select(
                *rows.columns, "date",
                days_in_month(F.col("date")).alias("days_in_month"),
                weekday_name(F.col("date")).alias("weekday"),
                month_start(F.col("date")).alias("month_start"),
                week_start_saturday(F.col("date")).alias("week_start"),
                shifted_week(F.col("date")).alias("week"))
            .withColumn("days_in_week", F.count(F.lit(1)).over(week))
            .withColumn("is_partial_week", F.when(F.col("days_in_week") < 7, 1).otherwise(0)))


def weekday_mean(history: DataFrame, value: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Mean of ``value`` per weekday label. At most 7 rows for each of the keys."""
    return history.groupBy(*keys, "weekday").agg(F.avg(value).alias(out))


def weekday_ratio(history: DataFrame, num: str, den: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """``sum(num) / sum(den)`` per weekday label (NULL when the sum is 0). At most 7 rows for each of the keys."""
    return (history.withColumn("weekday", weekday_name(F.col("date")))
            .groupBy(*keys, "weekday")
            .agg(F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias(out)))


def rescale_shares(df: DataFrame, share: str, out: str = "daily_share",
                   method: str = "linear", keys: Sequence[str] = ()) -> DataFrame:
    """Rescale predicted daily shares by their month's sum ``S``.

    ``linear`` gives ``p * (2 - S)`` (sums to ``S * (2 - S)``, slightly under 1);
    ``exact`` gives ``p / S`` (sums to 1).
    """
    total = F.sum(share).over(Window.partitionBy(*keys, "month_start"))
    if method == "linear":
        expr = F.col(share) * (F.lit(2.0) - total)
    elif method == "exact":
        expr = F.try_divide(F.col(share), total)
    else:
        raise ValueError(f"unknown method {method!r}")
    return df.withColumn(out, expr)


def allocate(df: DataFrame, plan: str = "plan_volume", share: str = "daily_share",
             rate: Column | None = None) -> DataFrame:
    """Daily volume = plan x share; manual volume = daily volume x the manual rate."""
    out = df.withColumn("daily_volume", F.col(plan) * F.col(share))
    if rate is not None:
        out = out.withColumn("manual_rate", rate)
    return out.withColumn("manual_volume", F.col("daily_volume") * F.col("manual_rate"))


def prediction_bands(df: DataFrame, value: str, lower: str, upper: str,
                     z: float = BAND_Z, keys: Sequence[str] = ()) -> DataFrame:
    """``value +/- z * s``, s the sample standard deviation of ``value`` over the
    frame's weekend days or weekdays, whichever group the row is in.

    The lower bound is floored at 0; NULL values give NULL bounds. The bands
    describe the spread of the predictions, not of their errors.
    """
    weekend = F.col("weekday").isin("Sat", "Sun")
    spread = F.stddev_samp(value).over(Window.partitionBy(*keys, weekend))
    return (df.withColumn("_spread", spread)
            .withColumn(lower, floor_at_zero(F.col(value) - F.lit(z) * F.col("_spread")))
            .withColumn(upper, F.col(value) + F.lit(z) * F.col("_spread"))
            .drop("_spread"))


def staffing(df: DataFrame, work: str = "decisions", productivity: str = "productivity",
             workdays: int = 5, keys: Sequence[str] = ()) -> DataFrame:
    """Daily and weekly reviewer headcount from decisions and productivity.

    daily_staff = work / productivity, rounded half to even. Per horizon week,
    weekly_decisions sums the days' work (NULLs skipped) and weekly_staff =
    weekly_decisions / productivity / workdays, rounded half to even; partial
    weeks still divide by ``workdays``.
    """
    week = Window.partitionBy(*keys, "week_start")
    return (df.withColumn("daily_staff", F.bround(F.try_divide(F.col(work), F.col(productivity)), 0))
            .withColumn("weekly_decisions", F.sum(work).over(week))
            .withColumn("weekly_staff", F.bround(
                F.try_divide(F.try_divide(F.col("weekly_decisions"), F.col(productivity)),
                             F.lit(float(workdays))), 0)))


def model_inputs(df: DataFrame) -> DataFrame:
    """Add the six weekday indicators used by the workload models."""
    return df.select("*", *weekday_indicators(F.col("weekday")))
