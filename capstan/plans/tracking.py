"""Forecast tracking: set published and replayed capacity forecasts against what happened."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.config import RUN_AS_OF
from capstan.functions.dates import date_lit
from capstan.plans.capacity import CapacityHistory, fresh_actuals
from capstan.plans.keyed import replayed_plans
from capstan.sources.tables import read_table

MEASURES = ["volume", "calls", "decisions"]


def with_actuals(days: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add actual_volume, actual_calls and actual_decisions by ``date``; 0 where nothing was recorded."""
    found = actuals.select("date", *[F.col(m).alias(f"actual_{m}") for m in MEASURES])
    return days.join(found, "date", "left").na.fill(0, [f"actual_{m}" for m in MEASURES])


def forecast_errors(published: DataFrame, actuals: DataFrame, as_of: datetime) -> DataFrame:
    """Forecast minus actual of each batch and day up to ``as_of``.

    A day that a batch published more than once counts with its latest
    publication. An error is NULL where the forecast is, and calls_in_band
    where a bound is missing.
    """
    values = F.struct("published_date", "daily_volume", "calls", "calls_lower", "calls_upper", "decisions")
    latest = (published.where(F.col("date") <= date_lit(as_of)).groupBy("batch_id", "date")
              .agg(F.max_by(values, "published_date").alias("f")).select("batch_id", "date", "f.*"))
    days = with_actuals(latest.withColumnsRenamed(
        {"daily_volume": "forecast_volume", "calls": "forecast_calls", "decisions": "forecast_decisions"}), actuals)
    bounded = F.col("calls_lower").isNotNull() & F.col("calls_upper").isNotNull()
    in_band = F.when(bounded, F.col("actual_calls").between(F.col("calls_lower"), F.col("calls_upper")))

    def measure(m: str) -> list:
        return [f"forecast_{m}", f"actual_{m}", (F.col(f"forecast_{m}") - F.col(f"actual_{m}")).alias(f"{m}_error")]

    return days.select("batch_id", "date", "published_date", *measure("volume"), *measure("calls"),
                       in_band.alias("calls_in_band"), *measure("decisions"))


def error_summary(errors: DataFrame) -> DataFrame:
    """Bias, absolute errors and band coverage per batch and measure, over days with an error."""
    rows = F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"{m}_error").alias("error"), F.col(f"actual_{m}").alias("actual"),
        (F.col("calls_in_band") if m == "calls" else F.lit(None)).cast("double").alias("in_band")) for m in MEASURES])
    return (errors.select("batch_id", F.explode(rows).alias("r")).select("batch_id", "r.*")
            .where(F.col("error").isNotNull()).groupBy("batch_id", "measure")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
                 F.try_divide(F.sum(F.abs("error")), F.sum("actual")).alias("wape"),
                 F.avg("in_band").alias("band_coverage")))


# Jobs.

def published_forecast_errors(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Each published forecast day beside the actual volume, calls and decisions."""
    actuals = fresh_actuals(CapacityHistory(spark, tables, as_of))
    return forecast_errors(read_table(spark, tables, "published_forecasts"), actuals, as_of)


def published_forecast_accuracy(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """How far each published batch was from what happened, by measure."""
    return error_summary(published_forecast_errors(spark, tables, as_of))


def capacity_walk_forward(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Backtest of the capacity plan: every past plan release from what was known on its day, beside what happened."""
    predicted = replayed_plans(spark, tables, as_of).select(
        "batch_id", "as_of", "date", F.col("daily_volume").alias("predicted_volume"), F.col("calls").alias("predicted_calls"),
        F.col("decisions").alias("predicted_decisions"), F.col("daily_staff").alias("predicted_staff"))
    return with_actuals(predicted, fresh_actuals(CapacityHistory(spark, tables, as_of))).select(
        "batch_id", "as_of", "date", "predicted_volume", "actual_volume", "predicted_calls", "actual_calls",
        "predicted_decisions", "actual_decisions", "predicted_staff")
