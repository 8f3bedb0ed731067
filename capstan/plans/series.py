"""Series analysis: ingest keyed monthly series, describe them, fit AR(5) on first
differences by least squares or exact likelihood, diagnose the residuals and
backtest one-step forecasts, for every series in one job.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.config import RUN_AS_OF
from capstan.operators import series as so
from capstan.session import workspace
from capstan.sources.sinks import replace_table
from capstan.sources.tables import read_raw_series

KEY = so.KEY
CLS_FIT_COLUMNS = [KEY, "n_points", "n_obs", "intercept", "drift_mean", "phi", "sse", "sigma", "status"]
MLE_FIT_COLUMNS = [KEY, "n_obs", "mean_diff", "phi", "sigma", "loglik", "aic", "bic", "hqic", "status"]


class SeriesInputs:
    """Parsed series and the derived tables of one run."""

    def __init__(self, spark: SparkSession, tables: str, materialize: bool = False):
        self.spark = spark
        self.tables = tables
        self.materialize = materialize
        self._cached: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.materialize:
            self._cached.append(df.persist())
        return df

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        """Drop the cached frames once nothing lazy depends on them any more."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def raw(self) -> DataFrame:
        return read_raw_series(self.spark, f"{self.tables.rstrip('/')}/monthly_series.parquet")

    @cached_property
    def series(self) -> DataFrame:
        return self._keep(so.ingest(self.raw()))

    @cached_property
    def lags(self) -> DataFrame:
        return self._keep(so.difference_lags(self.series))

    @cached_property
    def cls(self) -> DataFrame:
        return self._keep(so.fit_cls(self.lags))

    @cached_property
    def residuals(self) -> DataFrame:
        return so.residuals_cls(self.lags, self.cls)


def series_csv_ingest(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Parse period labels, keep valid observations and write the parsed series table."""
    target = (out or workspace(spark, "series_csv_ingest")) + "/series"
    replace_table(SeriesInputs(spark, tables).series, target)
    return spark.read.parquet(target).select(KEY, "ts", "value")


def series_head(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """First five points of every series."""
    return so.head(SeriesInputs(spark, tables).series)


def series_describe(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Summary statistics of each series' values."""
    return so.describe(SeriesInputs(spark, tables).series, "value")


def series_autocorrelation(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Autocorrelation at every lag with significance bands."""
    return so.autocorrelation(SeriesInputs(spark, tables).series)


def series_difference_lags(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """First differences and their five lags."""
    return SeriesInputs(spark, tables).lags


def series_chronological_split(spark: SparkSession, tables: str,
                               as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Train/test role of each point by time."""
    return so.chronological_split(SeriesInputs(spark, tables).series)


def arima_fit_cls(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Least-squares AR(5) with intercept on first differences of every series."""
    return SeriesInputs(spark, tables).cls.select(*CLS_FIT_COLUMNS)


def arima_fit_mle(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Exact-likelihood AR(5) with mean on first differences of every series."""
    return so.fit_mle(SeriesInputs(spark, tables).series).select(*MLE_FIT_COLUMNS)


def arima_term_summary(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Coefficient tables of the least-squares and exact-likelihood fits, with AR roots.

    One row per series, method ('cls' or 'mle') and term.
    """
    inputs = SeriesInputs(spark, tables)
    return so.term_summary(inputs.cls).unionByName(so.term_summary_mle(so.fit_mle(inputs.series)))


def arima_residuals_cls(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """In-sample residuals of each least-squares fit."""
    return SeriesInputs(spark, tables).residuals


def residual_describe(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Summary statistics of each series' residuals."""
    return so.describe(SeriesInputs(spark, tables).residuals, "residual")


def residual_kernel_density(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Gaussian kernel density of each series' residuals on a 1000-point grid."""
    return so.kernel_density(SeriesInputs(spark, tables).residuals)


def arima_next_value_cls(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Next-month forecast of each least-squares fit."""
    inputs = SeriesInputs(spark, tables)
    return so.next_value_cls(inputs.lags, inputs.cls)


def walk_forward_cls(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Walk-forward one-step backtest with least-squares refits."""
    return so.walk_forward_cls(SeriesInputs(spark, tables).lags)


def walk_forward_mle(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Walk-forward one-step backtest with exact-likelihood refits."""
    return so.walk_forward_mle(SeriesInputs(spark, tables).series)


def backtest_mse(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Mean squared one-step error of the least-squares backtest."""
    return so.backtest_mse(so.walk_forward_cls(SeriesInputs(spark, tables).lags))


def series_model_selection(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Backtest error of eight one-step models per series, the best one marked."""
    return so.select_model(SeriesInputs(spark, tables).lags)


def series_year_forecast(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The next twelve months of every series, with 95% intervals."""
    return so.mle_horizon(so.fit_mle(SeriesInputs(spark, tables).series))


def report_cls(inputs: SeriesInputs) -> DataFrame:
    """One row per series: least-squares fit, next value and backtest error."""
    fit = inputs.cls
    nxt = so.next_value_cls(inputs.lags, fit).select(KEY, "next_value")
    mse = so.backtest_mse(so.walk_forward_cls(inputs.lags)).select(
        KEY, "n_test", F.col("mse").alias("backtest_mse"))
    return (fit.join(nxt, KEY, "left").join(mse, KEY, "left")
            .select(KEY, "n_points", "intercept", "drift_mean", "phi", "sigma", "next_value",
                    "n_test", "backtest_mse", "status"))


def report_mle(inputs: SeriesInputs) -> DataFrame:
    """One row per series: exact-likelihood fit, next value and backtest error."""
    fit = so.fit_mle(inputs.series)
    fit = fit.withColumn("next_value", F.when(
        F.col("status") == "ok", so.mle_forecast(F.col("values"), F.col("mean_diff"), F.col("phi"))))
    mse = so.backtest_mse(so.walk_forward_mle(inputs.series)).select(
        KEY, "n_test", F.col("mse").alias("backtest_mse"))
    return (fit.join(mse, KEY, "left")
            .select(KEY, "n_points", "mean_diff", "phi", "sigma", "loglik", "aic", "bic", "hqic",
                    "next_value", "n_test", "backtest_mse", "status"))


def series_report_cls(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Write and return the least-squares series report."""
    target = (out or workspace(spark, "series_report_cls")) + "/report"
    with SeriesInputs(spark, tables, materialize=True) as inputs:
        replace_table(report_cls(inputs), target)
        return spark.read.parquet(target)


def series_report_mle(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Write and return the exact-likelihood series report."""
    target = (out or workspace(spark, "series_report_mle")) + "/report"
    with SeriesInputs(spark, tables, materialize=True) as inputs:
        replace_table(report_mle(inputs), target)
        return spark.read.parquet(target)
