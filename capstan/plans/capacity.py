"""Capacity plan: spread the monthly approval plan over days, predict calls and
decisions, and convert decisions into reviewer headcount.

The heavy work is the daily rollups over the fact tables; everything after
them runs on one row per day. ``CapacityHistory`` builds each rollup once
per job and, when several consumers need it, caches it so that the models
and the stand-in predictors reuse it without rescanning the facts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.config import RUN_AS_OF, WEEKDAY_INDICATORS
from capstan.functions.columns import weekday_indicators
from capstan.functions.dates import date_lit, days_in_month, month_start, weekday_name
from capstan.operators import allocation as al
from capstan.operators import models as ml
from capstan.operators import rollups as ru
from capstan.operators.ranking import exact_quantiles
from capstan.session import workspace
from capstan.sources.sinks import append_rows, merge_by_key, overwrite_partitions, path_exists
from capstan.sources.tables import read_table

INDICATORS = [f"is_{w.lower()}" for w in WEEKDAY_INDICATORS]
SHARE_FEATURES = ["observed_days", *INDICATORS]
CALL_FEATURES = ["volume", "observed_days", *INDICATORS]
DECISION_FEATURES = ["manual_volume", "observed_days", *INDICATORS]

PLAN_COLUMNS = [
    "date", "days_in_month", "weekday", "month_start", "plan_volume", "daily_share",
    "daily_volume", "manual_rate", "manual_volume", "calls", "calls_lower", "calls_upper",
    "decisions", "productivity", "daily_staff", "week", "weekly_decisions", "days_in_week",
    "weekly_staff", "is_partial_week", "batch_id", "published_date",
]

PLAN_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("days_in_month", T.IntegerType()),
    T.StructField("weekday", T.StringType()), T.StructField("month_start", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in PLAN_COLUMNS[4:15]],
    T.StructField("week", T.IntegerType()), T.StructField("weekly_decisions", T.DoubleType()),
    T.StructField("days_in_week", T.LongType()), T.StructField("weekly_staff", T.DoubleType()),
    T.StructField("is_partial_week", T.IntegerType()), T.StructField("batch_id", T.LongType()),
    T.StructField("published_date", T.DateType()),
])

# Forest settings: trees and split seeds of the share, call and decision models.
SHARE_MODEL = {"trees": 6, "split_seed": 1, "seed": 0}
CALL_MODEL = {"trees": 35, "split_seed": 2, "seed": 2}
DECISION_MODEL = {"trees": 35, "split_seed": 3, "seed": 3}
HOLDOUT = 0.2


class CapacityHistory:
    """Daily history and horizon inputs of one capacity-plan run at ``as_of``."""

    def __init__(self, spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                 materialize: bool = False):
        self.spark = spark
        self.tables = tables
        self.as_of = as_of
        self.materialize = materialize
        self._cached: list[DataFrame] = []

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        # Reused rollups are small and their lineage is one scan and one
        # aggregation, so caching them is cheaper than writing a checkpoint;
        # a lost executor recomputes its cached blocks from that lineage.
        if not self.materialize:
            return df
        self._cached.append(df.persist())
        return df

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        """Drop the cached rollups once nothing lazy depends on them any more."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    @cached_property
    def plan_totals(self) -> DataFrame:
        return ru.monthly_plan(self.table("plan_forecasts"))

    @cached_property
    def volume(self) -> DataFrame:
        return self._keep(ru.daily_volume(self.table("loan_listings"), self.as_of))

    @cached_property
    def calls(self) -> DataFrame:
        return self._keep(ru.daily_calls(self.table("skill_calls"), self.as_of))

    @cached_property
    def decisions(self) -> DataFrame:
        return self._keep(ru.daily_decisions(self.table("review_decisions"), self.as_of))

    @cached_property
    def months(self) -> DataFrame:
        return ru.month_totals(self.volume, "approval_date",
                               {"month_volume": "volume", "manual_month_volume": "manual_volume"})

    @cached_property
    def manual_rate(self) -> DataFrame:
        return ru.trailing_rate(self.volume, "approval_date", "manual_volume", "volume")

    @cached_property
    def reviewer_load(self) -> DataFrame:
        return ru.reviewer_days(self.table("second_reviews"), self.as_of)

    @cached_property
    def daily_productivity(self) -> DataFrame:
        return ru.daily_productivity(self.reviewer_load)

    @cached_property
    def productivity(self) -> DataFrame:
        return self._keep(ru.weekday_productivity(self.daily_productivity))

    @cached_property
    def shares(self) -> DataFrame:
        before = self.as_of.date().replace(day=1)
        return ru.daily_share(self.volume, "approval_date", "volume", before=before)

    def _matrix(self, other: DataFrame, other_date: str, feature: str, target: str) -> DataFrame:
        days = self.volume.join(other, self.volume["approval_date"] == other[other_date])
        days = days.select(F.col("approval_date").alias("date"), feature, target)
        return (days.join(self.months.select("month_start", "observed_days"),
                          month_start(F.col("date")) == F.col("month_start"))
                .select("date", feature, "observed_days",
                        *weekday_indicators(weekday_name(F.col("date"))), target))

    @cached_property
    def call_matrix(self) -> DataFrame:
        return self._matrix(self.calls, "call_date", "volume", "calls")

    @cached_property
    def decision_matrix(self) -> DataFrame:
        return self._matrix(self.decisions, "submit_date", "manual_volume", "decisions")

    @cached_property
    def calendar(self) -> DataFrame:
        return al.horizon_calendar(self.spark, self.as_of)

    # Horizon rows with the plan attached and stand-in predictions.

    def planned_days(self) -> DataFrame:
        """Horizon days with their month's planned volume (NULL when the month is missing)."""
        return self.calendar.join(self.plan_totals, "month_start", "left")

    def baseline_allocation(self, method: str = "linear") -> DataFrame:
        """Horizon days spread by the mean historical share of each weekday."""
        base = al.weekday_mean(self.shares, "daily_share", "base_share")
        days = self.planned_days().join(base, "weekday", "left")
        days = al.rescale_shares(days, "base_share", "daily_share", method=method)
        return al.allocate(days, rate=self.manual_rate.select("manual_rate").scalar())

    def baseline_calls(self, days: DataFrame) -> DataFrame:
        ratio = al.weekday_ratio(self.call_matrix, "calls", "volume", "call_ratio")
        days = days.join(ratio, "weekday", "left").withColumn(
            "calls", F.col("daily_volume") * F.col("call_ratio")).drop("call_ratio")
        return al.prediction_bands(days, "calls", "calls_lower", "calls_upper")

    def baseline_decisions(self, days: DataFrame) -> DataFrame:
        ratio = al.weekday_ratio(self.decision_matrix, "decisions", "manual_volume", "decision_ratio")
        return (days.join(ratio, "weekday", "left")
                .withColumn("decisions", F.col("manual_volume") * F.col("decision_ratio"))
                .drop("decision_ratio"))

    def with_staffing(self, days: DataFrame) -> DataFrame:
        days = days.withColumn("productivity", self.productivity.select("productivity").scalar())
        return al.staffing(days)

    # Forests.

    def share_forest(self, days: str = "observed"):
        """Share forest; month coverage in training is the observed day count, or with
        ``days="calendar"`` the calendar length used when predicting."""
        shares = self.shares
        if days == "calendar":
            shares = shares.withColumn("observed_days", days_in_month(F.col("approval_date")).cast("long"))
        elif days != "observed":
            raise ValueError(f"days must be 'observed' or 'calendar', not {days!r}")
        train = ml.random_split(shares.withColumnRenamed("approval_date", "date")
                                .select("date", "observed_days",
                                        *weekday_indicators(F.col("weekday")), "daily_share"),
                                "date", HOLDOUT, SHARE_MODEL["split_seed"])
        model = ml.fit_forest(train.where(~F.col("is_test")), SHARE_FEATURES, "daily_share",
                              SHARE_MODEL["trees"], seed=SHARE_MODEL["seed"])
        return model, train

    def call_forest(self):
        train = ml.random_split(self.call_matrix, "date", HOLDOUT, CALL_MODEL["split_seed"])
        model = ml.fit_forest(train.where(~F.col("is_test")), CALL_FEATURES, "calls",
                              CALL_MODEL["trees"], seed=CALL_MODEL["seed"])
        return model, train

    def decision_forest(self):
        train = ml.random_split(self.decision_matrix, "date", HOLDOUT, DECISION_MODEL["split_seed"])
        model = ml.fit_forest(train.where(~F.col("is_test")), DECISION_FEATURES, "decisions",
                              DECISION_MODEL["trees"], seed=DECISION_MODEL["seed"])
        return model, train

    def forests(self):
        """The share, call and decision forests, fitted concurrently.

        Each fit is a chain of small Spark jobs over a table bounded by the
        calendar; submitting them from three threads lets their jobs overlap.
        """
        for table in (self.shares, self.call_matrix, self.decision_matrix):
            table.columns
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [pool.submit(f) for f in (self.share_forest, self.call_forest, self.decision_forest)]
            return [j.result() for j in jobs]

    def horizon_inputs(self, days: DataFrame) -> DataFrame:
        """Horizon rows as model inputs: calendar length as observed_days, weekday indicators."""
        return days.withColumn("observed_days", F.col("days_in_month").cast("long")).select(
            "*", *weekday_indicators(F.col("weekday")))

    def forest_plan(self) -> DataFrame:
        """All horizon columns from the three forests (the published computation)."""
        (share_model, _), (call_model, _), (decision_model, _) = self.forests()
        days = self.horizon_inputs(self.planned_days())
        days = ml.predict(share_model, days, SHARE_FEATURES, "raw_share")
        days = al.rescale_shares(days, "raw_share", "daily_share", method="linear")
        days = al.allocate(days, rate=self.manual_rate.select("manual_rate").scalar())
        days = ml.predict(call_model, days.withColumn("volume", F.col("daily_volume")),
                          CALL_FEATURES, "calls")
        days = al.prediction_bands(days, "calls", "calls_lower", "calls_upper")
        days = ml.predict(decision_model, days, DECISION_FEATURES, "decisions")
        return self.with_staffing(days)


def _plan_columns(days: DataFrame, batch, published) -> DataFrame:
    return days.withColumn("batch_id", batch.cast("long")).withColumn(
        "published_date", published).select(*PLAN_COLUMNS)


# Jobs over the daily history.

def monthly_plan_totals(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Planned gross approvals per month from the current plan."""
    return CapacityHistory(spark, tables, as_of).plan_totals


def daily_listing_volume(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Closed listings and manual listings per terms-approval day since 2017."""
    return CapacityHistory(spark, tables, as_of).volume


def daily_call_volume(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Distinct answered calls per day on the verification queue."""
    return CapacityHistory(spark, tables, as_of).calls


def daily_decision_counts(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Distinct reviewed listings and decisions per day for the three review types."""
    return CapacityHistory(spark, tables, as_of).decisions


def month_volume_totals(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Monthly closed-listing volume with the number of observed days."""
    m = CapacityHistory(spark, tables, as_of).months
    return m.select("month_start", "month_volume", "manual_month_volume", "observed_days")


def trailing_manual_rate(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Mean daily manual share over the 28 days before the latest approval day."""
    return CapacityHistory(spark, tables, as_of).manual_rate


def reviewer_daily_load(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Full-load reviewer days (more than 10 distinct listings) over the last 182 days."""
    return CapacityHistory(spark, tables, as_of).reviewer_load


def daily_reviewer_productivity(spark: SparkSession, tables: str,
                                as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Listings per full-load reviewer for each review day."""
    return CapacityHistory(spark, tables, as_of).daily_productivity


def weekday_reviewer_productivity(spark: SparkSession, tables: str,
                                  as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Mean weekday listings per reviewer, the divisor of the headcount."""
    return CapacityHistory(spark, tables, as_of).productivity


def daily_volume_share(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Each day's share of its month's volume, complete months only."""
    return CapacityHistory(spark, tables, as_of).shares


def weekly_decision_history(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Decisions per Saturday-to-Friday week, partial weeks flagged."""
    return ru.weekly_totals(CapacityHistory(spark, tables, as_of).decisions, "submit_date",
                            "decisions")


def call_training_matrix(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Training rows of the call model."""
    return CapacityHistory(spark, tables, as_of).call_matrix


def decision_training_matrix(spark: SparkSession, tables: str,
                             as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Training rows of the decision model."""
    return CapacityHistory(spark, tables, as_of).decision_matrix


def fresh_actuals(history: CapacityHistory) -> DataFrame:
    """Daily volume, manual volume, calls and decisions combined by date."""
    v = history.volume.select(F.col("approval_date").alias("date"), "volume", "manual_volume")
    c = history.calls.select(F.col("call_date").alias("date"), "calls")
    d = history.decisions.select(F.col("submit_date").alias("date"), "decisions")
    return (v.join(c, "date", "full_outer").join(d, "date", "full_outer")
            .select("date", "volume", "manual_volume", "calls", "decisions"))


def merge_actuals(spark: SparkSession, history: CapacityHistory, target: str) -> DataFrame:
    """Upsert the fresh daily actuals into the table at ``target``, a year partition at a time.

    The table holds one row per day, so a year (at most 366 rows) is the
    unit of rewrite: late rows rewrite only their year's partition.
    """
    merge_by_key(spark, fresh_actuals(history), target, ["date"], "year", F.year(F.col("date")))
    return spark.read.parquet(target).select("date", "volume", "manual_volume", "calls", "decisions")


def daily_operations_actuals(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                             target: str | None = None) -> DataFrame:
    """Daily actuals table kept current by merging by date; returns the merged table."""
    target = target or workspace(spark, "daily_operations_actuals") + "/actuals"
    return merge_actuals(spark, CapacityHistory(spark, tables, as_of), target)


def plan_accuracy(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """How each plan batch's monthly approvals compared with the closed-listing volume.

    One row per plan batch and completed month (before the ``as_of`` month)
    that the batch planned: plan_volume, actual_volume (NULL when no listing
    closed that month), error = plan - actual and abs_pct_error = |error| /
    actual. It tracks plan quality release by release.
    """
    h = CapacityHistory(spark, tables, as_of)
    plans = ru.batch_plans(h.table("plan_forecasts")).where(
        F.col("month_start") < date_lit(as_of.date().replace(day=1)))
    actual = h.months.select("month_start", F.col("month_volume").alias("actual_volume"))
    out = plans.join(actual, "month_start", "left")
    error = F.col("plan_volume") - F.col("actual_volume")
    return out.select("batch_id", "month_start", "plan_volume", "actual_volume", error.alias("error"),
                      F.try_divide(F.abs(error), F.col("actual_volume")).alias("abs_pct_error"))


def call_handling_times(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """How long calls take on each queue, with exact quantiles, to turn expected calls into phone staff.

    One row per queue name as stored, NULL included. Repeated call rows count
    once; calls without a duration count in ``calls`` only.
    """
    calls = (read_table(spark, tables, "skill_calls").where(F.col("call_date") <= date_lit(as_of))
             .select("call_id", "skill", "duration_sec").dropDuplicates(["call_id"]))
    totals = calls.groupBy("skill").agg(
        F.count(F.lit(1)).alias("calls"), F.count("duration_sec").alias("timed_calls"),
        (F.sum("duration_sec") / F.lit(3600)).alias("total_hours"), F.avg("duration_sec").alias("mean_sec"),
        F.max("duration_sec").alias("max_sec"))
    quantiles = {"q1_sec": 0.25, "median_sec": 0.5, "q3_sec": 0.75, "p95_sec": 0.95}
    found = exact_quantiles(calls, ["skill"], "duration_sec", "call_id", quantiles).withColumnRenamed("skill", "_skill")
    return totals.join(found, F.col("skill").eqNullSafe(F.col("_skill")), "left").select(
        "skill", "calls", "timed_calls", "total_hours", "mean_sec", *quantiles, "max_sec")


# Horizon jobs with stand-in predictors.

ALLOCATION_COLUMNS = ["date", "month_start", "weekday", "plan_volume", "base_share",
                      "daily_share", "daily_volume", "manual_rate", "manual_volume"]


def daily_volume_allocation_baseline(spark: SparkSession, tables: str,
                                     as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Horizon-day volume spread by weekday shares, rescaled as p * (2 - S)."""
    return CapacityHistory(spark, tables, as_of).baseline_allocation("linear").select(
        *ALLOCATION_COLUMNS)


def daily_volume_allocation_exact(spark: SparkSession, tables: str,
                                  as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Horizon-day volume spread by weekday shares rescaled to sum to one per month."""
    return CapacityHistory(spark, tables, as_of).baseline_allocation("exact").select(
        *ALLOCATION_COLUMNS)


def call_forecast_baseline(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Horizon-day calls from a weekday call-to-volume ratio, with bands."""
    h = CapacityHistory(spark, tables, as_of)
    days = h.baseline_calls(h.baseline_allocation("linear"))
    return days.select("date", "weekday", "daily_volume", "calls", "calls_lower", "calls_upper")


def staffing_baseline(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Horizon-day decisions from a weekday ratio and the headcount they need."""
    h = CapacityHistory(spark, tables, as_of)
    days = h.with_staffing(h.baseline_decisions(h.baseline_allocation("linear")))
    return days.select("date", "decisions", "productivity", "daily_staff", "week",
                       "weekly_decisions", "days_in_week", "weekly_staff", "is_partial_week")


def capacity_plan_baseline(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The 22-column capacity plan with stand-in predictors; every value is exact."""
    h = CapacityHistory(spark, tables, as_of)
    days = h.with_staffing(h.baseline_decisions(h.baseline_calls(h.baseline_allocation("linear"))))
    batch = ru.current_batch(h.table("plan_forecasts")).scalar()
    return _plan_columns(days, batch, date_lit(as_of))


# Forest jobs.

def share_model_forecast(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Forest-predicted share of month volume for each horizon day."""
    with CapacityHistory(spark, tables, as_of, materialize=True) as h:
        model, _ = h.share_forest()
        days = ml.predict(model, h.horizon_inputs(h.calendar), SHARE_FEATURES, "predicted_share")
        return days.select("date", "predicted_share")


def call_model_forecast(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Forest-predicted answered calls per horizon day, fed the stand-in daily volume."""
    with CapacityHistory(spark, tables, as_of, materialize=True) as h:
        model, _ = h.call_forest()
        days = h.horizon_inputs(h.baseline_allocation("linear")).withColumn("volume", F.col("daily_volume"))
        return ml.predict(model, days, CALL_FEATURES, "predicted_calls").select("date", "predicted_calls")


def decision_model_forecast(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Forest-predicted decisions per horizon day, fed the stand-in manual volume."""
    with CapacityHistory(spark, tables, as_of, materialize=True) as h:
        model, _ = h.decision_forest()
        days = h.horizon_inputs(h.baseline_allocation("linear"))
        return ml.predict(model, days, DECISION_FEATURES, "predicted_decisions").select(
            "date", "predicted_decisions")


def forest_holdout_r2(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Holdout R-squared of the share, call and decision forests."""
    with CapacityHistory(spark, tables, as_of, materialize=True) as h:
        share, calls, decisions = h.forests()
        rows = []
        for name, (model, data), features, label in [
            ("share", share, SHARE_FEATURES, "daily_share"),
            ("calls", calls, CALL_FEATURES, "calls"),
            ("decisions", decisions, DECISION_FEATURES, "decisions"),
        ]:
            scored = ml.predict(model, data.where(F.col("is_test")), features, "predicted")
            test = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                              ml.r_squared(label, "predicted").alias("r2"))
            train = data.where(~F.col("is_test")).agg(F.count(F.lit(1)).alias("train_rows"))
            rows.append(test.select(F.lit(name).alias("model"), train.scalar().alias("train_rows"),
                                    "test_rows", "r2"))
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out


# Gate and publication.

def batch_gate(plan: DataFrame, publications: DataFrame) -> DataFrame:
    """One row (batch_id, latest_published) when the current batch is not the latest published.

    Latest published = batch of the greatest publication date, ties to the
    highest batch id; an empty log gives NULL and the batch still runs.
    """
    latest = publications.agg(F.max_by("batch_id", F.struct("published_date", "batch_id"))
                              .alias("latest_published"))
    current = ru.current_batch(plan)
    return (current.select("batch_id", latest.scalar().alias("latest_published"))
            .where(F.col("batch_id").isNotNull()
                   & ~F.col("batch_id").eqNullSafe(F.col("latest_published"))))


PUBLICATION_COLUMNS = ["batch_id", "published_date", "horizon_start", "rows_written"]


def publication_log(spark: SparkSession, tables: str, log_path: str) -> DataFrame:
    """The publication log: the operational table plus entries this library appended."""
    log = read_table(spark, tables, "forecast_publications").select(*PUBLICATION_COLUMNS)
    if path_exists(spark, log_path):
        log = log.unionByName(spark.read.parquet(log_path).select(*PUBLICATION_COLUMNS))
    return log


def capacity_batch_gate(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                        out: str | None = None) -> DataFrame:
    """Whether the current plan batch still needs a daily forecast published.

    ``out`` is the folder that ``capacity_plan_publish`` writes to; its log counts too.
    """
    log = (publication_log(spark, tables, f"{out}/forecast_publications") if out
           else read_table(spark, tables, "forecast_publications"))
    return batch_gate(read_table(spark, tables, "plan_forecasts"), log)


def publish_capacity_plan(spark: SparkSession, history: CapacityHistory, publications: DataFrame,
                          forecast_path: str, log_path: str) -> DataFrame:
    """Gate, build the forest plan, append it once per batch and log the publication.

    The forecast table is partitioned by batch_id and each run overwrites only
    its batch's partition, so a rerun after a stop between the two writes
    leaves one copy. Returns the rows published by this run (none when gated).
    """
    gate = batch_gate(history.table("plan_forecasts"), publications).collect()
    if not gate:
        return spark.createDataFrame([], PLAN_SCHEMA)
    batch = gate[0]["batch_id"]
    days = _plan_columns(history.forest_plan(), F.lit(batch), date_lit(history.as_of))
    overwrite_partitions(days, forecast_path, ["batch_id"])
    written = (spark.read.parquet(forecast_path).where(F.col("batch_id") == F.lit(batch))
               .withColumn("batch_id", F.col("batch_id").cast("long")))
    entry = written.agg(F.first("batch_id").cast("long").alias("batch_id"),
                        F.first("published_date").alias("published_date"),
                        F.min("date").alias("horizon_start"),
                        F.count(F.lit(1)).alias("rows_written"))
    append_rows(entry, log_path)
    return written.select(*PLAN_COLUMNS)


def capacity_plan_publish(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Publish the forest capacity plan for the current batch unless it is published already."""
    out = out or workspace(spark, "capacity_plan_publish")
    with CapacityHistory(spark, tables, as_of, materialize=True) as history:
        log_path = f"{out}/forecast_publications"
        return publish_capacity_plan(spark, history, publication_log(spark, tables, log_path),
                                     f"{out}/daily_forecast", log_path)
