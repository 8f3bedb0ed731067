"""Releases: forecasts, call lists and classifiers published to catalog tables.

A database holds what the operation's readers use:

* ``forecasts``: the daily rows of every published capacity plan, and
  ``publications``, the log that decides whether a plan batch is still due;
* ``call_list``: the current ranked call list, and ``registry``, the records of
  the model runs behind it;
* ``classifiers``: where the fitted classifier of each model run is kept.

Every job finds its tables or creates them from the operational tables, and can
stop anywhere and run again (see ``capstan.sources.catalog``).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.config import DIALER_FORECAST_ID, RUN_AS_OF
from capstan.functions.dates import date_lit, timestamp_lit
from capstan.operators import features as fe
from capstan.operators import models as ml
from capstan.plans.capacity import PUBLICATION_COLUMNS, CapacityHistory, batch_gate
from capstan.plans.propensity import RANKING_COLUMNS, REGISTRY_SCHEMA, PropensityInputs, model_record, ranked, score, with_gain
from capstan.session import workspace
from capstan.sources import catalog
from capstan.sources.tables import read_table

FORECAST_COLUMNS = ["batch_id", "published_date", "date", "daily_volume", "manual_volume", "calls", "calls_lower",
                    "calls_upper", "decisions", "daily_staff"]


def open_releases(spark: SparkSession, tables: str, database: str | None = None) -> str:
    """The database of the releases, by default a new one; missing tables start as copies of the operational ones."""
    database = database or f"capstan_{uuid.uuid4().hex}"
    catalog.open_database(spark, database, workspace(spark, "releases"))
    # Rows from before this table have publication 0; later ones count the batch's entries in the log.
    earlier = read_table(spark, tables, "published_forecasts").select(*FORECAST_COLUMNS, F.lit(0).alias("publication"))
    catalog.create_table(earlier, f"{database}.forecasts", ["batch_id", "publication"])
    catalog.create_table(read_table(spark, tables, "forecast_publications").select(*PUBLICATION_COLUMNS), f"{database}.publications")
    catalog.create_table(read_table(spark, tables, "model_registry").select(*REGISTRY_SCHEMA.names), f"{database}.registry")
    return database


def release_forecast(history: CapacityHistory, database: str) -> int:
    """Publish the capacity plan of the current batch unless the log says that it is out; returns the rows added.

    The log entry comes last. A run that stopped before it finds the log as it
    was, so the next one writes the same partition again instead of another.
    """
    spark, forecasts, log = history.spark, f"{database}.forecasts", f"{database}.publications"
    due = batch_gate(history.table("plan_forecasts"), spark.table(log)).first()
    if due is None:
        return 0
    entries = spark.table(log).filter(F.col("batch_id") == due.batch_id).count()
    part = {"batch_id": due.batch_id, "publication": entries + 1}
    days = history.forest_plan().withColumn("published_date", date_lit(history.as_of))
    catalog.publish_partition(days, forecasts, part)
    written = spark.table(forecasts).filter(" and ".join(f"{k} = {v}" for k, v in part.items()))
    entry = written.agg(F.max("batch_id").alias("batch_id"), F.max("published_date").alias("published_date"),
                        F.min("date").alias("horizon_start"), F.count("*").alias("rows_written"))
    rows = entry.collect()
    catalog.append(spark.createDataFrame(rows, entry.schema), log)
    return rows[0].rows_written


def keep_classifier(spark: SparkSession, model: PipelineModel, model_id: int, database: str) -> None:
    """Save a fitted classifier under its model id.

    If a run stopped before it registered the id, the next run takes it too; its
    classifier has a higher ``attempt`` and counts.
    """
    table, folder = f"{database}.classifiers", f"{workspace(spark, 'classifiers')}/{model_id}"
    model.save(folder)
    catalog.create_table(spark.createDataFrame([], "model_id long, attempt int, folder string"), table)
    attempt = spark.table(table).filter(F.col("model_id") == model_id).count()
    catalog.append(spark.createDataFrame([(model_id, attempt, folder)], spark.table(table).schema), table)


def newest_model(spark: SparkSession, database: str) -> tuple[int, PipelineModel]:
    """Id and classifier of the dialer model registered last."""
    runs = spark.table(f"{database}.registry").filter(F.col("forecast_id") == DIALER_FORECAST_ID)
    model_id = runs.agg(F.max("model_id")).first()[0]
    kept = spark.table(f"{database}.classifiers").filter(F.col("model_id") == model_id)
    folder = kept.agg(F.max_by("folder", "attempt")).first()[0]
    if folder is None:
        raise LookupError(f"no classifier is kept for model {model_id}")
    return model_id, PipelineModel.load(folder)


def release_call_list(spark: SparkSession, tables: str, as_of: datetime, database: str) -> int:
    """Train the classifier, keep and register it, then replace the call list; returns the model id."""
    with PropensityInputs(spark, tables, as_of, materialize=True) as inputs:
        scored, _, model = score(inputs)
        registry = f"{database}.registry"
        record = model_record(spark, spark.table(registry), inputs.table("dialer_training"), inputs.table("loan_listings"),
                              as_of, inputs.training_source).first()
        keep_classifier(spark, model, record.model_id, database)
        catalog.append(spark.createDataFrame([record], REGISTRY_SCHEMA), registry)
        rows = ranked(with_gain(scored)).withColumns(
            {"model_id": F.lit(record.model_id).cast("long"), "loaded_at": timestamp_lit(as_of)})
        catalog.replace_table(rows.select(*RANKING_COLUMNS), f"{database}.call_list")
        return record.model_id


def stored_scores(spark: SparkSession, tables: str, as_of: datetime, database: str) -> DataFrame:
    """Rank the listings that are open at ``as_of`` with the newest registered classifier, without training."""
    model_id, model = newest_model(spark, database)
    inputs = PropensityInputs(spark, tables, as_of)
    rows = fe.align_features(inputs.candidate_features(inputs.candidates()), model.stages[0].getInputCols())
    return ranked(with_gain(ml.positive_probability(model, rows))).select(
        "position", "listing_id", "expected_gain", "probability", "amount",
        F.lit(model_id).cast("long").alias("model_id"), timestamp_lit(as_of).alias("scored_at"))


# Jobs. ``database`` names the releases to work on; without it a job starts new ones.

def capacity_publication_history(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                                 database: str | None = None) -> DataFrame:
    """Publish the current capacity plan, run again to see that nothing is added, and list the history per batch.

    log_entries counts the batch's publications in the log, 0 if it has none.
    """
    database = open_releases(spark, tables, database)
    with CapacityHistory(spark, tables, as_of, materialize=True) as history:
        for _ in range(2):
            release_forecast(history, database)
    log = spark.table(f"{database}.publications").groupBy("batch_id").agg(F.count("*").alias("log_entries"))
    held = spark.table(f"{database}.forecasts").groupBy("batch_id").agg(
        F.count("*").alias("history_rows"), F.count_distinct("date").alias("days"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.max("published_date").alias("last_published"))
    return held.join(log, "batch_id", "left").na.fill(0, ["log_entries"])


def call_list_release(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF, database: str | None = None) -> DataFrame:
    """Replace the call list with a newly trained ranking and report, from the tables written, which model it carries."""
    database = open_releases(spark, tables, database)
    release_call_list(spark, tables, as_of, database)
    runs = spark.table(f"{database}.registry").filter(F.col("forecast_id") == DIALER_FORECAST_ID)
    return spark.table(f"{database}.call_list").agg(
        runs.agg(F.max("model_id")).scalar().alias("model_id"), runs.agg(F.count("*")).scalar().alias("models"),
        F.count("*").alias("listings"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.max("loaded_at"), timestamp_lit(as_of)).alias("loaded_at"))


def propensity_stored_scoring(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                              database: str | None = None) -> DataFrame:
    """Rank the call list of a week later with the classifier trained and registered at ``as_of``."""
    database = open_releases(spark, tables, database)
    release_call_list(spark, tables, as_of, database)
    return stored_scores(spark, tables, as_of + timedelta(days=7), database)
