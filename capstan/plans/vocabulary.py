"""Workflow-code features whose vocabulary is learned from the training rows.

A classifier reads each code from a fixed place in its feature vector. New
codes appear as the operation changes, so every training starts from the
vocabulary kept with the model before it and adds what it has not seen at the
end. Places never move, and older models keep reading the same features.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.plans.releases import keep_classifier
from capstan.session import workspace
from capstan.sources import catalog
from capstan.sources.tables import read_table

VOCABULARY_SCHEMA = "model_id long, code string, position int, first_training int"


def extended(known: list[tuple[str, int]], found: set[str], training: int) -> list[tuple[str, int]]:
    """(code, first training) by position: the known codes as they are, then new ones by their UTF-8 bytes."""
    new = found - {code for code, _ in known}
    return known + [(code, training) for code in sorted(new, key=str.encode)]


def train_on_codes(rows: DataFrame, database: str) -> int:
    """Fit a classifier on each listing's codes and keep it with its vocabulary; returns the model id.

    ``rows`` hold ``listing_id``, ``code`` and ``label`` (1, 0 or NULL). All of
    them teach codes, exactly as stored; listings without a label are left out
    of the fit. Ids count the trainings. Only the distinct codes, one feature
    each, pass through the driver. Without any code or label there is nothing to
    fit, and the vocabulary is kept alone.
    """
    spark, table = rows.sparkSession, f"{database}.vocabularies"
    catalog.create_table(spark.createDataFrame([], VOCABULARY_SCHEMA), table)
    kept = spark.table(table)
    last = kept.agg(F.max("model_id")).first()[0] or 0
    known = kept.filter(F.col("model_id") == last).orderBy("position").select("code", "first_training").collect()
    found = {r.code for r in rows.filter("code is not null").select("code").distinct().collect()}
    codes = extended([tuple(r) for r in known], found, last + 1)
    # A set per listing is no larger than the vocabulary, however many rows the listing has.
    listings = rows.groupBy("listing_id").agg(F.collect_set("code").alias("codes"), F.max("label").alias("label"))
    labelled = listings.filter("label is not null")
    if codes and not labelled.isEmpty():
        places = CountVectorizerModel.from_vocabulary([code for code, _ in codes], "codes", "features")
        model = Pipeline(stages=[places, LogisticRegression(labelCol="label", maxIter=20)]).fit(labelled)
        keep_classifier(spark, model, last + 1, database)
    entries = [(last + 1, code, position, first) for position, (code, first) in enumerate(codes)]
    # The vocabulary comes last: a run that stopped before it trains under the same id again.
    catalog.append(spark.createDataFrame(entries, VOCABULARY_SCHEMA), table)
    return last + 1


def workflow_code_vocabulary(spark: SparkSession, tables: str, database: str | None = None) -> DataFrame:
    """Train on the closed listings, then again with newly closed ones, and list the vocabulary of the second model.

    One row per code: its position, the training that brought it in, and how
    many listings of the second training have it.
    """
    database = catalog.open_database(spark, database or f"capstan_{uuid.uuid4().hex}", workspace(spark, "vocabulary"))
    first = read_table(spark, tables, "dialer_training").select(
        "listing_id", "code", F.col("is_originated").cast("double").alias("label"))
    closed = read_table(spark, tables, "loan_listings").filter(F.col("is_active") == F.lit(False)).select("listing_id")
    new = read_table(spark, tables, "listing_workflows").join(closed, "listing_id", "left_semi").select(
        "listing_id", "code", F.lit(None).cast("double").alias("label"))
    train_on_codes(first, database)
    model_id = train_on_codes(first.union(new), database)
    counts = first.union(new).groupBy("code").agg(F.count_distinct("listing_id").alias("listings"))
    kept = spark.table(f"{database}.vocabularies").filter(F.col("model_id") == model_id)
    return kept.join(counts, "code").select("code", "position", "first_training", "listings")
