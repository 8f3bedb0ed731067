"""Propensity ranking: train the origination classifier on closed listings,
score open listings that are ready to be called, rank them by expected gain
and publish the call list together with a record of the model run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.config import ATTRIBUTES, DIALER_FORECAST_ID, GAIN_MARGIN, RUN_AS_OF, WORKFLOW_CODES, code_column
from capstan.functions.dates import date_lit, timestamp_lit
from capstan.operators import features as fe
from capstan.operators import models as ml
from capstan.operators.ranking import group_positions, rank_positions
from capstan.session import workspace
from capstan.sources.sinks import append_rows, path_exists, replace_table
from capstan.sources.tables import read_table

FEATURES = [*ATTRIBUTES, *[code_column(c) for c in WORKFLOW_CODES]]
HOLDOUT = 0.33
SPLIT_SEED = 69

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("forecast_id", T.LongType()),
    T.StructField("model_type", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("created_date", T.DateType()),
    T.StructField("training_start", T.DateType()), T.StructField("training_end", T.DateType()),
    T.StructField("observations", T.LongType()), T.StructField("training_source", T.StringType()),
])
RANKING_COLUMNS = ["position", "listing_id", "expected_gain", "probability", "amount",
                   "model_id", "loaded_at"]


class PropensityInputs:
    """Training rollup, candidates and their features for one run at ``as_of``."""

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
        # The rollup and the candidates feed the fit, the scoring and the
        # registry; caching keeps them from being recomputed, and a lost
        # executor recomputes its cached blocks from their lineage.
        if not self.materialize:
            return df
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

    @property
    def training_source(self) -> str:
        return f"{self.tables.rstrip('/')}/dialer_training.parquet"

    def training(self) -> DataFrame:
        return self._keep(fe.training_rollup(self.table("dialer_training")))

    def split(self) -> DataFrame:
        ids = self.table("dialer_training").select("listing_id").distinct()
        return ml.random_split(ids, "listing_id", HOLDOUT, SPLIT_SEED)

    def labelled(self, training: DataFrame) -> DataFrame:
        """Rollup rows with a 0/1 label and their holdout flag."""
        rows = training.where(F.col("label").isin(0.0, 1.0))
        return ml.random_split(rows, "listing_id", HOLDOUT, SPLIT_SEED)

    def candidates(self) -> DataFrame:
        return self._keep(fe.eligible_listings(self.table("loan_listings"),
                                               self.table("call_attempts"), self.as_of))

    def candidate_features(self, candidates: DataFrame) -> DataFrame:
        return fe.candidate_rollup(candidates, self.table("listing_workflows"))

    def fit(self, labelled: DataFrame):
        return ml.fit_boosted(labelled.where(~F.col("is_test")), FEATURES, "label", "listing_id")


def with_gain(df: DataFrame) -> DataFrame:
    """expected_gain = amount x probability x margin."""
    return df.withColumn("expected_gain", F.col("amount") * F.col("probability") * F.lit(GAIN_MARGIN))


def ranked(df: DataFrame) -> DataFrame:
    """Positions 0..n-1 by expected gain, highest first, ties by listing id."""
    return rank_positions(df, [F.col("expected_gain").desc(), F.col("listing_id").asc()])


# Jobs.

def training_feature_rollup(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """One row per training listing: attribute means, code counts and the label."""
    return PropensityInputs(spark, tables, as_of).training()


def listing_attempt_totals(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Dialer attempts per listing, never-called listings kept."""
    return fe.attempt_totals(read_table(spark, tables, "loan_listings"),
                             read_table(spark, tables, "call_attempts"))


def eligible_candidates(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Open listings ready to be called at ``as_of``."""
    return PropensityInputs(spark, tables, as_of).candidates().select(
        "listing_id", "approval_date", "amount", "total_attempts")


def candidate_feature_rollup(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Scoring features of the eligible listings."""
    inputs = PropensityInputs(spark, tables, as_of)
    return inputs.candidate_features(inputs.candidates())


def listing_workflow_codes(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Distinct workflow codes of every open listing."""
    return fe.workflow_codes(read_table(spark, tables, "loan_listings"),
                             read_table(spark, tables, "listing_workflows"))


def origination_by_attempts(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Origination rate of training listings by the dialer attempts they received.

    One row per total of attempts (0 for listings never called or with only
    NULL attempts): listings, originations (listings with label 1) and
    origination_rate = mean label. It shows how the chance of originating
    changes with calling effort, which is what the attempt cut-off of the
    call list trades against.
    """
    training = fe.training_rollup(read_table(spark, tables, "dialer_training"))
    ids = training.select("listing_id")
    attempts = (read_table(spark, tables, "call_attempts").join(ids, "listing_id", "left_semi")
                .groupBy("listing_id").agg(F.sum("attempts").alias("total")))
    rows = training.join(attempts, "listing_id", "left").withColumn(
        "attempts", F.coalesce(F.col("total"), F.lit(0)).cast("long"))
    return rows.groupBy("attempts").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("label") == F.lit(1.0)).alias("originations"),
        F.avg("label").alias("origination_rate"))


def holdout_split(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Seeded train/test flag of every training listing."""
    return PropensityInputs(spark, tables, as_of).split()


def score(inputs: PropensityInputs):
    """Fit on the labelled training listings and score the candidates.

    Returns (candidate features with probability, labelled rows, model).
    """
    labelled = inputs.labelled(inputs.training())
    model = inputs.fit(labelled)
    feats = fe.align_features(inputs.candidate_features(inputs.candidates()), FEATURES)
    return ml.positive_probability(model, feats), labelled, model


def propensity_scores(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Probability of origination for each eligible listing."""
    with PropensityInputs(spark, tables, as_of, materialize=True) as inputs:
        return score(inputs)[0].select("listing_id", "probability")


def propensity_holdout_accuracy(spark: SparkSession, tables: str,
                                as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Holdout accuracy of the origination classifier."""
    with PropensityInputs(spark, tables, as_of, materialize=True) as inputs:
        labelled = inputs.labelled(inputs.training())
        model = inputs.fit(labelled)
        test = ml.positive_probability(model, labelled.where(F.col("is_test")))
        test = test.withColumn("predicted", (F.col("probability") >= 0.5).cast("double"))
        train_rows = labelled.where(~F.col("is_test")).agg(F.count(F.lit(1))).scalar()
        return test.agg(train_rows.alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
                        ml.accuracy("label", "predicted").alias("accuracy"))


def gains(scored: DataFrame, parts: int = 10) -> DataFrame:
    """Originations found in each of ``parts`` equal parts of the scored listings, best scores first.

    ``scored`` has listing_id, probability and a 0/1 label. lift compares a
    part's origination rate with that of all listings; captured is the share
    of all originations found up to and in the part. Both are NULL without
    originations.
    """
    placed = rank_positions(scored.select("listing_id", "probability", "label"),
                            [F.col("probability").desc(), F.col("listing_id").asc()])
    total = placed.agg(F.count(F.lit(1))).scalar()
    part = (F.floor(F.lit(parts) * F.col("position") / total) + 1).cast("int")
    rows = placed.groupBy(part.alias("tenth")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("probability").alias("mean_probability"),
        F.sum("label").cast("long").alias("originations"))
    # At most ``parts`` rows are left for these windows.
    everything = Window.partitionBy(F.lit(1))
    so_far = everything.orderBy("tenth").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("originations") / F.col("listings")
    found = F.sum("originations").over(everything)
    return rows.select(
        "tenth", "listings", "mean_probability", "originations", rate.alias("origination_rate"),
        F.try_divide(rate, found / F.sum("listings").over(everything)).alias("lift"),
        F.try_divide(F.sum("originations").over(so_far), found).alias("captured"))


def propensity_holdout_gains(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """How well the classifier ranks the held-out listings, by tenths."""
    with PropensityInputs(spark, tables, as_of, materialize=True) as inputs:
        labelled = inputs.labelled(inputs.training())
        model = inputs.fit(labelled)
        return gains(ml.positive_probability(model, labelled.where(F.col("is_test"))))


def feature_drift(training: DataFrame, candidates: DataFrame, features: list[str]) -> DataFrame:
    """Compare each feature between training listings and candidates, one row per feature.

    shift is the difference of the means in training standard deviations;
    outside_share is the share of candidates beyond the training range.
    """
    def known(f: str):
        low, high = F.min(f), F.max(f)
        # Equal values have no spread, whatever rounding leaves of it.
        std = F.when((low == high) & (F.count(f) > 1), 0.0).otherwise(F.stddev_samp(f))
        return F.struct(F.avg(f).alias("mean"), std.alias("std"), low.alias("low"), high.alias("high")).alias(f)

    stats = training.agg(*[known(f) for f in features]).select(F.struct(*features)).scalar()
    rows = candidates.select(*features).withColumn("_t", stats)
    now = rows.agg(*[F.struct(
        F.avg(f).alias("mean"),
        F.avg(((F.col(f) < F.col(f"_t.{f}.low")) | (F.col(f) > F.col(f"_t.{f}.high"))).cast("double")).alias("outside"),
    ).alias(f) for f in features]).withColumn("_t", stats)
    per = now.select(F.explode(F.array(*[F.struct(
        F.lit(f).alias("feature"), F.col(f"_t.{f}.mean").alias("training_mean"), F.col(f"_t.{f}.std").alias("training_std"),
        F.col(f"{f}.mean").alias("candidate_mean"), F.col(f"{f}.outside").alias("outside_share")) for f in features])).alias("r"))
    return per.select("r.*").select(
        "feature", "training_mean", "training_std", "candidate_mean",
        F.try_divide(F.col("candidate_mean") - F.col("training_mean"), F.col("training_std")).alias("shift"), "outside_share")


def propensity_feature_drift(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Whether today's candidates look like the listings that the classifier learned from."""
    inputs = PropensityInputs(spark, tables, as_of)
    candidates = fe.align_features(inputs.candidate_features(inputs.candidates()), FEATURES)
    return feature_drift(inputs.training(), candidates, FEATURES)


def rating_rate_probability(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stand-in probability: the mean label of training listings with the candidate's rating,
    or of all training listings when no listing has that rating."""
    rates = training.groupBy("rating").agg(F.avg("label").alias("_rate"))
    overall = training.agg(F.avg("label")).scalar()
    return (candidates.join(rates, "rating", "left")
            .withColumn("probability", F.coalesce(F.col("_rate"), overall)).drop("_rate"))


def propensity_ranking_baseline(spark: SparkSession, tables: str,
                                as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Eligible listings ranked by expected gain under the rating stand-in probability."""
    with PropensityInputs(spark, tables, as_of, materialize=True) as inputs:
        feats = inputs.candidate_features(inputs.candidates())
        scored = with_gain(rating_rate_probability(inputs.training(), feats))
        return ranked(scored).select("position", "listing_id", "expected_gain", "probability", "amount")


def propensity_ranking_by_segment(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The stand-in ranking of each customer segment by itself, for teams that call one segment each.

    Listings without a segment form a group of their own. Positions count from 0.
    """
    with PropensityInputs(spark, tables, as_of, materialize=True) as inputs:
        candidates = inputs.candidates()
        feats = inputs.candidate_features(candidates).join(candidates.select("listing_id", fe.customer_segment().alias("segment")), "listing_id")
        scored = with_gain(rating_rate_probability(inputs.training(), feats))
        return group_positions(scored.select("segment", "listing_id", "expected_gain", "probability", "amount"), ["segment"],
                               [F.col("expected_gain").desc(), F.col("listing_id").asc()]).drop("group_size")


def model_record(spark: SparkSession, registry: DataFrame, training_rows: DataFrame,
                 listings: DataFrame, as_of: datetime, source: str,
                 model_type: str = "GBTClassifier",
                 description: str = "Boosted trees scoring the chance that calling a listing "
                                    "leads to origination.") -> DataFrame:
    """The next registry record of a dialer-model run, as one row.

    model_id is one above the highest id in ``registry`` (1 when empty);
    observations counts distinct training listings and the training span is
    their earliest and latest approval date up to the run day.
    """
    next_id = registry.agg(F.coalesce(F.max("model_id"), F.lit(0)) + 1).scalar()
    ids = training_rows.select("listing_id").distinct()
    observations = ids.agg(F.count(F.lit(1))).scalar()
    span = listings.where(F.col("approval_date") <= date_lit(as_of)).join(ids, "listing_id", "left_semi").agg(
        F.min("approval_date").alias("training_start"), F.max("approval_date").alias("training_end"))
    return span.select(
        next_id.cast("long").alias("model_id"),
        F.lit(DIALER_FORECAST_ID).cast("long").alias("forecast_id"),
        F.lit(model_type).alias("model_type"),
        F.concat(F.lit("Dialer listing score "), F.lit(as_of.isoformat(sep=" "))).alias("model_name"),
        F.lit(description).alias("description"),
        date_lit(as_of).alias("created_date"),
        "training_start", "training_end",
        observations.cast("long").alias("observations"),
        F.lit(source).alias("training_source"))


def registry_view(spark: SparkSession, tables: str, registry_path: str) -> DataFrame:
    """Registry records: the operational table plus records this library appended."""
    cols = [f.name for f in REGISTRY_SCHEMA.fields]
    reg = read_table(spark, tables, "model_registry").select(*cols)
    if path_exists(spark, registry_path):
        reg = reg.unionByName(spark.read.parquet(registry_path).select(*cols))
    return reg


def register_model(spark: SparkSession, inputs: PropensityInputs, registry: DataFrame,
                   registry_path: str) -> DataFrame:
    """Append this run's record to the registry at ``registry_path`` and return it.

    The id is fixed on the driver before the write, so the appended row never
    depends on the table it is appended to. One writer is assumed.
    """
    row = model_record(spark, registry, inputs.table("dialer_training"),
                       inputs.table("loan_listings"), inputs.as_of, inputs.training_source).collect()
    record = spark.createDataFrame(row, REGISTRY_SCHEMA)
    append_rows(record, registry_path)
    return record


def model_registry_append(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Append a dialer-model run record and return it with its new id."""
    out = out or workspace(spark, "model_registry_append")
    path = f"{out}/model_registry"
    inputs = PropensityInputs(spark, tables, as_of)
    return register_model(spark, inputs, registry_view(spark, tables, path), path)


def latest_model_id(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                    out: str | None = None) -> DataFrame:
    """Most recent model record of each forecast, with those that jobs registered under ``out``."""
    reg = registry_view(spark, tables, f"{out}/model_registry") if out else read_table(spark, tables, "model_registry")
    return (reg.groupBy("forecast_id")
            .agg(F.max_by(F.struct("model_id", "created_date", "model_type"), "model_id").alias("r"))
            .select("forecast_id", "r.model_id", "r.created_date", "r.model_type"))


def publish_ranking(spark: SparkSession, inputs: PropensityInputs, registry: DataFrame,
                    registry_path: str, ranking_path: str) -> DataFrame:
    """Train, score, register the run, then replace the published ranking."""
    scored, _, _ = score(inputs)
    record = register_model(spark, inputs, registry, registry_path)
    model_id = record.first()["model_id"]
    rows = ranked(with_gain(scored)).select(
        "position", "listing_id", "expected_gain", "probability", "amount",
        F.lit(model_id).cast("long").alias("model_id"),
        timestamp_lit(inputs.as_of).alias("loaded_at"))
    replace_table(rows, ranking_path)
    return spark.read.parquet(ranking_path).select(*RANKING_COLUMNS)


def propensity_ranking_publish(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                               out: str | None = None) -> DataFrame:
    """Publish the ranked call list and its model record."""
    out = out or workspace(spark, "propensity_ranking_publish")
    registry_path = f"{out}/model_registry"
    with PropensityInputs(spark, tables, as_of, materialize=True) as inputs:
        return publish_ranking(spark, inputs, registry_view(spark, tables, registry_path),
                               registry_path, f"{out}/ranking")
