"""Streaming versions of the daily rollups: calls, decisions and reviewer load.

Each job reads its fact table as a stream and keeps a result table equal
to the batch rollup of everything read so far.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.config import CALL_SKILL, DECISION_TYPES, RUN_AS_OF
from capstan.functions.dates import date_lit, timestamp_lit
from capstan.session import workspace
from capstan.sources.tables import read_table
from capstan.streaming import distinct_counts as dc


def call_counts(as_of: datetime = RUN_AS_OF, skill: str = CALL_SKILL) -> dc.DistinctCounts:
    """Distinct calls per day on one queue."""
    return dc.DistinctCounts(
        date_col="call_date", group_cols=["call_date"], counts={"calls": "call_id"},
        prepare=lambda b: b.where((F.col("skill") == F.lit(skill))
                                  & (F.col("call_date") <= date_lit(as_of))))


def decision_counts(as_of: datetime = RUN_AS_OF, types: list[str] = DECISION_TYPES) -> dc.DistinctCounts:
    """Distinct reviewed listings and decisions per day for the given review types."""
    return dc.DistinctCounts(
        date_col="submit_date", group_cols=["submit_date"],
        counts={"listings": "listing_id", "decisions": "decision_id"},
        prepare=lambda b: b.where(F.col("submission_type").isin(*types)
                                  & (F.col("submit_date") <= date_lit(as_of))))


def reviewer_load(as_of: datetime = RUN_AS_OF, days: int = 182, more_than: int = 10) -> dc.DistinctCounts:
    """Distinct listings per review day and reviewer, kept when above ``more_than``."""
    first, end = as_of.date() - timedelta(days=days), as_of.date()
    return dc.DistinctCounts(
        date_col="review_date", group_cols=["review_date", "reviewer"],
        counts={"listings": "listing_id"},
        prepare=lambda b: (b.where(F.col("reviewer").isNotNull()
                                   & (F.col("review_ts") >= timestamp_lit(first))
                                   & (F.col("review_ts") < timestamp_lit(end)))
                           .withColumn("review_date", F.to_date("review_ts"))),
        having=lambda df: F.col("listings") > more_than)


def _run(spark: SparkSession, tables: str, table: str, spec: dc.DistinctCounts, job: str,
         out: str | None, files_per_batch: int | None) -> DataFrame:
    out = out or workspace(spark, job)
    schema = read_table(spark, tables, table).schema
    source = dc.stream_source(spark, f"{tables.rstrip('/')}/{table}.parquet", schema, files_per_batch)
    return dc.run(spark, source, spec, out)


def call_volume_stream(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                       out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily verification call counts, kept current as call exports arrive."""
    return _run(spark, tables, "skill_calls", call_counts(as_of), "call_volume_stream", out,
                files_per_batch)


def decision_counts_stream(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                           out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily review-decision counts, kept current as decisions arrive."""
    return _run(spark, tables, "review_decisions", decision_counts(as_of), "decision_counts_stream",
                out, files_per_batch)


def reviewer_load_stream(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF,
                         out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-reviewer daily load, kept current as second reviews arrive."""
    return _run(spark, tables, "second_reviews", reviewer_load(as_of), "reviewer_load_stream", out,
                files_per_batch)
