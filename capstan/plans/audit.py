"""Checks of the operational tables against what the jobs' filters expect.

The jobs compare texts exactly, so that filters reach the Parquet scan and
prune it. The price is that a stray spelling drops out silently; this module
finds those rows.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.config import CALL_SKILL, DECISION_TYPES, PLAN_CATEGORY, RUN_AS_OF, WORKFLOW_CODES
from capstan.functions.columns import loose_spelling
from capstan.sources.tables import read_table

# Every text that a job filters on: table, column, accepted values.
TEXT_FILTERS = [
    ("skill_calls", "skill", [CALL_SKILL]),
    ("review_decisions", "submission_type", DECISION_TYPES),
    ("loan_listings", "doc_status", ["None"]),
    ("plan_forecasts", "kpi_category", [PLAN_CATEGORY]),
    ("listing_workflows", "code", WORKFLOW_CODES),
    ("dialer_training", "code", WORKFLOW_CODES),
]


def spellings(rows: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Stored spellings of the accepted values: filter_value, stored_value, row_count and is_exact.

    Rows are counted by spelling first, so few are left to compare.
    """
    stored = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value")).agg(F.count("*").alias("row_count"))
    values = F.array(*[F.lit(v) for v in accepted])
    alike = F.filter(values, lambda v: loose_spelling(v) == loose_spelling(F.col("stored_value")))
    return stored.select(F.explode(alike).alias("filter_value"), "stored_value", "row_count").withColumn(
        "is_exact", F.col("filter_value") == F.col("stored_value"))


def filter_spelling_audit(spark: SparkSession, tables: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Rows that the jobs' text filters take, and those that they miss only for case or trailing spaces."""
    found = [spellings(read_table(spark, tables, table), column, accepted).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*") for table, column, accepted in TEXT_FILTERS]
    return reduce(DataFrame.unionByName, found)
