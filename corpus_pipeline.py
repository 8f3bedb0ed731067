"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; all but
the last return the columns of ``documents``. ``run`` writes every stage's
result to the cluster's shared folder and reads it again for the next, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm import bpe, line_dedup, mixing, ngram_join, quality
from capstan.session import workspace


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the rules or look worse than not."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep a repeated line only in its first document; documents left without a word go."""
    kept = line_dedup.dedup_lines(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, 4 bytes each, little-endian."""
    ids = docs.select("doc_id", "source", bpe.encoded(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", F.expr("cast(octet_length(ids) div 4 as bigint)"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    folder = workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
