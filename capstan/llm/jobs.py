"""The corpus operators as jobs over a folder of tables.

``tables`` is a folder (any path that Spark reads) with ``documents.parquet``
(doc_id, text, source), ``labels.parquet`` (doc_id, quality) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capstan.llm import (
    alignment, bpe, infill, line_dedup, mixing, neighbours, ngram_join, pii, quality, sharding, simhash,
)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def document_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    return bpe.encode_round_trip(_documents(spark, tables))


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return ngram_join.linked_documents(_documents(spark, tables))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data found in each document."""
    return pii.pii_report(_documents(spark, tables))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses when repeated lines stay only in their first document."""
    return line_dedup.line_dedup_report(_documents(spark, tables))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict of each document."""
    return quality.quality_report(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Forty even shards that keep equal documents together."""
    return sharding.sharded_documents(_documents(spark, tables))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document in a mix of the sources by weight."""
    return mixing.mixed_words(_documents(spark, tables))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How two tokenizers' tokens of each document correspond."""
    return alignment.correspondence(_documents(spark, tables))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.near_copies(_documents(spark, tables))


def middle_infilling(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with its middle moved to the end, and the text restored from that."""
    return infill.infill_round_trip(_documents(spark, tables))
