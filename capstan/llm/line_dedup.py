"""Removal of lines that an earlier document already holds.

Line hashes are range-partitioned and sorted by (hash, document, position), so
each task streams over runs of equal lines and keeps only the first document
of a run. A very common line spans several partitions; the first document of
each run that reaches a partition's end is gathered (one row per partition)
and given to all. Documents get back a compressed bitmap of the lines to keep,
never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.llm.words import text_blocks
from capstan.session import checkpoint_root

BLANKS = " \t\n\x0b\f\r"
MIN_LENGTH = 10
_LAST_ID = 2**63 - 1  # stands for a null doc_id: ordered after all others
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def line_keys(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row (h1, h2, doc, body, pos) for each line long enough to compare.

    A line is compared without the blanks at its ends and with A-Z in lower
    case. ``body`` tells texts apart that share a doc_id.
    """
    lines = docs.select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"), F.xxhash64(_text()).alias("body"),
        F.posexplode(F.split(F.translate(_text(), _UPPER, _LOWER), "\n")).alias("pos", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return (lines.withColumn("line", key).filter(F.length("line") >= min_length)
            .select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc", "body", "pos"))


def repeated_lines(keys: DataFrame) -> DataFrame:
    """(doc, body, pos) of the lines whose key a smaller doc holds."""
    checkpoint_root(keys.sparkSession)
    order = ["h1", "h2", "doc", "body", "pos"]
    runs = keys.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # The run that ends each partition, with its first document there: one row per partition.
    ends = (runs.groupBy(F.spark_partition_id())
            .agg(F.max(F.struct("h1", "h2", (-F.col("doc")).alias("first"))).alias("end")).select("end.*").collect())
    opened: dict[tuple[int, int], int] = {}
    for h1, h2, first in ends:
        opened[h1, h2] = min(-first, opened.get((h1, h2), _LAST_ID))

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for b in batches:
            if not len(b):
                continue
            h1, h2, doc = (b[c].to_numpy() for c in ("h1", "h2", "doc"))
            start = np.concatenate([[0], 1 + np.flatnonzero((h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1]))])
            first = doc[start].copy()
            if last and last[:2] == (h1[0], h2[0]):
                first[0] = last[2]
            for i in {0, len(start) - 1}:
                key = (int(h1[start[i]]), int(h2[start[i]]))
                first[i] = opened.get(key, first[i])
            last = (h1[-1], h2[-1], first[-1])
            yield b.loc[doc != np.repeat(first, np.diff(np.append(start, len(b)))), ["doc", "body", "pos"]]

    return runs.mapInPandas(stream, "doc long, body long, pos int")


def pack(dropped: list[int]) -> bytes:
    """Compressed bitmap up to the last dropped line: 1 keeps a line; all later lines stay."""
    keep = np.ones(8 * (max(dropped) // 8 + 1), bool)  # whole bytes, so that no padding drops lines
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc, body, n_dropped, keep) of the documents that lose lines."""
    @F.arrow_udf("binary")
    def packed(positions: pa.Array) -> pa.Array:
        return pa.array([pack(p) for p in positions.to_pylist()], pa.binary())

    lost = repeated_lines(line_keys(docs, min_length)).groupBy("doc", "body").agg(F.collect_set("pos").alias("at"))
    return lost.select("doc", "body", F.size("at").cast("long").alias("n_dropped"), packed("at").alias("keep"))


def drop_lines(text: str | None, keep: bytes) -> str:
    """The lines that a bitmap keeps."""
    lines = (text or "").split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].tolist()
    return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits):])


def dedup_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The documents with repeated lines removed, all columns kept, plus ``n_dropped``.

    Lines of at least ``min_length`` characters found in several documents stay
    only in the one with the smallest doc_id; all its copies of them stay.
    Shorter lines always stay. A null text is one empty line. A null doc_id
    counts as one document after all others. An ``n_dropped`` column in the
    input is replaced.
    """
    @F.arrow_udf("string")
    def kept(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        bitmaps = iter(keeps.to_pylist())
        return pa.array([t if k is None else drop_lines(t, k)
                         for block in text_blocks(texts) for t, k in zip(block, bitmaps)], pa.string())

    # Kept first, so that no task packs bitmaps and drops lines at once, which takes two Python workers.
    lost = keep_bitmaps(docs, min_length).select(
        F.col("doc").alias("_doc"), F.col("body").alias("_body"), F.col("n_dropped").alias("_lost"),
        F.col("keep").alias("_keep")).checkpoint()
    joined = docs.join(lost, (F.coalesce(docs["doc_id"], F.lit(_LAST_ID)) == F.col("_doc"))
                       & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_body")), "left")
    # A later filter on the text would otherwise drop the lines a second time.
    return (joined.withColumn("text", kept.asNondeterministic()(docs["text"], F.col("_keep")))
            .withColumn("n_dropped", F.coalesce("_lost", F.lit(0).cast("long")))
            .drop("_doc", "_body", "_lost", "_keep"))


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the digest ``kept_sha256`` of the text left."""
    out = dedup_lines(docs.select("doc_id", "text", F.size(F.split(_text(), "\n")).cast("long").alias("n_lines")))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(_text().cast("binary"), 256).alias("kept_sha256"))
