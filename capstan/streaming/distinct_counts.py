"""Exact distinct counts per group, kept current while fact rows keep arriving.

The stream may deliver rows in any order, more than once and late. For
each counted id the stream is projected to ``(group..., measure, id)``; the
projections are unioned and deduplicated by Structured Streaming's state
store, which keeps every pair seen so far and lets through only pairs seen
for the first time. Each micro-batch then, in ``foreachBatch``:

1. counts its first-seen pairs per group and measure and writes these
   increments to a table partitioned by month and batch id. A batch's
   partition is overwritten, so a batch replayed after a stop (the state
   store is restored with it, so it yields the same pairs) writes the same
   increments again instead of a second copy;
2. sums the increments of the groups it touched, reading only their months,
   and upserts those totals into the result table.

The state store holds one entry per distinct pair, the least that exact
distinct counting needs when rows may come arbitrarily late; the increments
table holds one small row per group, measure and batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.sources.sinks import overwrite_partitions, path_exists, upsert


@dataclass
class DistinctCounts:
    """What to count: ``counts`` maps an output column to the id column it counts."""

    date_col: str
    group_cols: list[str]
    counts: dict[str, str]
    prepare: Callable[[DataFrame], DataFrame]
    having: Callable[[DataFrame], Column] | None = None


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream; a single file is watched by name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _month(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def first_seen_pairs(rows: DataFrame, spec: DistinctCounts) -> DataFrame:
    """``(group..., measure, id)`` pairs, each emitted once over the life of the stream."""
    rows = spec.prepare(rows)
    types = {rows.schema[c].dataType for c in spec.counts.values()}
    id_type = types.pop() if len(types) == 1 else T.StringType()
    parts = [rows.where(F.col(c).isNotNull())
             .select(*spec.group_cols, F.lit(name).alias("measure"), F.col(c).cast(id_type).alias("id"))
             for name, c in spec.counts.items()]
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    return pairs.dropDuplicates([*spec.group_cols, "measure", "id"])


def make_batch_writer(spark: SparkSession, spec: DistinctCounts, out: str):
    """The ``foreachBatch`` function maintaining ``out/increments`` and ``out/result``."""
    inc_path, result_path = f"{out}/increments", f"{out}/result"
    measures = list(spec.counts)

    def write(pairs: DataFrame, batch_id: int) -> None:
        inc = (pairs.groupBy(*spec.group_cols, "measure").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("month", _month(spec.date_col))
               .withColumn("batch", F.lit(batch_id).cast("long")))
        overwrite_partitions(inc, inc_path, ["month", "batch"])
        stored = spark.read.schema(inc.schema)  # a batch without matching rows leaves no file to infer it from
        if not path_exists(spark, inc_path):
            return
        mine = stored.parquet(inc_path).where(F.col("batch") == F.lit(batch_id))
        touched = mine.select(*spec.group_cols).distinct().checkpoint()
        months = [r[0] for r in touched.select(_month(spec.date_col)).distinct().collect()]
        if not months:
            return
        totals = (stored.parquet(inc_path).where(F.col("month").isin(months))
                  .join(touched, spec.group_cols, "left_semi")
                  .groupBy(*spec.group_cols)
                  .agg(*[F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0))
                         .cast("long").alias(m) for m in measures]))
        if spec.having is not None:
            totals = totals.where(spec.having(totals))
        upsert(spark, totals.withColumn("month", _month(spec.date_col)), result_path,
               spec.group_cols, "month")

    return write


def run(spark: SparkSession, source: DataFrame, spec: DistinctCounts, out: str,
        until_done: bool = True):
    """Start (or resume) the counting stream writing under ``out``.

    With ``until_done`` the stream processes what is available now, stops,
    and the result table is returned; otherwise the running query is.
    """
    query = (first_seen_pairs(source, spec).writeStream.outputMode("append")
             .foreachBatch(make_batch_writer(spark, spec, out))
             .option("checkpointLocation", f"{out}/_checkpoint"))
    if until_done:
        query.trigger(availableNow=True).start().awaitTermination()
        return result(spark, spec, out)
    return query.start()


def result(spark: SparkSession, spec: DistinctCounts, out: str) -> DataFrame:
    """The current result table (empty when no batch has produced a group yet)."""
    path = f"{out}/result"
    cols = [*spec.group_cols, *spec.counts]
    if not path_exists(spark, path):
        return spark.createDataFrame([], _empty_schema(spec))
    return spark.read.parquet(path).select(*cols)


def _empty_schema(spec: DistinctCounts) -> T.StructType:
    fields = [T.StructField(c, T.DateType() if c == spec.date_col else T.StringType())
              for c in spec.group_cols]
    fields += [T.StructField(c, T.LongType()) for c in spec.counts]
    return T.StructType(fields)
