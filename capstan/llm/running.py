"""Running totals over a whole table without a single-task window, and settings for long jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from capstan.session import checkpoint_root

STEPWISE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[None]:
    """Settings for a job of many checkpointed steps; the session's own return afterwards.

    A finished step drops its shuffle files at once, so that disks hold those
    of one step, and Python gets long texts in small batches. Don't run a
    DataFrame made here twice: its shuffles would have to be made again.
    """
    before = {key: spark.conf.get(key, None) for key in STEPWISE}
    try:
        for key, value in STEPWISE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def running_total(df: DataFrame, order: list[str | Column], size: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``size`` over all rows before this one in ``order``.

    Rows are range-partitioned and sorted; each partition starts from the sum
    of those before it (one number per partition). ``size`` has no nulls. The order
    should tell rows apart, or equal rows share a task.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    sums = dict(ordered.groupBy(F.spark_partition_id()).agg(F.sum(size)).collect())
    parts = sorted(sums)
    before = dict(zip(parts, np.cumsum([0, *(sums[p] for p in parts)]).tolist()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if not len(b):
                continue
            total = before[b["_part"][0].as_py()] if total is None else total
            ends = total + b[size].to_numpy().cumsum()
            yield b.drop_columns("_part").append_column(out, pa.array(ends - b[size].to_numpy(), pa.int64()))
            total = int(ends[-1])

    schema = StructType([*ordered.schema.fields, StructField(out, LongType())])
    return ordered.withColumn("_part", F.spark_partition_id()).mapInArrow(add, schema)
