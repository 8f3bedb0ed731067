"""Global ranking without a single-task window.

``Window.orderBy`` with no partition sends every row to one task. Instead
the rows are range-partitioned and sorted by the ranking order (Spark
samples the bounds, and ties are broken by the key, so a hot value is split
across partitions), each row gets its index within its partition, the
per-partition row counts (one row per partition) give each partition's
offset, and position = offset + index. The sorted rows are checkpointed
once, so the counts and the final rows see the same partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Add ``out`` = 0..n-1 following ``order``, which must be a total order."""
    checkpoint_root(df.sparkSession)
    ranked = (df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint())
    part = F.shiftright(F.col("_rid"), _INDEX_BITS)
    index = F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition of the sorted frame: a bounded broadcast.
    return (ranked.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.coalesce(F.col("_offset"), F.lit(0)) + index).cast("long"))
            .drop("_rid", "_part", "_offset"))


def group_positions(df: DataFrame, keys: list[str], order: list[Column], out: str = "position",
                    size: str = "group_size") -> DataFrame:
    """Add ``out`` = 0..n-1 within each group of equal ``keys``, and the group's row count as ``size``.

    All rows are ranked together by keys, then ``order`` (which must tell a
    group's rows apart), so a group that holds most rows fills many tasks. Its
    first rank, found by partial aggregation, turns global ranks into its own.
    NULL keys are a group.
    """
    placed = rank_positions(df, [*(F.col(k) for k in keys), *order], out)
    groups = (placed.groupBy(*keys).agg(F.min(out).alias("_first"), F.count(F.lit(1)).alias(size))
              .withColumnsRenamed({k: f"_{k}" for k in keys}).checkpoint())  # kept, so that the join can split a large group
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return placed.join(groups, same).select(*df.columns, (F.col(out) - F.col("_first")).alias(out), size)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, tie: str, quantiles: dict[str, float]) -> DataFrame:
    """Interpolated quantiles of each group's non-NULL values, one column for each name in ``quantiles``.

    Quantile p lies at rank p * (n - 1), between two neighbouring values unless
    the rank is whole. Values are selected by their rank in a distributed sort,
    so no task holds a group. ``tie`` tells rows with equal values apart.
    """
    placed = group_positions(df.select(*keys, value, tie).where(F.col(value).isNotNull()), keys, [F.col(value), F.col(tie)])

    def near(p: float) -> Column:
        """Weight of a row in quantile p: 1 at the rank, less beside it, 0 from the next rank on."""
        return F.lit(1.0) - F.abs(F.col("position") - F.lit(p) * (F.col("group_size") - 1))

    counts = [near(p) > 0 for p in quantiles.values()]
    chosen = placed.where(reduce(Column.__or__, counts))
    return chosen.groupBy(*keys).agg(*[
        F.sum(F.when(near(p) > 0, near(p) * F.col(value))).alias(name) for name, p in quantiles.items()])
