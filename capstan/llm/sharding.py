"""Even shards that keep linked documents together: balanced label propagation.

Documents start in hashed shards. Each pass counts every group's documents by
shard, and the groups' other parcels (documents of one group that share a
shard) move to the shard where most of the group is, as far as that shard's
quota has room. Parcels that found no room, as those of a group larger than the
quota, join the group's largest shard all the same. The documents are then laid
out by shard and group and cut into equal runs: what a shard has too much of,
linked or not, goes on to the next ones in turn. So shards differ by at most one
row, and a group lies in one piece that is cut only where a run ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.operators.ranking import rank_positions
from capstan.session import checkpoint_root

SHARDS = 40
PASSES = 4
SLACK = 0.25


def propagate(parcels: DataFrame, fixed: dict[int, int], shards: int,
              passes: int = PASSES, slack: float = SLACK) -> DataFrame:
    """Move parcels (group, home, shard, n) towards their group's largest shard.

    ``fixed`` counts the unlinked documents of each shard. A shard may exceed
    an even share by ``slack``; if more parcels want to enter, a hash picks
    which. Among equally large shards a group prefers the emptiest.
    """
    for turn in range(passes):
        held = dict(parcels.groupBy("shard").agg(F.sum("n")).collect())
        loads = [fixed.get(t, 0) + held.get(t, 0) for t in range(shards)]
        most = sum(loads) / shards * (1 + slack)
        free = F.element_at(F.array(*(F.lit(max(0, int(most - load))) for load in loads)), F.col("shard") + 1)
        best = (parcels.groupBy("group", "shard").agg(F.sum("n").alias("n"))
                .groupBy("group").agg(F.max(F.struct("n", free.alias("free"), F.col("shard").alias("to"))).alias("best")))
        moves = parcels.join(best.select("group", "best.to"), "group")
        inflow = dict(moves.filter("shard != to").groupBy("to").agg(F.sum("n")).collect())
        if not inflow:
            break
        rates = F.array(*(F.lit(min(1.0, max(0.0, (most - load) / inflow.get(t, 1)))) for t, load in enumerate(loads)))
        draw = F.pmod(F.xxhash64(F.lit(turn), "group", "home"), F.lit(1 << 20)) / (1 << 20)
        enters = draw < F.element_at(rates, F.col("to") + 1)
        parcels = moves.withColumn("shard", F.when(enters, F.col("to")).otherwise(F.col("shard"))).drop("to").checkpoint()
    return parcels


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row of (doc_id, group, ...) a ``shard`` and a gapless ``slot`` in it.

    Rows with equal ``group`` are linked. Shards differ by at most one row.
    """
    checkpoint_root(docs.sparkSession)
    homed = docs.withColumn("home", F.pmod(F.xxhash64("doc_id", "group"), F.lit(shards)).cast("int")).checkpoint()
    fixed = dict(homed.groupBy("home").count().collect())
    rows = sum(fixed.values())
    parcels = homed.groupBy("group", "home").agg(F.count("*").alias("n"))
    linked = parcels.groupBy("group").agg(F.count("*").alias("parts")).filter("parts > 1").select("group")
    parcels = parcels.join(linked, "group", "left_semi").withColumn("shard", F.col("home")).checkpoint()
    for home, n in parcels.groupBy("home").agg(F.sum("n")).collect():
        fixed[home] -= n
    moved = propagate(parcels, fixed, shards)
    largest = (moved.groupBy("group", "shard").agg(F.sum("n").alias("n"))
               .groupBy("group").agg(F.max(F.struct("n", "shard"))["shard"].alias("label")))
    final = moved.select("group", "home").join(largest, "group")
    placed = homed.join(final, ["group", "home"], "left").withColumn("label", F.coalesce("label", "home"))
    ranked = rank_positions(placed, [F.col(c) for c in ("label", "group", "doc_id")], "position")
    # Shard s holds positions from ceil(s * rows / shards) on.
    shard = F.expr(f"cast((position * {shards}) div {max(rows, 1)} as int)")
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard).withColumn("slot", (F.col("position") - first).cast("long"))
            .drop("home", "label", "position"))


def sharded_documents(docs: DataFrame) -> DataFrame:
    """All documents in 40 shards of equally many rows; equal texts are linked.

    ``size`` is the text's UTF-8 bytes plus 16. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    return balanced_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
