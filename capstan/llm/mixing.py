"""Mixing sources to target weights, by Sainte-Lague apportionment.

The mix is made of blocks of equally many words. Each shard's blocks go to the
sources with the highest quotients target / (2 n + 1), n being the blocks a
source already has, which gives every source an integer quota in every shard.
A source's documents stand in a seeded order, and its blocks are taken one
after another from a seeded starting point, going round again if the quota
exceeds the source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from capstan.llm.running import running_total
from capstan.session import checkpoint_root

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SHARDS = 64
BLOCKS_A_SHARD = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Share the total of ``sizes`` by weight; what exceeds ``most`` times a source's size goes to the others."""
    targets, free, left = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > most * sizes)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = most * sizes[over]
        left = float(sizes.sum()) - targets[~free | over].sum()
        free &= ~over
    return targets


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague seats: the ``seats`` highest quotients votes / (2 n + 1); ties go to the earlier party."""
    # All quotients above total / (2 seats - parties) win, and they leave at most one seat a party to hand out.
    price = votes.sum() / max(2 * seats - len(votes), 1)
    won = np.zeros(len(votes), np.int64)
    if price > 0 and 2 * seats > len(votes):
        won = ((votes / price + 1) // 2).astype(np.int64)
    for _ in range(seats - int(won.sum()) if votes.sum() else 0):
        won[np.argmax(votes / (2 * won + 1))] += 1
    return won


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_REPEATS,
                shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Add to (doc_id, source, size) what the mix takes of each document.

    ``source_size`` and ``target`` are those of the source, ``taken`` the words
    taken, repeats counted, and ``shard`` the one that gets the first of them
    (null if none). Sources are ordered by name, null last, and take the
    weights in turn; targets share the total size and stop at ``most`` times
    the source. One row per source is held by the driver.
    """
    checkpoint_root(sized.sparkSession)
    sized = sized.checkpoint()  # sizes are read three times
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["n"] for r in totals], np.int64)
    targets = capped_targets(sizes, np.resize(np.array(weights), len(sizes)), most)
    block = max(1, int(sizes.sum()) // (shards * BLOCKS_A_SHARD))
    quotas = np.array([apportion(targets, int(sizes.sum()) // block * (s + 1) // shards) for s in range(shards)])
    turns = np.random.default_rng(seed).random(len(sizes)) * sizes
    # An Arrow table becomes rows without Python workers on the executors.
    plan = sized.sparkSession.createDataFrame(pa.table({
        "name": pa.array([r["source"] for r in totals], to_arrow_type(sized.schema["source"].dataType)),
        "nr": pa.array(range(len(sizes)), pa.int32()),
        "source_size": sizes,
        "target": targets,
        "start": np.cumsum(sizes) - sizes,
        "run": np.minimum(quotas[-1] * block, most * sizes),
        "turn": turns.astype(np.int64),
        "quotas": pa.array(quotas.T.tolist(), pa.list_(pa.int64()))}))

    draw = F.xxhash64(F.lit(seed), "doc_id", "size").alias("draw")
    named = sized.select("doc_id", "source", "size", draw).join(
        F.broadcast(plan.select("name", "nr")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    at = running_total(named, ["nr", "draw", "doc_id", "size"], "size", "at")
    # ``first``: where the document begins in its source's round, which starts at the turn;
    # ``wrapped``: how many of its words lie beyond the round's end, at its start.
    return (at.join(F.broadcast(plan.drop("name")), "nr")
            .withColumn("first", F.expr("pmod(at - start - turn, greatest(source_size, 1))"))
            .withColumn("wrapped", F.expr("greatest(first + size - source_size, 0)"))
            .withColumn("rest", F.expr("run % greatest(source_size, 1)"))
            .withColumn("taken", F.expr("""run div greatest(source_size, 1) * size + least(wrapped, rest)
                                           + least(greatest(rest - first, 0), size - wrapped)"""))
            .withColumn("block", F.expr(f"if(wrapped > 0, 0, first) div {block}"))
            .withColumn("shard", F.expr("if(taken > 0, size(filter(quotas, q -> q <= block)), null)"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "shard"))


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def mixed_words(docs: DataFrame) -> DataFrame:
    """The mix of all documents, sized in words; a null text has none."""
    return mix_sources(_sized(docs)).drop("source")


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of the mix, whole, as often as it takes them; all columns stay.

    A document taken in part is kept or dropped by a seeded draw with that
    chance. Rows that share a doc_id are taken equally often.
    """
    rate = F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    plan = (mix_sources(_sized(docs), seed=seed).groupBy("doc_id").agg(F.floor(rate + draw).cast("int").alias("_copies"))
            .filter("_copies > 0").withColumnRenamed("doc_id", "_doc"))
    names = [F.col(f"d.`{c}`") for c in docs.columns]
    return (docs.alias("d").join(plan, F.col("d.doc_id").eqNullSafe(F.col("_doc")))
            .select(*names, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy"))
