"""Approximate nearest neighbours by inner product.

A forest of random-projection trees, fitted on a bounded sample, deals every
vector to one leaf of each tree. A query searches all trees through one
priority queue that always opens the branch it misses by least, until it has
reached enough leaves. Leaves are then joined with the queries that reached
them and ranked by the exact inner products.

How many leaves are enough depends on the vectors: few if they form clusters,
a share of the whole table if they point in random directions. Some queries
are therefore compared with every vector first. Where the search would read as
many leaves as one tree has, all queries are compared with every vector
instead, which reads no more and misses nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.session import checkpoint_root

NEAREST = 20
SAMPLE_ROWS = 20_000
TREES = 4
LEAF_ROWS = 1024
RECALL = 0.95  # of the nearest vectors of the measured queries
MEASURED = 200  # queries
BLOCK_ROWS = 16_384  # most vectors, and about as many queries, that meet in one task when all are compared
SPREAD = 32  # blocks that a smaller table is dealt to

FOUND = pa.schema([("query", pa.int64()), ("far", pa.list_(pa.float64())), ("vec_id", pa.list_(pa.int64()))])


@dataclass
class Forest:
    """Complete binary trees: node k of a tree has children 2k+1 and 2k+2."""

    normals: np.ndarray  # (trees, inner nodes, dimensions + 1)
    cuts: np.ndarray  # (trees, inner nodes)
    longest: float  # no vector is longer

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Add a component that makes all vectors equally long, so that the largest product is the nearest."""
        rest = np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0))
        return np.column_stack([x, rest])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        x, inner = self.lifted(x), self.cuts.shape[1]
        found = np.zeros((len(x), len(self.cuts)), np.int64)
        for t, (normals, cuts) in enumerate(zip(self.normals, self.cuts)):
            at = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                at = 2 * at + 1 + (np.einsum("ij,ij->i", x, normals[at]) > cuts[at])
            found[:, t] = at - inner + t * (inner + 1)
        return found

    def search(self, queries: np.ndarray, count: int) -> list[list[int]]:
        """The first ``count`` leaves of each query, best first, over all trees."""
        trees, inner = self.cuts.shape
        queries = np.column_stack([queries, np.zeros(len(queries))])
        # Queries reach the vectors' side of a cut in the direction they point to.
        scale = self.longest / np.maximum(np.linalg.norm(queries, axis=1), 1e-300)
        margins = np.einsum("qd,tnd->qtn", queries * scale[:, None], self.normals) - self.cuts
        found = []
        for margin in margins.tolist():
            queue = [(0.0, t, 0) for t in range(trees)]
            reached: list[int] = []
            while queue and len(reached) < count:
                miss, tree, node = heapq.heappop(queue)
                while node < inner:
                    m = margin[tree][node]
                    heapq.heappush(queue, (max(miss, abs(m)), tree, 2 * node + 1 + (m <= 0)))
                    node = 2 * node + 1 + (m > 0)
                reached.append(node - inner + tree * (inner + 1))
            found.append(reached)
        return found


def fit_forest(sample: np.ndarray, longest: float, leaves: int, trees: int = TREES, seed: int = 5) -> Forest:
    """Split the sample at the median along the line between two of its points, level by level."""
    rng = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(1, min(leaves, len(sample) // 8)))))
    inner, width = 2**depth - 1, sample.shape[1] + 1
    forest = Forest(np.zeros((trees, inner, width)), np.zeros((trees, inner)), longest)
    x = forest.lifted(sample)
    for t in range(trees):
        held = {0: np.arange(len(x))}
        for node in range(inner):
            rows = held.pop(node)
            a, b = x[rng.choice(rows, 2, replace=False)] if len(rows) > 1 else rng.normal(size=(2, width))
            normal = (a - b) / max(np.linalg.norm(a - b), 1e-300)
            side = x[rows] @ normal
            cut = float(np.median(side)) if len(rows) else 0.0
            forest.normals[t, node], forest.cuts[t, node] = normal, cut
            held[2 * node + 1], held[2 * node + 2] = rows[side <= cut], rows[side > cut]
    return forest


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def leaves_needed(points: DataFrame, queries: np.ndarray, forest: Forest, count: int, recall: float) -> int:
    """How many leaves the search must read to find ``recall`` of the queries' ``count`` nearest ids.

    ``points`` has ``embedding`` and ``ids``. One pass compares the queries
    with all of it and notes when the search reaches each of the nearest.
    """
    leaves = forest.cuts.shape[0] * (forest.cuts.shape[1] + 1)
    turn = np.empty((len(queries), leaves), np.int32)
    np.put_along_axis(turn, np.array(forest.search(queries, leaves)), np.arange(leaves, dtype=np.int32)[None], 1)
    row = np.arange(len(queries))[:, None]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((3, len(queries), 0))
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["embedding"])
            far = -queries @ x.T
            at = np.argpartition(far, min(count, len(x)) - 1, axis=1)[:, :count]
            leaf = forest.leaves(x[at.ravel()]).reshape(*at.shape, -1)
            new = far[row, at], batch["copies"].to_numpy()[at], turn[row[:, :, None], leaf].min(2)
            best = np.concatenate([best, new], axis=2)
            best = np.take_along_axis(best, np.argsort(best[0], axis=1)[None, :, :count], 2)
        yield pa.record_batch([np.repeat(row[:, 0], best.shape[2]), *best.reshape(3, -1)], ["query", "far", "copies", "turn"])

    hits = (points.select("embedding", F.size("ids").alias("copies"))
            .mapInArrow(compare, "query long, far double, copies double, turn double").groupBy("query")
            .agg(F.slice(F.sort_array(F.collect_list(F.struct("far", "copies", "turn"))), 1, count).alias("hits")))
    turns = []
    for near, in hits.select("hits").collect():
        turns += [hit.turn for hit in near for _ in range(int(hit.copies))][:count]
    return int(np.sort(turns)[int(np.ceil(recall * len(turns))) - 1]) + 1 if turns else 1


def _best(index: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest ids of one leaf for each query, as lists ordered by score, then id."""
    x, q = (_matrix(t["embedding"].combine_chunks()) for t in (index, queries))
    ids = index["ids"].combine_chunks()
    copies, held = pa.compute.list_value_length(ids).to_numpy(), ids.flatten().to_numpy().astype(np.int64)
    near = q @ x.T
    place = max(0, len(x) - count)
    # Exact scores of all that reach the last place, give or take rounding.
    least = np.partition(near, place, axis=1)[:, place]
    query, at = np.nonzero(near >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
    far = -(x[at] * q[query]).sum(1)
    many = copies[at]
    begin = (np.cumsum(copies) - copies)[at]
    query, far = np.repeat(query, many), np.repeat(far, many)
    vec_id = held[np.repeat(begin - (np.cumsum(many) - many), many) + np.arange(many.sum())]
    order = np.lexsort([vec_id, far, query])
    query, far, vec_id = query[order], far[order], vec_id[order]
    first = np.searchsorted(query, np.arange(len(q)))
    top = np.arange(len(query)) - first[query] < count
    ends = np.searchsorted(query[top], np.arange(len(q) + 1)).astype(np.int32)
    return pa.table([queries["query"].cast(pa.int64()), pa.ListArray.from_arrays(ends, far[top]),
                     pa.ListArray.from_arrays(ends, vec_id[top])], schema=FOUND)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """Each query's ``count`` nearest vectors, itself excluded.

    At least about ``recall`` of them are found, whatever the table's size.

    Both frames have ``vec_id`` and ``embedding`` (arrays of one length).
    Vectors that are null, zero or hold null or non-finite components take no
    part; repeated rows count once. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; equal
    scores go to the smaller ``vec_id``. Equal vectors are indexed and searched
    once, whatever their number.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.expr("""embedding is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows, asked = (f.select("vec_id", "embedding").filter(usable).distinct() for f in (vectors, queries))
    # A query needs at most count + 1 of the rows that share a vector.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    kept = rows.withColumn("copy", copy).filter(F.col("copy") <= count + 1)
    points = kept.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    total, longest = points.agg(
        F.count("*"), F.max(F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + double(x) * double(x)))"))).first()
    sample = [r[0] for r in points.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).collect()]
    forest = fit_forest(np.array(sample, float).reshape(len(sample), len(sample[0]) if sample else 0), longest or 1.0, total // LEAF_ROWS)
    leaves = forest.cuts.shape[1] + 1
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("query")).checkpoint()
    some = [r[0] for r in distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(MEASURED).collect()]
    read = leaves_needed(points, np.array(some, float), forest, count + 1, recall) if leaves > 1 and some else 1

    @F.arrow_udf("array<long>")
    def dealt(x: pa.Array) -> pa.Array:
        return pa.array(forest.leaves(_matrix(x)).tolist() if len(x) else [], pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def reached(x: pa.Array) -> pa.Array:
        found = [leaf for i in range(0, len(x), 256) for leaf in forest.search(_matrix(x.slice(i, 256)), read)]
        return pa.array(found, pa.list_(pa.int64()))

    def ranked(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = [_best(index, queries.slice(start, 256), count + 1) for start in range(0, len(queries), 256) if len(index)]
        return pa.concat_tables([FOUND.empty_table(), *out])

    def dealt_to(n: int) -> Column:
        return F.pmod(F.xxhash64("embedding"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    if read < leaves:
        pieces = -(-total // (leaves * 2 * LEAF_ROWS))
        held, sought = F.explode(dealt("embedding")), F.explode(reached("embedding"))
    else:  # each block of queries takes the place of a leaf that holds every vector
        pieces = max(-(-total // BLOCK_ROWS), min(SPREAD, total // LEAF_ROWS), 1)
        blocks = -(-distinct.count() // BLOCK_ROWS) or 1
        held, sought = every(blocks), dealt_to(blocks)
    index = points.select("embedding", "ids", dealt_to(pieces).alias("piece"), held.alias("leaf"))
    probes = distinct.select("query", "embedding", sought.alias("leaf")).withColumn("piece", every(pieces))
    found = (index.groupBy("leaf", "piece").cogroup(probes.groupBy("leaf", "piece"))
             .applyInArrow(ranked, "query long, far array<double>, vec_id array<long>"))
    # Each leaf reports at most count + 1 vectors, so a query's list is short. Trees repeat what they share.
    merged = found.groupBy("query").agg(F.sort_array(F.flatten(F.collect_list(F.arrays_zip("far", "vec_id")))).alias("all"))
    lists = merged.join(distinct, "query").select("embedding", F.expr(
        "filter(all, (h, i) -> i = 0 or h <> all[i - 1])").alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, count)
    return (asked.withColumnRenamed("vec_id", "query_id").join(lists, "embedding")
            .select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))
