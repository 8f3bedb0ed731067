"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Equal fingerprints are one node. Different ones are found by joining a binary
trie of all fingerprints with itself: pairs of trie nodes are traversed
together, every step adds the bits in which the two differ, and a pair that
differs in more than the allowed number is dropped with everything below it.

The upper part of the trie is traversed by Spark, two bits at a time, until the
fingerprints below a pair of nodes fit one task. There the same traversal goes
on with numpy over many pairs at once. Crowded parts of the trie are cut deeper
than others, so a large group of near copies spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from capstan.llm.graph import components
from capstan.session import checkpoint_root

WORDS = 3
SEED = 42
MOST_BITS = 2
STEP = 2  # bits that Spark descends at a time
PAIR_ROWS = 150_000  # most fingerprints below a pair of trie nodes in one task; fewer would travel more often
WIDTH = 1 << 18  # pairs of trie nodes that a task holds at a time
SLICE = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """Each bit is that of most hashed shingles of ``words`` lower-cased words; 0 without words.

    Shorter texts are one shingle. Repeated shingles count repeatedly.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    size = min(words, len(found))
    starts = np.append(0, ends[:-1] + 1)[:len(found) - size + 1]
    ends = ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SLICE):
        shingles = map(joined.__getitem__, map(slice, starts[i:i + SLICE].tolist(), ends[i:i + SLICE].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts[i:i + SLICE]))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number; null and blank texts have 0."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py() or b"", words) for t in texts), pa.int64())

    return hashed(text.cast("binary"))


def merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the classes of each pair (i, j); ``root`` holds the smallest member of every member's class."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        root[np.maximum(a, b)] = np.minimum(a, b)
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def close_classes(prints: np.ndarray, split: int, depth: int, bits: int) -> np.ndarray:
    """The smallest member of each print's class of prints linked below one pair of trie nodes.

    ``prints`` are distinct, unsigned and sorted. The pair is all of them with
    themselves, or those before ``split`` with the others if that is above 0;
    ``depth`` is how many leading bits each node has in common.
    """
    size = len(prints)
    root = np.arange(size)
    below: dict[int, np.ndarray] = {}

    def zeros(level: int) -> np.ndarray:
        if level not in below:
            bit = (prints >> np.uint64(63 - level)) & np.uint64(1)
            below[level] = np.append(0, np.cumsum(bit == 0)).astype(np.int32)
        return below[level]

    # Each pair of nodes is two ranges of prints and the number of bits in which their paths differ.
    used = np.bitwise_count((prints[0] ^ prints[-1]) >> np.uint64(64 - depth)) if depth else 0
    held = [(depth, np.array([[0], [split or size], [split], [size], [used]], np.int32))]
    while held:
        level, pairs = held.pop()
        a, a_end, b, b_end, used = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single], b[single]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= bits
        merge(root, i[near], j[near])
        a, a_end, b, b_end, used = pairs = pairs[:, ~single]
        if not len(a):
            continue
        if len(a) > WIDTH:
            held += [(level, pairs[:, i:i + WIDTH]) for i in range(0, len(a), WIDTH)]
            continue
        count = zeros(level)
        a_cut, b_cut = a + count[a_end] - count[a], b + count[b_end] - count[b]
        other = a != b  # a node with itself has only one mixed pair of children
        children = np.concatenate([
            [a, a_cut, b, b_cut, used], [a_cut, a_end, b_cut, b_end, used], [a, a_cut, b_cut, b_end, used + 1],
            np.array([a_cut, a_end, b, b_cut, used + 1])[:, other]], axis=1)
        full = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= bits)
        held.append((level + 1, children[:, full]))
    return root


def prefix(depth: int, column: str = "print") -> Column:
    """The first ``depth`` bits of a fingerprint."""
    return F.shiftrightunsigned(column, 64 - depth) if depth else F.lit(0).cast("long")


def children(node: str) -> Column:
    """One row for each trie node STEP bits below."""
    first = F.shiftleft(node, STEP)
    return F.explode(F.sequence(first, first + (2**STEP - 1))).alias(node)


def node_pairs(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs (depth, a, b) of trie nodes that may hold linked prints, each small enough for one task."""
    done = None
    pairs = prints.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for depth in range(0, 65, STEP):
        sizes = prints.groupBy(prefix(depth).alias("a")).agg(F.count("*").alias("n"))
        near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
        sized = (pairs.filter(near).join(sizes, "a").join(sizes.select(F.col("a").alias("b"), F.col("n").alias("m")), "b")
                 .select("a", "b", (F.when(F.col("a") == F.col("b"), 0).otherwise(F.col("m")) + F.col("n")).alias("n")).checkpoint())
        small = sized.filter(F.col("n") <= PAIR_ROWS).select(F.lit(depth).alias("depth"), "a", "b")
        done = small if done is None else done.union(small)
        crowded = sized.filter(F.col("n") > PAIR_ROWS)
        if crowded.isEmpty():
            return done
        pairs = (crowded.select(children("a"), "b").select("a", children("b"))
                 .filter((F.shiftrightunsigned("a", STEP) != F.shiftrightunsigned("b", STEP)) | (F.col("a") <= F.col("b"))))


def close_links(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between nodes of (print, node) that connect all prints at most ``bits`` apart."""
    pairs = node_pairs(prints, bits).checkpoint()
    depths = [r[0] for r in pairs.select("depth").distinct().collect()] or [0]  # at most 33
    sides = pairs.withColumn("side", F.explode(F.array_distinct(F.array("a", "b"))))
    at = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), prefix(d).alias("side")) for d in depths]))
    tiles = prints.select("print", "node", at.alias("at")).select("print", "node", "at.*").join(sides, ["depth", "side"])

    def traverse(tile: pa.Table) -> pa.Table:
        prints = tile["print"].to_numpy().view(np.uint64)
        order = np.argsort(prints)
        prints, nodes = prints[order], tile["node"].to_numpy()[order]
        depth, a, b = (tile[c][0].as_py() for c in ("depth", "a", "b"))
        split = int(np.searchsorted(prints >> np.uint64(64 - depth), max(a, b))) if a != b else 0
        root = close_classes(prints, split, depth, bits)
        other = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[other], "b": nodes[root[other]]})

    return tiles.select("depth", "a", "b", "print", "node").groupBy("depth", "a", "b").applyInArrow(traverse, "a long, b long")


def near_copies(docs: DataFrame, words: int = WORDS, bits: int = MOST_BITS) -> DataFrame:
    """Classes of documents whose fingerprints differ in at most ``bits`` bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest doc_id that links reach. Null, empty and
    blank texts have fingerprint zero and are linked like any other. Rows that
    share a doc_id count as one document; those without one are linked with
    nothing and have no component.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", fingerprints(F.col("text"), words).alias("print")).checkpoint()
    known = rows.filter("doc_id is not null")
    prints = known.groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    # Different texts under one doc_id belong together.
    repeated = known.groupBy("doc_id").agg(F.min("print").alias("low"), F.max("print").alias("high")).filter("low < high")
    same = known.join(repeated, "doc_id", "left_semi").join(prints, "print").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = components(close_links(prints, bits).union(same))
    # Kept first, so that a fingerprint with very many documents can be joined in several tasks.
    named = prints.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id")).checkpoint()
    return rows.join(named, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
