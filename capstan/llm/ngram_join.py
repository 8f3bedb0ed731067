"""Exact Jaccard join of documents on word n-grams.

Candidates. Two documents whose n-gram sets differ in at most d members agree
on at least one of d + 1 hash ranges, so documents meet by their contents of
such ranges. Below a similarity of 0.87 they meet by their first n-grams in a
fixed order instead, of which linked documents share one; n-grams that are
common in a bounded sample come last in it. How many n-grams fall into each of some fixed
ranges, at least 64 and more for larger sets, bounds the difference of a pair from below,
and drops nearly all chance meetings. Documents still connected form a block.

Product. Each block multiplies its sparse document by n-gram incidence matrix
with its transpose, which accumulates the overlap of every pair, and drops the
pairs below the bound that their sizes set. Large blocks are tiled. Only
spanning links leave a tile, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.llm.graph import components
from capstan.llm.running import stepwise
from capstan.llm.words import BLOCK_BYTES, Words, blocks, mix, shingle_set, text_blocks
from capstan.session import checkpoint_root

WORDS = 3
PERCENT = 90
TILE = 256
TILE_NGRAMS = 1 << 21  # in each of the two pieces that meet in a tile
BLOCK_NGRAMS = 1 << 19  # of all a tile's documents, multiplied at a time
RANGES = 64  # of the smallest sets
RANGE_NGRAMS = 8  # at most, on average: with more in a range, chance differences stay below what a link allows
SAMPLE_ROWS = 4000
MEETING = 512
FILTER_BITS = 1 << 23
_SPREAD = 1.3  # largest by smallest set of one size level
_FREQUENT = 48  # n-grams in more documents of a tile are multiplied densely


def _levels(size: int, percent: int) -> list[tuple[int, int]]:
    """(level, largest size) of the sets that may hold a partner: the set's own, and that below if near."""
    low, level = 1, 0
    while (high := max(low + 1, int(low * _SPREAD))) <= size:
        low, level, below = high, level + 1, low
    own = [(level, high - 1)]
    return own + ([(level - 1, low - 1)] if level and percent * size <= 100 * (low - 1) else [])


def signatures(members: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of one sorted set such that two linked sets share at least one, rarely one of the ``common``."""
    size = len(members)
    if not size:
        return members
    if percent < 87:
        last = common[np.searchsorted(common, members)] == members
        count = size - -(-percent * size // 100) + 1
        rare = members[~last][:count]
        # Only common n-grams need the size to keep their meetings small.
        shared = members[last][:count - len(rare)]
        return np.concatenate([rare, *(mix(shared + np.uint64(level)) for level, _ in _levels(size, percent))])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members))])
    keys = []
    for level, top in _levels(size, percent):
        # Largest difference of two linked sets of which the smaller has at most ``top`` members.
        ranges = int((100 - percent) * (top + 100 * top / percent) / (100 + percent) + 1e-9) + 1
        edges = np.arange(ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
        at = np.append(np.searchsorted(members, edges), size)
        content = total[at[1:]] - total[at[:-1]]
        keys.append(mix(content + mix(np.arange(ranges, dtype=np.uint64) + np.uint64(level << 32))))
    return np.concatenate(keys)


def _sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    found = []
    for _, raw in blocks(texts):
        w = Words(raw, lower=True)
        found += [shingle_set(w.hashes[a:b], words) for a, b in zip(w.bounds[:-1], w.bounds[1:])]
    return found


def packed_sets(text: Column, words: int) -> Column:
    """The n-gram set of each text as packed 64-bit hashes."""
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for block in text_blocks(texts) for s in _sets(block, words)], pa.binary())

    return packed.asNondeterministic()(text)


def compressed(text: Column) -> Column:
    """Each text as a zstd frame; null stays null."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        zstd = zstandard.ZstdCompressor()
        return pa.array([None if t is None else zstd.compress(t.encode("utf-8", "surrogatepass"))
                         for block in text_blocks(texts) for t in block], pa.binary())

    return pack.asNondeterministic()(text)


def unpacked(frames: pa.ChunkedArray) -> Iterator[list[str]]:
    """The texts of zstd frames, in runs of about BLOCK_BYTES."""
    zstd, held, size = zstandard.ZstdDecompressor(), [], 0
    for frame in chain.from_iterable(frames.chunks):
        raw = zstd.decompress(frame.as_buffer())
        held.append(raw.decode("utf-8", "surrogatepass"))
        size += len(raw)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def common_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted n-grams that several documents hold, in a sample of SAMPLE_ROWS; the largest hash ends them."""
    place = F.xxhash64("doc_id", "text")
    # Find the last place first: sorting whole rows would move every text.
    last = docs.select(place.alias("place")).orderBy("place").limit(SAMPLE_ROWS).agg(F.max("place")).first()[0]
    sample = docs.select("doc_id", "text").filter(place <= F.lit(last)).limit(SAMPLE_ROWS)
    sets = {r[0] for r in sample.select(packed_sets(F.col("text"), words)).collect()}
    found, count = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_counts=True)
    return np.append(found[count > 1], np.uint64(2**64 - 1))


def range_counts(members: np.ndarray) -> np.ndarray:
    """How many members fall into each hash range, at most 255. Each fourfold set size splits the ranges in four."""
    bits = 6
    while len(members) > RANGE_NGRAMS << bits:
        bits += 2
    at = (members >> np.uint64(64 - bits)).astype(np.int64)
    return np.minimum(np.bincount(at, minlength=1 << bits), 255).astype(np.uint8)


def sketched(text: Column, words: int, percent: int, common: np.ndarray) -> Column:
    """Set size, a 128-bit digest of the set, its counts by hash range and its signatures, as one struct."""
    @F.arrow_udf("struct<n long, h1 long, h2 long, spread binary, keys array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(texts):
            for s in _sets(block, words):
                keys = signatures(s, percent, common).view(np.int64)
                digest = np.array([s.sum(), mix(s ^ np.uint64(len(s))).sum()], np.uint64).view(np.int64)
                rows.append((len(s), *digest.tolist(), range_counts(s).tobytes(), keys))
        n, h1, h2, spreads, keys = zip(*rows) if rows else ((), (), (), (), ())
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *keys]))
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(h1, pa.int64()), pa.array(h2, pa.int64()),
             pa.array(spreads, pa.binary()), lists], ["n", "h1", "h2", "spread", "keys"])

    return sketch.asNondeterministic()(text)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common members of every pair of sorted sets, added up over blocks of columns: ranges of hashes."""
    blocks = 1 + sum(map(len, sets)) // BLOCK_NGRAMS
    edges = np.arange(1, blocks, dtype=np.uint64) * np.uint64((2**64 - 1) // blocks)
    cuts = [[0, *np.searchsorted(s, edges).tolist(), len(s)] for s in sets]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for block in range(blocks):
        total += _product([s[c[block]:c[block + 1]] for s, c in zip(sets, cuts)])
    return total


def _product(sets: list[np.ndarray]) -> np.ndarray:
    """The incidence matrix of some columns times its transpose."""
    size = len(sets)
    doc = np.repeat(np.arange(size), list(map(len, sets)))
    _, column, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    total = np.zeros((size, size), np.int64)
    frequent = np.flatnonzero(spread > _FREQUENT)
    place = np.full(len(spread), -1)
    place[frequent] = np.arange(len(frequent))
    for start in range(0, len(frequent), 4096):
        pick = (place[column] >= start) & (place[column] < start + 4096)
        dense = np.zeros((size, min(4096, len(frequent) - start)), np.float32)
        dense[doc[pick], place[column[pick]] - start] = 1
        total += (dense @ dense.T).astype(np.int64)
    rare = np.flatnonzero((spread[column] > 1) & (spread[column] <= _FREQUENT))
    rare = rare[np.argsort(column[rare], kind="stable")]
    doc, column = doc[rare], column[rare]
    for step in range(1, _FREQUENT):
        same = np.flatnonzero(column[step:] == column[:-step]) if len(column) > step else []
        if not len(same):
            break
        pairs = np.bincount(doc[same] * size + doc[same + step], minlength=size * size).reshape(size, size)
        total += pairs + pairs.T
    return total


def spanning(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a matrix of links connects."""
    left, links = np.ones(len(ids), bool), []
    for start in range(len(ids)):
        if left[start]:
            reached = edge = np.arange(len(ids)) == start
            while edge.any():
                edge = linked[edge].any(0) & ~reached
                reached = reached | edge
            left &= ~reached
            links += [(int(ids[start]), int(i)) for i in ids[reached] if i != ids[start]]
    return links


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of a tile are similar enough."""
    sizes = np.array(list(map(len, sets)))
    return (100 + percent) * overlaps(sets) >= percent * (sizes[:, None] + sizes)


class Differences:
    """Lower bounds for the differences of sets, from their sizes and range counts."""

    def __init__(self, n: np.ndarray, spreads: list[bytes], percent: int):
        self.n, self.percent = n, percent
        # The counts by number of ranges: the row of each set that has as many, and the matrix.
        self.counts: list[tuple[np.ndarray, np.ndarray]] = []
        widths = np.array(list(map(len, spreads)))
        finer = np.zeros((0, 0), np.uint8)
        for width in [RANGES << 2 * i for i in range(int(widths.max() // RANGES).bit_length() // 2, -1, -1)]:
            has = widths >= width
            place = np.cumsum(has) - 1
            counts = np.empty((int(has.sum()), width), np.uint8)
            own = np.flatnonzero(widths == width)
            counts[place[own]] = np.frombuffer(b"".join([spreads[i] for i in own]), np.uint8).reshape(-1, width)
            if len(finer):
                # Four ranges make one; a count above 255 stays 255.
                joined = finer.reshape(len(finer), width, 4).sum(-1, dtype=np.int64)
                counts[place[widths > width]] = np.minimum(joined, 255)
            self.counts.insert(0, (np.where(has, place, -1), counts))
            finer = counts

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the proven difference of the sets a[i] and b[i] is within what their sizes allow."""
        n, m = self.n[a], self.n[b]
        near = 100 * np.minimum(n, m) >= self.percent * np.maximum(n, m)
        for place, counts in self.counts:
            at = np.flatnonzero(near & (place[a] >= 0) & (place[b] >= 0))
            for some in np.array_split(at, 1 + len(at) * counts.shape[1] // BLOCK_BYTES):
                apart = np.abs(counts[place[a[some]]].astype(np.int16) - counts[place[b[some]]]).sum(-1, dtype=np.int64)
                near[some] = apart * (100 + self.percent) <= (100 - self.percent) * (n[some] + m[some])
        return near


def possible_links(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs (a, b) that may link, from rows (key, part, node, n, spread) sorted by key and part.

    Small meetings yield their pairs, larger ones spanning pairs only.
    """
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        node = rows["node"].to_numpy()
        sets = Differences(rows["n"].to_numpy(), rows["spread"].tolist(), percent)
        first = np.flatnonzero(np.append(True, (rows[["key", "part"]].to_numpy()[1:]
                                                != rows[["key", "part"]].to_numpy()[:-1]).any(1)))
        sizes = np.diff(np.append(first, len(rows)))
        run, small = np.repeat(np.arange(len(first)), sizes), np.repeat(sizes <= 8, sizes)
        out = []
        for step in range(1, 8):
            at = np.flatnonzero((run[step:] == run[:-step]) & small[step:])
            at = at[sets.may_link(at, at + step)]
            out.append(np.column_stack([node[at], node[at + step]]))
        for start, size in zip(first[sizes > 8].tolist(), sizes[sizes > 8].tolist()):
            r = np.arange(start, start + size)
            near = np.array([sets.may_link(np.full(size, i), r) for i in r])
            out.append(np.array(spanning(node[r], near), np.int64).reshape(-1, 2))
        return pd.DataFrame(np.concatenate(out), columns=["a", "b"])

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held):
            last = (held["key"] == held["key"].iloc[-1]) & (held["part"] == held["part"].iloc[-1])
            if not last.all():
                yield linked(held[~last])
            held = held[last]
    if held is not None and len(held):
        yield linked(held)


def tiled(members: DataFrame, percent: int) -> DataFrame:
    """Add ``tiles`` to (node, block, n): every pair of a block that may link shares one.

    A block of up to TILE documents is one tile. A larger one is cut by set
    size, and each size by a hash of the node; pieces of equal or neighbouring
    sizes meet pairwise. Each document travels once for every tile it is in, so
    pieces are as large as a task's memory allows.
    """
    level = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)) + 1e-9).cast("int")
    members = members.withColumn("level", level)
    limit = F.greatest(F.lit(4), F.least(F.lit(2 * TILE), F.floor(TILE_NGRAMS / F.max("n"))))
    pieces = members.groupBy("block", "level").agg(
        F.count("*").alias("count"), F.ceil(F.count("*") / limit).cast("int").alias("pieces"))
    cuts = pieces.groupBy("block").agg(
        F.sum("count").alias("count"), F.map_from_entries(F.collect_list(F.struct("level", "pieces"))).alias("cuts"))
    meet = """transform(sequence(0, coalesce(try_element_at(cuts, level + {to}), 0)), j ->
                        if(j = coalesce(try_element_at(cuts, level + {to}), 0), null, {key}))"""
    own = F.expr(meet.format(to=0, key="concat_ws(':', level, least(piece, j), level, greatest(piece, j))"))
    above = F.expr(meet.format(to=1, key="concat_ws(':', level, piece, level + 1, j)"))
    below = F.expr(meet.format(to=-1, key="concat_ws(':', level - 1, j, level, piece)"))
    return (members.join(cuts, "block")
            .withColumn("piece", F.pmod(F.xxhash64("node"), F.element_at("cuts", F.col("level"))).cast("int"))
            .withColumn("tiles", F.when(F.col("count") <= TILE, F.array(F.lit("all")))
                        .otherwise(F.array_compact(F.concat(own, above, below))))
            .select("node", "block", "tiles"))


def holding(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids`` (column node), and few others, from one megabyte of hash bits.

    It keeps most texts out of a shuffle; the join behind it decides.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    bits = ids.groupBy(F.shiftright(slot("node"), 6).alias("nr")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot("node") % 64).cast("int"))).alias("bits"))
    return docs.join(F.broadcast(bits), (F.shiftright(slot("doc_id"), 6) == F.col("nr"))
                     & (F.getbit("bits", slot("doc_id") % 64) == 1), "left_semi")


def _spanning_links(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sketches, the nodes (one for equal sets) and links (a, b) that connect what is linked."""
    checkpoint_root(docs.sparkSession)
    common = common_ngrams(docs, words) if percent < 87 else np.zeros(0, np.uint64)
    sketches = (docs.select("doc_id", sketched(F.col("text"), words, percent, common).alias("s"))
                .select("doc_id", "s.*").checkpoint())
    # Equal sets are one node, named by its smallest document.
    nodes = (sketches.filter("n > 0 and doc_id is not null").groupBy("n", "h1", "h2")
             .agg(F.min(F.struct("doc_id", "spread", "keys")).alias("first")).select("n", "h1", "h2", "first.*")
             .withColumnRenamed("doc_id", "node"))
    # Dealt out by key once, for counting and for the join. Both need the same filter to share it.
    keys = nodes.select("node", F.explode("keys").alias("key")).filter("node is not null and key is not null").repartition("key")
    shared = (keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("met"))
              .filter("low < high").select("key", F.ceil(F.col("met") / MEETING).cast("int").alias("pieces")))
    # A large meeting is cut by a hash of the node into pieces that meet pairwise.
    piece = F.pmod(F.xxhash64("node"), "pieces").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda j: F.least("piece", j) * 65536 + F.greatest("piece", j))
    met = (keys.join(shared, "key").withColumn("piece", piece).select("key", "node", F.explode(others).alias("part"))
           .join(nodes.select("node", "n", "spread"), "node")
           .repartition("key", "part").sortWithinPartitions("key", "part").select("key", "part", "node", "n", "spread"))
    groups = components(met.mapInPandas(lambda rows: possible_links(rows, percent), "a long, b long"))
    sizes = nodes.groupBy("node").agg(F.max("n").alias("n"))
    members = tiled(groups.withColumnRenamed("component", "block").join(sizes, "node"), percent).checkpoint()

    def multiply(tile: pa.Table) -> pa.Table:
        sets = [s for block in unpacked(tile["text"]) for s in _sets(block, words)]
        full = np.array(list(map(len, sets))) > 0
        links = spanning(tile["node"].to_numpy()[full], linked_pairs([s for s in sets if len(s)], percent)) if full.any() else []
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    # Texts travel to the tiles, not their n-gram sets: they compress, hashes do not. Long ones go to many tiles.
    links = (holding(docs.select("doc_id", "text").filter("text is not null"), members.select("node"))
             .select(F.col("doc_id").alias("node"), compressed(F.col("text")).alias("text"))
             .join(members, "node").select("node", "block", "text", F.explode("tiles").alias("tile"))
             .groupBy("block", "tile").applyInArrow(multiply, "a long, b long"))
    return sketches, nodes, links


def linked_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Classes of documents linked by similar n-gram sets.

    Returns ``doc_id``, ``n_shingles`` (distinct n-grams; a shorter text is one
    as a whole) and ``component_id``, the smallest doc_id that links reach.
    Two documents link when their sets' intersection is at least ``percent``
    hundredths of the union. Null, empty and blank texts link with nothing.
    Rows that share a doc_id count as one document.
    """
    with stepwise(docs.sparkSession):
        sketches, nodes, links = _spanning_links(docs, words, percent)
        placed = (sketches.drop("keys", "spread").join(nodes.select("n", "h1", "h2", "node"), ["n", "h1", "h2"], "left")
                  .select("doc_id", "n", F.coalesce("node", "doc_id").alias("node")))
        # Different texts under one doc_id belong together.
        texts = placed.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
        final = components(links.union(texts.filter("a < b").select("a", "b")))
    return placed.join(final, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those linked to one with a smaller doc_id; all columns stay."""
    linked = linked_documents(docs, words, percent)
    return docs.join(linked.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
