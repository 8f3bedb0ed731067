"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut the bytes of a text. Where two tokens end at the same
byte, the text can be cut for both at once; such shared cuts divide it into
the smallest groups of tokens that cover the same bytes. They are found by
divide and conquer: each interval looks for a shared end near its middle by
bisection and splits there, until intervals without one remain as groups. All
intervals of a block of texts are split in the same numpy steps.

Tokens of a group that share a byte are linked. How many documents link a
pair of ids tells how well the two entries correspond.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.words import text_blocks
from capstan.session import workspace

PART_PAIRS = 1 << 20  # id pairs whose counts meet in one task
PIECE_LINKS = 1 << 22  # distinct links, over all their documents, that meet them there

# How the byte-level vocabulary cuts text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokens:
    """Ids and token bytes of a byte-level ``tokenizers`` file; special tokens in texts are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        byte = {chr(b) if b in plain else chr(next(others)): b for b in range(256)}
        special = {t["content"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (1 + max(spec["model"]["vocab"].values()))
        for entry, i in spec["model"]["vocab"].items():
            if entry not in special:
                self.bytes[i] = bytes(byte[c] for c in entry)
        ranks = {b: i for i, b in enumerate(self.bytes) if b}
        self.coder = tiktoken.Encoding("byte", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coder.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """Ids and token bytes of a ``sentencepiece`` file, which puts the first space before a text itself."""

    def __init__(self, path: str):
        self.coder = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.coder.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


@functools.lru_cache(maxsize=2)
def tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers, loaded once for each Python worker."""
    return ByteTokens(byte_path), PieceTokens(piece_path)


def default_paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def cuts_near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval of tokens low..high-1 of ``a``, one that ends where a token of ``b`` ends, or -1.

    The last token doesn't count. From the middle, the search leaps from an end
    of one tokenizer to the next end of the other until they meet: first to
    the right, then to the left.
    """
    found = np.full(len(low), -1)
    middle = (low + high - 1) // 2
    live = np.flatnonzero(high - low > 1)
    i = middle[live]
    while len(live):
        other = b[np.searchsorted(b, a[i])]
        shared = other == a[i]
        found[live[shared]] = i[shared]
        i = np.searchsorted(a, other)
        go = ~shared & (i < high[live] - 1)
        live, i = live[go], i[go]
    live = np.flatnonzero((found < 0) & (middle > low))
    i = middle[live] - 1
    while len(live):
        at = np.searchsorted(b, a[i], "right") - 1
        other = np.where(at >= 0, b[at], 0)
        shared = other == a[i]
        found[live[shared]] = i[shared]
        i = np.searchsorted(a, other, "right") - 1
        go = ~shared & (i >= low[live])
        live, i = live[go], i[go]
    return found


def leaf_groups(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """First token of ``a`` in each smallest group, in order; the intervals low..high-1 end at shared cuts.

    ``a`` and ``b`` are increasing end offsets.
    """
    leaves = []
    while len(low):
        cut = cuts_near_middle(a, b, low, high)
        whole = cut < 0
        leaves.append(low[whole])
        low, high, cut = low[~whole], high[~whole], cut[~whole]
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut + 1, high])
    return np.sort(np.concatenate([np.zeros(0, np.int64), *leaves]))


def linked_tokens(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a byte, from end offsets and the first tokens of each group.

    Within a group no inner ends meet, so every end begins exactly one new pair.
    """
    many_a, many_b = np.diff(first_a, append=len(a)), np.diff(first_b, append=len(b))
    # The token of b around the end of each token of a: the group's only one, or found by bisection.
    around = np.repeat(first_b, many_a)
    wide = np.repeat(many_b > 1, many_a)
    around[wide] = np.searchsorted(b, a[wide])
    last = np.zeros(len(b), bool)
    last[first_b + many_b - 1] = True
    inner = np.flatnonzero(~last)
    return np.concatenate([np.arange(len(a)), np.searchsorted(a, b[inner])]), np.concatenate([around, inner])


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each group's text ends."""
    many_a, many_b = np.diff(first_a, append=len(ids_a)), np.diff(first_b, append=len(ids_b))
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[np.arange(len(ids_a)) + np.repeat(first_b, many_a)] = ids_a
    ids[np.arange(len(ids_b)) + np.repeat(first_a + many_a, many_b)] = ids_b
    mark = np.full(len(ids), ord(","), np.uint8)
    mark[first_a + many_a + first_b - 1] = ord("|")
    ends = first_a + many_a + first_b + many_b
    mark[ends - 1] = ord(";")
    width = np.searchsorted(10 ** np.arange(1, 10), ids, "right") + 1
    after = np.cumsum(width + 1)
    out = np.empty(int(after[-1]) if len(after) else 0, np.uint8)
    out[after - 1] = mark
    for place in range(int(width.max()) if len(width) else 0):
        here = width > place
        ids_here = ids[here] if place else ids
        out[after[here] - 2 - place] = ids_here // 10**place % 10 + 48
    return out, after[ends - 1]


def encode_both(texts: list[str], one: ByteTokens, other: PieceTokens) -> list[tuple[np.ndarray, np.ndarray]]:
    """Flat token ids of all texts and the number in each text, for both tokenizers.

    Texts that either tokenizer doesn't keep byte for byte have no tokens.
    """
    ids = one.encode(texts), other.encode(texts)
    kept = [t != "" and all(b"".join(map(coder.bytes.__getitem__, i)) == (" " + t).encode() for coder, i in zip((one, other), both))
            for t, *both in zip(texts, *ids)]
    found = []
    for coded in ids:
        coded = [i if ok else [] for i, ok in zip(coded, kept)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        found.append((np.fromiter(chain.from_iterable(coded), np.int64, int(sizes.sum())), sizes))
    return found


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")
COLUMNS = [c.split()[0] for c in ALIGNED.split(", ")]


def align_texts(texts: list[str | None], one: ByteTokens, other: PieceTokens) -> list[pa.Array]:
    """The columns of ``ALIGNED`` after doc_id for a block of texts."""
    (a, many_a), (b, many_b) = encode_both([t or "" for t in texts], one, other)
    sizes_a, sizes_b = (np.fromiter(map(len, coder.bytes), np.int64, len(coder.bytes)) for coder in (one, other))
    end_a, end_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
    last = np.cumsum(many_a)
    full = many_a > 0
    first_a = leaf_groups(end_a, end_b, (last - many_a)[full], last[full])
    first_b = np.searchsorted(end_b, np.append(0, end_a)[first_a], "right")
    left, right = linked_tokens(end_a, end_b, first_a, first_b)
    doc = np.repeat(np.arange(len(texts)), many_a)
    # Ids lie far below 2^20 and a block has few texts, so a document and a pair fit in one number.
    key, times = np.unique((doc[left] << 40) | (a[left] << 20) | b[right], return_counts=True)
    pair_ends = np.searchsorted(key >> 40, np.arange(len(texts) + 1)).astype(np.int32)
    group_ends = np.searchsorted(doc[first_a], np.arange(len(texts) + 1))
    text, text_ends = groups_text(a, b, first_a, first_b)
    cut = np.append(0, text_ends)[group_ends]
    groups = [text[s:max(s, e - 1)].tobytes().decode() for s, e in zip(cut[:-1], cut[1:])]
    return [pa.array(many_a), pa.array(many_b), pa.array(np.diff(group_ends)),
            pa.array(many_a + many_b - np.diff(group_ends)), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pair_ends, key & ((1 << 40) - 1)),
            pa.ListArray.from_arrays(pair_ends, times.astype(np.int32))]


def aligned(docs: DataFrame, paths: tuple[str, str] | None = None) -> DataFrame:
    """Align the tokens of each text, one row per input row.

    ``paths`` names a byte-level file (A) and a ``sentencepiece`` file (B).
    Returns ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the
    numbers of tokens, groups and linked tokens; ``groups``, the ids of each
    group as text (``a1,a2|b1;a3|b2,b3``); ``pairs``, the distinct linked ids
    (A's times 2^20 plus B's); and ``times``, how often each is linked. Null and
    empty texts, and those that a tokenizer changes, have no tokens.
    """
    paths = paths or default_paths()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = tokenizers(*paths)
        for batch in batches:
            start = 0
            for texts in text_blocks(batch["text"]):
                ids = batch["doc_id"].slice(start, len(texts)).cast(pa.int64())
                start += len(texts)
                yield pa.record_batch([ids, *align_texts(texts, *coders)], COLUMNS)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def pair_support(links: DataFrame) -> DataFrame:
    """``pair``, ``docs`` (documents that link it) and ``best`` (whether no pair with the same id of A has more)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(np.unique(batch["pairs"].flatten(), return_counts=True)), ["pair", "docs"])

    totals = links.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 20)))
    return totals.withColumn("best", F.col("docs") == most)


def correspondence(docs: DataFrame, paths: tuple[str, str] | None = None) -> DataFrame:
    """How well the linked tokens of each text correspond over all documents, one row per input row.

    Adds to the counts of ``aligned``: ``n_best``, the links whose pair of ids
    as many documents link as any other pair with the same id of A, and
    ``count_sum``, those numbers of documents added up over all links; also
    ``groups_sha256``, the digest of ``groups`` (empty without tokens).
    Repeated rows repeat and count as documents of their own.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    (aligned(docs, paths).withColumn("groups_sha256", digest).drop("groups")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    links = spark.read.parquet(folder)
    support = pair_support(links).checkpoint()
    parts = -(-support.count() // PART_PAIRS) or 1
    entries = links.agg(F.sum(F.size("pairs"))).first()[0] or 0
    pieces = -(-entries // (parts * PIECE_LINKS)) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["pairs"].value_lengths().to_numpy()
            pairs, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            key = np.repeat(np.arange(len(batch)), sizes) * parts + (pairs >> 20) % parts
            order = np.argsort(key, kind="stable")
            keys, first = np.unique(key[order], return_index=True)
            ends = np.append(first, len(key)).astype(np.int32)
            yield pa.record_batch([batch["row"].take(pa.array(keys // parts)), pa.array((keys % parts).astype(np.int32)),
                                   pa.ListArray.from_arrays(ends, pairs[order]), pa.ListArray.from_arrays(ends, times[order])],
                                  ["row", "part", "pairs", "times"])

    def weigh(rows: pa.Table, counts: pa.Table) -> pa.Table:
        pair, docs, best = (counts[c].to_numpy() for c in ("pair", "docs", "best"))
        order = np.argsort(pair)
        pairs, times = (rows[c].combine_chunks() for c in ("pairs", "times"))
        ends = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
        at = order[np.searchsorted(pair[order], pairs.flatten().to_numpy())]
        times = times.flatten().to_numpy().astype(np.int64)
        sums = (np.diff(np.append(0, np.cumsum(times * x[at]))[ends]) for x in (best, docs))
        return pa.table([rows["row"], *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    held = (links.select("row", "pairs", "times").mapInArrow(deal, "row long, part int, pairs array<long>, times array<int>")
            .withColumn("piece", F.pmod(F.xxhash64("row"), F.lit(pieces)).cast("int")))
    known = support.withColumn("part", (F.shiftright("pair", 20) % parts).cast("int")).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    sums = (held.groupBy("part", "piece").cogroup(known.groupBy("part", "piece"))
            .applyInArrow(weigh, "row long, n_best long, count_sum long")
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    zero = F.lit(0).cast("long")
    return links.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
