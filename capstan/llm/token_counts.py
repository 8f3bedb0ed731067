"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments where a word ends before a blank: the tokenizer
always cuts there, and what stands on one side never changes the tokens of the
other. The segments' counts are the leaves of a sum tree. An edit encodes only
the segments it touches, and a neighbour where the edit removed such a cut,
then updates the sums above them.
"""

from __future__ import annotations

import base64
import functools
import os

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.llm.words import text_blocks

SEGMENT = 512
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file, loaded once for each Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def separate(before: str, after: str) -> bool:
    """Whether tokens never cross from the end of ``before`` to the start of ``after``."""
    return not before or not after or (not before[-1].isspace() and after[0] in " \n")


def segments(text: str, size: int = SEGMENT) -> list[str]:
    """Cut a text at the first safe place after every ``size`` characters."""
    parts, start = [], 0
    while start < len(text):
        end = start + size
        while end < len(text) and not separate(text[end - 1], text[end]):
            end = min(e for e in (text.find(" ", end + 1), text.find("\n", end + 1), len(text)) if e > 0)
        parts.append(text[start:end])
        start = end
    return parts


class CountTree:
    """Sum tree over the characters and tokens of a text's segments."""

    def __init__(self, encoding: tiktoken.Encoding, parts: list[str], tokens: list[int]):
        self.encoding, self.parts = encoding, parts
        self.encoded = 0
        self._plant(tokens)

    def _plant(self, tokens: list[int]) -> None:
        self.width = 1 << max(0, len(self.parts) - 1).bit_length()
        empty = self.width - len(self.parts)
        self.tokens = [0] * self.width + tokens + [0] * empty
        self.chars = [0] * self.width + [len(p) for p in self.parts] + [0] * empty
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def counts(self) -> list[int]:
        return self.tokens[self.width:self.width + len(self.parts)]

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds a position, and the position in it."""
        node = 1
        while node < self.width:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.width, at

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``; both are cut to the text's length."""
        start = max(0, min(start, self.chars[1]))
        end = max(start, min(end, self.chars[1]))
        if not self.parts:
            first = last = 0
            region = text
        else:
            (first, head), (last, tail) = self.find(start), self.find(end)
            region = self.parts[first][:head] + text + self.parts[last][tail:]
            last += 1
        while first and not (region and separate(self.parts[first - 1], region)):
            first -= 1
            region = self.parts[first] + region
        while last < len(self.parts) and not (region and separate(region, self.parts[last])):
            region += self.parts[last]
            last += 1
        parts = segments(region)
        tokens = [len(self.encoding.encode_ordinary(p)) for p in parts]
        self.encoded += len(region)
        if len(parts) != last - first:
            counts = self.counts()
            self.parts[first:last], counts[first:last] = parts, tokens
            self._plant(counts)
            return
        self.parts[first:last] = parts
        nodes = set()
        for i, (part, count) in enumerate(zip(parts, tokens), first + self.width):
            self.chars[i], self.tokens[i] = len(part), count
            nodes.add(i // 2)
        while nodes - {0}:
            for node in nodes:
                self._sum(node)
            nodes = {node // 2 for node in nodes if node > 1}


def counted(text: Column, path: str | None = None) -> Column:
    """The segments of a text column as an array of (chars, tokens): the tree's leaves. Null has none."""
    path = path or default_path()

    @F.arrow_udf("array<struct<chars int, tokens int>>")
    def count(texts: pa.Array) -> pa.Array:
        encoding, rows = byte_encoding(path), []
        for block in text_blocks(texts):
            for text in block:
                rows.append([(len(p), len(encoding.encode_ordinary(p))) for p in segments(text or "")])
        return pa.array([[{"chars": c, "tokens": t} for c, t in row] for row in rows],
                        pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())])))

    return count.asNondeterministic()(text)


def recounted(text: Column, leaves: Column, edits: Column, path: str | None = None) -> Column:
    """Apply edits to a counted text: a struct of its new ``text``, ``leaves`` and the ``encoded`` characters.

    ``edits`` is an array of (start, stop, text), applied in order; positions
    refer to the text as earlier edits left it, in characters.
    """
    path = path or default_path()
    leaf = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))

    @F.arrow_udf("struct<text string, leaves array<struct<chars int, tokens int>>, encoded long>")
    def recount(texts: pa.Array, leaves: pa.Array, edits: pa.Array) -> pa.Array:
        encoding, rows, at = byte_encoding(path), [], 0
        for block in text_blocks(texts):
            sizes, changes = leaves.slice(at, len(block)).to_pylist(), edits.slice(at, len(block)).to_pylist()
            at += len(block)
            for text, known, change in zip(block, sizes, changes):
                parts, start = [], 0
                for k in known or []:
                    parts.append((text or "")[start:start + k["chars"]])
                    start += k["chars"]
                tree = CountTree(encoding, parts, [k["tokens"] for k in known or []])
                for edit in change or []:
                    tree.replace(edit["start"] or 0, edit["stop"] or 0, edit["text"] or "")
                rows.append({"text": "".join(tree.parts), "encoded": tree.encoded, "leaves": [
                    {"chars": len(p), "tokens": t} for p, t in zip(tree.parts, tree.counts())]})
        return pa.array(rows, pa.struct([("text", pa.string()), ("leaves", leaf), ("encoded", pa.int64())]))

    return recount.asNondeterministic()(text, leaves, edits)


def edited_counts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token counts of (doc_id, text, edits) before and after the edits.

    Returns ``doc_id``, ``n_tokens_before``, ``n_tokens`` and ``n_encoded``, the
    characters that the edits made the tokenizer read again. A null text
    counts as empty and null edits change nothing.
    """
    def tokens(leaves: str) -> Column:
        return F.aggregate(leaves, F.lit(0).cast("long"), lambda total, leaf: total + leaf["tokens"])

    known = docs.select("doc_id", "text", "edits", counted(F.col("text"), path).alias("before"))
    after = known.select("doc_id", "before", recounted(F.col("text"), F.col("before"), F.col("edits"), path).alias("new"))
    return after.select("doc_id", tokens("before").alias("n_tokens_before"), tokens("new.leaves").alias("n_tokens"),
                        F.col("new.encoded").alias("n_encoded"))
