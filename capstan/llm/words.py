"""Vectorised words and word n-grams of whole texts.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Words are represented by 64-bit
hashes of their UTF-8 bytes, computed for a block of texts at a time; equal
words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 1 << 19

_RNG = np.random.default_rng(20240614)
_BYTE_KEYS = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[str | None]]:
    """The texts of a column in runs of about ``limit`` bytes, so that few are held as Python strings."""
    ends = np.cumsum(pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield column.slice(start, stop - start).to_pylist()
        start = stop


def blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) in runs of about ``limit`` bytes; null is empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        held.append(raw)
        size += len(raw) + 1
        if size >= limit:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


class Words:
    """The words of a block of texts.

    ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i, in order;
    ``starts`` and ``ends`` are byte offsets in ``data``, where the texts
    follow each other with one line feed after each.
    """

    def __init__(self, raw: list[bytes], lower: bool = False):
        self.data = data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        self.text_ends = np.cumsum([len(r) + 1 for r in raw])
        space = _SPACE[data]
        edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
        self.starts, self.ends = edge[0::2], edge[1::2]
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, self.text_ends)])
        lengths = self.ends - self.starts
        if not len(lengths):
            self.hashes = np.zeros(0, np.uint64)
            return
        letters = data[~space]
        keys = _BYTE_KEYS[_LOWER[letters]] if lower else _BYTE_KEYS[letters]
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        powers = np.cumprod(np.full(int(lengths.max()), _BASE))
        keys *= powers[np.arange(len(letters)) - np.repeat(first, lengths)]
        self.hashes = mix(np.add.reduceat(keys, first) + lengths.astype(np.uint64))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word windows of one text, in order; none if it has fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i:i + count]
    return mix(total)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word windows of one text; a shorter text is one window as a whole."""
    return np.unique(ngrams(hashes, min(n, len(hashes)) or 1))
