"""Quality filter: fixed rules, then gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents, with monotonic
constraints on the statistics whose effect has a known direction, and
flattened into node arrays that score a block of documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.llm.words import Words, blocks, ngrams, text_blocks

MIN_WORDS = 50
SAMPLE_ROWS = 10_000
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics that the trees see, with the sign of their effect on quality (0: free).
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "upper_share": 0, "digit_share": 0, "punctuation_share": 0, "distinct_share": 0, "stop_share": 0,
            "line_words": 0}


def _counts_in(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(total[ends], prepend=0)


def repeated_words(hashes: np.ndarray, n: int = 3) -> int:
    """Words that lie in an n-word window found twice or more."""
    windows = ngrams(hashes, n)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    marks = np.zeros(len(hashes) + 1, np.int64)
    again = np.flatnonzero(counts[which] > 1)
    marks[again] += 1
    marks[again + n] -= 1
    return int((np.cumsum(marks) > 0).sum())


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def statistics(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns COUNTS) and features (columns FEATURES) of encoded texts."""
    words = Words(raw)
    data, ends = words.data, words.text_ends
    codes = _counts_in((data & 0xC0) != 0x80, ends)
    blank = _counts_in((data == 32) | ((data >= 9) & (data <= 13)), ends)
    n = np.diff(words.bounds)
    chars = codes - blank
    symbols = _counts_in(np.isin(data, list(SYMBOLS)), ends)
    each = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    repeats = np.array([repeated_words(h) for h in each])
    copies = np.array([repeated_lines(r) for r in raw])
    lines = np.array([1 + r.count(b"\n") for r in raw])
    some, some_chars = np.maximum(n, 1), np.maximum(chars, 1)
    ending = _counts_in(np.isin(data, list(b".,;:?!")), ends)
    features = np.column_stack([
        np.log1p(n), chars / some, symbols / some, copies / lines, repeats / some,
        _counts_in((data >= 65) & (data <= 90), ends) / some_chars,
        _counts_in((data >= 48) & (data <= 57), ends) / some_chars, ending / some,
        np.array([len(np.unique(h)) for h in each]) / np.sqrt(some),
        _counts_in(np.isin(data, list(b".?!")), ends) / some, n / lines])
    return np.column_stack([n, chars, symbols, copies, repeats]).astype(np.int64), features


@dataclass
class Trees:
    """Flattened trees of one depth: node k of a tree has children 2k+1 and 2k+2."""

    feature: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray  # a row goes right if its feature exceeds the cut
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            at = np.zeros(len(x), np.int64)
            while inner and at[0] < inner if len(x) else False:
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += leaf[at - inner]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3,
              step: float = 0.15, bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Boost histogram trees on log loss.

    A split on a signed feature is allowed only if its child values are in
    order, and both subtrees then stay on their side of the middle.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    codes = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    slots = codes + np.arange(x.shape[1]) * bins
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    inner, leaves = 2**depth - 1, 2**depth
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, leaves)), float(np.log(rate / (1 - rate))))
    score = np.full(len(y), model.base)
    sign = np.array(signs)[:, None]
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        at, low, high = np.zeros(len(y), np.int64), np.full(2 * leaves, -np.inf), np.full(2 * leaves, np.inf)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            low[2 * node + 1:2 * node + 3], high[2 * node + 1:2 * node + 3] = low[node], high[node]
            if not len(rows):
                continue
            g, h = (np.bincount(slots[rows].ravel(), np.repeat(v[rows], x.shape[1]), x.shape[1] * bins)
                    .reshape(-1, bins).cumsum(1) for v in (slope, bend))
            left, right = (g, h), (g[:, -1:] - g, h[:, -1:] - h)
            a, b = (np.clip(s / (w + ridge), low[node], high[node]) for s, w in (left, right))
            gain = sum(s * v - (w + ridge) * v * v / 2 for (s, w), v in ((left, a), (right, b)))
            allowed = (left[1] >= least) & (right[1] >= least) & (sign * (b - a) >= 0)
            gain = np.where(allowed, gain, -np.inf)
            f, k = np.unravel_index(int(gain.argmax()), gain.shape)
            if gain[f, k] > -np.inf and k < len(edges[f]):
                model.feature[t, node], model.cut[t, node] = f, edges[f][k]
                middle = (a[f, k] + b[f, k]) / 2
                if signs[f] > 0:
                    high[2 * node + 1], low[2 * node + 2] = middle, middle
                elif signs[f] < 0:
                    low[2 * node + 1], high[2 * node + 2] = middle, middle
            at[rows] = 2 * node + 1 + (x[rows, model.feature[t, node]] > model.cut[t, node])
        leaf = at - inner
        g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, bend, leaves)
        model.leaf[t] = step * np.clip(g / (h + ridge), low[inner:inner + leaves], high[inner:inner + leaves])
        score += model.leaf[t][leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    Without labelled documents every document counts as good.
    """
    sample = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([row for block in text_blocks(texts) for _, raw in blocks(block)
                         for row in statistics(raw)[1].tolist()], pa.list_(pa.float64()))

    # At most ``rows`` ids are sent to every task, so that texts are not shuffled.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    got = known.select("quality", measured.asNondeterministic()("text").alias("x")).collect()
    if not got:
        return Trees(np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)), 1.0)
    x, y = np.array([r["x"] for r in got]), np.array([r["quality"] for r in got], float)
    order = np.lexsort([*x.T, y])
    return fit_trees(x[order], y[order], list(FEATURES.values()))


def judged(text: Column, model: Trees) -> Column:
    """Counts, ``base_failed`` and ``kept`` of a text column as one struct."""
    fields = ", ".join(f"{c} long" for c in COUNTS)

    @F.arrow_udf(f"struct<{fields}, base_failed boolean, kept boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [statistics(raw) for block in text_blocks(texts) for _, raw in blocks(block)]
        counts = np.concatenate([c for c, _ in parts]) if parts else np.zeros((0, len(COUNTS)), np.int64)
        n, repeats = counts[:, 0], counts[:, 4]
        failed = (n < MIN_WORDS) | (100 * repeats > 50 * n)
        good = np.concatenate([model.score(x) >= 0 for _, x in parts]) if parts else failed
        return pa.StructArray.from_arrays(
            [*map(pa.array, np.ascontiguousarray(counts.T)), pa.array(failed), pa.array(~failed & good)],
            [*COUNTS, "base_failed", "kept"])

    return judge.asNondeterministic()(text)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. ``kept``: passes that and the trees find it more
    likely good than not. A null text has no words.
    """
    model = fit_quality(docs, labels)
    return docs.select("doc_id", judged(F.col("text"), model).alias("v")).select("doc_id", "v.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns."""
    verdict = judged(F.col("text"), fit_quality(docs, labels))["kept"]
    names = docs.columns
    return docs.withColumn("_kept", verdict).filter("_kept").select(*names)
