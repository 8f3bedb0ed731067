"""Fill-in-the-middle texts and SimHash classes, against plain loops."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from capstan.llm import graph, infill, simhash

# Made-up texts, some deliberately odd.
TEXTS = [None, "", " ", "x", "one two", "one two three four", "keeps <S> as it is", "Ünïcode 中文 🤖 text", "a" * 5000, "a1" * 4000,
         "The same words\tagain and again", "the SAME words again and again"]


def plain_infill(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_equals_plain_code_and_restores(spark, monkeypatch):
    rng = np.random.default_rng(1)
    texts = TEXTS + ["".join(rng.choice(list("ab é\n1"), 300)) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    expected = {i: plain_infill(i, t) for i, t in enumerate(texts)}
    assert {f for _, f, *_ in expected.values()} == {"plain", "spm", "psm"}

    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    for units in (infill.UNITS, 7):
        monkeypatch.setattr(infill, "UNITS", units)
        rows = {r.doc_id: tuple(r)[1:] for r in infill.infill_round_trip(docs).collect()}
        assert rows == {i: (*e[:4], sha(e[4]), sha(texts[i])) for i, e in expected.items()}
    assert {(r.doc_id, r.form, r.text) for r in infill.infilled_texts(docs).collect()} == {
        (i, e[1], e[4]) for i, e in expected.items()}


def test_infill_of_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "other"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = infill.infill_round_trip(docs).collect()
    assert sorted((r.doc_id or 0, r.n) for r in rows) == [(0, 0), (0, 3), (1, 1), (1, 7), (1, 7)]
    assert infill.infill_round_trip(docs.limit(0)).count() == 0 == infill.infilled_texts(docs.limit(0)).count()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest member reachable through fingerprints at most two bits apart."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= low < label[i]
            label[i] = min(label[i], low)
    return label


def test_fingerprints_and_classes_equal_plain_loops(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = [list(rng.choice(["sea", "Tree", "of", "río", "blue", "stone", "runs"], 60)) for _ in range(4)]
    near = []
    for i in range(60):
        words = list(base[i % 4])
        words[int(rng.integers(60))] = "other"
        near.append(" ".join(words))
    texts = [*TEXTS, *near]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, print int")
    prints = [plain_fingerprint(t) for t in texts]
    expected = [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints)))]
    assert sorted(map(tuple, simhash.near_copies(docs).collect())) == expected
    # The trie cut into many tasks, deep where it is crowded, links the same.
    monkeypatch.setattr(simhash, "PAIR_ROWS", 6)
    assert sorted(map(tuple, simhash.near_copies(docs).collect())) == expected


@pytest.mark.parametrize("width", [40, 1 << 18])
def test_trie_join_equals_comparing_all(width, monkeypatch):
    monkeypatch.setattr(simhash, "WIDTH", width)
    rng = np.random.default_rng(width)
    for size in (1, 2, 300):
        prints = rng.integers(0, 2**64, size, dtype=np.uint64)
        for i in range(0, size, 2):  # near copies of the first
            prints[i] = prints[0] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3).astype(np.uint64))
        prints = np.unique(prints)
        root = np.arange(len(prints))
        simhash.merge(root, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2))
        assert (simhash.close_classes(prints, 0, 0, 2) == root).all()


def test_simhash_of_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "alpha beta gamma"), (5, "one two three"), (9, "ONE two three"), (None, "one two three"), (7, None)],
                                 "doc_id long, text string")
    rows = simhash.near_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(5, 5), (5, 5), (7, 7), (9, 5)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 60)]
    found = graph.components(spark.createDataFrame(chain + star + [(7, 7), (200, 199)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(1, 60), 1), 200: 199, 199: 199}
