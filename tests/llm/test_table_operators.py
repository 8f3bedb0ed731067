"""Operators on whole tables, against brute force on small rows."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from capstan.llm import graph, line_dedup, mixing, neighbours, ngram_join, preferences, sharding

WORDS = [f"w{i}" for i in range(40)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: originals, exact and near copies, shared lines, and odd rows."""
    rng = np.random.default_rng(8)
    texts = []
    for i in range(40):
        words = rng.choice(WORDS, int(rng.integers(1, 120))).tolist()
        texts.append(" ".join(words) + "\nThe same closing line\n" + " ".join(words[:5]))
        if i % 4 == 0:
            texts.append(texts[-1])
            near = list(words)
            near[len(near) // 2] = "changed"
            texts.append("  " + " ".join(near).upper() + "\nthe SAME closing line \n" + " ".join(words[:5]))
    texts += [None, "", " \t", "one", "one two", "One TWO", "x" * 9 + "\n" + "x" * 9]
    return [(i, t, f"s{i % 5}" if i % 5 else None, "other") for i, t in enumerate(texts)] + [(3, texts[3], "s3", "other")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 60), (7, 7)]
    found = dict(graph.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40, 60: 40}


@pytest.mark.parametrize("words, percent", [(3, 90), (2, 60)])
def test_ngram_join(docs, rows, empty, words, percent):
    sets, root = {}, {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        root[i] = i
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {tuple(r) for r in ngram_join.linked_documents(docs, words, percent).collect()}
    assert got == {(i, len(sets[i]), root[i]) for i in sets}
    assert ngram_join.linked_documents(empty).count() == 0


def test_tiles_find_all_links(spark, monkeypatch):
    """A large block of near copies is cut into tiles and keeps its one component."""
    monkeypatch.setattr(ngram_join, "TILE", 8)
    monkeypatch.setattr(ngram_join, "MEETING", 8)
    base = [f"b{i}" for i in range(100)]
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 100, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in ngram_join.linked_documents(docs).collect()} == {0}


def test_line_dedup(docs, rows, empty):
    blanks = " \t\n\x0b\f\r"
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(blanks).lower()].add(i)
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(k := x.strip(blanks).lower()) < 10 or min(holders[k]) == i]
        expected.append((i, len(lines), len(lines) - len(keep), hashlib.sha256("\n".join(keep).encode()).hexdigest()))
    assert sorted(tuple(r) for r in line_dedup.line_dedup_report(docs).collect()) == sorted(expected)
    assert line_dedup.line_dedup_report(empty).count() == 0


def test_tasks_use_one_python_worker(spark, docs):
    """Two Python steps in one task would hold two workers, each with its own memory."""
    _, _, links = ngram_join._spanning_links(docs.select("doc_id", "text"), 3, 60)
    for made in (line_dedup.dedup_lines(docs), corpus_pipeline.repeated_lines(spark, docs, ""), links):
        assert made._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_bitmap_round_trip():
    lines = [f"line {i}" for i in range(20)]
    assert line_dedup.drop_lines("\n".join(lines), line_dedup.pack([2, 17])) == "\n".join(
        x for i, x in enumerate(lines) if i not in (2, 17))


def test_sharding(docs, rows, empty):
    got = sharding.sharded_documents(docs).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.get(s, 0) for s in range(40)) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows}
    assert sharding.sharded_documents(empty).count() == 0


def test_large_groups_fill_few_shards(spark):
    """Groups of a third of a shard up to a third of all rows, among unlinked rows, in 40 shards of 100."""
    sizes = {1: 1333, 2: 250, 3: 100, 4: 100, 5: 30}
    groups = [g for g, n in sizes.items() for _ in range(n)]
    groups += range(1000, 1000 + 4000 - len(groups))
    docs = spark.createDataFrame(list(enumerate(groups)), "doc_id long, group long")
    held = defaultdict(Counter)
    for r in sharding.balanced_shards(docs).collect():
        held[r.group][r.shard] += 1
    assert set(sum(held.values(), Counter()).values()) == {100}
    for group, n in sizes.items():
        assert sum(held[group].values()) == n and len(held[group]) <= -(-n // 100) + 1


def test_apportionment():
    votes = np.array([53.0, 24, 23, 0, 7])
    for seats in range(40):
        quotients = sorted(((-v / (2 * n + 1), i) for i, v in enumerate(votes) for n in range(40)))[:seats]
        assert mixing.apportion(votes, seats).tolist() == [sum(i == k for _, i in quotients) for k in range(5)]


def test_mixing(docs, rows, empty):
    got = mixing.mix_sources(mixing._sized(docs)).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(mixing._sized(docs)).collect()))
    assert mixing.mixed_words(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_neighbours(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    x = np.round(centres[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 16)), 3).astype(np.float32)
    x[100:160] = x[100]
    data = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (7, data[7][1])]
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, near in found.items():
        scores = x.astype(float) @ x[q].astype(float)
        best = [i for i in np.lexsort([np.arange(len(x)), -np.round(scores, 9)]) if i != q][:20]
        assert len(near) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in near)
        hits += len({i for i, _ in near} & set(best))
    assert hits / (20 * len(found)) >= 0.9
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("width, whole", [(12, False), (96, True)])
def test_neighbours_among_many_leaves(spark, monkeypatch, width, whole):
    """Vectors in random directions, in a forest of 1,024 leaves, of which no fixed few hold the nearest."""
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    x = np.random.default_rng(7).normal(size=(6000, width)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0")).collect():
        found[r.query_id].add(r.vec_id)
    scores = x[::20].astype(float) @ x.T.astype(float)
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    recall = np.mean([len(found[20 * i] & set(near.tolist())) / 20 for i, near in enumerate(best)])
    assert recall >= 0.9 and (recall == 1) == whole


def test_preferences(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "good")]  # made up
    pairs = [(1, turns, [*turns[:3], ("assistant", "bad")]), (2, turns, turns), (3, None, turns[:1]), (4, turns[:2], turns)]
    kind = "array<struct<role string, text string>>"
    got = {r.pair_id: r for r in preferences.preference_examples(
        spark.createDataFrame(pairs, f"pair_id int, chosen {kind}, rejected {kind}")).collect()}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nmore<|end|>\n"
    assert [tuple(r) for r in got[1].rejected] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert [got[i].n_shared for i in (1, 2, 3, 4)] == [3, 4, 0, 2]
    assert got[2].chosen == got[2].rejected == [] and got[4].chosen == [] and len(got[4].rejected) == 4


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    docs.select("doc_id", "text", "source").withColumn("n_chars", docs["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    frame = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, frame, str(tmp_path)).columns == frame.columns
    assert 0 < corpus_pipeline.run(spark, str(tmp_path)).count()


def test_only_near_copies_among_long_texts_meet_in_a_tile(spark):
    rng = np.random.default_rng(3)
    one, other, third = (rng.integers(0, 10**9, 3000).astype(str).tolist() for _ in range(3))
    # Made-up texts: 1 and 2 are near copies of different length, on both sides of 2,048 n-grams; 3 and 4 are unrelated.
    texts = [(1, one[:2040]), (2, one[:2060]), (3, other), (4, third)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts], "doc_id long, text string")
    sketch = ngram_join.sketched(F.col("text"), 5, 80, np.array([2**64 - 1], np.uint64))
    rows = docs.select(F.lit(0).alias("key"), F.lit(0).alias("part"), F.col("doc_id").alias("node"), sketch.alias("s"))
    rows = rows.select("key", "part", "node", "s.n", "s.spread").toPandas()
    pairs = [tuple(p) for found in ngram_join.possible_links(iter([rows]), 80) for p in found.to_numpy().tolist()]
    assert pairs == [(1, 2)]
