"""Alignment of two tokenizers, against plain loops over their own encodings."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from capstan.llm import alignment

# Made-up texts, some deliberately odd.
TEXTS = [None, "", " ", "  two  spaces ", "tabs\t \t and\n\n lines \n", "Hello there, it's 12 o'clock", "Hello there, it's 12 o'clock",
         "한국어 текст ελληνικά 中文字符", "a ▁ b", "x<|endoftext|>y <s> <0x41>", "=" * 500 + "ab" * 700, "naïve café 🤖🤖 é",
         "\x1c \x85 \xa0 x\xa0 y", "ends with a space ", "1234567890 " * 40]


def plain_alignment(texts):
    """Every column by looking at single bytes."""
    one_path, other_path = alignment.default_paths()
    rules = Tokenizer.from_file(one_path)
    rules.encode_special_tokens = True
    one, other = alignment.tokenizers(one_path, other_path)
    pieces = sentencepiece.SentencePieceProcessor(model_file=other_path)
    rows, linked = [], []
    for text in texts:
        whole = " " + (text or "")
        ids = rules.encode(whole, add_special_tokens=False).ids, pieces.encode(text or "")
        if not text or any(b"".join(c.bytes[i] for i in x) != whole.encode() for c, x in zip((one, other), ids)):
            rows.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        owner = [[k for k, i in enumerate(x) for _ in c.bytes[i]] for c, x in zip((one, other), ids)]
        links = sorted(set(zip(*owner)))
        groups, held = [], ([], [])
        for at, (a, b) in enumerate(zip(*owner)):
            held[0].append(a)
            held[1].append(b)
            if at + 1 == len(owner[0]) or (owner[0][at + 1] != a and owner[1][at + 1] != b):
                groups.append("|".join(",".join(str(x[k]) for k in sorted(set(h))) for x, h in zip(ids, held)))
                held = ([], [])
        rows.append((len(ids[0]), len(ids[1]), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        linked.append([(ids[0][a], ids[1][b]) for a, b in links])
    docs = Counter(pair for pairs in linked for pair in set(pairs))
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    return [(*row[:4], sum(docs[p] == most[p[0]] for p in pairs), sum(docs[p] for p in pairs), row[4])
            for row, pairs in zip(rows, linked)]


def test_alignment_equals_plain_loops(spark, monkeypatch):
    rng = np.random.default_rng(3)
    texts = TEXTS + ["".join(rng.choice(list("aeinorst  '.,9é=\n"), 200)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 7, "own") for i, t in enumerate(texts)], "doc_id long, text string, pairs int, row string")
    expected = [(i, *row) for i, row in enumerate(plain_alignment(texts))]
    assert sorted(map(tuple, alignment.correspondence(docs).collect())) == expected
    # Many small parts and pieces give the same.
    monkeypatch.setattr(alignment, "PART_PAIRS", 500)
    monkeypatch.setattr(alignment, "PIECE_LINKS", 300)
    assert sorted(map(tuple, alignment.correspondence(docs.repartition(3)).collect())) == expected


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, None), (4, "one two"), (4, "one two")], "doc_id long, text string")
    rows = alignment.correspondence(docs).collect()
    assert sorted((r.doc_id is None, r.n_a, r.count_sum) for r in rows) == [(False, 2, 6), (False, 2, 6), (True, 0, 0), (True, 2, 6)]
    assert alignment.correspondence(docs.limit(0)).count() == 0


def test_long_stretches_without_a_shared_cut():
    a, b = np.arange(2, 40002, 2), np.append(np.arange(1, 39999, 2), 40000)
    assert alignment.leaf_groups(a, b, np.array([0]), np.array([len(a)])).tolist() == [0]
    assert os.path.dirname(alignment.default_paths()[0]) == os.environ["TOKENIZER_DIR"].rstrip("/")
