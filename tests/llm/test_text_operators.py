"""Operators on single texts, against the libraries and plain loops they must agree with."""

import hashlib
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from capstan.llm import bpe, pii, quality, token_counts

# Made-up texts, some deliberately odd.
ODD = [None, "", " ", "\n\n", "Hello there, it's 12 o'clock", "a" * 3000, "ab ab " * 300, "Σοφός ΣΑΣ İstanbul é 한국 ۱۲",
       "x<|endoftext|>Y <|ENDOFTEXT|>", "\x1c\x85  ", "write to a.b@c.de_f@g.hi or +1 (555) 013-7713", "same", "same"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i != 3 else None, text, "mine", 7) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_tokens int")


def test_encoding_equals_the_tokenizer(spark, odd_docs):
    reference = Tokenizer.from_file(bpe.default_path())
    words = np.random.default_rng(3)
    mixed = ["".join(words.choice(list("aabeinorst '.,9é"), 60)) for _ in range(300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(mixed)]))
    expected = []
    for text in [*ODD, *mixed]:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        back = reference.decode(ids, skip_special_tokens=False)
        expected.append((len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(back.encode()).hexdigest()))
    rows = [tuple(r)[1:] for r in bpe.encode_round_trip(docs).collect()]
    assert sorted(rows) == sorted(expected)


def test_pair_check_agrees_with_merging():
    coder = bpe.word_bpe(bpe.default_path())
    words = ["".join(np.random.default_rng(i).choice(list("aeinorsth"), 9)) for i in range(500)]
    assert coder.encode_words(words) == [coder.merge(w) for w in words]


def test_edited_counts_equal_a_fresh_count(spark):
    encoding = token_counts.byte_encoding(token_counts.default_path())
    rng = np.random.default_rng(1)
    rows, expected = [], {}
    for i in range(60):
        text = "".join(rng.choice(list("ab c\n  .'s9"), int(rng.integers(0, 3000))))
        edits, now = [], text
        for _ in range(6):
            start, stop = sorted(rng.integers(0, len(now) + 3, 2).tolist())
            new = "".join(rng.choice(list("xy z\n"), int(rng.integers(0, 700 if i % 7 == 0 else 8))))
            edits.append((start, stop, new))
            now = now[:start] + new + now[stop:]
        rows.append((i, text, edits))
        expected[i] = (len(encoding.encode_ordinary(text)), len(encoding.encode_ordinary(now)))
    rows += [(100, None, None), (101, "kept as is", None)]
    expected |= {100: (0, 0), 101: (3, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start long, stop long, text string>>")
    got = {r.doc_id: (r.n_tokens_before, r.n_tokens) for r in token_counts.edited_counts(docs).collect()}
    assert got == expected


def test_patterns_equal_plain_regular_expressions():
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("a1@.-+ 2(5)_%"), 80)) for _ in range(3000)]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for text in [*texts, "1.2.3.4.5.6.7.8.9", "300.1.1.1 0000001.2.3.4", "a@b.c_d@e.f"]:
        assert pii.emails(text) == [m.span() for m in email.finditer(text)]
        assert pii.addresses(text) == [m.span() for m in address.finditer(text)
                                       if all(int(p) <= 255 for p in m[0].split("."))]


def test_model_adds_spans_and_leaves_plain_text_alone(spark, odd_docs):
    texts = ["call (555) 013-2291 now", 'token = "9a8b7c6d5e4f3a2b1c0d9e8f7a6b5c4d3e2f1a0b" of',  # made up
             "in 1998 there were 12 apples", "no digits here", "card 4111 1111 1111 1111, from 10.0.0.1"]
    rows = pii.pii_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: r.spans for r in rows}
    assert spans == {0: "phone:5:19", 1: "secret:9:49", 2: "", 3: "", 4: "card:5:24,ip:31:39"}
    assert pii.pii_report(odd_docs).count() == len(ODD)


def test_model_reads_lines_without_digits():
    """The passwords and tokens are made up."""
    texts = ['first line\npassword = "correcthorse"', 'of password = "purplegiraffe" and', "password: tallmountain please",
             'token = "hgfdsaqwertyuiop" the', "she lost the key and kept the secret", "press enter = return", "Password forgotten?"]
    found = [[t[s:e] for s, _, e in spans] for t, spans in zip(texts, pii.model_spans(texts, pii.trained_model()))]
    assert found == [["correcthorse"], ["purplegiraffe"], ["tallmountain"], ["hgfdsaqwertyuiop"], [], [], []]


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(inside))


def test_statistics_and_verdicts(spark, odd_docs):
    rng = np.random.default_rng(4)
    good = [" ".join(rng.choice(["tree", "sea", "of", "the", "río", "blue"], 90)) + "." for _ in range(60)]
    junk = [" ".join(rng.choice(["#tree", "sea$$", "of", "%%"], 90)) for _ in range(60)]
    texts = [*ODD, *good, *junk, "a b c a b c\na b c\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 73)) for i in range(13, 133, 2)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.quality_report(docs, labels).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:6] == plain_statistics(text)
    unseen = [i for i in range(14, 133, 2) if not rows[i].base_failed]
    assert unseen and np.mean([rows[i].kept == (i < 73) for i in unseen]) > 0.95
    assert quality.quality_report(odd_docs, labels.limit(0)).count() == len(ODD)
    assert quality.keep_good(odd_docs, labels).columns == odd_docs.columns


def test_constrained_trees_are_monotonic():
    rng = np.random.default_rng(5)
    x = rng.random((2000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.3 * rng.random(2000) > 0.7).astype(float)
    model = quality.fit_trees(x, y, [1, 0])
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(model.score(line)) >= -1e-12).all()


def test_tokenizer_folder_is_named_by_the_environment():
    assert bpe.default_path().startswith(os.environ["TOKENIZER_DIR"])
