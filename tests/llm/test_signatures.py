"""Near-duplicate search: signatures, column blocks and session settings."""

import numpy as np
import pytest

from capstan.llm import ngram_join
from capstan.llm.ngram_join import linked_documents, signatures
from capstan.llm.running import STEPWISE, stepwise


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(3)
    common = np.append(np.sort(rng.integers(0, 2**63, 300, dtype=np.uint64)), np.uint64(2**64 - 1))
    for _ in range(2000):
        size = int(rng.integers(1, 400))
        # From no common n-gram to nothing else.
        shared = rng.choice(common[:-1], min(300, int(size * rng.choice([0, 0.3, 0.9, 1]))), replace=False)
        own = rng.integers(0, 2**63, size - len(shared), dtype=np.uint64)
        a = np.unique(np.concatenate([shared, own]))
        # The largest number of members that a linked set may lack.
        lost = len(a) * (100 - percent) // 100
        b = np.sort(rng.permutation(a)[lost:]) if rng.random() < 0.5 else a[lost:]
        assert 100 * len(b) >= percent * len(a)
        assert np.intersect1d(signatures(a, percent, common), signatures(b, percent, common)).size


def test_overlaps_add_up_over_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 900, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, rng.integers(1, 600))) for _ in range(60)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    other = ~np.eye(len(sets), dtype=bool)
    for block in (ngram_join.BLOCK_NGRAMS, 1000):
        monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
        assert (ngram_join.overlaps(sets) == expected)[other].all()


def test_stepwise_settings_end_with_the_job(spark):
    """Near-duplicate search changes session settings only while it runs, also when it fails."""
    before = {key: spark.conf.get(key, None) for key in STEPWISE}
    with pytest.raises(ValueError), stepwise(spark):
        assert {key: spark.conf.get(key) for key in STEPWISE} == STEPWISE
        raise ValueError
    assert {key: spark.conf.get(key, None) for key in STEPWISE} == before
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, None)], "doc_id long, text string")
    linked = linked_documents(docs)
    rows = sorted(map(tuple, linked.collect()))
    assert rows == [(1, 4, 1), (2, 4, 1), (3, 0, 3)]
    assert sorted(map(tuple, linked.collect())) == rows
    assert {key: spark.conf.get(key, None) for key in STEPWISE} == before
