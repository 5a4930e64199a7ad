"""The Jaccard join against comparing all pairs; all texts are made up."""

import random

import numpy as np
import pytest

from tallyhook.llm import regions
from tallyhook.llm.jaccard_join import similar_documents
from tallyhook.llm.regions import similar_sets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def roots(sets, percent):
    """The smallest position each set can reach over links."""
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[k]:
                low, high = sorted((root[i], root[k]))
                root = [low if r == high else r for r in root]
    return root


def shingles(text, n):
    words = (text or "").translate(LOWER).encode().split()
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def made_up_texts(rng):
    vocabulary = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 6))) for _ in range(900)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 150))] for _ in range(40)]
    texts = [" ".join(words) for words in base]
    for _ in range(160):  # near copies, mostly of one text
        words = list(base[rng.choice([0, 0, 0, 1, 2, 3])])
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    return texts + [texts[3]] * 20 + [texts[0].upper(), None, "", " \n", "one", "One", "two words", "a b c " * 900, "x" * 20_000]


@pytest.mark.parametrize("n,percent,block", [(3, 90, None), (3, 90, 16), (5, 80, None)])
def test_equals_comparing_all_pairs(spark, monkeypatch, n, percent, block):
    if block:
        monkeypatch.setattr(regions, "BLOCK_DOCUMENTS", block)
    texts = made_up_texts(random.Random(percent))
    want = roots([shingles(t, n) for t in texts], percent)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, node int, region string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent).collect()}
    assert got == {i: (len(shingles(t, n)), want[i]) for i, t in enumerate(texts)}


def test_odd_ids_and_empty_table(spark):
    text = "one two three four five"
    rows = [(None, text), (7, text), (7, text), (9, text), (9, "else"), (None, "alone here"), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(repr, map(tuple, similar_documents(docs, 3, 90).collect())))
    assert got == sorted(map(repr, [(None, 3, 7), (7, 3, 7), (7, 3, 7), (9, 3, 7), (9, 1, 9), (None, 1, None), (None, 0, None), (3, 0, 3)]))
    assert similar_documents(docs.limit(0), 3, 90).count() == 0


@pytest.mark.parametrize("percent", [60, 90])
def test_pivots_lose_no_link(percent):
    rng = np.random.default_rng(percent)
    centres = [rng.choice(5000, 40, replace=False) for _ in range(12)]
    sets = []
    for _ in range(400):
        own = set(centres[rng.integers(12)].tolist())
        for _ in range(rng.integers(0, 5)):
            own.discard(int(rng.choice(list(own))))
            own.add(int(rng.integers(5000)))
        sets.append(own)
    links = similar_sets(np.concatenate([sorted(s) for s in sets]), np.repeat(np.arange(400), [len(s) for s in sets]), percent, leaf=20)
    root = list(range(400))
    for a, b in links:
        assert 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        low, high = sorted((root[a], root[b]))
        assert low != high
        root = [low if r == high else r for r in root]
    assert root == roots(sets, percent)
