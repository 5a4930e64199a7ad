"""Spelling variants against a plain search for words one letter apart."""

import random
from collections import Counter

from tallyhook.llm.spelling_variants import count_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= 2 * n else None, n, len(others))

    def root(word):
        while found[word][0]:
            word = found[word][0]
        return word

    return {(w, form, root(w), n, met, counts.get(form)) for w, (form, n, met) in found.items()}


def test_equals_comparing_all_words(spark):
    # Made-up words of few letters, so that runs of one letter and ties are common.
    rng = random.Random(5)
    counts = {"".join(rng.choice("abßé") for _ in range(rng.randint(1, 7))): rng.choice([1, 2, 2, 4, 9, 30]) for _ in range(500)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(words).collect()} == expected(counts)


def test_forms_lead_on_to_a_root(spark):
    chain = {"lettre": 64, "letre": 32, "letr": 16, "etr": 8, "tr": 4, "t": 2, "zzzzzz": 1}
    got = {r.word: r.root for r in spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert got == {**dict.fromkeys(chain, "lettre"), "zzzzzz": "zzzzzz"}


def test_counts_words_of_odd_texts(spark):
    texts = [None, "", "  ", "Élan-Vital élan VITAL vital", "vital " * 1000, "ab1cd"]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    want = Counter({"vital": 1003})
    assert {r.word: r.n for r in count_words(rows).collect()} == want
    assert spelling_variants(count_words(rows.limit(0))).count() == 0


def test_ignores_rows_without_word_and_other_columns(spark):
    rows = spark.createDataFrame([("lange", 3, "a"), ("lanke", 9, "b"), (None, 5, "c"), ("lanze", None, None)], "word string, n long, form string")
    assert {tuple(r) for r in spelling_variants(rows).collect()} == {("lange", "lanke", "lanke", 3, 1, 9), ("lanke", None, "lanke", 9, 1, None)}
