"""Phrases against counting all of them in plain Python; all texts are made up."""

import random
import re
from collections import Counter

import pytest

from tallyhook.llm.phrase_trie import PhraseTrie
from tallyhook.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, longest, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[k:k + n])) for k in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    hidden = {(lang, p[i:j]) for (lang, p), a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and counts[lang, p[i:j]] <= a}
    out = {}
    for (lang, p), a in found.items():
        if (lang, p) not in hidden:
            n = totals[lang]
            score, _, left, right = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                                        for k in range(1, len(p)))
            out.setdefault(lang, []).append((" ".join(p), a, left, right, n, score))
    return [(lang, rank, *row) for lang, rows in out.items()
            for rank, row in enumerate(sorted(rows, key=lambda r: (-r[5], -r[1], r[0].encode()))[:top], 1)]


@pytest.mark.parametrize("longest,top", [(5, 2000), (3, 7), (2, 2000)])
def test_equals_counting_all_phrases(spark, longest, top):
    rng = random.Random(longest)
    words, marks = ["New", "york", "Ümlaut", "é", "of", "THE", "a\x00b", "x-y", "state"], [" ", " ", " ", "\t ", ", ", ".", "\n", "\r\n", "! "]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += ["the state of new york city hall"] * 30 + ["again and again " * 3000, None, "", " \n", "...", "one"]
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in texts]
    docs = spark.createDataFrame([(*r, "w", 1) for r in rows], "text string, lang string, phrase string, count long").repartition(3)
    got = collocations(docs, min_count=6, longest=longest, top=top)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected(rows, 6, longest, top))
    assert collocations(docs.limit(0)).count() == 0


def test_trie_bursts_and_spills_whole_subtrees():
    rng, trie, want, got = random.Random(1), PhraseTrie(depth=3, burst=10, room=200), Counter(), Counter()
    for _ in range(20_000):
        phrase = tuple(rng.choice("aaabcdef") for _ in range(rng.randint(4, 6)))
        trie.add(phrase, 2)
        want[phrase] += 2
        if trie.size > trie.room:
            run = list(trie.spill(100))
            assert trie.size <= 100 and run
            assert not {p[0] for p in run} & set(trie.root)
            got.update({(word, *text.split()): count for word, text, count in run})
    for word, text, count in trie.spill():
        got[word, *text.split()] += count
    assert got == want and not trie.size
