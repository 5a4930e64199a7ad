"""Corpus operators on small rows against brute force, exact round trips and held-out labels.

All texts and pages below are made up for the tests.
"""

import base64
import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from tallyhook.llm import (main_text, mixing, near_duplicates, packing, page_blocks, quality_classifier, quality_rules,
                           repeated_passages, run_merge, toxicity, web_archive)
from tallyhook.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, s0 string, key string, doc string"


def prose(rng, n):
    return " ".join("".join(rng.choice(["an", "the", "er", "in", "on", "st", "é", "ou"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose with exact, near and nested copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    base = [prose(rng, rng.randint(60, 220)) for _ in range(40)]
    passage = prose(rng, 60)
    near = []
    for k in range(30):
        words = base[k % 3].split()
        words[rng.randrange(len(words))] = "other"
        near.append(" ".join(words))
    texts = base + near + [base[5]] * 12 + [f"{prose(rng, 20)} {passage} {prose(rng, 30)}" for _ in range(10)]
    texts += [None, "", "  \n\t ", "one", "One", "two words", "x" * 30_000, "a b c " * 400, "é" * 150, "a\x00b c d", "  lead and  gaps \n\n here "]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), 0, "s0", "key", "doc") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicates_match_brute_force(docs, rows):
    for n, percent in ((3, 85), (5, 80)):
        sets = {}
        for i, text, *_ in rows:
            words = (text or "").translate({k: k + 32 for k in range(65, 91)}).encode().split()
            runs = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}
            sets[i] = runs or ({tuple(words)} if words else set())
        root = {i: i for i in sets}

        def find(i):
            while root[i] != i:
                i = root[i]
            return i
        for a in sets:
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, n, percent).collect()}
        assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_lookup_covers_every_error_pattern():
    for bound in (5, 16, 23, 40):
        masks = near_duplicates.chunk_masks(bound)
        rng = random.Random(bound)
        for _ in range(300):
            wrong = collections.defaultdict(int)
            for value in rng.sample(range(near_duplicates.VALUES), bound):
                wrong[value // near_duplicates.LANES] |= 1 << near_duplicates.BITS * (value % near_duplicates.LANES)
            assert any(wrong[chunk] & mask == 0 for chunk, mask in masks)


def test_components(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(7, 9), (9, 3), (3, 3), (None, 1), (100, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 20 for i in range(20, 41)}, **{i: 3 for i in (3, 7, 9, 100)}}


def test_repeated_passages_match_brute_force(docs, rows):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    seen = collections.Counter(d[p:p + 200] for d in data.values() for p in range(len(d) - 199))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert len(got) == len(data)
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 199):
            if seen[d[p:p + 200]] > 1:
                gone[p:p + 200] = True
        left = bytes(b for b, g in zip(d, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(d), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()), i


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab\x00", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 60))) for _ in range(7)]
    merged = list(run_merge.merge_runs([run_merge.front_code(r) for r in runs]))
    strings = [m[3] for m in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert [m[2] for m in merged] == run_merge.front_code(strings)[0]


def test_quality_measures_and_cutoffs(spark, docs, rows):
    labels = spark.createDataFrame([(0, 1), (1, 1), (1, 1), (2, 0), (None, 1)], "doc_id long, quality int")
    for r in quality_rules.apply_quality_rules(docs, labels).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {p + k for p in range(len(words) - 2) if runs[tuple(words[p:p + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and r.kept == (not r.base_failed)


def test_few_labels_suffice_for_cutoffs(spark):
    rng = random.Random(8)
    junk = lambda: " ".join(w + "#" * (k % 3 == 0) for k, w in enumerate(prose(rng, 80).split()))
    texts = [("en", prose(rng, 80)) for _ in range(240)] + [("de", prose(rng, 80)) for _ in range(20)]
    bad = [(lang, junk()) for lang in ("en", "de", "fr", None)]  # en alone has enough labels, fr and null have none
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(texts + bad)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(len(texts))], "doc_id long, quality int")
    judged = quality_rules.apply_quality_rules(docs, labels).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(len(texts))) and not any(r.base_failed for r in judged)


def test_binomial_bound(spark):
    from pyspark.sql import functions as F
    cases = [(0, 400), (3, 900), (12, 3000)]
    got = spark.createDataFrame(cases, "x long, n long").select("x", "n", quality_rules.at_most(F.col("x"), F.col("n"), 0.01).alias("p")).collect()
    for r in got:
        assert r.p == pytest.approx(sum(math.comb(r.n, k) * 0.01**k * 0.99 ** (r.n - k) for k in range(r.x + 1)), rel=1e-9)


def test_mix_meets_targets(spark, docs, rows):
    rng = random.Random(9)
    many = rows + [(1000 + i, prose(rng, rng.randint(1, 60)), "en", rng.choice("abc"), 0, "", "", "") for i in range(1500)]
    got = mixing.mix_sources(spark.createDataFrame(many, SCHEMA)).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in many}
    assert {r.doc_id: r.size for r in got} == sizes and len(got) == len(many)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(sizes.values()))
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken == r.size * r.copies and r.copies <= 3 for r in own)


def test_packing_keeps_every_token(spark, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = rows + [(1000, "one  <|endoftext|> two<|endoftext|>", None, None, 0, "", "", "")]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    per_doc, per_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        per_doc[r.doc_id].append(r)
        per_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        pieces = sorted(per_doc[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 1024 for r in pieces[1:])
    for places in per_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "http://a", "<p>é</p>"), (1, "http://b\r\nX: y", "<p>é</p>"), (2, None, None), (5, "u", ""), (None, "n", "z"), (7, "u", "é" * 5000)]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = {r.page_id: r for r in web_archive.read_archive(spark, str(tmp_path / "a")).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert bytes(got[i].payload) == body and got[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert bytes(got[i].record).endswith((body if got[i].record_type == "response" else b"") + b"\r\n\r\n")
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 1, 5: 2}
    assert b"\r\nX: y" not in bytes(got[1].record)


def test_labeller_on_unseen_pages(spark):
    labeller, features, rng = main_text.train_labeller(), page_blocks.Features(), np.random.default_rng(77)
    right = total = 0
    for _ in range(200):
        html, labels = page_blocks.made_up_page(rng)
        blocks = page_blocks.page_blocks(html)
        assert len(blocks) == len(labels)
        if blocks:
            right += (labeller.main_blocks([features.of(blocks)])[0] == np.array(labels)).sum()
            total += len(labels)
    assert right / total > 0.93
    page = ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First  <b>line\n</b>here.<p>Second line of it.</article>"
            "<footer>&copy; site</footer>")
    got = main_text.extract_main_text(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string"), labeller)
    assert {r.page_id: r.text for r in got.collect()} == {1: "A & B\nFirst line here.\nSecond line of it.", 2: "", 3: ""}


def test_held_out_toxicity_and_quality(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    held = [r for r in toxicity.toxicity_job(spark, base).collect() if r.held_out and r.doc_id in labels]
    found = [r.predicted for r in held if labels[r.doc_id].toxic]
    clean = [r.predicted for r in held if not labels[r.doc_id].toxic]
    # Some insults in this small table look like ordinary words; with more labels more are found.
    assert sum(found) / len(found) > 0.75 and sum(clean) / len(clean) < 0.05
    judged = quality_classifier.classify_quality(
        spark.read.parquet(f"{base}/documents.parquet"),
        spark.read.parquet(f"{base}/labels.parquet").filter("doc_id % 3 > 0")).collect()
    held = [r.kept == bool(labels[r.doc_id].quality) for r in judged if r.doc_id in labels and r.doc_id % 3 == 0]
    assert sum(held) / len(held) > 0.97
