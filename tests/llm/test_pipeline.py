"""Every stage of the corpus pipeline on odd rows: none may vanish or multiply."""

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, `key` string, copies int"


def _text(seed: int, words: int = 60) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 9973}x" for i in range(words))


def _row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""), 0.5, None, "k", 7)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels: two toxic texts, which share an invented insult, and two clean ones."""
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(101, 1, 1), (102, 1, 1), (103, 1, 0), (104, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{base}/labels.parquet")
    return base


def _texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_toxic_rows_go_and_all_others_stay(spark, folder):
    insult = "zzgrobnak "
    toxic = [_row(101, insult + _text(1)), _row(102, _text(2) + " " + insult), _row(None, insult + _text(3))]
    clean = [_row(103, _text(1)), _row(104, _text(2)), _row(None, _text(1)), _row(103, _text(1)), _row(5, None), _row(6, "")]
    docs = spark.createDataFrame(toxic + clean, SCHEMA)
    left = cp.drop_toxic(spark, docs, folder)
    assert left.schema == docs.schema
    assert _texts(left) == sorted(((r[0], r[1]) for r in clean), key=str)


def test_one_of_each_group_stays(spark, folder):
    rows = [_row(1, _text(1)), _row(1, _text(1)), _row(None, _text(1)), _row(None, _text(2)), _row(None, _text(2)),
            _row(2, _text(3)), _row(2, _text(4)), _row(3, None), _row(3, None), _row(None, " ")]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = cp.keep_one_of_near_duplicates(spark, docs, folder)
    assert left.columns == docs.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted(["", "", " ", *map(_text, (1, 2, 3, 4))])


def test_passages_are_cut_and_rows_stay(spark, folder):
    shared = _text(9)
    rows = [_row(1, "one " + shared), _row(None, "two " + shared), _row(None, "short"), _row(None, "short"), _row(4, None), _row(4, "é")]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = cp.cut_repeated_passages(spark, docs, folder)
    assert left.columns == docs.columns
    assert _texts(left) == sorted([(1, "one"), (None, "two"), (None, "short"), (None, "short"), (4, ""), (4, "é")], key=str)
    assert all(r.n_chars == len(r.text) and r.copies == 7 for r in left.collect())


def test_mix_takes_rows_without_id(spark, folder):
    rows = [_row(None if i % 2 else i, _text(i), "ab"[i % 2]) for i in range(40)] + [_row(7, None), _row(None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = cp.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns
    taken = {s: sum(len(r.text.split()) for r in mixed.collect() if r.source == s) for s in "ab"}
    assert abs(taken["a"] - 800) <= 60 and abs(taken["b"] - 1600) <= 60
    assert _texts(mixed) == _texts(cp.mix_to_weights(spark, docs.repartition(3), folder))


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in cp.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
