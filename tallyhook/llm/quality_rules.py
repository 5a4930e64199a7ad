"""Quality rules whose cutoffs are chosen by a bound on wrongly rejected texts.

Each rule looks at a rate of something: symbols, repeated lines, repeated words,
capitals.  The highest weighted rate of a text is its severity, and labelled texts
decide how high that may be.  For every language, cutoffs are tried from the loosest
one down, as long as an exact binomial test shows that fewer than the allowed share of
good texts lie above.  In this fixed order the first failure ends the search, so that
only the languages share the test's error, not the cutoffs.  Languages with too few
good labelled texts for any cutoff take that of all languages together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhook.session import materialize
from tallyhook.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STEPS = 20
#: Each rule's part, whole and weight: a fifth of symbols is as bad as nothing but capitals or copies.
RULES = (("n_symbols", "word_chars", 5), ("n_dup_lines", "n_lines", 1), ("n_repeat_words", "n_words", 1), ("n_capitals", "word_chars", 1))


def _without(text: str, letters: str) -> Column:
    return F.char_length(F.translate(text, letters, ""))


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts of every whole text, beside doc_id and lang.

    n_words, word_chars (characters in words), n_symbols, n_capitals (A-Z),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words (words in runs of three that the text has twice or more).
    """
    text = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"),
                            F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, SPACE, "") != "")
    counted = text.select(
        "doc_id", "lang", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"),
        _without("text", SPACE).alias("word_chars"), (size - _without("text", SYMBOLS)).alias("n_symbols"),
        (size - _without("text", CAPITALS)).alias("n_capitals"), lines.alias("lines"))
    run = lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    runs = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), run)
    measures = ["doc_id", "lang", "word_chars", "n_symbols", "n_capitals", "n_words", "n_lines", "n_dup_lines"]
    counted = counted.select(
        *measures[:5], F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.sort_array(runs).alias("runs"))
    same = lambda x, i: x["hash"].eqNullSafe(F.get("runs", i)["hash"])
    again = F.filter("runs", lambda x, i: ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))) | same(x, i + 1))
    counted = counted.select(*measures, F.sort_array(F.transform(again, lambda x: x["at"])).alias("at"))
    covered = F.transform("at", lambda x, i: F.least(F.coalesce(F.get("at", i + 1) - x, F.lit(3)), F.lit(3)))
    repeated = F.aggregate(covered, F.lit(0), lambda total, x: total + x)
    return counted.select("doc_id", "lang", *(F.col(c).cast("long").alias(c) for c in measures[2:]),
                          repeated.cast("long").alias("n_repeat_words"))


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def severity() -> Column:
    """A text's highest weighted rate in steps of 1 / ``STEPS``, from 0 to ``STEPS``."""
    step = lambda part, whole, weight: F.when(F.col(whole) > 0, F.floor(STEPS * weight * F.col(part) / F.col(whole))).otherwise(0)
    return F.least(F.greatest(*(step(*rule) for rule in RULES)), F.lit(STEPS)).cast("int")


def at_most(x: Column, n: Column, p: float) -> Column:
    """The chance of at most ``x`` hits in ``n`` trials of chance ``p``; for ``x`` below ``n p``."""
    logs = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(x, F.lit(1))), F.lit(0.0),
                       lambda total, i: total + F.when(x > 0, F.log((n - i + 1) / i)).otherwise(0.0))
    top = F.exp(logs + x * F.log(F.lit(p)) + (n - x) * F.log(F.lit(1 - p)))
    start = F.struct(top.alias("term"), top.alias("total"))

    def lower(state, i):
        term = state["term"] * F.when(i <= x, (x - i + 1) / (n - x + i) * ((1 - p) / p)).otherwise(0.0)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(x, F.lit(1))), start, lower)["total"]


def severity_cutoffs(measures: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """lang, enough and the lowest safe ``cutoff`` (null: none): texts of a higher severity are rejected.

    The row without lang is for all languages together, and ``enough`` tells whether a
    language has the labels to be judged alone.  With a chance of at least ``1 - error``,
    neither such a language nor all together lose more than a share of ``allowed`` of
    their good texts to the cutoffs, beside those that fail anyway (base_failed).
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    judged = measures.join(good, "doc_id").select(
        F.explode(F.array("lang", F.lit(None))).alias("lang"), F.when(_base_failed(), 0).otherwise(severity()).alias("severity"))
    seen = judged.groupBy("lang").agg(F.array(*(F.count_if(F.col("severity") > s) for s in range(STEPS))).alias("above"), F.count("*").alias("n"))
    level = seen.agg((error / F.greatest(F.count("*"), F.lit(1))).alias("level"))  # one row
    tried = seen.select("lang", "n", F.posexplode("above").alias("cutoff", "above")).join(F.broadcast(level))
    safe = F.when(F.col("above") < F.col("n") * allowed, at_most(F.col("above"), F.col("n"), allowed)).otherwise(1.0)
    return tried.groupBy("lang").agg(F.min(F.when(safe <= F.col("level"), F.col("cutoff"))).alias("cutoff"),
                                     F.max(F.pow(F.lit(1 - allowed), "n") <= F.col("level")).alias("enough"))


def apply_quality_rules(documents: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measure every text and decide whether it is kept.

    ``documents`` has doc_id, lang and text, ``labels`` doc_id and quality (1 is
    good); other columns are ignored.  Returns the measures of ``text_measures``,
    base_failed (under 50 words, or over half of them in repeated runs) and kept:
    not base_failed and no more severe than the cutoff of its language.

    Null and empty texts have no words and fail.  Null languages are one language.
    Repeated rows are judged alike; a repeated label counts once.
    """
    measures = materialize(text_measures(documents), "measures")
    cutoffs = materialize(severity_cutoffs(measures, labels, allowed, error), "cutoffs")
    own, pooled = cutoffs.filter("lang is not null and enough"), cutoffs.filter("lang is null").agg(F.max("cutoff").alias("pooled"))
    cutoff = F.when(F.col("enough"), F.col("cutoff")).otherwise(F.col("pooled"))
    return (measures.join(F.broadcast(own), "lang", "left").join(F.broadcast(pooled)).withColumn("base_failed", _base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(severity() > cutoff, F.lit(False))).drop("cutoff", "enough", "pooled"))


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all stored documents by rules fitted on the labelled ones."""
    judged = apply_quality_rules(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
