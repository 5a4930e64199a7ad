"""Spelling variants of words, found over sorted permuterm rotations.

Every word ends in a terminator and is written in all its rotations, so that any
of its letters comes last once.  Without that last letter, the rotation is what all
words share that have another letter there; the rotations of a word that lacks the
letter altogether are this same string as a whole.  Sorted by it, all words that
differ in just this place stand side by side, however long the words are and
wherever the place is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhook.session import materialize

LETTERS = "[a-zÀ-ÿ]+"
TERMINATOR = "$"


def lower_ascii(text: str | Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(documents: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Words of Latin letters in column ``text``, and how often each occurs (``word``, ``n``).

    Words of fewer than ``min_letters`` letters or ``min_count`` occurrences are left out.
    """
    words = documents.select(F.explode(F.regexp_extract_all(lower_ascii("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.filter(F.char_length("word") >= min_letters)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of every word of ``words``: ``gap`` (its text), ``word``, ``n``, ``whole`` and ``last_of_run``.

    ``whole`` marks a full rotation; others lack their last letter.  Deleting any letter of a run
    such as "ll" gives the same word, so only the run's last letter is marked ``last_of_run``.
    """
    length = F.char_length("word")
    twice = F.concat("word", F.lit(TERMINATOR), "word", F.lit(TERMINATOR))
    letter_after = F.substring("twice", F.col("at") + 2, F.lit(1))
    spread = words.select("word", "n", twice.alias("twice"), F.explode(F.sequence(F.lit(0), length)).alias("at"))
    whole = spread.select(F.substring("twice", F.col("at") + 1, length + 1).alias("gap"), "word", "n",
                          F.lit(True).alias("whole"), F.lit(False).alias("last_of_run"))
    cut = spread.filter(F.col("at") < length).select(
        F.substring("twice", F.col("at") + 2, length).alias("gap"), "word", "n", F.lit(False).alias("whole"),
        (F.substring("twice", F.col("at") + 1, F.lit(1)) != letter_after).alias("last_of_run"))
    return whole.union(cut)


def nearest_words(words: DataFrame) -> DataFrame:
    """For every word with near words, their number ``n_near`` and the most frequent (``near``, ``near_n``).

    Near words differ by one letter inserted, deleted or replaced.  Of equally frequent ones the
    smallest in code-point order counts.  No more words than the alphabet has letters can share a
    gap, and each is handed its best neighbour in one pass over the sorted rotations, so no pairs are made.
    """
    gap = Window.partitionBy("gap")
    ranked = gap.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct((-F.col("n")).alias("minus_n"), "word")
    cut, whole, deletable = (F.sum(F.col(c).cast("int")).over(gap) for c in ("cut", "whole", "last_of_run"))
    scanned = rotations(words).withColumn("cut", ~F.col("whole")).select(
        "word", F.first(best).over(ranked).alias("first"), F.nth_value(best, 2).over(ranked).alias("second"),
        F.when(F.col("whole"), deletable).otherwise(cut - 1 + F.when(F.col("last_of_run"), whole).otherwise(0)).alias("met"))
    return (scanned.filter("second is not null")
            .groupBy("word").agg(F.sum("met").alias("n_near"),
                                 F.min(F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.minus_n")).alias("near_n")))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Lead rare spellings to the usual ones.

    ``words`` has distinct ``word`` and ``n``; other columns are ignored, and so are rows without a
    word or a number.  A word's ``form`` is its most frequent near word, if that is at least ``times``
    as frequent as itself; ``root`` is where following forms ends, the word itself if it has none.
    Returns word, form, root, n, n_near and form_n for every word.  ``times`` must be above 1, so
    that forms cannot lead in a circle.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    words = materialize(words.filter("word is not null and n is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    is_form = F.col("near_n") >= times * F.col("n")
    found = materialize(
        words.join(nearest_words(words), "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round follows twice as many forms as the one before.
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
