"""Document quality from its text and from where it comes, by hierarchical empirical Bayes.

A logistic classifier reads surface rates of the text.  Its verdicts, or labels where
there are any, are gathered by site and by section of a site.  How much sections
differ within sites, and sites among each other, sets how far a sparse one is drawn
towards the level above.  The section's estimate then serves as the prior of each of
its documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.session import materialize
from tallyhook.sources.tables import read_table


def surface_rates(text: Column) -> dict[str, Column]:
    """Rates from 0 to 1 that tell written text from junk."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text)
    words, lines = F.split(text, " "), F.split(text, "\n")
    share = lambda letters: (size - F.char_length(F.translate(text, letters, ""))) / F.greatest(size, F.lit(1))
    steep = lambda rate: rate / (rate + 0.02)
    return {
        "symbols": steep(share("#*$%&<>")), "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "exclaims": steep(share("!")),
        "bars": steep(share("|")), "digits": share("0123456789"),
        "repeats": 1 - F.size(F.array_distinct(words)) / F.size(words),
        "lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines), "short": 1 / (1 + size / 200),
    }


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 25, penalty: float = 1e-2) -> np.ndarray:
    """Weights and, last, the offset of a logistic regression by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """How many documents the level above counts for, by how far group means spread beyond chance.

    ``groups`` has n, good (their sum of qualities) and above (the mean of the level above).
    """
    mean, noise = F.col("good") / F.col("n"), F.col("above") * (1 - F.col("above"))
    row = groups.agg(F.avg(noise), F.avg((mean - F.col("above")) ** 2 - noise / F.col("n"))).first()
    chance, spread = row[0] or 0.0, row[1] or 0.0
    return float(min(1e6, max(1.0, chance / spread - 1))) if spread > 0 else 1e6


def classify_quality(documents: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                     least: float = 0.5, most: int = 20_000) -> DataFrame:
    """The chance that each document is good, given its text and its section of its site.

    ``documents`` has doc_id, text and the columns named ``site`` and ``section``;
    ``labels`` has doc_id and quality (1 is good).  The classifier is fitted on up
    to ``most`` labelled documents, taken by a hash of doc_id; everything else
    counts all documents.  Returns doc_id, text_score (from the text alone),
    site_quality, section_quality, quality and kept (quality of ``least`` or more).

    Null and empty texts are judged as very short ones.  Null sites and sections
    are groups of their own.  Repeated rows count each.  Without good or without
    bad labels texts tell nothing and every score is the labels' mean.
    """
    rates = surface_rates(F.col("text"))
    measured = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(site).cast("string").alias("site"),
                                            F.col(section).cast("string").alias("section"), *(c.alias(k) for k, c in rates.items())), "rates")
    labels = labels.filter("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("label"))
    labelled = measured.join(labels, "doc_id", "left")
    usable, order = labelled.filter("label is not null"), F.xxhash64("doc_id")
    # Hashes are even, so twice the share wanted holds enough rows, and no partition sends more than its part of them.
    highest = min(2**63 - 1, int(2**64 * 2 * most / max(1, usable.count())) - 2**63)
    sample = usable.filter(order <= F.lit(highest)).orderBy(order).limit(most).select("label", *rates).collect()
    data = np.array([list(r) for r in sample], float).reshape(-1, len(rates) + 1)
    mean = float(data[:, 0].mean()) if len(data) else 0.5
    weights = fit_logistic(data[:, 1:], data[:, 0]) if 0 < mean < 1 else np.append(np.zeros(len(rates)), 30.0 * (2 * mean - 1))
    text_odds = sum((F.col(k) * float(w) for k, w in zip(rates, weights)), F.lit(float(weights[-1])))

    scored = labelled.select("doc_id", F.coalesce("site", F.lit("")).alias("site"), F.coalesce("section", F.lit("")).alias("section"),
                             "label", text_odds.alias("odds")).withColumn("text_score", 1 / (1 + F.exp(-F.col("odds"))))
    observed = F.coalesce(F.col("label").cast("double"), "text_score")
    sections = materialize(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(observed).alias("good")), "sections")
    total = sections.agg(F.sum("good"), F.sum("n")).first()
    overall = (total[0] or 0.0) / (total[1] or 1)
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("above", F.lit(overall))
    drawn = _strength(sites)
    sites = sites.select("site", ((F.col("good") + drawn * F.col("above")) / (F.col("n") + drawn)).alias("above"))
    sections = sections.join(sites, "site")
    drawn = _strength(sections)
    sections = sections.select("site", "section", F.col("above").alias("site_quality"),
                               ((F.col("good") + drawn * F.col("above")) / (F.col("n") + drawn)).alias("section_quality"))
    odds = F.col("odds") + _log_odds(F.col("section_quality")) - _log_odds(F.lit(mean))
    return (scored.join(sections, ["site", "section"])
            .select("doc_id", "text_score", "site_quality", "section_quality", (1 / (1 + F.exp(-odds))).alias("quality"))
            .withColumn("kept", F.col("quality") >= least))


def quality_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all stored documents; a site is a source, and its sections are its languages."""
    return classify_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
