"""Toxic documents by a subsequence-kernel support vector machine on their words.

Two words are alike as far as they share subsequences of three letters, each
weighing less the more letters lie between (``DECAY`` a letter, at most ``SPAN``
letters in all).  An insult with letters put in or left out is thus still close to
the plain one.  Nyström landmarks, words of the labelled texts, turn the kernel into
a linear machine, whose weights fold into one table of three-letter values: scoring
a word is a sum of look-ups.

Labels mark whole texts, of which most words are harmless.  Training starts from the
words that only toxic texts have and narrows them to each text's worst few.  It looks
at up to ``MOST_WORDS`` words of each kind: the most frequent suspects, and harmless
ones drawn at random.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyhook.sources.tables import read_table

LETTERS, SPAN, DECAY, WIDTH, WORST, THRESHOLD = 41, 8, 0.6, 24, 3, 0.3
MOST_WORDS = 8_000
TRIPLES = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
_NORMS = np.sqrt([max(1e-9, sum(DECAY ** (2 * k) * max(0, n - k) for _, k in TRIPLES)) for n in range(WIDTH + 1)])
#: Digits and signs that stand for letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_OTHER = re.compile(r"[^\w\n]+|[\d_]+")


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's letters, and a mark at both ends, as small numbers; a long word takes several overlapping rows.

    Returns the rows and the word of each.  Characters other than letters are left out.
    """
    plain = _OTHER.sub("", "\n".join(words).lower().translate(LOOKALIKES)).split("\n")
    plain = [f"^{w}^" for w in plain]
    of = np.arange(len(words))
    if any(len(w) > WIDTH for w in plain):
        parts = [(i, w[k:k + WIDTH]) for i, w in enumerate(plain) for k in range(0, max(1, len(w) - WIDTH // 2), WIDTH // 2)]
        of, plain = np.array([i for i, _ in parts]), [w for _, w in parts]
    points = np.array(plain, f"U{WIDTH}").view(np.uint32).reshape(len(plain), WIDTH).astype(np.int64)
    latin = (points >= 97) & (points <= 122)
    return np.select([latin, points == ord("^"), points > 0], [points - 96, 40, 27 + points % 13]), of


def kernel_sums(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each word, its subsequences' ``values`` (one row each) summed by weight, for its length."""
    total = np.zeros((len(codes), *values.shape[1:]), np.float32)
    for j, k in TRIPLES:
        for i in range(WIDTH - k):
            rows = np.flatnonzero(codes[:, i + k])
            if not len(rows):
                break
            at = (codes[rows, i] * LETTERS + codes[rows, i + j]) * LETTERS + codes[rows, i + k]
            total[rows] += np.float32(DECAY**k) * values[at]
    norms = _NORMS[(codes > 0).sum(1)].astype(np.float32)
    return total / norms.reshape(-1, *[1] * (total.ndim - 1))


def _subsequences(codes: np.ndarray) -> np.ndarray:
    """The landmarks' own subsequence weights, one column a landmark."""
    out = np.zeros((LETTERS**3, len(codes)), np.float32)
    for row, code in enumerate(codes):
        n = int((code > 0).sum())
        for j, k in TRIPLES:
            i = np.arange(max(0, n - k))
            np.add.at(out[:, row], (code[i] * LETTERS + code[i + j]) * LETTERS + code[i + k], DECAY**k / _NORMS[n])
    return out


def _hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; the last weight is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    weight = weight / np.where(y > 0, weight[y > 0].sum(), weight[y < 0].sum())
    rate = 1 / (4 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + penalty)
    for _ in range(steps):
        ahead = w + 0.9 * speed
        short = np.maximum(0, 1 - y * (x @ ahead))
        speed = 0.9 * speed - rate * (penalty * ahead - 2 * x.T @ (weight * short * y))
        w = w + speed
    return w


class ToxicWords:
    """The trained machine: ``values`` of three-letter subsequences, and how a text's score follows."""

    def __init__(self, texts: list[str], toxic: list[int], landmarks: int = 64, seed: int = 1):
        self.values, self.offset, self.slope, self.middle = np.zeros(LETTERS**3, np.float32), -1.0, 0.0, 0.0
        words = [set(t.lower().split()) for t in texts]
        bad = [w for w, y in zip(words, toxic) if y]
        clean = sorted(set().union(*(w for w, y in zip(words, toxic) if not y)))
        if not bad or not clean:
            return
        random, known = np.random.default_rng(seed), set(clean)
        bad = [sorted(w - known) for w in bad]
        counts = Counter(x for w in bad for x in w)
        harmless = [clean[i] for i in random.permutation(len(clean))[:MOST_WORDS]]
        for _ in range(4):
            suspects = [w for w, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:MOST_WORDS]]
            if not suspects:
                break
            half = landmarks // 2
            marks = suspects[:half] + harmless[:half]
            own = _subsequences(letter_codes([w[:WIDTH] for w in marks])[0])
            scale, axes = np.linalg.eigh((own.T @ own).astype(float))
            root = axes[:, scale > 1e-4] / np.sqrt(scale[scale > 1e-4])
            codes, of = letter_codes(suspects + harmless)
            y = np.where(of < len(suspects), 1.0, -1.0)
            weight = np.array([counts[w] for w in suspects] + [1] * len(harmless), float)[of]
            w = _hinge(kernel_sums(codes, own) @ root, y, weight)
            self.values, self.offset = (own @ (root @ w[:-1])).astype(np.float32), float(w[-1])
            score = self.of_words(list({x for w in bad for x in w}))
            counts = Counter(x for w in bad for x in sorted(w, key=lambda x: (-score[x], x))[:WORST])
        self._calibrate(np.array(self.worst(texts, {})), np.array(toxic, float))

    def of_words(self, words: list[str]) -> dict[str, float]:
        """The margin of each word, the highest of its parts for a long one."""
        codes, of = letter_codes(words)
        out = np.full(len(words), -np.inf, np.float32)
        np.maximum.at(out, of, kernel_sums(codes, self.values) + np.float32(self.offset))
        return dict(zip(words, out.tolist()))

    def worst(self, texts: list[str], known: dict[str, float]) -> list[float]:
        """Mean margin of each text's ``WORST`` worst words; missing ones count as the offset."""
        split = [t.split() for t in texts]
        missing = list(set().union(*split).difference(known))
        for first in range(0, len(missing), 50_000):
            known.update(self.of_words(missing[first:first + 50_000]))
        found = [sorted(map(known.__getitem__, words))[-WORST:] for words in split]
        return [(sum(f) + self.offset * (WORST - len(f))) / WORST for f in found]

    def _calibrate(self, margins: np.ndarray, toxic: np.ndarray) -> None:
        """Put the middle where fewest labelled texts are on the wrong side, half way across the gap there."""
        order = np.argsort(margins)
        m, y = margins[order], toxic[order]
        wrong = np.cumsum(y) / max(1, y.sum()) + (len(y) - y.sum() - np.cumsum(1 - y)) / max(1, len(y) - y.sum())
        gaps = np.append(np.diff(m), 0)
        cut = np.lexsort((-gaps, wrong))[0]
        after = m[min(cut + 1, len(m) - 1)]
        self.middle = float((m[cut] + after) / 2)
        self.slope = 8.0 / max(0.1, float(np.mean(m[y > 0]) - np.mean(m[y < 1])))

    def probability(self, margin: float) -> float:
        """From 0 to 1; ``THRESHOLD`` where the calibration found the middle."""
        if not self.slope:
            return 0.0
        return float(1 / (1 + (1 - THRESHOLD) / THRESHOLD * np.exp(-np.clip(self.slope * (margin - self.middle), -50, 50))))


def train(documents: DataFrame, labels: DataFrame, most: int = 2000) -> ToxicWords:
    """Train on up to ``most`` toxic and ``most`` other labelled texts, taken by a hash of doc_id."""
    labels = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = labels.filter("toxic = 1").orderBy(order).limit(most).union(labels.filter("toxic = 0").orderBy(order).limit(most))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()  # 2 * most ids at most
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return ToxicWords([r.text or "" for r in rows], [int(r.toxic) for r in rows])


def toxicity_scores(documents: DataFrame, model: ToxicWords, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row and the toxicity ``score`` (0 to 1) of its whole text.

    Null and empty texts score like texts of harmless words.  Repeated rows score
    alike, and without toxic or without other labelled texts every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        machine, known = shared.value, {}
        for batch in batches:
            scores = []
            for first in range(0, batch.num_rows, 500):
                if len(known) > 400_000:
                    known.clear()
                texts = [t or "" for t in batch.column("text").slice(first, 500).to_pylist()]
                scores += map(machine.probability, machine.worst(texts, known))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(scores, pa.float64())], names=[*keep, "score"])

    rows = documents.select(*keep, *{"text"}.difference(keep))
    return rows.mapInArrow(score, StructType([*(rows.schema[c] for c in keep), StructField("score", DoubleType())]))


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept from training: a quarter of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all stored documents, with the labels of three quarters of them for training."""
    documents = read_table(spark, base_dir, "documents")
    model = train(documents, read_table(spark, base_dir, "labels").filter(~held_out()))
    return toxicity_scores(documents, model).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
