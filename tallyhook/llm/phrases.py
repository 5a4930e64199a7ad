"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted size by size.  A phrase cannot be frequent unless all shorter ones
inside it are, so only places where these are frequent are looked at.  Every task counts
in a trie of hash tables (:mod:`tallyhook.llm.phrase_trie`), which spills whole subtrees
as sorted runs when it is full; runs that begin with the same words meet in one partition,
where their counts are added up.

What a task knows of frequent phrases is a fixed table of ``2 ** FILTER_BITS`` bits.  A
phrase that falls on the bit of another is counted although it need not be, and left out
afterwards, so the table's size changes the work but never the result.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhook.llm.phrase_trie import PhraseTrie
from tallyhook.llm.text_arrays import mix, powers, prefix_hashes, text_slices
from tallyhook.session import apply_job_settings, materialize
from tallyhook.sources.tables import read_table

FILTER_BITS = 24
# Bytes between words: 1 for blanks, 2 where a phrase cannot go on (. , ; : ! ? and line ends).
_BETWEEN = np.zeros(256, np.int8)
_BETWEEN[[0x20, 0x09]] = 1
_BETWEEN[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
_STEP = np.uint64(0x9FB21C651E98DF25)


class _Slice:
    """Words of a run of texts: where they are, a hash of each with its language, and the piece each is in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        between = _BETWEEN[data]
        inside, edge = between == 0, np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        self.data, self.starts, self.ends = data, np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.rows = np.searchsorted(offsets, self.starts, "right") - 1
        # Breaks before a word plus its row number grow at every break and every new text.
        self.pieces = np.cumsum(between == 2)[self.starts] + self.rows if len(data) else self.rows
        sums = prefix_hashes(data, lower=True)
        hashes = (sums[self.ends] - sums[self.starts]) * powers(len(data) + 1)[1][self.starts]
        self.hashes = mix(mix(hashes) + langs[self.rows])

    def keys(self, n: int) -> np.ndarray:
        """For every word, the filter's bit of the ``n`` words from it on."""
        size = max(0, len(self.hashes) - n + 1)
        key = np.full(size, np.uint64(n))
        for k in range(n):
            key = key * _STEP + self.hashes[k:k + size]
        return (mix(key) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def together(self, n: int) -> np.ndarray:
        """For every word, whether it and the next ``n - 1`` are in one piece."""
        size = max(0, len(self.pieces) - n + 1)
        return self.pieces[:size] == self.pieces[n - 1:n - 1 + size]

    def phrases(self, n: int, known: np.ndarray | None, known_size: int):
        """Each different phrase of ``n`` words that may be frequent: its first place, its words and its count."""
        possible = self.together(n)
        if known is not None:
            frequent = known[self.keys(known_size)]
            for k in range(n - known_size + 1):
                possible &= frequent[k:k + len(possible)]
        places = np.flatnonzero(possible)
        if not len(places):
            return
        _, first, ids = np.unique(self.hashes, return_index=True, return_inverse=True)
        code = ids[places]
        for k in range(1, n):
            code = np.unique(code << 32 | ids[places + k], return_inverse=True)[1]
        _, where, counts = np.unique(code, return_index=True, return_counts=True)
        text, texts = self.data.tobytes(), {}
        words = [ids[places[where] + k].tolist() for k in range(n)]
        for word in set().union(*words):
            at = first[word]
            texts[word] = text[self.starts[at]:self.ends[at]].lower().decode()
        yield from zip(self.rows[places[where]].tolist(), zip(*([texts[w] for w in column] for column in words)), counts.tolist())


def _slices(batch: pa.RecordBatch):
    """Slices of a batch of ``lang`` and ``text``, with their first rows."""
    langs = pc.dictionary_encode(batch.column("lang"))
    codes = np.array([crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    for first, end, data, offsets in text_slices(batch.column("text")):
        yield first, _Slice(data, offsets, codes[first:end] * _STEP)


def _count_runs(texts: DataFrame, sizes: tuple[int, ...], known, known_size: int) -> DataFrame:
    """Each task's counts of phrases: lang, phrase and count."""
    schema = pa.schema({"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()})

    def run(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(list(zip(*rows)) or [[]] * 3, schema)], schema=schema)

    def count(batches):
        # The language is the first level of the trie.
        trie, bits = PhraseTrie(depth=min(3, sizes[0])), known.value if known is not None else None
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, part in _slices(batch):
                for n in sizes:
                    for row, words, times in part.phrases(n, bits, known_size):
                        trie.add((langs[first + row], *words), times)
                if trie.size > trie.room:
                    yield run(trie.spill(trie.room // 2))
        yield run(trie.spill())

    return texts.mapInArrow(count, "lang string, phrase string, count long")


def _filter_of(frequent: DataFrame, n: int):
    """The table of bits that marks all ``frequent`` phrases of ``n`` words, for use in tasks."""

    def keys(batches):
        for batch in batches:
            found = [part.keys(n)[part.together(n)] for _, part in _slices(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found or [np.zeros(0, np.int64)]).astype(np.int32))], names=["key"])

    # However many phrases there are, there are no more different keys than bits.
    marked = frequent.select("lang", F.col("phrase").alias("text")).mapInArrow(keys, "key int").distinct().toPandas()["key"]
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[marked.to_numpy(np.int64)] = True
    return frequent.sparkSession.sparkContext.broadcast(bits)


def frequent_phrases(documents: DataFrame, min_count: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Count phrases of up to ``longest`` words per language, and all words.

    Returns the phrases that occur ``min_count`` times or more (lang, phrase, words, count) and the
    number of words of each language (lang, n).
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    found, totals, known, known_size = None, None, None, 0
    # Longer phrases are rare enough where three words are frequent to be counted in one go.
    for sizes in [(n,) for n in range(1, min(longest, 3) + 1)] + ([tuple(range(4, longest + 1))] if longest > 3 else []):
        head = F.substring_index("phrase", " ", 2).alias("head")
        counted = (_count_runs(texts, sizes, known, known_size).repartition("lang", head)
                   .groupBy("lang", head, "phrase").agg(F.sum("count").alias("count")))
        if totals is None:
            counted = materialize(counted, "word-counts")
            totals = materialize(counted.groupBy("lang").agg(F.sum("count").alias("n")), "language-words")
        frequent = materialize(counted.filter(F.col("count") >= min_count)
                               .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "count"), "frequent-phrases")
        found = frequent if found is None else found.union(frequent)
        known, known_size = _filter_of(frequent, sizes[0]), sizes[0]
    return found, totals


def collocations(documents: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    ``documents`` has text and lang; other columns are ignored, a null text is empty and a null lang
    is ``und``.  Words are separated by blanks, with A-Z in lower case; phrases don't reach over
    punctuation or line ends.  A phrase of two words or more that occurs ``a`` times, of ``n`` words in
    all, is cut in two parts that occur ``l`` and ``r`` times; its score is 1000 a n / (l r), rounded
    down, at the cut where that is lowest (the first such cut).  Phrases that only ever occur inside a
    longer one are left out.  Equal scores go by ``a``, then by the phrase's bytes.
    """
    found, totals = frequent_phrases(documents, min_count, longest)
    counts = found.select("lang", "phrase", F.col("count").cast("decimal(19,0)").alias("of"))
    words = F.split("phrase", " ")

    inner = (found.filter("words > 2")
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("count").alias("longer")))
    own = (found.filter("words > 1").join(inner, ["lang", "phrase"], "left")
           .filter(F.col("longer").isNull() | (F.col("longer") < F.col("count"))))

    cuts = (own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", F.col("count").alias("a"), "cut", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
                    F.array_join(F.slice(words, F.col("cut") + 1, F.col("words")), " ").alias("right")))
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(15,0)) * cast(n as decimal(19,0)) div (l * r)")
    lowest = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("of").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("of").alias("r")), ["lang", "right"])
              .join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("best.l").cast("long").alias("l"),
                    F.col("best.r").cast("long").alias("r"), "n", F.col("best.score").cast("long").alias("score")))


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language of the stored documents."""
    apply_job_settings(spark)
    return collocations(read_table(spark, base_dir, "documents"))
