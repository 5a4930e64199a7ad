"""Removing passages that occur more than once, by a sparse suffix array.

Only suffixes at anchors are sorted.  An anchor is the place whose next ``SEED``
bytes have the smallest hash within some passage of the length asked for, so that
equal passages have their anchor at the same place, and every passage has one.
Anchors whose seed occurs once are dropped.  An anchor's surroundings, as far as a
passage around it can reach, tell whether it lies in a repeated one: equal
surroundings settle it at once.  Where surroundings differ, the suffixes from the
anchors on are sorted: tasks sort runs, exchange them front-coded by key range, and
merge them with a tree of losers.  Common prefixes on both sides of the anchors then
tell exactly which passages are equal.
"""

from __future__ import annotations

from bisect import bisect_right
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhook.llm.run_merge import front_code, merge_runs
from tallyhook.llm.text_arrays import mix, powers, prefix_hashes, text_slices
from tallyhook.session import materialize
from tallyhook.sources.tables import read_table

SEED = 64
RUN, RANGE, SPLITTERS = 50_000, 50_000, 2000


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each window of ``width`` values."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, values[-1])]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n - width + 1], ahead[width - 1:n])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all passages of ``length`` bytes within rows: row, place, seed hash and surroundings' hash."""
    width, size = length - SEED + 1, len(data)
    if size < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    sums, down = prefix_hashes(data), powers(size)[1]
    seeds = mix((sums[SEED:] - sums[:-SEED]) * down[:size - SEED + 1]) | np.uint64(1)
    least = _sliding(seeds, width, np.minimum)
    row_end = np.repeat(offsets[1:], np.diff(offsets))
    least[np.arange(len(least)) + length > row_end[:len(least)]] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_sliding(padded, width, np.maximum) == seeds)
    row = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(offsets[row], at - length + SEED), np.minimum(offsets[row + 1], at + length)
    around = mix((sums[end] - sums[start]) * down[start] + (at - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    around = mix(around + (end - at).astype(np.uint64))
    return row, at - offsets[row], seeds[at].view(np.int64), around.view(np.int64)


def anchors(texts: DataFrame, length: int) -> DataFrame:
    """One row per anchor of every text: doc, text_hash, at, seed, around."""

    def find(batches):
        for batch in batches:
            docs, hashes = batch.column("doc"), batch.column("text_hash")
            for first, _, data, offsets in text_slices(batch.column("text")):
                row, at, seed, around = find_anchors(data, offsets, length)
                rows = pa.array(row + first)
                yield pa.RecordBatch.from_arrays([docs.take(rows), hashes.take(rows), *map(pa.array, (at, seed, around))],
                                                 names=["doc", "text_hash", "at", "seed", "around"])

    return texts.mapInArrow(find, "doc long, text_hash long, at long, seed long, around long")


def surroundings(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes from each place on and, reversed, those before it."""

    def cut(batches):
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column("text"), batch.column("places").to_pylist()):
                data = text.as_py().encode()
                for p in wanted:
                    before = data[max(0, p["at"] - length + SEED):p["at"]][::-1]
                    rows.append((p["around"], p["n"], data[p["at"]:p["at"] + length], before))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 4, types)],
                                             names=["around", "n", "suffix", "before"])

    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    per_text = places.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("at", "around", "n")).alias("places"))
    return texts.join(per_text, ["doc", "text_hash"]).select("text", "places").mapInArrow(
        cut, "around long, n long, suffix binary, before binary")


def sorted_runs(suffixes: DataFrame, splitters: list[bytes]) -> DataFrame:
    """Sort bounded runs of suffixes within tasks and cut them, front-coded, at the splitters."""

    def sort(batches):
        waiting = []
        for batch in batches:
            waiting += zip(*(batch.column(c).to_pylist() for c in ("suffix", "around", "n", "before")))
            if len(waiting) >= RUN:
                yield from cut(waiting)
                waiting = []
        yield from cut(waiting)

    def cut(rows):
        rows.sort(key=lambda r: r[0])
        ranges = [bisect_right(splitters, r[0][:SEED]) for r in rows]
        first = 0
        while first < len(rows):
            end = bisect_right(ranges, ranges[first])
            suffix, around, n, before = zip(*rows[first:end])
            shares, rests = front_code(suffix)
            yield pa.RecordBatch.from_pylist([{"range": ranges[first], "shares": shares, "rests": rests,
                                               "around": around, "n": n, "before": before}], schema=schema)
            first = end

    schema = pa.schema([("range", pa.int32()), ("shares", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())),
                        ("around", pa.list_(pa.int64())), ("n", pa.list_(pa.int64())), ("before", pa.list_(pa.binary()))])
    return suffixes.mapInArrow(sort, "range int, shares array<int>, rests array<binary>, around array<long>, "
                                     "n array<long>, before array<binary>")


def _shares_before(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of strings of at most ``length`` bytes, and each one's common prefix with the one before."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    runs = front_code([strings[i] for i in order])[0]
    return np.array(order), np.array(runs)


def repeated_reach(suffix_shares: np.ndarray, suffix_lengths: np.ndarray, before: list[bytes], n: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far before each anchor its first and its last repeated passage start (-1: none is repeated).

    Anchors come in the order of their suffixes.  Two passages that start ``back``
    bytes before their anchors are equal when ``back`` bytes before and ``length -
    back`` from the anchors on are: two ranks, read off the sorted orders.
    """
    most, least = np.full(len(n), -1), np.full(len(n), -1)
    order, shares = _shares_before(before, length - SEED)
    before_lengths = np.array([len(b) for b in before])
    rank = np.empty(len(n), np.int64)
    for back in range(length - SEED + 1):
        rows = np.flatnonzero((before_lengths >= back) & (suffix_lengths >= length - back))
        if not len(rows):
            continue
        rank[order] = np.cumsum(shares < back)
        keys = (np.cumsum(suffix_shares < length - back) * (len(n) + 1) + rank)[rows]
        _, which = np.unique(keys, return_inverse=True)
        again = rows[np.bincount(which, n[rows])[which] > 1]
        most[again] = back
        least[again[least[again] < 0]] = back
    return most, least


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """doc, text_hash and spans: where bytes belong to a passage that occurs again (spans may overlap)."""
    found = materialize(anchors(texts, length), "anchors")
    seeds = found.groupBy("seed").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("differ")).filter("n > 1")
    found = materialize(found.join(seeds.select("seed", "differ"), "seed"), "repeated-seeds")
    place = F.min(F.struct("doc", "text_hash", "at"))
    distinct = found.filter("differ").groupBy("around").agg(F.count("*").alias("n"), place.alias("p"))
    suffixes = materialize(surroundings(texts, distinct.select("around", "n", "p.*"), length), "suffixes")

    ranges = suffixes.count() // RANGE + 1
    sample = suffixes.select(F.substring("suffix", 1, SEED).alias("s")).orderBy(F.xxhash64("suffix")).limit(SPLITTERS).collect()
    keys = sorted({bytes(r.s) for r in sample})  # SPLITTERS strings at most
    splitters = keys[::max(1, len(keys) // ranges)][1:] if ranges > 1 else []

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        merged = list(merge_runs([(list(s), list(r)) for s, r in zip(runs["shares"], runs["rests"])]))
        pick = lambda column: [column[run][at] for run, at, _, _ in merged]
        columns = {c: list(runs[c]) for c in ("around", "n", "before")}
        shares, lengths = np.array([m[2] for m in merged]), np.array([len(m[3]) for m in merged])
        most, least = repeated_reach(shares, lengths, pick(columns["before"]), np.array(pick(columns["n"])), length)
        out = pd.DataFrame({"around": pick(columns["around"]), "most": most, "least": least})
        return out[out["most"] >= 0]

    reach = sorted_runs(suffixes, splitters).groupBy("range").applyInPandas(merge, "around long, most long, least long")
    reach = materialize(reach, "reach")
    whole = found.filter("not differ").select("doc", "text_hash", (F.col("at") - (length - SEED)).alias("start"),
                                              (F.col("at") + length).alias("end"))
    partly = found.filter("differ").join(reach, "around").select(
        "doc", "text_hash", (F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + length).alias("end"))
    return whole.union(partly).groupBy("doc", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(documents: DataFrame, length: int = 200, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove from each text all bytes of passages of ``length`` bytes that start anywhere else too.

    ``documents`` has doc_id and text; other columns count only in ``keep``.  Every
    occurrence goes, also within one text, and overlapping ones count; passages
    never cross texts and are judged on the input.  Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256, kept_text (without
    characters that a removal cuts in two) and the columns ``keep`` of each row.

    Null texts are empty; texts shorter than ``length`` stay as they are.  A
    repeated row is another occurrence of its whole text.  ``length`` is at least
    twice ``SEED``.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
                             F.xxhash64(text).alias("text_hash"), text.alias("text"), *keep)
    spans = repeated_spans(texts.select("doc", "text_hash", "text"), length)

    def remove(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_py().encode()
                kept, at, runs = [], 0, 0
                for start, end in sorted((max(0, s["start"]), min(len(data), s["end"])) for s in spans or ()):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), runs, sha256(left).hexdigest(),
                             "".join(k.decode(errors="ignore") for k in kept)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(columns, types)), *map(batch.column, keep)],
                                             names=[*names, *keep])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    plain = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return texts.join(spans, ["doc", "text_hash"], "left").select("doc_id", "text", "spans", *keep).mapInArrow(
        remove, StructType([*plain, *(texts.schema[c] for c in keep)]))


def remove_repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of the stored documents without repeated passages of 200 bytes."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents")).drop("kept_text")
