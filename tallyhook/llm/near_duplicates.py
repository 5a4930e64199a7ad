"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document's signature holds 96 MinHash values of 10 bits, kept as 16 chunks of
six values.  Two documents whose signatures differ in at most ``r`` values must,
by the pigeonhole principle, agree on some chunk up to its share of the errors:
with ``r = 16 e + a``, on one of the first ``a + 1`` chunks up to ``e`` values or
on a later one up to ``e - 1``.  Each document therefore looks itself up under
every chunk with every allowed set of values masked out, and no pair within
distance ``r`` can be missed.  ``r`` follows from the similarity asked for: 99 in 100
pairs of exactly that similarity lie within it.  Of the pairs beyond it nearly all
are found too, as any one chunk is enough: fewer than one in a million is missed.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.llm.components import connected_components
from tallyhook.llm.regions import links_in_regions
from tallyhook.llm.text_arrays import shingle_hashes, text_slices, word_hashes
from tallyhook.session import materialize
from tallyhook.sources.tables import read_table

CHUNKS, LANES, BITS = 16, 6, 10
VALUES = CHUNKS * LANES
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, VALUES, dtype=np.uint32)


def distance_bound(percent: int, miss: float) -> int:
    """The signature distance that a pair of this similarity exceeds with chance ``miss`` at most."""
    p, beyond = 1 - percent / 100, 1.0
    for r in range(VALUES):
        beyond -= comb(VALUES, r) * p**r * (1 - p) ** (VALUES - r)
        if beyond <= miss:
            return r
    return VALUES - 1


def chunk_masks(bound: int) -> list[tuple[int, int]]:
    """Every (chunk, bit mask) to look up so that all pairs within ``bound`` share one."""
    errors, more = divmod(bound, CHUNKS)
    masks = []
    for chunk in range(CHUNKS):
        allowed = errors if chunk <= more else errors - 1
        for masked in combinations(range(LANES), allowed) if 0 <= allowed < LANES else ():
            masks.append((chunk, sum((2**BITS - 1) << BITS * lane for lane in range(LANES) if lane not in masked)))
    return masks


def _rows_of(batch: pa.RecordBatch, n: int):
    """Rows of a batch by slices: first row, end row, shingle hashes and their number per row."""
    for first, end, data, offsets in text_slices(batch.column("text")):
        yield first, end, *shingle_hashes(*word_hashes(data, offsets), n)


def signatures(documents: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles (distinct), set_digest and the signature of every document."""
    names = [f"s{k}" for k in range(CHUNKS)]

    def sign(batches):
        for batch in batches:
            sizes, digests, signs = [], [], []
            for first, end, hashes, counts in _rows_of(batch, n):
                ends = np.cumsum(counts)
                filled = np.flatnonzero(counts)
                values = np.zeros((end - first, CHUNKS), np.int64)
                if len(filled):
                    short, starts = (hashes >> np.uint64(32)).astype(np.uint32), (ends - counts)[filled]
                    for k in range(VALUES):
                        least = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts)
                        value = (least * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                        values[filled, k // LANES] |= value.astype(np.int64) << BITS * (k % LANES)
                signs.append(values)
                for row in range(end - first):
                    own = np.unique(hashes[ends[row] - counts[row]:ends[row]])
                    sizes.append(len(own))
                    digests.append(_digest(own))
            signs = np.concatenate(signs) if signs else np.zeros((0, len(names)), np.int64)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(signs[:, k]) for k in range(len(names))],
                                             names=["doc_id", "n_shingles", "set_digest", *names])

    schema = "doc_id long, n_shingles long, set_digest binary, " + ", ".join(f"{x} long" for x in names)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, schema)


def _digest(hashes: np.ndarray) -> bytes:
    from hashlib import blake2b
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def shingle_sets(documents: DataFrame, n: int) -> DataFrame:
    """doc_id and the whole set of shingle hashes of every document."""

    def collect(batches):
        for batch in batches:
            for first, end, hashes, counts in _rows_of(batch, n):
                ends = np.cumsum(counts)
                own = [np.unique(hashes[e - c:e]).view(np.int64) for e, c in zip(ends, counts)]
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(own)))], names=["node", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(collect, "node long, shingles array<long>")


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles overlap by ``percent`` or more.

    ``documents`` has doc_id and text; other columns are ignored.  Words are runs
    of anything but ASCII white space, with A-Z in lower case.  A document with
    fewer than ``n`` words has one shingle of all of them.  Returns per row
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (it is that document).

    Null, empty and blank texts have no shingles and link with nothing.  Rows
    that repeat a doc_id count as one document.  A row without doc_id takes the
    component of documents with an equal set and is kept when there is none.

    Equal sets share one node.  Documents that share a lookup key are compared on their whole
    sets where they meet (:func:`tallyhook.llm.regions.links_in_regions`), so pairs that turn out
    not to be similar are never written.
    """
    signed = materialize(signatures(documents, n), "signatures")
    nodes = signed.filter("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("node"))
    one_each = (signed.filter("n_shingles > 0 and doc_id is not null")
                .join(nodes.select("set_digest", F.col("node").alias("doc_id")), ["set_digest", "doc_id"])
                .drop("set_digest").withColumnRenamed("doc_id", "node").dropDuplicates(["node"]))

    keys = F.array(*(F.xxhash64(F.lit(i), F.col(f"s{chunk}").bitwiseAND(F.lit(mask)))
                     for i, (chunk, mask) in enumerate(chunk_masks(distance_bound(percent, 0.01)))))
    looked_up = materialize(one_each, "signature-nodes").select("node", "n_shingles", F.explode(keys).alias("anchor"))
    several = looked_up.groupBy("anchor").agg(F.count("*").alias("met")).filter("met > 1")
    shared = materialize(looked_up.join(several, "anchor"), "shared-keys")

    members = shared.select(F.col("node").alias("doc_id")).distinct()
    sets = materialize(shingle_sets(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(members, "doc_id"), n), "shingle-sets")
    groups = connected_components(links_in_regions(shared, sets, percent))

    component = nodes.join(groups, "node", "left").select("set_digest", F.coalesce("component", "node").alias("found"))
    return (signed.select("doc_id", "n_shingles", "set_digest").join(component, "set_digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: three-word shingles, 85 percent overlap."""
    return near_duplicates(read_table(spark, base_dir, "documents"), n=3, percent=85)
