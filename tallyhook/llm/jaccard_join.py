"""Documents with nearly the same word shingles, by an exact join in the metric space of sets.

The Jaccard distance of two sets is a metric, so pivots can cut the documents into regions.
Whole documents make poor first pivots, as unrelated texts are all equally far apart.  The
first ones are single shingles: a document lies in the regions of its rarest shingles, of as
many as a similar document could lack, and one more.  Regions with the same most central
document are joined as one.  Inside a region distances tell documents apart, and
:mod:`tallyhook.llm.regions` goes on with documents as pivots.

Most documents have more shingles that no other document has than a similar one could lack.
They link with nothing and are left out first.  To prove it, half of all shingles are looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.llm.components import connected_components
from tallyhook.llm.regions import links_in_regions
from tallyhook.llm.text_arrays import mix, shingle_hashes, text_slices, word_hashes
from tallyhook.session import materialize
from tallyhook.sources.tables import read_table

NODE_BITS = 24


class _Sets:
    """The distinct shingles of a run of texts: hashes, their rows (ascending), sizes and a 16-byte name per set."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, n: int):
        hashes, counts = shingle_hashes(*word_hashes(data, offsets), n)
        rows = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        self.hashes, self.rows = hashes[new], rows[new]
        self.sizes = np.bincount(self.rows, minlength=len(counts))
        names, filled = np.zeros((len(counts), 2), np.uint64), np.flatnonzero(self.sizes)
        if len(filled):
            starts = (np.cumsum(self.sizes) - self.sizes)[filled]
            for k in range(2):
                names[filled, k] = np.add.reduceat(mix(self.hashes + np.uint64(k)), starts)
        self.bits = (names[:, 0] >> np.uint64(64 - NODE_BITS)).astype(np.int64)
        self.starts, text = names[:, 0].copy().view(np.int64), names.tobytes()
        self.names = [text[k:k + 16] for k in range(0, len(text), 16)]


def _list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _named(documents: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, node (the name of its set) and start (the name's first half) of every document."""

    def name(batches):
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                sets = _Sets(data, offsets, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(sets.sizes), pa.array(sets.names, pa.binary()), pa.array(sets.starts)],
                    names=["doc_id", "n_shingles", "node", "start"])

    return documents.mapInArrow(name, "doc_id long, n_shingles long, node binary, start long")


def _spare(size, percent: int):
    """How many of its ``size`` shingles a document can have that a similar one lacks."""
    return F.floor(size * (100 - percent) / 100)


def _linkable(documents: DataFrame, named: DataFrame, n: int, percent: int) -> DataFrame:
    """node of every set that may have a similar one."""

    def halve(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                sets = _Sets(data, offsets, n)
                half = np.flatnonzero(sets.hashes & np.uint64(1))
                # 40 bits are enough: shingles taken for one another only count as shared.
                yield pa.RecordBatch.from_arrays([pa.array((sets.hashes[half] >> np.uint64(24)).view(np.int64)), pa.array(sets.starts[sets.rows[half]])],
                                                 names=["shingle", "start"])

    own = (documents.select("text").mapInArrow(halve, "shingle long, start long").repartition("shingle")
           .groupBy("shingle").agg(F.min("start").alias("start"), F.max("start").alias("other")).filter("start = other")
           .groupBy("start").agg(F.count("*").alias("own")))
    return named.filter("n_shingles > 0").dropDuplicates(["node"]).join(own, "start", "left").filter(F.coalesce("own", F.lit(0)) <= _spare(F.col("n_shingles"), percent)).select("node")


def _sets_of(documents: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """node and all shingles of the sets in ``nodes``, each once."""
    def bits(batches):
        for batch in batches:
            names = np.frombuffer(b"".join(batch.column("node").to_pylist()), np.uint64)[::2]
            yield pa.RecordBatch.from_arrays([pa.array((names >> np.uint64(64 - NODE_BITS)).astype(np.int32))], names=["bit"])

    # A table of bits keeps most other sets out before the join that decides.
    marked = np.zeros(1 << NODE_BITS, bool)
    marked[nodes.mapInArrow(bits, "bit int").distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    wanted = documents.sparkSession.sparkContext.broadcast(marked)

    def collect(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                sets = _Sets(data, offsets, n)
                rows = {name: row for row, name in enumerate(sets.names) if sets.sizes[row] and wanted.value[sets.bits[row]]}
                keep = np.isin(sets.rows, list(rows.values()))
                order = sorted(rows, key=rows.get)
                yield pa.RecordBatch.from_arrays([pa.array(order, pa.binary()), _list_array(sets.hashes[keep], sets.sizes[[rows[x] for x in order]])],
                                                 names=["node", "shingles"])

    return (documents.select("text").mapInArrow(collect, "node binary, shingles array<long>").join(nodes, "node", "left_semi")
            .dropDuplicates(["node"]))


def similar_links(documents: DataFrame, named: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between different sets that join all sets which overlap by ``percent`` or more."""
    sets = materialize(_sets_of(documents, materialize(_linkable(documents, named, n, percent), "linkable"), n), "shingle-sets")
    shingles = sets.select("node", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    several = shingles.groupBy("shingle").agg(F.count("*").alias("met")).filter("met > 1")
    # Shingles that only one set has are its rarest, so they take up places without making a region.
    places = _spare(F.col("n_shingles"), percent) + 1 - (F.col("n_shingles") - F.size("common"))
    shared = materialize(
        shingles.join(several, "shingle").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("met", "shingle"))).alias("common"))
        .select("node", "n_shingles", F.explode(F.slice("common", F.lit(1), F.greatest(places, F.lit(0)).cast("int"))).alias("anchor"))
        .select("node", "n_shingles", "anchor.met", F.col("anchor.shingle").alias("anchor")), "shared-anchors")

    return links_in_regions(shared, sets, percent)


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``documents`` has doc_id and text; other columns are ignored.  Words are runs of anything but
    ASCII white space, with A-Z in lower case.  A document with fewer than ``n`` words has one shingle
    of all of them.  Returns per row doc_id, n_shingles and component_id, the smallest doc_id
    reachable over links.

    Null, empty and blank texts have no shingles and link with nothing.  Every row is judged by its
    own text, also where rows repeat a doc_id.  A row without doc_id links like any other; its
    component_id is null if no row it reaches has one.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = materialize(_named(documents, n), "named-sets")
    groups = connected_components(similar_links(documents, named, n, percent)).withColumnRenamed("component", "group")
    placed = materialize(named.join(groups, "node", "left")
                         .select("doc_id", "n_shingles", F.coalesce("group", "node").alias("group")), "document-groups")
    first = placed.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")).filter("rows > 1")
    return placed.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of the stored documents: three-word shingles, 90 percent similarity."""
    return similar_documents(read_table(spark, base_dir, "documents"), n=3, percent=90)
