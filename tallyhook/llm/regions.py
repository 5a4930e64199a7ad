"""Links between similar sets of one region, by pivots and the triangle inequality."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhook.session import materialize

LEAF, PIVOTS, COLUMNS = 256, 8, 2048
# The most shingles and documents of a region that are compared with as many others in one task.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 2048


def _overlaps(tokens: np.ndarray, owners: np.ndarray, sets: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many tokens each of ``sets`` shares with each of ``others`` (positions, ascending)."""
    shared = np.zeros((len(sets), len(others)), np.int64)
    of_set, of_other = np.searchsorted(sets, owners), np.searchsorted(others, owners)
    in_set = sets[np.minimum(of_set, len(sets) - 1)] == owners
    in_other = others[np.minimum(of_other, len(others) - 1)] == owners
    _, column = np.unique(tokens[in_other], return_inverse=True)
    names = tokens[in_other][np.unique(column, return_index=True)[1]] if len(column) else tokens[:0]
    at = np.searchsorted(names, tokens[in_set])
    known = names[np.minimum(at, max(0, len(names) - 1))] == tokens[in_set] if len(names) else np.zeros(len(at), bool)
    rows, at = of_set[in_set][known], at[known]
    for first in range(0, len(names), COLUMNS):
        left, right = (np.zeros((n, COLUMNS), np.float32) for n in shared.shape)
        here = (at >= first) & (at < first + COLUMNS)
        left[rows[here], at[here] - first] = 1
        here = (column >= first) & (column < first + COLUMNS)
        right[of_other[in_other][here], column[here] - first] = 1
        shared += (left @ right.T).astype(np.int64)
    return shared


def similar_sets(tokens: np.ndarray, owners: np.ndarray, percent: int, leaf: int = LEAF) -> list[tuple[int, int]]:
    """Links that join all sets with a Jaccard similarity of ``percent`` or more.

    ``tokens[i]`` belongs to set ``owners[i]`` (0, 1, ..., ascending), without repeats in a set.
    A link is left out only where links already returned join its two sets.  Up to ``leaf``
    sets are all compared.  More are dealt to the nearest of a few pivots; a set also goes
    to every pivot that is farther than its nearest by at most twice the allowed distance,
    since the nearest pivot of a similar set may be that one.
    """
    sizes = np.bincount(owners)
    root = np.arange(len(sizes))
    links: list[tuple[int, int]] = []

    def join(sets: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Link similar ones of ``sets`` and ``others``; returns their distances."""
        mine = np.isin(owners, np.union1d(sets, others))
        shared = _overlaps(tokens[mine], owners[mine], sets, others)
        either = sizes[sets][:, None] + sizes[others] - shared
        for i, k in zip(*np.nonzero((100 * shared >= percent * either) & (root[sets][:, None] != root[others]))):
            a, b = root[sets[i]], root[others[k]]
            if a != b:
                root[root == a] = b
                links.append((int(sets[i]), int(others[k])))
        return 1 - shared / either

    todo = [np.flatnonzero(sizes)]
    while todo:
        region = todo.pop()
        if len(region) < 2 or (root[region] == root[region[0]]).all():
            continue
        if len(region) > leaf:
            pivots = region[np.linspace(0, len(region) - 1, PIVOTS).astype(int)]
            distance = join(region, pivots)
            near = distance <= distance.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + 1e-9
            if near.sum(axis=0).max() <= 0.8 * len(region):
                todo += [region[near[:, k]] for k in range(PIVOTS)]
                continue
        for first in range(0, len(region), leaf):
            join(region[first:first + leaf], region[first:])
    return links


def links_in_regions(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets which have an anchor in common.

    ``shared`` has anchor, node, n_shingles and met (how many nodes the anchor has), ``sets`` has
    node and shingles.  Anchors with the same most central node make one region.  Every link is
    found on whole sets, and no more links than nodes leave a region.
    """
    # The text that others were copied from shares most anchors with them.
    crowding = shared.groupBy("node").agg(F.sum("met").alias("crowding"))
    centres = shared.join(crowding, "node").groupBy("anchor").agg(F.max(F.struct("crowding", "node")).getField("node").alias("region"))
    regions = materialize(shared.join(centres, "anchor").select("region", "node", "n_shingles").distinct(), "regions")

    # A region too large for one task is cut into blocks, and each pair of blocks is a task.
    blocks = regions.groupBy("region").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (regions.join(blocks, "region").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("region", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node"))

    def link(table: pa.Table) -> pa.Table:
        nodes, lists = table.column("node").combine_chunks(), table.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        links = np.array(similar_sets(lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes.take(pa.array(links[:, 0])), "b": nodes.take(pa.array(links[:, 1]))})

    kind = regions.schema["node"].dataType.simpleString()
    return dealt.join(sets, "node").groupBy("region", "low", "high").applyInArrow(link, f"a {kind}, b {kind}")
