"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhook.session import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Give every node of ``links`` the smallest node it can reach.

    Returns ``node`` and ``component``, one row per node that has a link to
    another node.  Rounds of star contraction (each node hands its neighbours
    to the smallest of them) repeat until nothing changes; every round is
    written to the shared checkpoint folder.  A node with very many links costs
    one partial minimum per task and a join that adaptive execution can split.
    Rows with a null end and links of a node to itself are left out.
    """
    high, low = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    edges = materialize(links.filter(F.col(left) != F.col(right)).select(high, low).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = materialize(large, "links-large")
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").filter(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(nearest.select("u", F.col("m").alias("v"))).distinct())
        edges = materialize(small, "links-small")
