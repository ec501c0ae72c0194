"""Connected components of an edge list by alternating star contractions.

Every edge points from the larger node to the smaller. A round first links each node's larger
neighbours to the smallest node it knows, then does the same with the smaller ones. The edges end as
stars around the smallest node of each component, after a number of rounds that grows with the
logarithm of the longest chain. Each round's edges are stored in the shared checkpoint folder, so
plans stay short and a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toastline.session import cut_lineage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the smallest node among `node` and its others."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("_least"))
    return (edges.join(smallest, "node")
            .select("node", "other", F.least("node", "_least").alias("smallest")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node id (as ordered by Spark) in its component.

    Only nodes that appear in an edge to another node are returned.
    """
    stars = cut_lineage(edges.where(F.col(src) != F.col(dst))
                        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            break
        before = state
        both = stars.union(stars.select("other", "node"))
        larger = (_to_smallest(both).where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        near = _to_smallest(larger)
        smaller = (near.select("node", F.col("smallest").alias("other"))
                   .union(near.select(F.col("other").alias("node"), F.col("smallest").alias("other")))
                   .where(F.col("node") != F.col("other")).distinct())
        stars = cut_lineage(smaller)
    roots = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("component")).union(roots.withColumn("component", F.col("node")))
