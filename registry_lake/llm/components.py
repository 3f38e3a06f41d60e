"""Connected components of a graph given as a table of edges.

Each round lets every node hand its neighbours the smallest node it knows,
first to larger neighbours, then to smaller ones (the large-star and small-star
steps of Kiveris et al., 2014). The edges end as stars around the smallest node
of each component, after a number of rounds that grows with the logarithm of
the graph. Only a count and a checksum of the edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that has a smaller one in reach.

    ``component`` is the smallest node reachable. The smallest node itself and
    nodes without edges have no row.
    """
    current = scratch.keep(_pairs(edges, F.col("a"), F.col("b")), f"{name}-0")
    seen, turn = None, 0
    while True:
        state = tuple(current.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, turn = state, turn + 1
        current = scratch.keep(_small_star(_large_star(current)), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")


def _pairs(edges: DataFrame, a, b) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .where("a != b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node that one knows."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _pairs(both.where("b > a").join(least, "a"), F.col("b"), F.col("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select("b", "least")
    return _pairs(linked.union(least.select("a", "least")), F.col("b"), F.col("least"))
