"""Connected components of a large graph, by rounds of joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.llm.checkpoints import checkpointed


def _least(edges: DataFrame) -> DataFrame:
    """Each node with its neighbours and the least of them all, itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(least.select("a", F.least("a", "low").alias("low")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a, b``; nodes are numbers.

    The component is its lowest node. Every round ties the larger and then the
    smaller neighbours of each node to the least one, which turns any component
    into a star within a few rounds; one node's edges are aggregated before
    they are shuffled.
    """
    edges = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        # From here on every edge leads from a node to a lower one.
        low = _least(large.distinct())
        small = low.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
        edges = checkpointed(small.where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
