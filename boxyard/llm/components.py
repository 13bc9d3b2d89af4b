"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxyard.llm.texts import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each end ``u`` of the edges with its neighbour ``v`` and the least node ``m`` among u and its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Alternates two steps until nothing changes: every larger neighbour moves to the least node around, then
    every smaller one does.  Each takes one grouped minimum and one join, so no task holds a node's whole
    neighbourhood, and the number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least(large)
        small = small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                               F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = stored(small.where("u != v").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if state == seen:
            break
        seen = state
    named = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return named.union(edges.select("v", "v").distinct())
