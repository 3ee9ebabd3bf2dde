"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.workspace import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every neighbour larger than a node at the smallest node next to it."""
    both = edges.union(edges.select("low", "node")).toDF("node", "near")
    # Stored, so that the join can split the neighbours of a node that has very many.
    least = stored(both.groupBy("node").agg(F.min("near").alias("near_min")), "least")
    root = F.least("node", "near_min")
    return both.join(least, "node").where("near > node").select(F.col("near").alias("node"), root.alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of these neighbours."""
    least = stored(edges.groupBy("node").agg(F.min("low").alias("root")), "least")
    joined = edges.join(least, "node").where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))
    return joined.union(least.toDF("node", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    ``edges`` has two columns of node ids; direction, loops and repeated edges do
    not matter. Each round contracts the graph towards stars around the smallest
    nodes, so the number of rounds grows with the logarithm of the graph's
    length, and stops when a round changes nothing.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    nodes = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node is not null")
    loops = nodes.where("node = low").select("node", F.col("node").alias("component"))
    state = stored(nodes.where("node > low").distinct(), "edges")
    before = None
    while True:
        sums = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if tuple(sums) == before:
            break
        before = tuple(sums)
        state = stored(_small_star(_large_star(state)), "edges")
    found = state.select("node", F.col("low").alias("component"))
    roots = state.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return found.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))
