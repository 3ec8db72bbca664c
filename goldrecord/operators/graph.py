"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star steps (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
2014) until every node links straight to the smallest node of its component.
Each step is a group-by, which combines a hub's rows before they are shuffled,
and a join on node ids. The lineage is cut after every round with a reliable
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as (larger, smaller), self-loops and repeats removed."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour (or itself)."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select("u", F.least("u", "m").alias("m"))
    out = sym.where(F.col("v") > F.col("u")).join(low, "u") \
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _oriented(out)


def small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    sym = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    out = sym.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        low.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _oriented(out)


def _settled(edges: DataFrame) -> bool:
    """Whether the edges are stars: each node has one edge up, or only edges down."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("low")) \
        .where((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("low") == 0))).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b); component = smallest node.

    Raises if the edges have not settled after `max_rounds` rounds, which a
    graph of fewer than 2**max_rounds nodes never reaches.
    """
    current = _oriented(edges).checkpoint()
    for _ in range(max_rounds):
        if _settled(current):
            break
        current = small_star(large_star(current)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    links = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node")).distinct() \
        .select("node", F.col("node").alias("component"))
    return links.unionByName(roots)
