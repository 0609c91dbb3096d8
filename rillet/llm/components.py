"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it is connected to.

    Alternates two steps until nothing changes: every node's larger neighbours are pointed at
    its smallest neighbour, then every node's smaller neighbours are. The graph becomes one
    star per component in a number of steps that grows with the logarithm of its diameter.
    Returns ``(node, component)``; nodes without an edge (or only with themselves) are absent.
    Null ends are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stage(edges.where("a <> b").distinct(), "edges")
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        # The minima are staged so that the join below shuffles both sides and a hub can be split.
        least = stage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "hubs")
        edges = stage(both.join(least, "a").where("b > a")
                      .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        least = stage(edges.groupBy("a").agg(F.min("b").alias("least")), "hubs")
        edges = stage(edges.join(least, "a").where("b <> least")
                      .select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .union(least).distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node that itself has none."""
    roles = (edges.select(F.col("a").alias("node"), F.lit(1).alias("children"), F.lit(0).alias("parents"))
             .union(edges.select("b", F.lit(0), F.lit(1)))
             .groupBy("node").agg(F.sum("children").alias("children"), F.max("parents").alias("parents")))
    return roles.where("children > 1 or (children = 1 and parents = 1)").isEmpty()
