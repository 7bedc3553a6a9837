"""Connected components of a graph given as an edge table, without moving it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.llm.stored import stored


def component_stars(edges: DataFrame) -> DataFrame:
    """Edge ``(u, v)`` from each node of ``edges(u, v)`` to the smallest node it reaches, if that is another one.

    Edges count in both directions; loops, repeats and nulls are allowed and
    add nothing. Each pass first links every larger neighbour of a node to
    the node's smallest neighbour, then does the same for smaller
    neighbours, until the edges are stars around the smallest node of each
    component. The number of passes grows with the logarithm of the longest
    path. The smallest neighbour is a plain aggregate, so a node with very
    many edges is combined before the shuffle.
    """
    edges = stored(edges.where("u <> v").select("u", "v"))
    while True:
        both = edges.selectExpr("inline(array(struct(u, v), struct(v as u, u as v)))")
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        edges = stored(large.join(lowest, "u").selectExpr("inline(array(struct(v as u, low as v), struct(u, low as v)))")
                       .where("u <> v").distinct())
        if _are_stars(edges):
            return edges


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one edge to a smaller node, or only edges to larger ones."""
    ends = edges.selectExpr("inline(array(struct(u as node, 1 as up), struct(v as node, 0 as up)))")
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or ups > least").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges(u, v)``: ``(node, component)``.

    Nodes without an edge to another node are not in the result.
    """
    stars = component_stars(edges)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
