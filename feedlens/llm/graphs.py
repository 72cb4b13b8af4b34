"""Connected components of an undirected graph, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import keep


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or is itself such a neighbour, never both."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 1 or up + down > 1").agg(F.count("*")).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Every round links a node's larger neighbours, then its smaller ones, to the
    smallest of them. Edges turn into stars around the smallest nodes in a number of rounds that
    grows with the logarithm of the longest path, and no node's neighbours are gathered.
    """
    edges = keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        linked = larger.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        smallest = linked.groupBy("a").agg(F.min("b").alias("m"))
        edges = keep(linked.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(smallest.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
