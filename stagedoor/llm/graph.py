"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as ``node`` and ``component``.

    ``edges`` has ``src`` and ``dst`` (long) in either direction; edges with a
    null end and edges from a node to itself join nothing and are left out.
    Each round links every larger neighbour of a node to its smallest one, then
    does the same with the smaller neighbours. Components turn into stars in a
    number of rounds that grows with the logarithm of their size, and each round
    is written, so a lost executor costs one round at most.
    """
    edges = written(edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = written(both.groupBy("node").agg(F.min("near").alias("least")).select(
            "node", F.least("node", "least").alias("least")), "least")
        large = both.filter("near > node").join(least, "node").select(
            F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        large = written(large, "large-stars")
        least = written(large.groupBy("high").agg(F.min("low").alias("least")), "least")
        small = large.join(least, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"))
        edges = written(small.distinct(), "small-stars")
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either the smallest of its component or linked to that one alone."""
    end = lambda node, up: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"), F.lit(1 - up).alias("down"))
    ends = edges.select(F.explode(F.array(end("high", 1), end("low", 0))).alias("end")).select("end.*")
    roles = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return (roles.agg(F.max("roles")).first()[0] or 0) <= 1
