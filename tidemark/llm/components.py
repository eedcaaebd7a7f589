"""Connected components of a graph given as edges, without gathering it anywhere.

Alternates two steps until nothing changes: every node tells its larger
neighbours about the smallest node it knows, then its smaller ones.  The edges
end as stars around the smallest node of each component.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


EDGES = 500_000  # in one partition


def _towards_smallest(edges: DataFrame, larger: bool, partitions: int) -> DataFrame:
    """Re-hang the edges (a, b) of each node a on the smallest node among its neighbours and itself."""
    least = (edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("_a"), F.least("a", "m").alias("m"))
                  .coalesce(partitions).checkpoint())  # leaves two plain shuffles to join, which are split where a node is hot
    met = edges.join(least, F.col("a") == F.col("_a"))
    if larger:
        return met.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return met.select("b", "m").union(least.select("_a", "m")).toDF("a", "b").filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b) but the smallest of each component."""
    shared_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if mark == state or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = mark
        # Few edges in many partitions would cost a file per partition and step.
        few = math.ceil(mark[0] / EDGES)
        now = now.coalesce(few)
        both = now.union(now.select("b", "a"))
        now = _towards_smallest(_towards_smallest(both, True, few).coalesce(few), False, few).coalesce(few).checkpoint()
