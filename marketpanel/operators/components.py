"""Distributed connected components for graphs that are too large for one machine.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in few iterations even on long chains. Each
step is a per-node minimum and a join, so no task has to hold a node's adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.storage.scratch import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with the smallest node in its `component`.

    `edges` must have two columns of the same orderable type. Edge direction, duplicates and
    self-loops are ignored.
    """
    src, dst = edges.columns
    ordered_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    ordered_edges = ordered_edges.filter(F.col("high") != F.col("low"))
    while True:
        ordered_edges = materialize_as_table(_small_star(_large_star(ordered_edges)))
        if _is_forest_of_stars(ordered_edges):
            break
    members = ordered_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return members.union(ordered_edges.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it is smaller."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_min_neighbour(edges, "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add the minimum neighbour of each edge's `endpoint` as `least`; null if none is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "least")
    # Spark's skew join handling splits a high-degree node's edges across tasks only if both sides
    # are shuffled just for the join.
    return edges.join(min_neighbours.hint("rebalance"), endpoint, "left")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node that appears as a `high` endpoint has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
