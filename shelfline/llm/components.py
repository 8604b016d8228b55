"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfline.operators.relational import look_up
from shelfline.session import materialize


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined_df = look_up(edges, _get_min_neighbours(edges, "root"), "root")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = look_up(edges, _get_min_neighbours(edges, "node"), "node")
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root points to another root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("upper", "end"))
    stats = endpoints.groupBy("end").agg(
        F.max("upper").alias("upper"), count("*").alias("edges")
    )
    return stats.filter("upper = 1 AND edges > 1").count() == 0


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the smallest node id (``root``) in its connected component.

    ``pairs`` is an edge list with two columns of node ids. No step collects adjacency lists, and
    the number of iterations is logarithmic in the longest path. Each iteration is materialized.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = materialize(_large_star(_small_star(edges).distinct()).distinct())
    return edges
