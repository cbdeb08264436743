"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and long chains converge in a polylogarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import checkpoint


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node it can reach as ``component``."""
    edges = checkpoint(
        df.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        ).filter("high <> low")
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Deriving the join key from an aggregate forces the join to reshuffle this side. AQE only
    # splits a high-degree node's edges across tasks when both join inputs are fresh shuffles.
    min_neighbours = edges.groupBy("high").agg(
        F.max("high").alias("node"), F.min("low").alias("least")
    )
    return min_neighbours.select(F.col("node").alias(join_key), "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        edges.join(_min_neighbours(edges, "low"), "low", "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        edges.join(_min_neighbours(edges, "high"), "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1").alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
