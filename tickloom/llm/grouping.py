"""Shared deduplication helpers for tiling large groups and clustering linked nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.operators.lookup import lookup_table


def replicate_to_tiles(
    df: DataFrame, key_col: str, resident_col: str, tile_rows: int | Column
) -> DataFrame:
    """Split each group into chunks of about ``tile_rows`` rows and replicate them to their tiles.

    A tile is a pair of chunks. Adds each row's ``chunk`` and its tile's ``low`` and ``high`` chunk.
    Any two rows in a group are paired in exactly one tile, as its low and high sides, provided
    ``resident_col`` is true for at least one of them. Chunks are assigned by hashing ``node``.
    """
    is_resident = F.col(resident_col)
    chunk_counts = df.groupBy(key_col).agg(
        F.ceil(F.count_if(is_resident) / tile_rows).cast("int").alias("inner"),
        F.ceil(F.count_if(~is_resident) / tile_rows).cast("int").alias("outer"),
    )
    inner = F.col("inner")
    outer = F.col("outer")
    node_hash = F.hash("node")
    chunk = F.when(is_resident, F.pmod(node_hash, inner)).otherwise(
        inner + F.pmod(node_hash, outer)
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(is_resident, inner + outer).otherwise(inner) - 1
    )
    return (
        df.join(lookup_table(chunk_counts.filter(inner > 0)), key_col)
        .select(
            *df.columns, chunk.alias("chunk"), F.explode(paired_chunks).alias("partner")
        )
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .drop("partner")
    )


def assign_duplicate_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign clusters to ``nodes`` (node, first_id, copies), omitting isolated single-row nodes.

    A node is one distinct text or vector, and a cluster is a connected component of ``edges``
    (node, other). ``class_id`` is the cluster's minimum id, ``class_node`` is the node with that
    id, and ``class_size`` is the cluster's row count.
    """
    duplicates = (
        nodes.join(connected_components(edges, "node", "other"), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "node"))
    )
    representative = F.min(F.struct(F.isnull("first_id"), "first_id", "node"))
    clusters = duplicates.groupBy("component").agg(
        representative["first_id"].alias("class_id"),
        representative["node"].alias("class_node"),
        F.sum("copies").alias("class_size"),
    )
    return duplicates.join(lookup_table(clusters), "component").drop("component")
