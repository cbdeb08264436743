"""Tests for the pigeonhole similarity join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import assert_rows_equal, create_df
from tickloom.llm import embedding_dedup
from tickloom.llm.embedding_dedup import cluster_embeddings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def cluster_brute_force(vectors: np.ndarray, threshold: float) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = normalized @ normalized.T >= threshold, np.arange(
        len(normalized)
    )
    while (
        (new_labels := np.where(adjacency, labels, len(normalized)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return [
        (n, adjacency[n].sum() - 1, labels[n], n == labels[n])
        for n in range(len(normalized))
    ]


@pytest.mark.parametrize(
    ("length", "threshold", "options"),
    [
        (64, 0.9, {}),
        (20, 0.9, {"cell_rows": 100, "tile_values": 3000}),
        (7, 0.97, {"cell_rows": 20, "block_dimensions": 2}),
    ],
)
def test_clusters_and_neighbor_counts_match_brute_force(
    spark, length, threshold, options
):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(30, length))[rng.integers(30, size=400)]
    borderline = centroids + rng.normal(size=centroids.shape) * math.sqrt(
        1 / threshold - 1
    )
    dense_cluster = centroids[0] + rng.normal(size=(150, length)) * 0.01
    duplicates = dense_cluster[[0] * 50]
    scaled = borderline[:9] * 3
    vectors = rng.permutation(
        np.vstack((borderline, dense_cluster, duplicates, scaled))
    )
    df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = cluster_embeddings(df, threshold=threshold, **options)
    assert_rows_equal(result, cluster_brute_force(vectors, threshold))


@pytest.mark.parametrize("low_rows", [0, 1, 130, 300])
def test_bounding_box_pruning_keeps_pairs_at_range_boundary(monkeypatch, low_rows):
    monkeypatch.setattr(embedding_dedup, "_LEAF_ROWS", 7)
    monkeypatch.setattr(embedding_dedup, "_PARTNERS_AT_ONCE", 11)
    points = np.random.default_rng(1).integers(-6, 7, (300, 3)).astype(np.float32)
    points[:low_rows] = points[embedding_dedup._kd_tree_order(points[:low_rows])]
    pairs_in_range = np.argwhere(
        np.triu(((points[:, None] - points) ** 2).sum(axis=2) <= 9, 1)
    )
    expected = [
        (a, b)
        for a, b in pairs_in_range
        if a < low_rows <= b or low_rows == len(points)
    ]
    batches = embedding_dedup._range_join(points, low_rows, 9)
    assert (
        sorted(pair for batch in batches for pair in zip(*batch, strict=True))
        == expected
    )


def test_edge_case_rows(spark, without_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (None, [2, 2.1]),
        (23, [1, 1, 0]),
        (24, [-1, -1]),
    ]
    df = create_df(
        spark, [(*row, "x") for row in rows], f"{EMBEDDINGS_SCHEMA}, node string"
    )
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 23, 24)]
    expected += [(n, 4, 20, n == 20) for n in (20, 21, 22, 22, None)]
    assert_rows_equal(cluster_embeddings(df), expected)


def test_empty_input(spark):
    assert cluster_embeddings(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
