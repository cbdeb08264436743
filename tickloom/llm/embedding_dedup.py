"""Detect near-duplicate vectors with a subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
A random rotation balances the coordinates, which are then split into blocks. By the pigeonhole
principle, at least one block stays within its proportional share of that distance, so one range
join per block finds every matching pair. Candidates are verified in double precision.

Each block's subspace is partitioned into a grid. A vector is assigned to its home cell and
replicated to the higher-numbered cells within its search radius. Large cells are split into tiles,
within which k-d tree bounding boxes prune further. Each pair is assigned to the first block in
which it is within range, to avoid double counting. Tiles return link counts and a spanning forest
instead of the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.grouping import assign_duplicate_clusters, replicate_to_tiles
from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint

# Rotated coordinates are quantized to multiples of 1 / _SCALE. This makes their distances exact in
# single precision, so all tasks assign a given pair to the same block.
_SCALE = 1024
_MIN_CELLS = 4
_LEAF_ROWS = 256
_PARTNERS_AT_ONCE = 2048


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so that dot products don't depend on summation order."""
    return np.round(values * 2.0**24) / 2.0**24


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return (matrix * matrix).sum(axis=1)


class Subspaces:
    """Random rotation, coordinate blocks and squared-distance budgets for one vector dimension."""

    def __init__(self, dim: int, threshold: float, block_dimensions: int) -> None:
        rotation, _ = np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))
        self._rotation = _quantize(rotation)
        self._axes = np.array_split(np.arange(dim), -(-dim // block_dimensions))
        # Pad each distance budget by the worst-case rounding error.
        axis_budget = (_SCALE * ((2 - 2 * threshold) / dim) ** 0.5 + 1.01) ** 2
        self.budgets = [int(axis_budget * len(axes)) for axes in self._axes]

    def blocks(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Normalize, rotate and quantize the rows, then split their coordinates into blocks."""
        unit_vectors = _quantize(matrix / np.sqrt(_squared_norms(matrix))[:, None])
        rotated = np.round(unit_vectors @ self._rotation * _SCALE).astype(np.float32)
        return [rotated.take(axes, axis=1) for axes in self._axes]

    def visits(self, matrix: np.ndarray, grid_bits: int) -> Iterator[np.ndarray]:
        """Yield (row, cell, is_home) arrays for each block's grid of ``2 ** grid_bits`` cells."""
        distribution = NormalDist(0, _SCALE / matrix.shape[1] ** 0.5)
        for block_idx, (block, budget) in enumerate(
            zip(self.blocks(matrix), self.budgets, strict=True)
        ):
            row = np.arange(len(matrix))
            remaining_budget = np.full(len(matrix), float(budget))
            home_cell = cell = np.full(len(matrix), block_idx)
            for axis, values in enumerate(block.T[:grid_bits]):
                num_bins = 1 << len(range(axis, grid_bits, block.shape[1]))
                edges = np.round(
                    [distribution.inv_cdf(n / num_bins) for n in range(1, num_bins)]
                )
                lower = np.append(-np.inf, edges)
                upper = np.append(edges, np.inf)
                sq_distances = (
                    values[:, None].clip(lower, upper) - values[:, None]
                ) ** 2
                home_cell = home_cell * num_bins + np.searchsorted(edges, values)
                in_range, bin_idx = np.nonzero(
                    sq_distances[row] <= remaining_budget[:, None]
                )
                row = row[in_range]
                cell = cell[in_range] * num_bins + bin_idx
                remaining_budget = (
                    remaining_budget[in_range] - sq_distances[row, bin_idx]
                )
            yield np.stack((row, cell, cell == home_cell[row]))[
                :, cell >= home_cell[row]
            ]


def _assign_cells(
    vectors: pa.Array, subspaces: dict[int, Subspaces], grid_bits: int
) -> pa.Array:
    """Return the grid cells assigned to each vector, marking its home cell as ``resident``."""
    dims = vectors.value_lengths().to_numpy()
    assignments = []
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for row, cell, is_home in subspaces[dim].visits(
            _to_scaled_matrix(vectors.take(indices)), grid_bits
        ):
            assignments.append((indices[row], cell, is_home))
    row, cell, is_home = np.hstack(assignments)
    cells = pa.StructArray.from_arrays(
        [cell, is_home.astype(bool)], ["cell", "resident"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row)), cells.take(np.argsort(row))
    )


def _paired_dot_products(
    matrix: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs, using one matrix multiplication if the pairs are dense."""
    if len(src) > len(matrix):
        top = src.min()
        bottom = src.max() + 1
        left = dst.min()
        right = dst.max() + 1
        if 16 * len(src) > (bottom - top) * (right - left):
            return (matrix[top:bottom] @ matrix[left:right].T)[src - top, dst - left]
    return np.einsum("ij,ij->i", matrix.take(src, axis=0), matrix.take(dst, axis=0))


def _kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return row indices in k-d tree leaf order. Every leaf except the last is full."""
    if len(points) <= _LEAF_ROWS:
        return np.arange(len(points))
    order = np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
    halves = np.split(order, [-(-len(points) // (2 * _LEAF_ROWS)) * _LEAF_ROWS])
    return np.concatenate([half[_kd_tree_order(points[half])] for half in halves])


def _range_join(
    points: np.ndarray, num_low_rows: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose squared distance is at most ``budget``.

    The first ``num_low_rows`` points are joined with the rest, or self-joined if there are no
    others. Each leaf on the low side is compared only with points in range of its bounding box.
    """
    sq_norms = _squared_norms(points)[:, None]
    ones = np.ones((len(points), 1), np.float32)
    left = np.hstack((-2 * points, sq_norms, ones))
    right = np.hstack((points, ones, sq_norms))
    coords = points.T.copy()
    for leaf_start in range(0, num_low_rows, _LEAF_ROWS):
        leaf = slice(leaf_start, min(leaf_start + _LEAF_ROWS, num_low_rows))
        probe_start = num_low_rows if num_low_rows < len(points) else leaf_start
        box = coords[:, leaf]
        probes = coords[:, probe_start:]
        deltas = probes - probes.clip(
            box.min(axis=1)[:, None], box.max(axis=1)[:, None]
        )
        candidates = probe_start + np.flatnonzero(
            (deltas * deltas).sum(axis=0) <= budget
        )
        for start in range(0, len(candidates), _PARTNERS_AT_ONCE):
            batch = candidates[start : start + _PARTNERS_AT_ONCE]
            sq_distances = left[leaf] @ right.take(batch, axis=0).T
            src, dst = np.divmod(np.flatnonzero(sq_distances <= budget), len(batch))
            src, dst = src + leaf_start, batch[dst]
            yield src[src < dst], dst[src < dst]


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components connected by each (src, dst) edge, updating ``roots`` in place."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := roots[roots]) != roots).any():
            roots[:] = compressed


def _link_tile(
    tile: pa.Table, subspaces: dict[int, Subspaces], grid_bits: int, threshold: float
) -> pa.Table:
    """Return each linked node with its matching row count and component root within the tile."""
    tile = tile.sort_by([("chunk", "ascending"), ("node", "ascending")])
    space = subspaces[len(tile["vector"][0])]
    block_idx = tile["cell"][0].as_py() >> grid_bits
    chunks = tile["chunk"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    num_low_rows = int((chunks == low).sum()) if chunks[-1] == high else 0

    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    blocks = space.blocks(matrix)
    low_side, high_side = np.split(blocks[block_idx], [num_low_rows])
    order = np.append(
        _kd_tree_order(low_side), num_low_rows + _kd_tree_order(high_side)
    )
    matrix, blocks = matrix[order], [block[order] for block in blocks[: block_idx + 1]]
    nodes = tile["node"].take(order)
    copies = tile["copies"].to_numpy()[order]
    norms = np.sqrt(_squared_norms(matrix))
    block_sq_norms = [_squared_norms(block) for block in blocks[:block_idx]]

    link_counts = np.zeros(len(matrix), np.int64)
    roots = np.arange(len(matrix))
    for src, dst in _range_join(
        blocks[block_idx], num_low_rows, space.budgets[block_idx]
    ):
        is_match = (
            _paired_dot_products(matrix, src, dst) / (norms[src] * norms[dst])
            >= threshold
        )
        src, dst = src[is_match], dst[is_match]
        for block, sq_norms, budget in zip(
            blocks, block_sq_norms if len(src) else (), space.budgets
        ):
            is_new = (
                sq_norms[src]
                + sq_norms[dst]
                - 2 * _paired_dot_products(block, src, dst)
                > budget
            )
            src, dst = src[is_new], dst[is_new]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        _union_components(roots, src, dst)
    columns = {"node": nodes, "other": nodes.take(roots), "links": link_counts}
    return pa.table(columns).filter(link_counts > 0)


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null unless it is finite and nonzero."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (1, 2)
    )
    return F.when(is_valid, F.unhex(F.concat(*hex_hashes)))


def cluster_embeddings(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    block_dimensions: int = 8,
    cell_rows: int = 1 << 15,
    tile_values: int = 1 << 21,
) -> DataFrame:
    """Cluster rows by an exact search for all pairs with cosine similarity >= ``threshold``.

    Returns each row's id, ``n_links`` (the number of directly linked rows), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether the row has that id). Null ids sort
    last, and other columns are dropped.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked. Neither are vectors of different dimensions. Identical vectors and duplicate rows are
    linked to each other but searched only once.

    ``cell_rows`` is the target maximum number of vectors per grid cell, and each side of a tile
    holds about ``tile_values`` values. Neither these nor ``block_dimensions`` affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    rows = embeddings.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    rows = rows.withColumn("node", _vector_digest(F.col("vector")))
    nodes = checkpoint(
        rows.filter("node IS NOT NULL")
        .groupBy("node", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    counts_by_dim = dict(nodes.groupBy(F.size("vector")).count().collect())
    subspaces = {
        dim: Subspaces(dim, threshold, block_dimensions) for dim in counts_by_dim
    }
    num_cells = max(_MIN_CELLS, -(-max(counts_by_dim.values(), default=0) // cell_rows))
    grid_bits = (num_cells - 1).bit_length()

    @F.arrow_udf("array<struct<cell: bigint, resident: boolean>>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return _assign_cells(vectors, subspaces, grid_bits)

    cell_key = F.struct(F.size("vector").alias("length"), "cell").alias("key")
    assignments = nodes.select(
        "node", "vector", "copies", F.inline(assign_cells("vector"))
    ).select("*", cell_key)
    tile_rows = F.ceil(tile_values / F.col("key.length"))
    tile_links = checkpoint(
        replicate_to_tiles(assignments, "key", "resident", tile_rows)
        .groupBy("key", "low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile, subspaces, grid_bits, threshold),
            "node binary, other binary, links bigint",
        ),
        release_shuffles=True,
    )

    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = (
        assign_duplicate_clusters(nodes.drop("vector"), tile_links)
        .join(degrees, "node", "left")
        .selectExpr("node", "class_id", "copies - 1 + coalesce(links, 0) AS n_links")
    )
    component_id = F.coalesce("class_id", "id")
    return rows.join(lookup_table(clusters), "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
