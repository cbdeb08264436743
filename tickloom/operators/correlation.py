"""Exact all-pairs search for strongly correlated series.

Two series are compared only where both have a value, so any pair may qualify on a short overlap
and no index or signature can prune candidates. Shuffling a row per pair is avoidable, though.
Series are hash-partitioned into blocks, and each pair of blocks forms a tile. A task scans a tile's
history one segment at a time, keeps running moments for all its pairs, and returns those that
qualify. Neither task memory nor the data's replication factor grows with the length of the history.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint

# Series are shuffled as arrays of at most this many steps.
_SEGMENT_STEPS = 512
# Maximum number of rows and columns in each of the few matrices that a tile holds.
MAX_BLOCK_SERIES = 1024
_MIN_BLOCK_SERIES = 16
# A variance this small relative to the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_TOLERANCE = 1e-6


def block_count(
    num_series: int, num_cores: int, block_series: int = MAX_BLOCK_SERIES
) -> int:
    """Return the number of blocks needed to bound block size and give each core a tile.

    This is also the replication factor of each value.
    """
    blocks_for_cores = min(
        math.ceil(math.sqrt(2 * num_cores)), num_series // _MIN_BLOCK_SERIES
    )
    return max(1, blocks_for_cores, math.ceil(num_series / block_series))


def correlated_series(
    df: DataFrame,
    key_col: str,
    step_col: str,
    value_col: str,
    *,
    min_overlap: int,
    min_correlation: float,
    block_series: int = MAX_BLOCK_SERIES,
) -> DataFrame:
    """Find all series pairs whose Pearson correlation over shared steps meets the threshold.

    ``key_col`` holds strings and ``step_col`` integers. The result has ``key_a`` < ``key_b``, the
    ``overlap`` in steps and the ``correlation``. A series constant on the overlap never qualifies.
    """
    segments = checkpoint(
        df.groupBy(
            F.col(key_col).alias("key"),
            F.floor(F.col(step_col) / _SEGMENT_STEPS).alias("part"),
        )
        .agg(F.collect_list(F.struct(step_col, value_col)).alias("points"))
        .selectExpr(
            "key",
            "part",
            f"points.{step_col} AS steps",
            f"points.{value_col} AS readings",
        )
    )
    keys = segments.select("key").distinct()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = block_count(keys.count(), num_cores, block_series)
    key_blocks = keys.withColumn("block", F.pmod(F.hash("key"), F.lit(num_blocks)))
    index_in_block = F.row_number().over(Window.partitionBy("block").orderBy("key")) - 1
    assignments = lookup_table(key_blocks.withColumn("seat", index_in_block))
    block_size = assignments.agg(F.max("seat") + 1).first()[0]

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for (low, high), tile in groupby(rows, attrgetter("low", "high")):
            yield _correlate_tile(
                tile, low, high, block_size, min_overlap, min_correlation
            )

    return (
        segments.join(assignments, "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .repartitionById(
            math.comb(num_blocks + 1, 2), F.expr("int(high * (high + 1) div 2 + low)")
        )
        .sortWithinPartitions("low", "high", "part")
        .mapInPandas(
            correlate_partition,
            "one string, other string, overlap long, correlation double",
        )
        .selectExpr(
            "least(one, other) AS key_a",
            "greatest(one, other) AS key_b",
            "overlap",
            "correlation",
        )
    )


class _Moments(NamedTuple):
    """Pairwise statistics over shared steps: count, means, and sums of centred products."""

    overlap: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray

    def merged(self, other: _Moments) -> _Moments:
        """Return these moments combined with ``other`` (Chan, Golub and LeVeque, 1979)."""
        overlap = self.overlap + other.overlap
        other_fraction = other.overlap / np.maximum(overlap, 1)
        weight = self.overlap * other_fraction
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        return _Moments(
            overlap,
            self.mean_x + dx * other_fraction,
            self.mean_y + dy * other_fraction,
            self.xx + other.xx + dx * dx * weight,
            self.yy + other.yy + dy * dy * weight,
            self.xy + other.xy + dx * dy * weight,
        )


def _segment_moments(
    x: np.ndarray, mask_x: np.ndarray, y: np.ndarray, mask_y: np.ndarray
) -> _Moments:
    """Compute the moments of all row pairs. Missing values are 0 in both the data and the mask."""
    overlap = mask_x @ mask_y.T
    mean_x = x @ mask_y.T / np.maximum(overlap, 1)
    mean_y = mask_x @ y.T / np.maximum(overlap, 1)
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    xx = sum_sq_x - overlap * mean_x**2
    yy = sum_sq_y - overlap * mean_y**2
    xy = x @ y.T - overlap * mean_x * mean_y

    unstable = (xx < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        yy < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for i, j in zip(*np.nonzero(unstable & (overlap > 1))):
        shared = mask_x[i] * mask_y[j] > 0
        a, b = x[i, shared], y[j, shared]
        mean_x[i, j], mean_y[i, j] = a[0] + np.mean(a - a[0]), b[0] + np.mean(b - b[0])
        a, b = a - mean_x[i, j], b - mean_y[i, j]
        xx[i, j], yy[i, j], xy[i, j] = a @ a, b @ b, a @ b
    return _Moments(overlap, mean_x, mean_y, xx, yy, xy)


def _correlate_tile(
    rows: Iterable,
    low: int,
    high: int,
    block_size: int,
    min_overlap: int,
    min_correlation: float,
) -> pd.DataFrame:
    keys = {block: np.empty(block_size, object) for block in (low, high)}

    def compute_moments(segment: Iterable) -> _Moments:
        matrices = {block: np.zeros((2, block_size, _SEGMENT_STEPS)) for block in keys}
        for row in segment:
            keys[row.block][row.seat] = row.key
            values, mask = matrices[row.block][:, row.seat]
            values[row.steps % _SEGMENT_STEPS] = row.readings
            mask[row.steps % _SEGMENT_STEPS] = 1
        return _segment_moments(*matrices[low], *matrices[high])

    partial_moments = (
        compute_moments(segment) for _, segment in groupby(rows, attrgetter("part"))
    )
    total = reduce(_Moments.merged, partial_moments)
    eligible = (total.overlap >= min_overlap) & (total.xx > 0) & (total.yy > 0)
    i, j = np.nonzero(np.triu(eligible, 1) if low == high else eligible)
    correlation = total.xy[i, j] / np.sqrt(total.xx[i, j] * total.yy[i, j])
    pairs = {
        "one": keys[low][i],
        "other": keys[high][j],
        "overlap": total.overlap[i, j].astype("int64"),
        "correlation": np.clip(correlation, -1.0, 1.0),
    }
    return pd.DataFrame(pairs)[correlation >= min_correlation]
