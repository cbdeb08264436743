"""Time slices, the unit of work for order-dependent operators.

A hot key may hold a large share of all rows, so no operator sorts a key's full history in one task.
Rows are sorted within their key and slice. Only one summary row per slice is gathered per key, so
that step scales with the time range rather than with the key's row density.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, MINUTE, SECOND, time_bucket_sql
from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint

SLICE = "_slice"
CELL = "_cell"
WIDTH = "_width"
SLICE_SECONDS = "spark.tickloom.sliceSeconds"

_SHORTEST, _LONGEST = MINUTE, 3 * HOUR
# The hottest key is assumed to hold 1/N of all rows.
_HOT_KEY_RATIO = 3
# Below this many rows per slice, the overhead of boundary rows outweighs the better load balance.
_MIN_ROWS = 128
_PARTITION_SETTINGS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)


def slice_width(df: DataFrame, keys: Sequence[str], spread: int = 1) -> int:
    """Return the slice width, which affects performance but never results.

    The width shrinks as session parallelism grows, so even in a single-day job a slice of the
    hottest key stays within one task's share of the rows. Without keys, a slice holds all rows in
    its time range, so it is narrower. For a bursty feed, set ``SLICE_SECONDS`` instead.
    ``spread`` is the job's multiplier on session parallelism; see ``repartition_by_slice``.
    """
    spark = df.sparkSession
    if seconds := spark.conf.get(SLICE_SECONDS, None):
        if int(seconds) <= 0:
            raise ValueError(f"{SLICE_SECONDS} must be positive")
        width = int(seconds) * SECOND
    else:
        num_tasks = spread * _parallelism(spark)
        width = min(max(_HOT_KEY_RATIO * DAY // num_tasks, _SHORTEST), _LONGEST)
    return width if keys else width // _HOT_KEY_RATIO


def widths_by_density(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    spread: int = 1,
    longest: int = _LONGEST,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds a per-key slice ``WIDTH`` column to rows of this series.

    When ``slice_width`` is small, as on a large cluster, a sparse key would get one slice per row.
    To avoid this, rows are counted first, and a key's slices are narrowed only enough to keep its
    busiest slices within half of a task's share. Jobs with a long lookback can raise ``longest``
    above the default; a key gets wider slices as long as they stay within that limit.
    """
    spark = df.sparkSession
    min_width = slice_width(df, keys, spread)
    num_tasks, longest = spread * _parallelism(spark), max(longest, _LONGEST)
    if not keys or min_width >= longest or spark.conf.get(SLICE_SECONDS, None):
        return lambda series: series.withColumn(WIDTH, F.lit(min_width).cast("long"))

    counts = (
        with_slice(df, time_col, _LONGEST).groupBy(*keys, SLICE).count().groupBy(*keys)
    )
    key_stats = checkpoint(
        counts.agg(F.sum("count").alias("total"), F.max("count").alias("busiest"))
    )
    target_rows = max(
        (key_stats.agg(F.sum("total")).first()[0] or 0) / num_tasks / 2, _MIN_ROWS
    )
    width = F.greatest(
        F.floor(_LONGEST * float(target_rows) / F.col("busiest")), F.lit(min_width)
    )
    dense_key_widths = lookup_table(
        key_stats.filter(width < longest).select(*keys, width.alias(WIDTH))
    )
    return lambda series: series.join(dense_key_widths, list(keys), "left").fillna(
        {WIDTH: longest}
    )


def repartition_by_slice(df: DataFrame, keys: Sequence[str], spread: int) -> DataFrame:
    """Repartition by key and slice into ``spread`` times the session's shuffle partitions."""
    spark = df.sparkSession
    num_partitions = max(
        _parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(spread * num_partitions, SLICE, *keys)


def _parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly configured, else the default parallelism."""
    configured = filter(
        None, (spark.conf.get(name, None) for name in _PARTITION_SETTINGS)
    )
    return int(next(configured, spark.sparkContext.defaultParallelism))


def with_slice(df: DataFrame, time_col: str, width: int | str) -> DataFrame:
    """Add each row's slice number. ``width`` is a constant or a column name."""
    return df.selectExpr(
        "*", f"{time_bucket_sql(f'unix_micros({time_col})', width)} AS {SLICE}"
    )


def with_cell(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of each row's key and slice, for use with ``cell_window``."""
    return df.withColumn(CELL, F.xxhash64(SLICE, *keys))


def cell_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and slice.

    The hash comes first so that the sort needs few full-row comparisons.
    """
    return Window.partitionBy(CELL, SLICE, *keys)
