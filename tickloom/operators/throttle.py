"""Time series throttling: each emitted row starts a cooldown for its key.

Whether a row is emitted depends on the previous emitted row, which implies a sequential scan per
key. To avoid that scan on hot keys, every row points to the row that would be emitted next, and
the chain is resolved by pointer doubling. A burst that emits n rows takes log2(n) joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import elapsed, add_duration, time_bucket
from tickloom.operators.time_joins import asof_join
from tickloom.session import checkpoint


def throttle(
    df: DataFrame, keys: Sequence[str], time_col: str, cooldown: int
) -> DataFrame:
    """Return the rows that occur at least ``cooldown`` after the last emitted row for their key.

    ``pass_no`` numbers them from 1 per key and ``suppressed`` counts the rows dropped after each.
    """
    df = checkpoint(
        df.withColumn("_period", time_bucket(F.unix_micros(time_col), cooldown))
    )
    emitted = _find_emit_times(
        df.select(*keys, time_col, "_period"), keys, time_col, cooldown
    )

    # Buckets are one cooldown wide, so a cooldown ends in the bucket after the one it starts in.
    bucket = time_bucket(F.unix_micros("_passed"), cooldown)
    cooldown_buckets = emitted.select(
        *keys, F.col(time_col).alias("_passed")
    ).withColumn("_period", F.explode(F.array(bucket, bucket + 1)))
    value_cols = [
        name for name in df.columns if name not in (*keys, time_col, "_period")
    ]
    is_emitted = F.col(time_col) == F.col("_passed")
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    return (
        df.join(cooldown_buckets, [*keys, "_period"])
        .filter(elapsed("_passed", time_col).between(0, cooldown - 1))
        .groupBy(*keys, "_passed")
        .agg(
            *(
                F.first(F.when(is_emitted, F.col(name)), True).alias(name)
                for name in value_cols
            ),
            (F.count("*") - 1).alias("suppressed"),
        )
        .withColumnRenamed("_passed", time_col)
        .withColumn("pass_no", F.row_number().over(key_window).cast("long"))
    )


def _find_bursts(
    events: DataFrame, keys: Sequence[str], time_col: str, cooldown: int
) -> DataFrame:
    """Return each bucket's burst start and end. A gap of ``cooldown`` or more ends a burst."""
    key_window = Window.partitionBy(*keys).orderBy("_period")
    gap = elapsed(F.lag("_last").over(key_window), "_first")
    return (
        events.groupBy(*keys, "_period")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn("_start", F.when(gap.isNull() | (gap >= cooldown), F.col("_first")))
        .withColumn("_start", F.max("_start").over(key_window))
        .withColumn("_end", F.max("_last").over(Window.partitionBy(*keys, "_start")))
    )


def _find_emit_times(
    events: DataFrame, keys: Sequence[str], time_col: str, cooldown: int
) -> DataFrame:
    """Return the key and time of each burst's first row and of all rows in its pointer chain."""
    row_key = [*keys, time_col]
    bursts = checkpoint(_find_bursts(events, keys, time_col, cooldown))
    emitted = bursts.filter("_start = _first").select(
        *keys, F.col("_start").alias(time_col)
    )
    max_burst_duration = bursts.agg(F.max(elapsed("_start", "_end"))).first()[0] or 0

    with_successor = (
        events.join(bursts, [*keys, "_period"])
        .filter(elapsed(time_col, "_end") >= cooldown)
        .select(*row_key, add_duration(time_col, cooldown).alias("_awake"))
    )
    pointers = asof_join(
        with_successor,
        events.select(*row_key),
        keys=keys,
        probe_time="_awake",
        fact_time=time_col,
        tolerance=cooldown,
        name="_next",
        forward=True,
    ).select(*row_key, F.col(f"_next.{time_col}").alias("_target"))

    for _ in range((max_burst_duration // cooldown).bit_length()):
        pointers = checkpoint(pointers)
        reachable = F.explode(F.array_compact(F.array(time_col, "_target")))
        emitted = emitted.join(pointers, row_key, "left").select(
            *keys, reachable.alias(time_col)
        )
        pointers = (
            pointers.withColumnRenamed("_target", "_via")
            .join(pointers.withColumnRenamed(time_col, "_via"), [*keys, "_via"])
            .drop("_via")
        )
    return emitted
