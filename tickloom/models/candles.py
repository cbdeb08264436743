"""OHLC (open, high, low, close) candles per pair and epoch-aligned window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import percent_change, label_price_position
from tickloom.functions.times import MINUTE, add_duration, utc_date, window_start
from tickloom.layouts import CANDLES
from tickloom.settings import CandleSettings


def candle_measures() -> list[Column]:
    """Return the aggregates that build a candle from deduplicated ticks without sorting them."""
    return [
        F.expr("min_by(price, ingested_at) AS open_price"),
        F.expr("max(price) AS high_price"),
        F.expr("min(price) AS low_price"),
        F.expr("max_by(price, ingested_at) AS close_price"),
        F.expr("max_by(volume_24h, ingested_at) AS volume_at_close"),
        F.expr("count(*) AS tick_count"),
    ]


def rollup_measures(time_col: str = "window_start") -> list[Column]:
    """Return the aggregates that roll up candles, ordered by ``time_col``, into a longer one."""
    return [
        F.expr(f"min_by(open_price, {time_col}) AS open_price"),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr(f"max_by(close_price, {time_col}) AS close_price"),
        F.expr(f"max_by(volume_at_close, {time_col}) AS volume_at_close"),
        F.expr("sum(tick_count) AS tick_count"),
    ]


def finalize_candles(
    aggregated: DataFrame, duration: Column | int, *extra_cols: str
) -> DataFrame:
    """Add the window end, event date, percent change and direction to aggregated windows."""
    derived_cols = {
        "window_end": add_duration("window_start", duration),
        "event_date": utc_date("window_start"),
        "pct_change": percent_change("close_price", "open_price"),
        "direction": label_price_position(
            "close_price", "open_price", "UP", "DOWN", "FLAT"
        ),
    }
    return aggregated.withColumns(derived_cols).selectExpr(
        *extra_cols, *CANDLES.columns
    )


def candles(ticks: DataFrame, settings: CandleSettings = CandleSettings()) -> DataFrame:
    """Build one candle per pair and non-empty window. Windows are not split at midnight."""
    duration = settings.interval_minutes * MINUTE
    grouped = ticks.groupBy(
        "pair", window_start("ingested_at", duration).alias("window_start")
    )
    return finalize_candles(grouped.agg(*candle_measures()), duration)


def multi_interval_candles(ticks: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Build candles for several ``interval_minutes`` values at once.

    Ticks are aggregated only for base intervals, which aren't a multiple of any other requested
    interval. The rest are rolled up from the base candles.
    """
    intervals_by_base: dict[int, list[int]] = {}
    for interval in sorted(set(intervals)):
        base = next(
            (shorter for shorter in intervals_by_base if interval % shorter == 0),
            interval,
        )
        intervals_by_base.setdefault(base, []).append(interval)
    rollup_map = F.create_map(
        *(F.lit(x) for entry in intervals_by_base.items() for x in entry)
    )
    duration = F.col("interval_minutes").cast("long") * MINUTE

    base_candles = (
        ticks.withColumn("interval_minutes", F.explode(F.map_keys(rollup_map)))
        .groupBy(
            "interval_minutes",
            "pair",
            window_start("ingested_at", duration).alias("part"),
        )
        .agg(*candle_measures())
    )
    rolled_up = (
        base_candles.withColumn(
            "interval_minutes", F.explode(rollup_map[F.col("interval_minutes")])
        )
        .groupBy(
            "interval_minutes",
            "pair",
            window_start("part", duration).alias("window_start"),
        )
        .agg(*rollup_measures("part"))
    )
    return finalize_candles(rolled_up, duration, "interval_minutes")


def last_per_window(ticks: DataFrame, duration: int, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest tick per pair and window. Duplicates have no effect."""
    grouped = ticks.groupBy(
        "pair", window_start("ingested_at", duration).alias("window_start")
    )
    return grouped.agg(*(F.max_by(name, "ingested_at").alias(name) for name in columns))
