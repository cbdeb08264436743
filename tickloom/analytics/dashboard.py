"""Tables and chart series for the market dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import percent_change
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    add_duration,
    to_whole_units,
    window_start,
)
from tickloom.models.candles import rollup_measures
from tickloom.settings import CandleSettings

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def _with_alert_counts(
    df: DataFrame, alerts: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add ``drops`` and ``spikes`` counts grouped by ``join_keys``, defaulting to 0."""
    counts = alerts.groupBy(*join_keys).agg(
        F.expr("count_if(alert_type = 'DROP') AS drops"),
        F.expr("count_if(alert_type = 'SPIKE') AS spikes"),
    )
    return df.join(counts, join_keys, "left").fillna(0, ["drops", "spikes"])


def newest_alerts(alerts: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest ``count`` alerts, numbered from 1.

    The limit is applied first, so the unpartitioned window processes at most ``count`` rows.
    """
    newest_first = [F.desc("alert_time"), F.asc("pair")]
    position = F.row_number().over(Window.orderBy(*newest_first)).alias("list_position")
    return alerts.orderBy(*newest_first).limit(count).select(position, "*")


def alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Summarize alerts by type (drop or spike), including each type's share of the total."""
    stats_by_type = alerts.groupBy("alert_type").agg(
        F.expr("count(*) AS alert_count"),
        F.expr("count(DISTINCT pair) AS pair_count"),
        F.expr("count_if(is_gap_comparison) AS gap_count"),
        F.expr("max(abs(percent_change)) AS largest_move"),
    )
    share_expr = "alert_count / sum(alert_count) OVER () AS share"
    return stats_by_type.selectExpr(
        "alert_type",
        "alert_count",
        share_expr,
        "pair_count",
        "gap_count",
        "largest_move",
    )


def alerts_per_hour(ticks: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute drop and spike counts and the per-tick alert rate for each pair and hour with ticks."""
    hourly_groups = ticks.groupBy(
        "pair", window_start("ingested_at", HOUR).alias("hour_start")
    )
    hourly_counts = _with_alert_counts(
        hourly_groups.agg(F.count("*").alias("tick_count")),
        alerts.withColumn("hour_start", window_start("alert_time", HOUR)),
        ["pair", "hour_start"],
    )
    return hourly_counts.selectExpr("*", "(drops + spikes) / tick_count AS alert_rate")


def candle_chart(candles: DataFrame, pair: str, first: date, last: date) -> DataFrame:
    """Return one pair's numbered candles from ``first`` to ``last``, scanning only those dates."""
    row_number = F.row_number().over(Window.partitionBy("pair").orderBy("window_start"))
    pair_candles = candles.filter(
        (F.col("pair") == pair) & F.col("event_date").between(first, last)
    )
    return pair_candles.select(
        "window_start",
        row_number.alias("candle_no"),
        *_PRICE_COLUMNS,
        "volume_at_close",
        "direction",
    )


def fill_candle_gaps(
    candles: DataFrame,
    max_fill_minutes: int = 120,
    settings: CandleSettings = CandleSettings(),
) -> DataFrame:
    """Forward-fill gaps between candles with the last close, for up to ``max_fill_minutes``."""
    interval = settings.interval_minutes * MINUTE
    next_start = F.lead("window_start").over(
        Window.partitionBy("pair").orderBy("window_start")
    )
    empty_windows = F.zeroifnull(
        to_whole_units(elapsed("window_start", next_start), interval) - 1
    )
    fill_count = F.least(
        empty_windows, F.lit(max_fill_minutes // settings.interval_minutes)
    )
    return (
        candles.withColumn("fills", fill_count)
        .withColumn("step", F.expr("explode(sequence(0L, fills))"))
        .withColumn(
            "window_start", add_duration("window_start", F.col("step") * interval)
        )
        .selectExpr(
            "pair",
            "window_start",
            *(
                f"if(step = 0, {price}, close_price) AS {price}"
                for price in _PRICE_COLUMNS
            ),
            "if(step = 0, tick_count, 0) AS tick_count",
            "step > 0 AS is_filled",
        )
    )


def hourly_vwap_deviation(deviations: DataFrame) -> DataFrame:
    """Aggregate each pair's premium or discount to VWAP by hour."""
    return (
        deviations.filter("pct_from_vwap IS NOT NULL")
        .groupBy("pair", window_start("ingested_at", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS tick_count"),
            F.expr("count_if(vwap_position = 'ABOVE_VWAP') AS above_count"),
            F.expr("count_if(vwap_position = 'BELOW_VWAP') AS below_count"),
            F.expr("avg(pct_from_vwap) AS mean_pct"),
            F.expr("min(pct_from_vwap) AS min_pct"),
            F.expr("max(pct_from_vwap) AS max_pct"),
            F.expr("max_by(pct_from_vwap, ingested_at) AS last_pct"),
        )
    )


def index_chart(matches: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Downsample ``indexed_matches`` output to one point per step, with its divergence range."""
    return (
        matches.withColumn("divergence", F.expr("btc_indexed - eth_indexed"))
        .filter("divergence IS NOT NULL")
        .groupBy(window_start("btc_time", step_minutes * MINUTE).alias("window_start"))
        .agg(
            F.expr("count(*) AS match_count"),
            F.expr("max_by(btc_indexed, (btc_time, eth_time)) AS btc_indexed"),
            F.expr("max_by(eth_indexed, (btc_time, eth_time)) AS eth_indexed"),
            F.expr("min(divergence) AS min_divergence"),
            F.expr("max(divergence) AS max_divergence"),
        )
    )


def daily_movers(deliveries: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by percent change from the open."""
    rank_window = Window.partitionBy("event_date", "side").orderBy(
        F.abs("pct_change").desc(), "pair"
    )
    return (
        deliveries.filter("price > 0 AND open_today > 0")
        .groupBy("pair", "event_date")
        .agg(
            F.max_by("open_today", "ingested_at").alias("open_today"),
            F.max_by("price", "ingested_at").alias("last_price"),
        )
        .withColumn("pct_change", percent_change("last_price", "open_today"))
        .filter("pct_change <> 0")
        .withColumn("side", F.expr("if(pct_change > 0, 'GAINER', 'LOSER')"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select(
            "event_date",
            "side",
            "place",
            "pair",
            "open_today",
            "last_price",
            "pct_change",
        )
    )


def daily_summary(
    candles: DataFrame, alerts: DataFrame, deviations: DataFrame
) -> DataFrame:
    """Aggregate candles, alerts and VWAP positions into one row per pair and day."""
    group_keys = ["pair", "event_date"]
    daily_prices = candles.groupBy(*group_keys).agg(
        *rollup_measures(),
        F.expr("count_if(direction = 'UP') AS up_candles"),
        F.expr("count_if(direction = 'DOWN') AS down_candles"),
    )
    vwap_positions = deviations.groupBy(*group_keys).agg(
        F.expr("avg(int(vwap_position = 'ABOVE_VWAP')) AS above_vwap_share"),
        F.expr("max_by(vwap_position, ingested_at) AS last_vwap_position"),
    )
    return _with_alert_counts(
        daily_prices.drop("volume_at_close"), alerts, group_keys
    ).join(vwap_positions, group_keys, "left")


def breadth(
    candles: DataFrame,
    alerts: DataFrame,
    listed_pairs: DataFrame,
    settings: CandleSettings = CandleSettings(),
) -> DataFrame:
    """Count the listed pairs that rose, fell or raised alerts, per quote currency and window.

    Each group has at most one row per listed pair, which bounds the exact median's memory use.
    """
    alert_window_start = window_start("alert_time", settings.interval_minutes * MINUTE)
    windowed_alerts = alerts.withColumn("window_start", alert_window_start)
    return (
        _with_alert_counts(candles, windowed_alerts, ["pair", "window_start"])
        .join(listed_pairs.select("pair", "quote_asset"), "pair")
        .groupBy("quote_asset", "window_start")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr("count_if(direction = 'UP') AS up_pairs"),
            F.expr("count_if(direction = 'DOWN') AS down_pairs"),
            F.expr("median(pct_change) AS median_pct_change"),
            F.expr("count_if(drops > 0) AS drop_pairs"),
            F.expr("count_if(spikes > 0) AS spike_pairs"),
        )
    )
