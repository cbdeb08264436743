"""Lakehouse table layouts: schemas, keys, partitioning and clustering."""

from __future__ import annotations

from dataclasses import replace

from tickloom.sources.table import Layout

TICK_KEY = ("pair", "ingested_at")
SPARE_FILES = 16

_TICK_COLUMNS = """
    pair string, price double, last_trade_volume double, volume_today double, volume_24h double,
    vwap_today double, vwap_24h double, trades_today bigint, trades_24h bigint, low_today double,
    low_24h double, high_today double, high_24h double, open_today double, ask_price double,
    bid_price double, bid_ask_spread double, ingested_at timestamp, event_date date"""

STAGED_COLUMNS = (
    f"{_TICK_COLUMNS}, ask_whole_lot_volume bigint, bid_whole_lot_volume bigint"
)

QUARANTINE = Layout(
    name="quarantine",
    schema=f"reason string, file_path string, {STAGED_COLUMNS}",
    key=("file_path", *TICK_KEY),
    time="ingested_at",
)

SILVER = Layout(
    name="silver_prices",
    schema=f"{_TICK_COLUMNS}, previous_ingested_at timestamp, seconds_since_last_tick bigint",
    key=TICK_KEY,
    time="ingested_at",
    rebalance=False,
)

CANDLES = Layout(
    name="gold_ohlc",
    schema="""
        pair string, window_start timestamp, window_end timestamp, open_price double,
        high_price double, low_price double, close_price double, volume_at_close double,
        tick_count bigint, event_date date, pct_change double, direction string""",
    key=("pair", "window_start"),
    time="window_start",
)

ALERTS = Layout(
    name="gold_alerts",
    schema="""
        pair string, alert_time timestamp, current_price double, reference_price double,
        reference_time timestamp, actual_lookback_minutes bigint, percent_change double,
        alert_type string, is_gap_comparison boolean, event_date date""",
    key=("pair", "alert_time"),
    time="alert_time",
    cluster_by=("pair", "alert_type"),
)

VWAP_DEVIATION = Layout(
    name="gold_vwap_deviation",
    schema="""
        pair string, ingested_at timestamp, price double, vwap_24h double, price_vs_vwap double,
        pct_from_vwap double, vwap_position string, event_date date""",
    key=TICK_KEY,
    time="ingested_at",
    rebalance=False,
)

PRICE_INDEX = Layout(
    name="gold_price_index",
    schema="""
        ingested_at timestamp, btc_price double, eth_price double, btc_indexed double,
        eth_indexed double, event_date date""",
    key=(),
    time="ingested_at",
    cluster_by=(),
    rebalance=False,
)

# Tracks the bronze files already processed for silver, so that none is read twice.
LOADED_FILES = Layout(
    name="loaded_files",
    schema="file_path string, flushed_at timestamp, flush_date date",
    key=("file_path",),
    time="flushed_at",
    cluster_by=(),
    partition_by="flush_date",
    spare_files=SPARE_FILES,
)

# Each pair's latest silver tick as of a finalised date, so previous-tick lookups skip old partitions.
SILVER_DAY_ENDS = Layout(
    name="silver_day_ends",
    schema="pair string, ingested_at timestamp, event_date date",
    key=("pair", "event_date"),
    time="ingested_at",
    cluster_by=(),
)


def live(layout: Layout) -> Layout:
    """Adapt a layout for a large table that is read and updated in every micro-batch."""
    return replace(layout, period_hours=3, spare_files=SPARE_FILES, rebalance=True)
