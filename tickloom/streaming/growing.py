"""Streaming models that insert or update rows but never delete them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.prices import percent_change
from tickloom.functions.ranges import get_covering_ranges
from tickloom.functions.times import (
    MINUTE,
    SECOND,
    seconds_between,
    utc_date,
    window_start,
)
from tickloom.layouts import CANDLES, SPARE_FILES, TICK_KEY, VWAP_DEVIATION, live
from tickloom.models.candles import candles
from tickloom.models.price_index import matched_ticks
from tickloom.models.silver import distinct_ticks
from tickloom.models.vwap import vwap_deviation
from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint
from tickloom.settings import CandleSettings, Settings
from tickloom.sources.table import Layout, Table
from tickloom.streaming.runner import start_foreach_batch

LIVE_CANDLES = replace(CANDLES, spare_files=SPARE_FILES)
LIVE_DEVIATIONS = replace(VWAP_DEVIATION, spare_files=SPARE_FILES)

UNIQUE_TICKS = Layout(
    name="unique_ticks",
    schema="""
        pair string, ingested_at timestamp, arrived_at timestamp, price double, vwap_24h double,
        volume_24h double, event_date date""",
    key=TICK_KEY,
    time="ingested_at",
    # Sort by time only, so that key lookups for a batch can skip the rest of the date partition.
    cluster_by=(),
    rebalance=False,
    spare_files=SPARE_FILES,
)

MATCHED_TICKS = Layout(
    name="matched_ticks",
    schema="""
        btc_time timestamp, eth_time timestamp, btc_price double, eth_price double,
        seconds_apart bigint, event_date date""",
    key=("btc_time", "eth_time"),
    time="btc_time",
    cluster_by=(),
    spare_files=SPARE_FILES,
)

ROLLING_RANGES = live(
    Layout(
        name="rolling_ranges",
        schema="""
            pair string, window_start timestamp, window_end timestamp, tick_count bigint,
            low_price double, high_price double, range_pct double, is_swing boolean,
            event_date date""",
        key=("pair", "window_start"),
        time="window_start",
    )
)

# Ticks as delivered. Duplicates are harmless, so a retried batch is simply appended again.
PRICE_HISTORY = replace(
    UNIQUE_TICKS,
    name="price_history",
    schema="pair string, ingested_at timestamp, price double, event_date date",
)
CANDLE_HISTORY = replace(
    UNIQUE_TICKS,
    name="candle_history",
    schema=f"volume_24h double, {PRICE_HISTORY.schema}",
)


def _add_event_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("event_date", utc_date("ingested_at"))


def start_dedup(
    ticks: DataFrame, table: Table, checkpoint_dir: str, settings: Settings = Settings()
) -> StreamingQuery:
    """Deduplicate ticks into ``table``, with no limit on how late a duplicate may arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.insert_missing(distinct_ticks(batch_df))

    input_df = _add_event_date(ticks).select(*table.layout.columns)
    return start_foreach_batch(input_df, process_batch, checkpoint_dir, settings.stream)


def start_vwap_deviation(
    ticks: DataFrame, table: Table, checkpoint_dir: str, settings: Settings = Settings()
) -> StreamingQuery:
    """Append each tick's premium or discount to the exchange's VWAP."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.insert_missing(vwap_deviation(distinct_ticks(batch_df)))

    prices = ticks.select(*TICK_KEY, "price", "vwap_24h")
    return start_foreach_batch(prices, process_batch, checkpoint_dir, settings.stream)


def start_matching(
    ticks: DataFrame,
    table: Table,
    history: Table,
    checkpoint_dir: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Join the index's two pairs by time and append each match once both ticks have arrived."""
    tolerance = (settings.index.tolerance_seconds + 1) * SECOND

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df)
        candidates = distinct_ticks(
            history.read_ranges(get_covering_ranges(batch_df, "ingested_at", tolerance))
        )
        derived_cols = {
            "seconds_apart": seconds_between("eth_time", "btc_time"),
            "event_date": utc_date("btc_time"),
        }
        table.insert_missing(
            checkpoint(
                matched_ticks(candidates, settings.index).withColumns(derived_cols)
            )
        )

    index_ticks = ticks.filter(
        F.col("pair").isin(settings.index.btc_pair, settings.index.eth_pair)
    )
    prices = _add_event_date(index_ticks.select(*TICK_KEY, "price"))
    return start_foreach_batch(prices, process_batch, checkpoint_dir, settings.stream)


def update_candles(
    table: Table, ticks: Table, new_ticks: DataFrame, settings: CandleSettings
) -> None:
    """Recompute the candles affected by ``new_ticks`` from the ``ticks`` table and upsert them."""
    interval_micros = settings.interval_minutes * MINUTE
    window = window_start("ingested_at", interval_micros).alias("window_start")
    candle_keys = lookup_table(new_ticks.select("pair", window).distinct())
    ranges = [
        (start, end + interval_micros - 1)
        for start, end in get_covering_ranges(candle_keys, "window_start")
    ]
    candidates = ticks.read_ranges(ranges).select(
        *TICK_KEY, "price", "volume_24h", window
    )
    candle_ticks = candidates.join(
        candle_keys, ["pair", "window_start"], "left_semi"
    ).drop("window_start")
    table.merge(candles(distinct_ticks(candle_ticks), settings))


def start_candles(
    ticks: DataFrame,
    table: Table,
    history: Table,
    checkpoint_dir: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Upsert the candles changed by each micro-batch, including those that are still open."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df)
        update_candles(table, history, batch_df, settings.candles)

    input_df = _add_event_date(ticks).select(*history.layout.columns)
    return start_foreach_batch(input_df, process_batch, checkpoint_dir, settings.stream)


def start_rolling_range(
    ticks: DataFrame,
    table: Table,
    history: Table,
    checkpoint_dir: str,
    settings: Settings = Settings(),
    slide_minutes: int = 5,
) -> StreamingQuery:
    """Upsert the high-low price range per sliding window, sized to the alert lookback.

    This detects price moves that reverse before a point-to-point alert would fire.
    """
    minutes = settings.alerts.lookback_minutes
    window = F.window("ingested_at", f"{minutes} minutes", f"{slide_minutes} minutes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df)
        candidates = history.read_ranges(
            get_covering_ranges(batch_df, "ingested_at", minutes * MINUTE)
        )
        table.merge(
            distinct_ticks(candidates)
            .select("pair", "price", window)
            .join(
                lookup_table(batch_df.select("pair", window).distinct()),
                ["pair", "window"],
            )
            .groupBy("pair", "window")
            .agg(
                F.count("*").alias("tick_count"),
                F.min("price").alias("low_price"),
                F.max("price").alias("high_price"),
            )
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
            .withColumn("range_pct", percent_change("high_price", "low_price"))
            .withColumn(
                "is_swing", F.col("range_pct") >= settings.alerts.spike_threshold
            )
            .withColumn("event_date", utc_date("window_start"))
        )

    prices = _add_event_date(ticks.filter("price > 0").select(*TICK_KEY, "price"))
    return start_foreach_batch(prices, process_batch, checkpoint_dir, settings.stream)
