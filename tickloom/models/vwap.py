"""VWAP deviation: a price's premium or discount to the 24-hour volume-weighted average price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import (
    percent_change,
    round_half_up,
    label_price_position,
)
from tickloom.functions.times import utc_date


def vwap_deviation(ticks: DataFrame) -> DataFrame:
    """Compute each tick's deviation from the exchange-reported 24-hour VWAP. Supports streaming."""
    position = label_price_position(
        "price", "vwap_24h", "ABOVE_VWAP", "BELOW_VWAP", "AT_VWAP"
    )
    return ticks.select(
        "pair",
        "ingested_at",
        "price",
        "vwap_24h",
        round_half_up(F.expr("price - vwap_24h")).alias("price_vs_vwap"),
        percent_change("price", "vwap_24h").alias("pct_from_vwap"),
        position.alias("vwap_position"),
        utc_date("ingested_at").alias("event_date"),
    )
