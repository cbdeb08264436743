"""Price index: two assets joined on time and rebased to a common scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, utc_date
from tickloom.layouts import PRICE_INDEX
from tickloom.operators.time_joins import band_join
from tickloom.settings import IndexSettings


def matched_ticks(
    ticks: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Join the two pairs' ticks, returning all matches within the tolerance. Supports streaming.

    The time difference is truncated to whole seconds, so ticks 30.9 s apart match at tolerance 30.
    """

    def select_pair(pair: str, prefix: str) -> DataFrame:
        pair_ticks = ticks.filter(F.col("pair") == pair)
        return pair_ticks.selectExpr(
            f"ingested_at AS {prefix}_time", f"price AS {prefix}_price"
        )

    return band_join(
        select_pair(settings.btc_pair, "btc"),
        select_pair(settings.eth_pair, "eth"),
        left_time="btc_time",
        right_time="eth_time",
        tolerance=(settings.tolerance_seconds + 1) * SECOND - 1,
    )


def indexed_matches(
    ticks: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``matched_ticks`` with each price rebased to its pair's earliest matched tick."""
    matches = matched_ticks(ticks, settings)
    base_prices = matches.selectExpr(
        "(min_by(btc_price, btc_time) AS btc, min_by(eth_price, eth_time) AS eth)"
    ).scalar()
    indexed_cols = {
        f"{asset}_indexed": F.try_divide(f"{asset}_price", base_prices[asset])
        * settings.base_value
        for asset in ("btc", "eth")
    }
    return matches.withColumns(indexed_cols)


def price_index(
    ticks: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build the price index: one row per match, timestamped by the first pair's tick."""
    return (
        indexed_matches(ticks, settings)
        .withColumnRenamed("btc_time", "ingested_at")
        .withColumn("event_date", utc_date("ingested_at"))
        .selectExpr(*PRICE_INDEX.columns)
    )
