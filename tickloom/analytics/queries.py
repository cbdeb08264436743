"""Analytics queries over the capture in ``data_dir``, with gold models computed on demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import layouts, replay
from tickloom.analytics import (
    alert_studies,
    comovement,
    dashboard,
    market,
    volume_sketches,
    vwap_studies,
)
from tickloom.functions.times import utc_date
from tickloom.models.alerts import alert_type, alerts_from_changes, price_changes
from tickloom.models.candles import candles
from tickloom.models.price_index import indexed_matches
from tickloom.models.silver import HAS_KEY
from tickloom.models.vwap import vwap_deviation
from tickloom.session import checkpoint
from tickloom.settings import BENCHMARK_PAIR, AlertSettings
from tickloom.sources.captures import (
    read_alert_rules,
    read_alerts,
    read_capture,
    read_raw_ticks,
    read_price_changes,
    read_deduplicated_ticks,
)


def _read_shared_ticks(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read distinct ticks, preventing column pruning so that all consumers reuse one shuffle."""
    raw_ticks = read_raw_ticks(spark, data_dir).filter(
        f"{HAS_KEY} AND event_date IS NOT NULL"
    )
    ticks = raw_ticks.select(*layouts.TICK_KEY, *measures).distinct()
    return ticks.withColumn("event_date", utc_date("ingested_at"))


def _read_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles from raw ticks, dropping ``tick_count``, the only column duplicates affect."""
    return candles(read_raw_ticks(spark, data_dir)).drop("tick_count")


def _read_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.compute_log_returns(read_raw_ticks(spark, data_dir))


def alert_history(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest alerts for the dashboard table."""
    return dashboard.newest_alerts(read_alerts(spark, data_dir), count)


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's breakdown of alerts into drops and spikes."""
    return dashboard.alerts_by_type(read_alerts(spark, data_dir))


def alert_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per pair and hour for the dashboard bar chart."""
    ticks = _read_shared_ticks(spark, data_dir, "price")
    changes = price_changes(ticks, outline=read_raw_ticks(spark, data_dir))
    return dashboard.alerts_per_hour(ticks, alerts_from_changes(changes))


def candle_series(
    spark: SparkSession,
    data_dir: str,
    pair: str = BENCHMARK_PAIR,
    first: date = date(2026, 3, 3),
    last: date = date(2026, 3, 5),
) -> DataFrame:
    """Write all candles to a temporary table and query one pair's chart for a date range."""
    table = replay.create_temp_table(
        candles(read_deduplicated_ticks(spark, data_dir)), layouts.CANDLES
    )
    return dashboard.candle_chart(table.read(), pair, first, last)


def ohlc_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evenly spaced candles, forward-filling the last close through short outages."""
    return dashboard.fill_candle_gaps(candles(read_deduplicated_ticks(spark, data_dir)))


def vwap_deviation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's hourly premium or discount to VWAP for the dashboard chart."""
    return dashboard.hourly_vwap_deviation(
        vwap_deviation(read_deduplicated_ticks(spark, data_dir))
    )


def price_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's two-asset comparison at five-minute resolution."""
    return dashboard.index_chart(
        indexed_matches(read_deduplicated_ticks(spark, data_dir))
    )


def top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers."""
    return dashboard.daily_movers(read_raw_ticks(spark, data_dir), count)


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candles, alerts and VWAP positions into one row per pair and day."""
    ticks = _read_shared_ticks(spark, data_dir, "price", "vwap_24h", "volume_24h")
    alerts = alerts_from_changes(
        price_changes(ticks, outline=read_raw_ticks(spark, data_dir))
    )
    return dashboard.daily_summary(candles(ticks), alerts, vwap_deviation(ticks))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rising, falling and alerting pairs to distinguish market-wide from isolated moves."""
    listed_pairs = read_capture(spark, data_dir, "listed_pairs")
    return dashboard.breadth(
        _read_price_candles(spark, data_dir), read_alerts(spark, data_dir), listed_pairs
    )


def lookback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, time span and price range of each tick's candidate reference ticks."""
    return alert_studies.candidate_ranges(read_deduplicated_ticks(spark, data_dir))


def alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of the capture's alert rules would raise per pair."""
    ticks = read_deduplicated_ticks(spark, data_dir)
    raw_ticks = read_raw_ticks(spark, data_dir)
    return alert_studies.compare_rules(
        ticks, read_alert_rules(spark, data_dir), raw_ticks
    )


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-pair drop and spike thresholds that each fire on about 1 percent of ticks."""
    return alert_studies.suggest_thresholds(read_price_changes(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the alerts raised by the same price move into one episode."""
    return alert_studies.episodes(read_alerts(spark, data_dir))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts to send after applying a 30-minute cooldown per pair and type."""
    return alert_studies.alerts_to_send(read_alerts(spark, data_dir))


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether each alert's price move had continued or reversed after 30 minutes."""
    return alert_studies.follow_through(
        read_alerts(spark, data_dir), read_deduplicated_ticks(spark, data_dir)
    )


def alert_context(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_PAIR
) -> DataFrame:
    """Enrich alerts with the VWAP position, prior candle direction and benchmark price change."""
    raw_ticks = read_raw_ticks(spark, data_dir)
    changes = price_changes(
        read_deduplicated_ticks(spark, data_dir), outline=raw_ticks, keep=["vwap_24h"]
    )
    is_alert = alert_type(AlertSettings()).isNotNull()
    is_benchmark = F.col("pair") == benchmark
    relevant_changes = checkpoint(changes.filter(is_alert | is_benchmark))
    return alert_studies.enrich_alerts(
        alerts_from_changes(relevant_changes),
        vwap_deviation(relevant_changes.filter(is_alert)),
        _read_price_candles(spark, data_dir),
        relevant_changes.filter(is_benchmark),
    )


def trailing_vwap_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 24-hour VWAP and simple average of observed trades, alongside the exchange VWAP."""
    ticks = _read_shared_ticks(
        spark, data_dir, "price", "last_trade_volume", "vwap_24h"
    )
    return vwap_studies.trailing_vwap(ticks)


def vwap_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each time a pair's price crosses its VWAP."""
    return vwap_studies.crossings(
        vwap_deviation(read_deduplicated_ticks(spark, data_dir))
    )


def vwap_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a premium or discount to VWAP predicts the next 30-minute return."""
    return vwap_studies.reversion(read_raw_ticks(spark, data_dir))


def candle_traded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded volume and trade count per 30-minute window."""
    return market.traded_volume(read_raw_ticks(spark, data_dir))


def spread_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spreads and quoted sizes per pair and hour."""
    return market.compute_hourly_liquidity(
        read_deduplicated_ticks(spark, data_dir), read_raw_ticks(spark, data_dir)
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's p50, p90 and p99 spread over the full history."""
    return market.spread_quantiles(read_deduplicated_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily realized volatility and maximum drawdown."""
    return market.daily_volatility(read_raw_ticks(spark, data_dir))


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each pair's closes."""
    return market.trend(_read_price_candles(spark, data_dir))


def index_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all pairs to base 100 and rank them within each 30-minute window."""
    return market.ranked_indexes(read_raw_ticks(spark, data_dir))


def align_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each non-benchmark tick's price in units of the benchmark."""
    return comovement.priced_in_benchmark(read_deduplicated_ticks(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's beta and correlation against the benchmark."""
    return comovement.betas(_read_log_returns(spark, data_dir))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's six-hour rolling correlation with the benchmark."""
    return comovement.trailing_correlation(_read_log_returns(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all combinations of two pairs with strongly correlated returns."""
    return comovement.strong_couples(_read_log_returns(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pairs that are linked by strong correlations, directly or transitively."""
    correlations = correlated_pairs(spark, data_dir)
    return comovement.group_correlated_pairs(
        read_raw_ticks(spark, data_dir), correlations
    )


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tick and pair counts, per day and overall, from stored daily sketches."""
    sketches = volume_sketches.build_daily_sketches(read_raw_ticks(spark, data_dir))
    table = replay.create_temp_table(sketches, volume_sketches.DAILY_SKETCHES)
    return volume_sketches.estimate_volume_by_period(table.read())
