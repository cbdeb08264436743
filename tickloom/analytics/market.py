"""Per-pair metrics: traded volume, liquidity, volatility, trend and relative performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import has_valid_quote, round_half_up, spread_bps
from tickloom.functions.times import HOUR, MINUTE, elapsed, utc_date, window_start
from tickloom.models.candles import last_per_window
from tickloom.operators.medians import exact_medians
from tickloom.operators.slices import SLICE, slice_width, with_slice
from tickloom.operators.smoothing import with_ema

RETURN_INTERVAL = 5 * MINUTE


def compute_log_returns(deliveries: DataFrame) -> DataFrame:
    """Compute each pair's ``log_return`` between the closes of adjacent five-minute windows."""
    pair_window = Window.partitionBy("pair").orderBy("window_start")
    is_adjacent = (
        elapsed(F.lag("window_start").over(pair_window), "window_start")
        == RETURN_INTERVAL
    )
    log_return = F.when(
        is_adjacent, F.log(F.col("price") / F.lag("price").over(pair_window))
    )
    return (
        last_per_window(deliveries.filter("price > 0"), RETURN_INTERVAL, "price")
        .select("pair", "window_start", log_return.alias("log_return"))
        .filter("log_return IS NOT NULL")
    )


def traded_volume(deliveries: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Derive per-window volume and trade counts from the exchange's cumulative daily totals."""
    total_cols = ["volume_today", "trades_today"]
    valid_ticks = deliveries.filter(
        "volume_today IS NOT NULL AND trades_today IS NOT NULL"
    )
    daily_window = Window.partitionBy("pair", utc_date("window_start")).orderBy(
        "window_start"
    )
    is_monotonic = (
        "volume_today >= volume_today_before AND trades_today >= trades_today_before"
    )
    return (
        last_per_window(valid_ticks, interval_minutes * MINUTE, *total_cols)
        .withColumns(
            {f"{name}_before": F.lag(name).over(daily_window) for name in total_cols}
        )
        .withColumn("is_restart", F.expr(f"({is_monotonic}) IS NOT TRUE"))
        .selectExpr(
            "pair",
            "window_start",
            "volume_today - if(is_restart, 0, volume_today_before) AS traded_volume",
            "trades_today - if(is_restart, 0, trades_today_before) AS trade_count",
            "is_restart",
        )
    )


def compute_hourly_liquidity(
    ticks: DataFrame, stats_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate bid-ask spreads (in basis points) and quoted sizes per pair and hour."""
    hour_start = window_start("ingested_at", HOUR)
    hourly_stats = exact_medians(
        ticks.filter(has_valid_quote()).withColumns(
            {"hour_start": hour_start, "spread": spread_bps()}
        ),
        ["pair", "hour_start"],
        "spread",
        F.expr("avg(spread) AS mean_spread_bps"),
        F.expr("max(spread) AS max_spread_bps"),
        F.expr("avg(ask_whole_lot_volume) AS mean_ask_lots"),
        F.expr("avg(bid_whole_lot_volume) AS mean_bid_lots"),
        outline=(ticks if stats_df is None else stats_df).withColumn(
            "hour_start", hour_start
        ),
    )
    return hourly_stats.selectExpr(
        "pair",
        "hour_start",
        "value_count AS quote_count",
        "mean_spread_bps",
        "median AS median_spread_bps",
        "max_spread_bps",
        "mean_ask_lots",
        "mean_bid_lots",
    )


def spread_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate each pair's p50, p90 and p99 spread, with a rank error of at most 0.1 percent."""
    quantiles = F.percentile_approx(spread_bps(), [0.5, 0.9, 0.99], 1000)
    return (
        ticks.filter(has_valid_quote())
        .groupBy("pair")
        .agg(F.count("*").alias("quote_count"), quantiles.alias("bps"))
        .selectExpr(
            "pair",
            "quote_count",
            "bps[0] AS p50_bps",
            "bps[1] AS p90_bps",
            "bps[2] AS p99_bps",
        )
    )


def daily_volatility(deliveries: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown, in percent, per pair and day."""
    return (
        compute_log_returns(deliveries)
        .groupBy("pair", utc_date("window_start").alias("event_date"))
        .agg(
            F.expr("count(*) AS return_count"),
            F.expr("100 * sqrt(sum(log_return * log_return)) AS volatility_pct"),
        )
        .join(_compute_daily_drawdown(deliveries), ["pair", "event_date"])
    )


def _compute_daily_drawdown(deliveries: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per pair and day from per-slice aggregates.

    The drawdown either lies within one time slice or spans from one slice's high to a later
    slice's low.
    """
    group_keys = ["pair", "event_date"]
    prices = (
        deliveries.filter("price > 0")
        .select(*group_keys, "ingested_at", "price")
        .distinct()
    )
    running_max = F.max("price").over(
        Window.partitionBy(*group_keys, SLICE).orderBy("ingested_at")
    )
    prior_slices = (
        Window.partitionBy(*group_keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_slice(prices, "ingested_at", slice_width(prices, group_keys))
        .withColumn("peak", running_max)
        .groupBy(*group_keys, SLICE)
        .agg(
            F.expr("min(price / peak) AS kept"),
            F.expr("min(price) AS low"),
            F.expr("max(price) AS high"),
        )
        .withColumn("earlier_high", F.max("high").over(prior_slices))
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "(1 - min(least(kept, low / earlier_high))) * 100 AS max_drawdown_pct"
            )
        )
    )


def trend(candles: DataFrame, fast_span: int = 12, slow_span: int = 26) -> DataFrame:
    """Compute fast and slow exponential moving averages of each pair's positive closes."""
    closes = candles.filter("close_price > 0").select(
        "pair", "window_start", "close_price"
    )
    for name, span in (("ema_fast", fast_span), ("ema_slow", slow_span)):
        closes = with_ema(
            closes, ["pair"], "window_start", "close_price", span=span, name=name
        )
    return closes


def ranked_indexes(deliveries: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Index each pair's closes to its first price (base 100) and rank pairs within each window."""
    start = window_start("ingested_at", interval_minutes * MINUTE).alias("window_start")
    pair_window = Window.partitionBy("pair").orderBy("window_start")
    rank_window = Window.partitionBy("window_start").orderBy(F.desc("price_indexed"))
    return (
        deliveries.filter("price > 0")
        .groupBy("pair", start)
        .agg(
            F.min_by("price", "ingested_at").alias("base_price"),
            F.max_by("price", "ingested_at").alias("close_price"),
        )
        .withColumn("base_price", F.first("base_price").over(pair_window))
        .withColumn(
            "price_indexed", round_half_up(F.expr("close_price / base_price * 100"))
        )
        .withColumn("index_rank", F.rank().over(rank_window))
    )
