"""VWAP analysis: rolling VWAP from observed trades, exchange VWAP crossings and mean reversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import percent_change, raw_percent_change
from tickloom.functions.times import HOUR, MINUTE, elapsed, seconds_between
from tickloom.models.candles import last_per_window
from tickloom.operators.medians import exact_medians
from tickloom.operators.series import earliest, collapse_runs, with_previous
from tickloom.operators.trailing import trailing_aggregate
from tickloom.session import checkpoint


def trailing_vwap(ticks: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the VWAP and simple average trade price over the trailing ``hours`` for each tick."""
    is_trade = F.expr("price > 0 AND last_trade_volume > 0")
    sum_exprs = {
        "trade_count": "1",
        "turnover": "price * last_trade_volume",
        "volume": "last_trade_volume",
        "price_sum": "price",
    }
    trailing_sums = trailing_aggregate(
        ticks.select("pair", "ingested_at", "vwap_24h", "price", "last_trade_volume"),
        ["pair"],
        "ingested_at",
        nearest=0,
        farthest=hours * HOUR,
        measures={
            name: ("sum", F.when(is_trade, F.expr(expr)))
            for name, expr in sum_exprs.items()
        },
    )
    return trailing_sums.selectExpr(
        "pair",
        "ingested_at",
        "vwap_24h",
        "trade_count",
        "try_divide(turnover, volume) AS own_vwap",
        "try_divide(price_sum, trade_count) AS simple_average",
    )


def crossings(deviations: DataFrame) -> DataFrame:
    """Return each VWAP crossing with the preceding run's tick count, duration and peak deviation."""
    off_vwap_ticks = deviations.filter(
        "price > 0 AND vwap_24h > 0 AND vwap_position <> 'AT_VWAP'"
    )
    abs_deviations = off_vwap_ticks.selectExpr(
        "pair", "ingested_at", "vwap_position", "price", "abs(pct_from_vwap) AS peak"
    )
    measures = {"price": earliest, "peak": F.max}
    runs = collapse_runs(
        abs_deviations,
        ["pair"],
        "ingested_at",
        same=["vwap_position"],
        measures=measures,
    )
    return (
        with_previous(checkpoint(runs), ["pair"], "run_start", ["row_count", "peak"])
        .filter("previous_run_start IS NOT NULL")
        .withColumn("prior_seconds", seconds_between("previous_run_start", "run_start"))
        .selectExpr(
            "pair",
            "run_start AS crossed_at",
            "price",
            "vwap_position AS new_position",
            "previous_row_count AS prior_ticks",
            "prior_seconds",
            "previous_peak AS prior_peak_pct",
        )
    )


def reversion(
    deliveries: DataFrame, step_minutes: int = 30, widest_band: int = 5
) -> DataFrame:
    """Summarize next-window returns, bucketed into one-percent bands of deviation from VWAP."""
    step = step_minutes * MINUTE
    valid_ticks = deliveries.filter("price > 0 AND vwap_24h > 0")
    closes = last_per_window(valid_ticks, step, "price", "vwap_24h")
    pair_window = Window.partitionBy("pair").orderBy("window_start")
    is_adjacent = (
        elapsed("window_start", F.lead("window_start").over(pair_window)) == step
    )
    deviation = percent_change("price", "vwap_24h")
    band = F.floor(
        F.greatest(F.least(deviation, F.lit(widest_band)), F.lit(-widest_band))
    )
    forward_returns = (
        closes.withColumn(
            "next_price", F.when(is_adjacent, F.lead("price").over(pair_window))
        )
        .filter("next_price IS NOT NULL")
        .withColumn("deviation_band", band.cast("int"))
        .withColumn("move", raw_percent_change("next_price", "price"))
    )
    band_stats = exact_medians(
        checkpoint(
            forward_returns.select("deviation_band", "move", "price", "next_price")
        ),
        ["deviation_band"],
        "move",
        F.expr("count_if(next_price > price) AS rises"),
        F.expr("count_if(next_price < price) AS falls"),
        F.expr("avg(move) AS mean_move"),
    )
    return band_stats.selectExpr(
        "deviation_band",
        "value_count AS case_count",
        "rises",
        "falls",
        "mean_move",
        "median AS median_move",
    )
