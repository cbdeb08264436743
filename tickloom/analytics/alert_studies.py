"""Alert tuning and analysis: rule backtests, episodes, cooldowns, enrichment and follow-through."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import percent_change
from tickloom.functions.times import MINUTE, add_duration, window_start
from tickloom.models.alerts import alert_type, price_changes
from tickloom.operators.series import collapse_runs
from tickloom.operators.throttle import throttle
from tickloom.operators.time_joins import asof_join
from tickloom.operators.trailing import trailing_aggregate
from tickloom.settings import AlertSettings, Settings
from tickloom.sources.table import create_empty_dataframe

_RULE_COUNTS_SCHEMA = """
    rule_id bigint, pair string, compared bigint, drops bigint, spikes bigint, gap_alerts bigint"""


def candidate_ranges(
    ticks: DataFrame, settings: AlertSettings = AlertSettings()
) -> DataFrame:
    """Summarize the non-null candidate reference prices in each tick's lookback window."""
    priced_tick_time = F.expr("if(price IS NULL, NULL, ingested_at)")
    return trailing_aggregate(
        ticks.select("pair", "ingested_at", "price"),
        ["pair"],
        "ingested_at",
        nearest=(settings.lookback_minutes - settings.early_slack_minutes) * MINUTE,
        farthest=(settings.lookback_minutes + settings.max_gap_minutes) * MINUTE,
        measures={
            "candidate_count": ("sum", F.expr("int(price IS NOT NULL)")),
            "oldest_time": ("min", priced_tick_time),
            "newest_time": ("max", priced_tick_time),
            "low_price": ("min", F.col("price")),
            "high_price": ("max", F.col("price")),
        },
    ).drop("price")


def compare_rules(
    ticks: DataFrame,
    rules: Mapping[int, AlertSettings],
    stats_df: DataFrame | None = None,
) -> DataFrame:
    """Count the alerts that each of ``rules``, keyed by rule ID, would have raised per pair.

    All rules are evaluated in a single pass of ``price_changes``. Rules that differ only in their
    thresholds also reuse the same reference prices.
    """
    if not rules:
        return create_empty_dataframe(ticks.sparkSession, _RULE_COUNTS_SCHEMA)
    prefixes, rule_results = {}, []
    for rule_id, rule in rules.items():
        lookback = replace(rule, drop_threshold=0, spike_threshold=0)
        prefix = prefixes.setdefault(lookback, f"lookback_{len(prefixes)}_")
        rule_results.append(
            F.struct(
                F.lit(rule_id).cast("long").alias("rule_id"),
                F.col(f"{prefix}percent_change").alias("percent_change"),
                F.col(f"{prefix}is_gap_comparison").alias("is_gap_comparison"),
                alert_type(rule, f"{prefix}percent_change").alias("alert_type"),
            )
        )

    return (
        price_changes(
            ticks, {prefix: lookback for lookback, prefix in prefixes.items()}, stats_df
        )
        .select("pair", F.inline(F.array(*rule_results)))
        .groupBy("rule_id", "pair")
        .agg(
            F.expr("count(percent_change) AS compared"),
            F.expr("count_if(alert_type = 'DROP') AS drops"),
            F.expr("count_if(alert_type = 'SPIKE') AS spikes"),
            F.expr(
                "count_if(alert_type IS NOT NULL AND is_gap_comparison) AS gap_alerts"
            ),
        )
    )


def suggest_thresholds(
    changes: DataFrame,
    alert_share: float = 0.01,
    min_ticks: int = 20,
    settings: AlertSettings = AlertSettings(),
) -> DataFrame:
    """Estimate per-pair thresholds that would each fire on ``alert_share`` of ``price_changes``.

    Uses approximate quantiles with a rank error of at most 0.05 percent of the pair's ticks.
    """
    tail_quantiles = F.percentile_approx(
        "percent_change", [alert_share, 1 - alert_share], 2000
    )
    return (
        changes.filter("percent_change IS NOT NULL AND NOT is_gap_comparison")
        .groupBy("pair")
        .agg(
            F.count("*").alias("compared"),
            F.count(alert_type(settings)).alias("default_alerts"),
            tail_quantiles.alias("tails"),
        )
        .filter(F.col("compared") >= min_ticks)
        .selectExpr("*", "tails[0] AS drop_threshold", "tails[1] AS spike_threshold")
        .drop("tails")
    )


def episodes(alerts: DataFrame, max_pause_minutes: int = 5) -> DataFrame:
    """Sessionize each pair's consecutive same-type alerts into episodes with their peak change."""
    # Taking the min of this struct selects the largest absolute change, with ties broken by
    # earliest alert time.
    peak = F.expr("struct(-abs(percent_change) AS size, alert_time, percent_change)")
    alert_runs = collapse_runs(
        alerts.withColumn("peak", peak),
        ["pair"],
        "alert_time",
        same=["alert_type"],
        max_gap=max_pause_minutes * MINUTE,
        measures={"peak": F.min},
    )
    return alert_runs.selectExpr(
        "pair",
        "run_start AS episode_start",
        "run_end AS episode_end",
        "alert_type",
        "row_count AS alert_count",
        "peak.percent_change AS peak_change",
        "peak.alert_time AS peak_time",
    )


def alerts_to_send(alerts: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Throttle alerts per pair and type, applying a cooldown after each alert that is sent."""
    alert_cols = ["pair", "alert_time", "alert_type", "percent_change"]
    cooldown = silence_minutes * MINUTE
    throttled = throttle(
        alerts.select(*alert_cols), ["pair", "alert_type"], "alert_time", cooldown
    )
    return throttled.selectExpr(*alert_cols, "pass_no AS send_no", "suppressed")


def follow_through(
    alerts: DataFrame,
    ticks: DataFrame,
    after_minutes: int = 30,
    until_minutes: int = 60,
) -> DataFrame:
    """Classify whether the price move behind each alert continued or reversed.

    Uses the first positive price between ``after_minutes`` and ``until_minutes`` after the alert.
    """
    alert_cols = ["pair", "alert_time", "alert_type", "current_price"]
    with_later_price = asof_join(
        alerts.select(
            *alert_cols, add_duration("alert_time", after_minutes * MINUTE).alias("due")
        ),
        ticks.filter("price > 0").select("pair", "ingested_at", "price"),
        keys=["pair"],
        probe_time="due",
        fact_time="ingested_at",
        tolerance=(until_minutes - after_minutes) * MINUTE,
        name="later",
        forward=True,
    )
    change = F.when(
        F.col("current_price") > 0, percent_change("later.price", "current_price")
    )
    return with_later_price.withColumn("later_change", change).selectExpr(
        *alert_cols,
        "later.ingested_at AS later_time",
        "later.price AS later_price",
        "later_change",
        """CASE WHEN later_change IS NULL THEN 'UNKNOWN'
                WHEN later_change = 0 THEN 'UNCHANGED'
                WHEN (later_change > 0) = (alert_type = 'SPIKE') THEN 'CONTINUED'
                ELSE 'REVERSED' END AS outcome""",
    )


def enrich_alerts(
    alerts: DataFrame,
    deviations: DataFrame,
    candles: DataFrame,
    benchmark_changes: DataFrame,
    max_age_minutes: int = 5,
    settings: Settings = Settings(),
) -> DataFrame:
    """Enrich alerts with the VWAP position, prior candle direction and benchmark price change.

    ``benchmark_changes`` holds the benchmark pair's ``price_changes``. The joins are point-in-time
    correct: no data from after the alert is used.
    """
    valid_changes = benchmark_changes.filter("percent_change IS NOT NULL")
    with_benchmark = asof_join(
        alerts.select("pair", "alert_time", "alert_type", "percent_change"),
        valid_changes.select("ingested_at", "percent_change"),
        keys=[],
        probe_time="alert_time",
        fact_time="ingested_at",
        tolerance=max_age_minutes * MINUTE,
        name="market",
    )
    vwap_positions = deviations.selectExpr(
        "pair", "ingested_at AS alert_time", "pct_from_vwap", "vwap_position"
    )
    prior_candles = candles.selectExpr(
        "pair", "window_end AS opened", "direction AS prior_direction"
    )
    benchmark_alert_type = alert_type(settings.alerts, "market.percent_change")
    candle_interval = settings.candles.interval_minutes * MINUTE
    return (
        with_benchmark.join(vwap_positions, ["pair", "alert_time"], "left")
        .withColumn("opened", window_start("alert_time", candle_interval))
        .join(prior_candles, ["pair", "opened"], "left")
        .select(
            "pair",
            "alert_time",
            "alert_type",
            "percent_change",
            "pct_from_vwap",
            "vwap_position",
            "prior_direction",
            F.col("market.percent_change").alias("benchmark_change"),
            benchmark_alert_type.eqNullSafe(F.col("alert_type")).alias("with_market"),
        )
    )
