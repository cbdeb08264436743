"""Audits of the typed feed for completeness, timeliness, freshness and validity.

``ticks`` are deduplicated ticks with an ``event_date``, such as the silver table. ``deliveries``
may contain duplicates. So may ``outline``, which is used in place of ``ticks`` in steps where
duplicates don't affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import percent_change
from tickloom.functions.times import MINUTE, elapsed, seconds_between, window_start
from tickloom.models.silver import with_gaps
from tickloom.operators.lookup import lookup_table
from tickloom.operators.medians import exact_medians
from tickloom.operators.series import maximum_before, collapse_runs
from tickloom.session import checkpoint

DEFAULT_POLL_SECONDS = 60
# A pair is stale once it has had no ticks for more than this many poll intervals.
STALE_AFTER_POLLS = 3

# SQL conditions under which a tick's fields are internally inconsistent.
INCONSISTENCY_CONDITIONS = {
    "nonpositive_price": "price <= 0",
    "crossed_quote": "bid_price > ask_price",
    "price_out_of_range": "price < low_24h OR price > high_24h",
    "vwap_out_of_range": "vwap_24h < low_24h OR vwap_24h > high_24h",
    "today_exceeds_24h": "volume_today > volume_24h OR trades_today > trades_24h",
}

# The printable ASCII characters, and their full-width forms in the same order.
_HALF_WIDTH = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))


def _summarize_pair_activity(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("pair").agg(
        F.count("*").alias("tick_count"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def unknown_pairs(ticks: DataFrame, listed_pairs: DataFrame) -> DataFrame:
    """Return the unlisted pairs in the feed, with their tick counts and time ranges."""
    return _summarize_pair_activity(ticks).join(listed_pairs, "pair", "left_anti")


def suggest_pairs(ticks: DataFrame, listed_pairs: DataFrame) -> DataFrame:
    """Return each unlisted name, with a ``suggested_pair`` if exactly one listed pair matches.

    Matching ignores case, character width, spaces and slashes. A comma-separated list of names
    gets a suggestion only if they all normalize to the same name.
    """
    half_width = F.translate("pair", _FULL_WIDTH, _HALF_WIDTH)
    parts = F.split(F.upper(F.translate(half_width, " /", "")), ",")
    names = F.array_distinct(F.array_remove(parts, ""))
    normalized_name = F.when(F.size(names) == 1, names[0]).alias("plain_name")
    unique_match = F.expr("if(count(*) = 1, min(pair), NULL) AS suggested_pair")
    return (
        unknown_pairs(ticks, listed_pairs)
        .select("pair", "tick_count", normalized_name)
        .join(
            listed_pairs.groupBy(normalized_name).agg(unique_match),
            "plain_name",
            "left",
        )
        .drop("plain_name")
    )


def freshness(ticks: DataFrame, listed_pairs: DataFrame) -> DataFrame:
    """Report how far each listed pair's latest tick lags behind the latest tick in the feed."""
    feed_max_time = ticks.agg(F.max("ingested_at")).scalar()
    return (
        listed_pairs.join(_summarize_pair_activity(ticks), "pair", "left")
        .withColumn("seconds_behind", seconds_between("last_seen", feed_max_time))
        .selectExpr(
            "pair",
            "coalesce(tick_count, 0) AS tick_count",
            "last_seen AS last_ingested_at",
            "seconds_behind",
            f"""CASE WHEN last_seen IS NULL THEN 'NEVER'
                     WHEN seconds_behind > {STALE_AFTER_POLLS} * bigint(poll_seconds) THEN 'STALE'
                     ELSE 'FRESH' END AS status""",
        )
    )


def outages(
    ticks: DataFrame, listed_pairs: DataFrame, outline: DataFrame | None = None
) -> DataFrame:
    """Find outages between a pair's consecutive ticks and count the polls missed in each."""
    poll_intervals = listed_pairs.filter("poll_seconds > 0").selectExpr(
        "pair", "bigint(poll_seconds) poll"
    )
    # Nearly all gaps are too short to be an outage for any pair, so drop them before the join.
    min_interval = F.least(
        poll_intervals.agg(F.min("poll")).scalar(), F.lit(DEFAULT_POLL_SECONDS)
    )
    return (
        with_gaps(ticks.select("pair", "ingested_at"), outline)
        .withColumnRenamed("seconds_since_last_tick", "gap_seconds")
        .filter(F.col("gap_seconds") > STALE_AFTER_POLLS * min_interval)
        .join(poll_intervals, "pair", "left")
        .fillna({"poll": DEFAULT_POLL_SECONDS})
        .filter(f"gap_seconds > {STALE_AFTER_POLLS} * poll")
        .selectExpr(
            "pair",
            "previous_ingested_at AS gap_start",
            "ingested_at AS gap_end",
            "gap_seconds",
            "gap_seconds div poll - 1 AS missed_polls",
        )
    )


def lateness(
    ticks: DataFrame, refresh_minutes: int = 5, outline: DataFrame | None = None
) -> DataFrame:
    """Report, per pair and day, how late ticks arrive and how many a periodic refresh drops.

    A refresh with a single high-water mark drops every tick that isn't newer than all ticks seen
    by earlier refreshes. Requires an ``arrived_at`` column.
    """
    refresh_window = {"refresh": window_start("arrived_at", refresh_minutes * MINUTE)}
    arrivals = (ticks if outline is None else outline).withColumns(refresh_window)
    high_water_marks = lookup_table(
        maximum_before(arrivals, "refresh", "ingested_at", "mark")
    )
    return (
        ticks.withColumns(refresh_window)
        .join(high_water_marks, "refresh")
        .withColumn(
            "delay", F.greatest(seconds_between("ingested_at", "arrived_at"), F.lit(0))
        )
        .groupBy("pair", "event_date")
        .agg(
            F.expr("count(*) AS tick_count"),
            F.expr("count_if(ingested_at <= mark) AS lost_ticks"),
            F.expr("count_if(delay > 3600) AS over_an_hour"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )


def contradictions(ticks: DataFrame) -> DataFrame:
    """Count ticks per pair and day that match each, and any, of ``INCONSISTENCY_CONDITIONS``."""
    rules = {
        **INCONSISTENCY_CONDITIONS,
        "bad_ticks": " OR ".join(INCONSISTENCY_CONDITIONS.values()),
    }
    return ticks.groupBy("pair", "event_date").agg(
        F.count("*").alias("tick_count"),
        *(F.expr(f"count_if({rule}) AS {name}") for name, rule in rules.items()),
    )


def frozen_runs(
    ticks: DataFrame, min_ticks: int = 3, min_minutes: int = 5
) -> DataFrame:
    """Find runs of consecutive ticks in which a pair's 24-hour statistics did not change."""
    meets_min_duration = elapsed("run_start", "run_end") >= min_minutes * MINUTE
    runs = collapse_runs(
        ticks,
        ["pair"],
        "ingested_at",
        same=["volume_24h", "trades_24h", "vwap_24h"],
        wanted=(F.col("row_count") >= min_ticks) & meets_min_duration,
    )
    return runs.selectExpr(
        "pair", "run_start", "run_end", "row_count tick_count", "volume_24h"
    )


def bad_prints(
    deliveries: DataFrame,
    window_minutes: int = 30,
    min_ticks: int = 5,
    max_deviation_pct: float = 5.0,
) -> DataFrame:
    """Find outlier prices over ``max_deviation_pct`` from the lower median of their pair's window.

    A window can contain an outlier only if its high-low range exceeds the threshold, so only the
    ticks in those few windows are deduplicated and ranked.
    """
    window_keys = ["pair", "window_start"]
    prices = deliveries.filter("price > 0").select(
        "pair",
        "ingested_at",
        "price",
        window_start("ingested_at", window_minutes * MINUTE).alias("window_start"),
    )
    range_pct = percent_change(F.max("price"), F.min("price"))
    ranges = prices.groupBy(*window_keys).agg(range_pct.alias("pct"))
    candidate_windows = lookup_table(
        ranges.filter(F.col("pct") > max_deviation_pct).drop("pct")
    )
    candidates = checkpoint(
        prices.join(candidate_windows, window_keys, "left_semi").distinct()
    )
    medians = (
        exact_medians(candidates, window_keys, "price")
        .filter(F.col("value_count") >= min_ticks)
        .selectExpr(*window_keys, "lower_median AS median_price")
    )
    return (
        candidates.join(medians, window_keys)
        .withColumn("deviation_pct", percent_change("price", "median_price"))
        .filter(F.abs("deviation_pct") > max_deviation_pct)
        .drop("window_start")
    )
