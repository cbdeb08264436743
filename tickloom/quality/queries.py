"""Data quality reports for the capture in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import layouts, replay
from tickloom.quality import feed, payloads
from tickloom.quality.column_tests import alert_tests, evaluate_tests, silver_tests
from tickloom.settings import QualitySettings
from tickloom.sources.captures import (
    read_alerts,
    read_capture,
    read_raw_ticks,
    read_finished_lines,
    read_deduplicated_ticks,
)


def quality_test_report(
    spark: SparkSession, data_dir: str, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Run all declared column tests on the ticks and their alerts, and return the results."""
    ticks = read_deduplicated_ticks(spark, data_dir)
    alerts = read_alerts(spark, data_dir)
    silver_results = evaluate_tests(layouts.SILVER.name, ticks, silver_tests(settings))
    alert_results = evaluate_tests(layouts.ALERTS.name, alerts, alert_tests(settings))
    return silver_results.unionByName(alert_results)


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed polls per hour, with failures grouped by reason."""
    return payloads.outcomes_per_hour(read_capture(spark, data_dir, "ticker_responses"))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines rejected before staging, with their file path, line number and reason."""
    rejected = payloads.rejected_lines(read_finished_lines(spark, data_dir))
    table = replay.create_temp_table(rejected, payloads.REJECTED_LINES)
    return table.read().select("file_path", "line_no", "reason", "line")


def stage_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that are missing or fail a numeric cast, per staging column."""
    return payloads.cast_failures(read_capture(spark, data_dir, "bronze_raw"))


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ticker JSON per day to show schema drift: new, changed or shortened members."""
    return payloads.member_shapes(read_capture(spark, data_dir, "bronze_raw"))


def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ticks and flag those with conflicting payloads."""
    return payloads.repeated_deliveries(read_capture(spark, data_dir, "bronze_raw"))


def unlisted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled and unknown pair names in the feed."""
    listed_pairs = read_capture(spark, data_dir, "listed_pairs")
    return feed.unknown_pairs(read_deduplicated_ticks(spark, data_dir), listed_pairs)


def pair_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest listed pair for each misspelled name, to fix the poller's requests."""
    listed_pairs = read_capture(spark, data_dir, "listed_pairs")
    return feed.suggest_pairs(read_deduplicated_ticks(spark, data_dir), listed_pairs)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed pair as fresh, stale or never seen."""
    listed_pairs = read_capture(spark, data_dir, "listed_pairs")
    return feed.freshness(read_deduplicated_ticks(spark, data_dir), listed_pairs)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in each pair's feed."""
    listed_pairs = read_capture(spark, data_dir, "listed_pairs")
    return feed.outages(
        read_deduplicated_ticks(spark, data_dir),
        listed_pairs,
        read_raw_ticks(spark, data_dir),
    )


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tick arrival latency and how many late ticks the five-minute refresh misses."""
    return feed.lateness(
        read_deduplicated_ticks(spark, data_dir),
        outline=read_raw_ticks(spark, data_dir),
    )


def quote_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks with internally inconsistent values per day."""
    return feed.contradictions(read_deduplicated_ticks(spark, data_dir))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the exchange repeatedly returned unchanged data."""
    return feed.frozen_runs(read_deduplicated_ticks(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers (bad prints) that would distort candles and trigger false alerts."""
    return feed.bad_prints(read_raw_ticks(spark, data_dir))
