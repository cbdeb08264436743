"""Readers for captures: recorded job inputs, stored in a directory as one Parquet table per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.alerts import alerts_from_changes, price_changes
from tickloom.models.silver import distinct_ticks
from tickloom.models.staging import with_derived_columns
from tickloom.settings import AlertSettings

SCHEMAS = {
    "ticker_responses": "poll_id bigint, pair string, received_at timestamp, body string",
    "topic_records": """
        topic_partition bigint, record_offset bigint, appended_at timestamp, payload string""",
    "bronze_lines": "file_path string, line_no bigint, flushed_at timestamp, line string",
    "bronze_raw": "pair string, data string, ingestion_time timestamp",
    "ticks": """
        pair string, ingested_at timestamp, arrived_at timestamp, price double,
        last_trade_volume double, volume_today double, volume_24h double, vwap_today double,
        vwap_24h double, trades_today bigint, trades_24h bigint, low_today double, low_24h double,
        high_today double, high_24h double, open_today double, ask_price double,
        ask_whole_lot_volume bigint, bid_price double, bid_whole_lot_volume bigint""",
    "listed_pairs": "pair string, base_asset string, quote_asset string, poll_seconds int",
    "alert_rules": """
        rule_id bigint, drop_threshold double, spike_threshold double, lookback_minutes int,
        max_gap_minutes int""",
}

# File suffix that marks a captured bronze file as a completed upload.
FINISHED_SUFFIX = ".jsonl"


def read_capture(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a capture table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        capture_path(data_dir, table_name)
    )


def capture_path(data_dir: str, table_name: str) -> str:
    """Return the path of a capture table."""
    return f"{data_dir}/{table_name}.parquet"


def read_finished_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured bronze lines, excluding incomplete uploads."""
    lines = read_capture(spark, data_dir, "bronze_lines")
    return lines.filter(lines.file_path.endswith(FINISHED_SUFFIX))


def read_raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured ticks, including duplicates, with all staging columns.

    Jobs unaffected by duplicates, such as last price per window, use this to avoid a shuffle.
    """
    return with_derived_columns(read_capture(spark, data_dir, "ticks"))


def read_deduplicated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the captured ticks."""
    return distinct_ticks(read_raw_ticks(spark, data_dir))


def read_price_changes(
    spark: SparkSession, data_dir: str, settings: AlertSettings = AlertSettings()
) -> DataFrame:
    """Compute ``price_changes`` for the captured ticks."""
    raw_ticks = read_raw_ticks(spark, data_dir)
    return price_changes(distinct_ticks(raw_ticks), settings, outline=raw_ticks)


def read_alerts(
    spark: SparkSession, data_dir: str, settings: AlertSettings = AlertSettings()
) -> DataFrame:
    """Compute the alerts triggered by the captured ticks."""
    return alerts_from_changes(read_price_changes(spark, data_dir, settings), settings)


def read_alert_rules(spark: SparkSession, data_dir: str) -> dict[int, AlertSettings]:
    """Collect the alert settings to compare, by rule ID. Rules are hand-written, not feed data."""
    rules = (
        row.asDict() for row in read_capture(spark, data_dir, "alert_rules").collect()
    )
    return {rule.pop("rule_id"): AlertSettings(**rule) for rule in rules}
