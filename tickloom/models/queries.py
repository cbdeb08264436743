"""Queries that run each layer's model over the captured data in ``data_dir``.

Queries that materialize a table write it to a new workspace in the shared directory and read it
back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom import layouts, replay
from tickloom.models.candles import candles, multi_interval_candles
from tickloom.models.messages import bronze_rows
from tickloom.models.price_index import price_index
from tickloom.models.silver import to_silver
from tickloom.models.staging import stage, staging_view_sql
from tickloom.models.vwap import vwap_deviation
from tickloom.session import new_workspace
from tickloom.settings import AlertSettings, CandleSettings, IndexSettings
from tickloom.sources.bronze import read_lines
from tickloom.sources.captures import (
    capture_path,
    read_alerts,
    read_capture,
    read_price_changes,
    read_deduplicated_ticks,
)


def scan_bronze_files(
    spark: SparkSession,
    data_dir: str,
    pattern: str = replay.RESTORED_FILES_SETTINGS.bronze.file_pattern,
) -> DataFrame:
    """Restore the landed files and read them as the bronze table, skipping malformed lines."""
    workspace = new_workspace(spark)
    replay.restore_bronze_files(
        read_capture(spark, data_dir, "bronze_lines"), workspace
    )
    bronze = bronze_rows(read_lines(spark, workspace, pattern))
    return bronze.selectExpr("*", "data IS NOT NULL AS has_data")


def stage_ticks(
    spark: SparkSession, data_dir: str, view: str = "staged_ticks"
) -> DataFrame:
    """Expose the typed ticks as a temp view that re-lists the bronze files on every read."""
    path = capture_path(data_dir, "bronze_raw").replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {view} AS {staging_view_sql(f'parquet.`{path}`')}"
    )
    return spark.table(view)


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from bronze: typed, deduplicated, with time gaps between ticks."""
    staged = stage(read_capture(spark, data_dir, "bronze_raw"))
    return replay.create_temp_table(to_silver(staged), layouts.SILVER).read()


def gold_ohlc(
    spark: SparkSession, data_dir: str, settings: CandleSettings = CandleSettings()
) -> DataFrame:
    """Build the OHLC candle table."""
    return replay.create_temp_table(
        candles(read_deduplicated_ticks(spark, data_dir), settings), layouts.CANDLES
    ).read()


def gold_alerts(
    spark: SparkSession, data_dir: str, settings: AlertSettings = AlertSettings()
) -> DataFrame:
    """Build the table of price drops and spikes."""
    return replay.create_temp_table(
        read_alerts(spark, data_dir, settings), layouts.ALERTS
    ).read()


def gold_vwap_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each tick's premium or discount to the exchange's VWAP."""
    return replay.create_temp_table(
        vwap_deviation(read_deduplicated_ticks(spark, data_dir)), layouts.VWAP_DEVIATION
    ).read()


def gold_price_index(
    spark: SparkSession, data_dir: str, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build the table that compares two assets on a base-100 scale."""
    index = price_index(read_deduplicated_ticks(spark, data_dir), settings)
    return replay.create_temp_table(index, layouts.PRICE_INDEX).read()


def lookback_price_change(
    spark: SparkSession, data_dir: str, settings: AlertSettings = AlertSettings()
) -> DataFrame:
    """Return each tick's change from its reference price, before alert thresholds are applied."""
    return read_price_changes(spark, data_dir, settings)


def ohlc_multi_interval(
    spark: SparkSession, data_dir: str, intervals: Sequence[int] = (5, 7, 60, 1440)
) -> DataFrame:
    """Compute candles at multiple intervals in a single pass over the ticks."""
    return multi_interval_candles(read_deduplicated_ticks(spark, data_dir), intervals)
