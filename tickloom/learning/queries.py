"""Queries that train and apply the machine learning models on the capture in ``data_dir``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.learning import anomalies, clusters, forecasts, regimes
from tickloom.models.candles import candles
from tickloom.session import new_workspace
from tickloom.sources.captures import (
    read_alerts,
    read_raw_ticks,
    read_deduplicated_ticks,
)

# Forecast models are trained on candles before this time and score the rest.
TRAINING_END = datetime(2026, 3, 5, tzinfo=UTC)


def learn_alert_risk(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Return each pair's alert probability for the next half hour, with the actual outcome."""
    ticks = read_deduplicated_ticks(spark, data_dir)
    alerts = read_alerts(spark, data_dir)
    return forecasts.predict_alert_risk(
        candles(ticks), alerts, split, new_workspace(spark)
    )


def learn_range_forecast(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Return the forecast and actual price range of each pair's next candle."""
    priced_ticks = read_deduplicated_ticks(spark, data_dir).filter("price > 0")
    return forecasts.forecast_range(candles(priced_ticks), split, new_workspace(spark))


def learn_pair_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pairs into four clusters by spread, turnover and daily range."""
    return clusters.cluster_pairs(
        clusters.build_pair_profiles(read_deduplicated_ticks(spark, data_dir))
    )


def learn_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candle's regime as calm, trending or turbulent, and add its alert counts."""
    priced_ticks = read_raw_ticks(spark, data_dir).filter("price > 0")
    sequences = regimes.build_candle_sequences(candles(priced_ticks))
    labelled_df = regimes.label_regimes(sequences, regimes.fit_regimes(sequences))
    return regimes.with_alert_counts(labelled_df, read_alerts(spark, data_dir))


def learn_tick_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every tick with a positive price for anomalies against its pair's baseline."""
    return anomalies.tick_anomalies(read_deduplicated_ticks(spark, data_dir))
