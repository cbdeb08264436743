"""Tests for the ML models: holdout accuracy, synthetic pattern recovery and insufficient data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_timestamp,
    get_capture_dir,
    collect,
    create_df,
    run_sql,
)
from tickloom.learning import anomalies, clusters, forecasts, queries, regimes
from tickloom.learning.queries import TRAINING_END
from tickloom.models.alerts import price_alerts
from tickloom.models.candles import candles
from tickloom.sources.captures import read_deduplicated_ticks
from tickloom.specifications import load_specification

PROFILES_SCHEMA = (
    "pair string, log_spread double, log_turnover double, log_range double"
)


def test_alert_risk_meets_auc_threshold_on_holdout(spark):
    predictions = queries.learn_alert_risk(spark, get_capture_dir("sf0.1")).toPandas()
    num_positive = predictions.had_alert.sum()
    num_negative = (~predictions.had_alert).sum()
    rank_sum = predictions.alert_probability.rank()[predictions.had_alert].sum()
    roc_auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert predictions.alert_probability.between(0, 1).all()
    assert roc_auc >= 0.7


def test_alert_risk_scores_each_holdout_candle_with_adjacent_predecessor(
    spark, odd_capture
):
    expected_sql = f"""
        WITH candles AS ({load_specification("gold_ohlc")}), alerts AS ({load_specification("gold_alerts")})
        SELECT pair, window_start, EXISTS (
            FROM alerts WHERE pair = own.pair AND alert_time >= window_start
                          AND alert_time < window_end)
        FROM candles own
        WHERE window_start >= '{TRAINING_END}'
          AND (pair, window_start) IN (SELECT (pair, window_end) FROM candles)"""
    scored = (
        queries.learn_alert_risk(spark, odd_capture).dropna().drop("alert_probability")
    )
    assert_rows_equal(scored, run_sql(expected_sql, odd_capture))


def test_range_forecast_beats_median_baseline(spark):
    actual_ranges = run_sql(
        """WITH ranges AS (
               SELECT pair, time_bucket(INTERVAL 30 MINUTE, ingested_at) AS start,
                      (max(price) / min(price) - 1) * 100
               FROM ticks WHERE price > 0 GROUP BY ALL)
           FROM ranges
           WHERE (pair, start - INTERVAL 30 MINUTE) IN (SELECT (pair, start) FROM ranges)""",
        get_capture_dir("sf0.1"),
    )
    median_range = np.median(
        [range_pct for _, start, range_pct in actual_ranges if start < TRAINING_END]
    )
    scored = queries.learn_range_forecast(spark, get_capture_dir("sf0.1"))
    assert_rows_equal(
        scored.drop("forecast_pct"),
        [row for row in actual_ranges if row[1] >= TRAINING_END],
    )

    predictions = scored.toPandas()
    assert predictions.forecast_pct.between(0, math.inf, inclusive="left").all()
    median_abs_error = (predictions.range_pct - predictions.forecast_pct).abs().median()
    assert (
        median_abs_error <= 0.9 * (predictions.range_pct - median_range).abs().median()
    )


def test_range_forecast_beats_median_baseline_under_high_volatility(spark, tmp_path):
    ticks = read_deduplicated_ticks(spark, get_capture_dir("sf0.1")).where("price > 0")
    volatile_candles = candles(ticks.withColumn("price", F.pow("price", 20)))
    training_candles = volatile_candles.where(
        F.col("window_start") < F.lit(TRAINING_END)
    )
    median_range = training_candles.selectExpr(
        "median((high_price / low_price - 1) * 100)"
    ).first()[0]
    predictions = forecasts.forecast_range(
        volatile_candles, TRAINING_END, str(tmp_path / "model")
    ).toPandas()
    median_abs_error = (predictions.range_pct - predictions.forecast_pct).abs().median()
    assert (
        median_range > 10
        and median_abs_error
        <= 0.9 * (predictions.range_pct - median_range).abs().median()
    )


def test_forecasts_have_no_target_leakage(spark, odd_capture, tmp_path):
    def run_forecasts(ticks, model_dir):
        candles_df = candles(ticks)
        risks = forecasts.predict_alert_risk(
            candles_df, price_alerts(ticks), TRAINING_END, f"{model_dir}/risk"
        )
        ranges = forecasts.forecast_range(
            candles_df, TRAINING_END, f"{model_dir}/range"
        )
        predictions = risks.join(ranges, ["pair", "window_start"]).drop(
            "had_alert", "range_pct"
        )
        return collect(predictions.where(F.col("window_start") <= F.lit(shock_time)))

    shock_time = make_timestamp(6480)
    ticks = read_deduplicated_ticks(spark, odd_capture).where("price > 0")
    factor = F.when(
        F.col("ingested_at") >= F.lit(shock_time), 1 + F.minute("ingested_at")
    ).otherwise(1)
    baseline = run_forecasts(ticks, tmp_path / "calm")
    assert shock_time in [start for _, start, *_ in baseline]
    assert_rows_equal(
        run_forecasts(
            ticks.withColumn("price", ticks.price * factor), tmp_path / "wild"
        ),
        baseline,
    )


def test_forecasts_fall_back_to_constants_with_insufficient_training_data(
    spark, odd_capture, tmp_path
):
    ticks = read_deduplicated_ticks(spark, odd_capture).where("price > 0")
    candles_df = candles(ticks)
    alerts = price_alerts(ticks)
    model_dir = str(tmp_path / "model")
    untrained_scores = forecasts.predict_alert_risk(
        candles_df, alerts, make_timestamp(), model_dir
    )
    no_alert_scores = forecasts.predict_alert_risk(
        candles_df, alerts.limit(0), TRAINING_END, model_dir
    )
    assert {row[-1] for row in collect(untrained_scores)} == {0.5}
    assert {row[-1] for row in collect(no_alert_scores)} == {0.0}
    assert {
        row[-1]
        for row in collect(
            forecasts.forecast_range(candles_df, make_timestamp(), model_dir)
        )
    } == {0.0}


def test_pair_features_match_reference_sql(spark, odd_capture):
    expected_sql = """
        SELECT pair, avg(ln(ask_price / bid_price - 1)), avg(ln(price * volume_24h)),
               avg(ln(high_24h / low_24h))
        FROM (SELECT DISTINCT * FROM ticks)
        WHERE price > 0 AND volume_24h > 0 AND low_24h > 0 AND high_24h > 0 AND bid_price > 0
          AND ask_price > bid_price
        GROUP BY pair HAVING count(*) >= 10"""
    clustered = queries.learn_pair_clusters(spark, odd_capture)
    assert_rows_equal(clustered.drop("cluster_id"), run_sql(expected_sql, odd_capture))


def test_pair_clusters_are_compact_and_converged(spark):
    pairs = queries.learn_pair_clusters(spark, get_capture_dir("sf0.1")).toPandas()
    features = pairs[list(clusters.FEATURES)].to_numpy()
    points = (features - features.mean(0)) / features.std(0)
    assert set(pairs.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [points[pairs.cluster_id == cluster_id].mean(0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == pairs.cluster_id).mean() >= 0.98
    assert ((points - centroids[pairs.cluster_id]) ** 2).sum() <= 0.6 * (
        points**2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, kinds):
    profiles = [(f"P{i}", float(i % kinds), 7.0, 0.1) for i in range(20)]
    assignments = collect(
        clusters.cluster_pairs(create_df(spark, profiles, PROFILES_SCHEMA))
    )
    assert {row[-1] for row in assignments} == set(range(min(kinds, 4)))
    assert len({(row[1], row[-1]) for row in assignments}) == kinds


def test_synthetic_regimes_are_recovered_across_volatility_levels(spark):
    rng, rows, true_regimes = random.Random(8), [], {}
    regime_params = {
        "CALM": (0.4, 0.25),
        "TRENDING": (1.0, 0.85),
        "TURBULENT": (3.0, 0.25),
    }
    for pair, volatility in (("QUIET", 0.002), ("WILD", 0.03)):
        for step in (*range(400), *range(405, 500), 600):
            regime = true_regimes[pair, make_timestamp(30 * step)] = regimes.REGIMES[
                step // 25 % 3
            ]
            range_scale, body_ratio = regime_params[regime]
            price_range = volatility * range_scale * rng.lognormvariate(0, 0.3)
            open_close = [
                1.0,
                1 + price_range * min(1, abs(rng.gauss(body_ratio, 0.12))),
            ]
            if regime != "TRENDING":
                rng.shuffle(open_close)
            rows.append(
                (
                    pair,
                    make_timestamp(30 * step),
                    open_close[0],
                    1 + price_range,
                    1.0,
                    open_close[1],
                )
            )
    schema = """pair string, window_start timestamp, open_price double, high_price double,
                low_price double, close_price double"""
    sequences = regimes.build_candle_sequences(create_df(spark, rows, schema))
    assert sorted(len(row.activity) for row in sequences.collect()) == [
        1,
        1,
        95,
        95,
        400,
        400,
    ]
    labelled = collect(regimes.label_regimes(sequences, regimes.fit_regimes(sequences)))
    assert [row[:2] for row in labelled] == sorted(true_regimes)
    assert np.mean([true_regimes[row[:2]] == row[2] for row in labelled]) > 0.95


def test_regime_labels_match_their_statistics_on_recorded_feed(spark):
    labelled = queries.learn_market_regimes(spark, get_capture_dir("sf0.1")).toPandas()
    by_regime = labelled.assign(alerted=labelled.alert_count > 0).groupby("regime")
    assert list(by_regime.alerted.mean().sort_values().index) == [
        "CALM",
        "TRENDING",
        "TURBULENT",
    ]
    assert by_regime.activity.mean().idxmax() == "TURBULENT"
    assert by_regime.directness.mean().idxmax() == "TRENDING"
    assert by_regime.size().min() > 0.1 * len(labelled)


def test_anomalies_are_scored_against_per_pair_baseline(spark):
    rng, rows = random.Random(9), []
    for pair, volatility in (("QUIET", 0.0002), ("WILD", 0.01), ("PEGGED", 0.0)):
        price = 100.0
        for minute in range(400):
            price *= 1 + (0.01 if minute == 200 else rng.gauss(0, volatility))
            spread = price * (0.02 if (pair, minute) == ("WILD", 300) else 0.001)
            volume = None if minute == 5 else rng.lognormvariate(0, 1)
            rows.append(
                (pair, make_timestamp(minute), price, price, price + spread, volume)
            )
    rows += [
        ("ONCE", make_timestamp(), 1.0, None, None, 0.0),
        ("UNPRICED", make_timestamp(), None, 1.0, 1.0, 1.0),
    ]
    schema = """pair string, ingested_at timestamp, price double, bid_price double,
                ask_price double, last_trade_volume double"""
    scored = anomalies.tick_anomalies(create_df(spark, rows, schema))
    assert (
        scored.where("anomaly_score >= 0 AND NOT isnan(anomaly_score)").count()
        == len(rows) - 1
    )
    assert collect(
        scored.where("is_anomaly").select("pair", "ingested_at", "main_signal")
    ) == [
        ("PEGGED", make_timestamp(200), "move_bps"),
        ("QUIET", make_timestamp(200), "move_bps"),
        ("WILD", make_timestamp(300), "spread_bps"),
    ]
