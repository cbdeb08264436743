"""Forecasts of the alert probability and price range of a pair's next candle.

A sample is a candle that directly follows another of the same pair. Its features come from earlier
candles only. The model is trained on samples before a split time, then saved, reloaded and used to
score the rest.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import raw_percent_change
from tickloom.functions.times import MINUTE, window_start
from tickloom.session import checkpoint
from tickloom.settings import CandleSettings

# Added to percent moves before the log transform, to avoid log(0) for a flat candle.
_MOVE_EPSILON = 0.01
_LOG_MAX_DOUBLE = 709.0
# Log-range residuals above this threshold are penalised linearly instead of quadratically.
_HUBER_DELTA = 0.5
_IRLS_ITERATIONS = 5
# Each signal becomes three features: its rolling mean over this many preceding candles.
_LOOKBACK_WINDOWS = (1, 4, 48)


def _log_magnitude(percent: Column) -> Column:
    return _clip_log(F.log(F.coalesce(F.abs(percent), F.lit(0.0)) + _MOVE_EPSILON))


def _clip_log(log_value: Column) -> Column:
    return F.least(log_value, F.lit(_LOG_MAX_DOUBLE))


def _build_price_features() -> dict[str, Column]:
    pct_from_extremes = (
        F.abs(raw_percent_change("close_price", col))
        for col in ("high_price", "low_price")
    )
    return {
        "log_range": _log_magnitude(raw_percent_change("high_price", "low_price")),
        "log_change": _log_magnitude(F.col("pct_change")),
        "log_reach": _log_magnitude(F.greatest(*pct_from_extremes)),
        "log_ticks": F.log("tick_count"),
    }


def _split_train_test(
    candles: DataFrame,
    signals: Mapping[str, Column],
    targets: list[Column],
    split: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets, split by time, with their ``targets`` and ``features``."""
    pair_window = Window.partitionBy("pair").orderBy("window_start")
    lookback_windows = [
        pair_window.rowsBetween(-length, -1) for length in _LOOKBACK_WINDOWS
    ]
    features = [
        F.avg(name).over(window) for name in signals for window in lookback_windows
    ]
    is_consecutive = F.lag("window_end").over(pair_window) == F.col("window_start")
    samples = checkpoint(
        candles.withColumns(signals)
        .withColumns({"features": F.array(*features), "follows": is_consecutive})
        .filter("follows")
        .select(
            "pair",
            "window_start",
            *targets,
            array_to_vector("features").alias("features"),
        )
    )
    is_training = F.col("window_start") < F.lit(split)
    return samples.filter(is_training), samples.filter(~is_training)


def predict_alert_risk(
    candles: DataFrame,
    alerts: DataFrame,
    split: datetime,
    model_dir: str,
    settings: CandleSettings = CandleSettings(),
) -> DataFrame:
    """Predict the alert probability of each candle from ``split`` on, using logistic regression.

    If the training set lacks either class, skip fitting and use its positive rate (0.5 if empty).
    """
    candle_start = window_start("alert_time", settings.interval_minutes * MINUTE)
    alert_labels = alerts.select(
        "pair", candle_start.alias("window_start"), F.lit(1.0).alias("label")
    )
    labelled_df = candles.join(
        alert_labels.distinct(), ["pair", "window_start"], "left"
    ).fillna(0, "label")
    train_df, test_df = _split_train_test(
        labelled_df,
        {**_build_price_features(), "alerted": F.col("label")},
        [F.col("label")],
        split,
    )
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        probability = F.lit(0.5 if positive_rate is None else positive_rate)
    else:
        LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df).save(
            model_dir
        )
        test_df = LogisticRegressionModel.load(model_dir).transform(test_df)
        probability = vector_to_array("probability")[1]
    had_alert = F.expr("label = 1 AS had_alert")
    return test_df.select(
        "pair", "window_start", had_alert, probability.alias("alert_probability")
    )


def _fit_huber_regression(train_df: DataFrame) -> LinearRegressionModel:
    """Fit a Huber regression by iteratively reweighted least squares, one pass per iteration."""
    regression = LinearRegression(regParam=0.01, solver="normal", weightCol="weight")
    model = regression.fit(train_df.withColumn("weight", F.lit(1.0)))
    clamped_residual = F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(_HUBER_DELTA)
    )
    for _ in range(_IRLS_ITERATIONS):
        weighted_df = model.transform(train_df).withColumn(
            "weight", _HUBER_DELTA / clamped_residual
        )
        model = regression.fit(weighted_df.drop("prediction"))
    return model


def forecast_range(candles: DataFrame, split: datetime, model_dir: str) -> DataFrame:
    """Return each candle's actual and forecast range from ``split`` on. Prices must be positive.

    The model regresses the log range with Huber loss, so it targets a typical candle in any market
    and is robust to bad prints. If the training set is empty, the forecast is 0.
    """
    targets = [
        raw_percent_change("high_price", "low_price").alias("range_pct"),
        F.col("log_range").alias("label"),
    ]
    train_df, test_df = _split_train_test(
        candles, _build_price_features(), targets, split
    )
    forecast = F.lit(0.0)
    if not train_df.isEmpty():
        _fit_huber_regression(train_df).save(model_dir)
        test_df = LinearRegressionModel.load(model_dir).transform(test_df)
        forecast = F.greatest(
            F.exp(_clip_log(F.col("prediction"))) - _MOVE_EPSILON, forecast
        )
    return test_df.select(
        "pair", "window_start", "range_pct", forecast.alias("forecast_pct")
    )
