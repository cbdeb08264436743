"""Detect calm, trending and turbulent market regimes with a hidden Markov model (HMM) of candles.

All pairs share one model, because each candle's range is normalised by its pair's median range.
The model is fitted by expectation-maximisation (Rabiner, 1989). Each task runs forward-backward on
its own candle sequences, Spark sums the expected counts, and only those sums are collected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, time_bucket, window_start
from tickloom.session import checkpoint
from tickloom.settings import CandleSettings

log = logging.getLogger(__name__)

REGIMES = ("CALM", "TRENDING", "TURBULENT")

# Added to every range, so that a pegged pair's flat candles have a finite logarithm.
_RANGE_EPSILON = 1e-4
# Number of candles on each side of the current one in the trend window.
_TREND_NEIGHBOURS = 2
# Prevent variance collapse on repeated values, and keep all transition probabilities above zero.
_MIN_VARIANCE = 0.01
_PRIOR_COUNT = 1.0

_COUNTS_SCHEMA = "cell long, expected double"


class RegimeModel(NamedTuple):
    """HMM parameters, with Gaussian emissions over activity and directness.

    Variances are tied across states. Otherwise the turbulent state's variance grows until it
    absorbs every outlier, including the flattest candles.
    """

    initial: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


_INITIAL_MODEL = RegimeModel(
    initial=np.full(3, 1 / 3),
    transitions=np.full((3, 3), 0.1) + 0.7 * np.eye(3),
    means=np.array([[-0.3, 0.25], [0.0, 0.65], [0.6, 0.25]]),
    variances=np.array([0.25, 0.03]),
)


def build_candle_sequences(
    candles: DataFrame, settings: CandleSettings = CandleSettings()
) -> DataFrame:
    """Return one row per sequence of a pair's consecutive candles, with their features as arrays.

    ``activity`` is the log ratio of a candle's range to its pair's median range. ``directness``
    is 0 when the returns of the surrounding candles cancel out, and 1 when they are all equal.
    Prices must be positive. Sequences are never split: a year of 30-minute candles takes 0.4 MB,
    regardless of the number of ticks.
    """
    micros = F.unix_micros("window_start")
    pair_window = Window.partitionBy("pair").orderBy("number")
    median_size = F.percentile_approx("size", 0.5).over(Window.partitionBy("pair"))
    log_return = F.log(F.col("close_price") / F.col("open_price"))
    trend_window = pair_window.rangeBetween(-_TREND_NEIGHBOURS, _TREND_NEIGHBOURS)
    max_net_return = F.sqrt(
        (2 * _TREND_NEIGHBOURS + 1) * F.sum(log_return * log_return).over(trend_window)
    )
    features = {
        "activity": F.greatest(
            F.least(F.col("size") - median_size, F.lit(2.0)), F.lit(-2.0)
        ),
        "directness": F.zeroifnull(
            F.try_divide(F.abs(F.sum(log_return).over(trend_window)), max_net_return)
        ),
        "stretch": F.col("number") - F.row_number().over(pair_window),
    }
    steps = F.sort_array(
        F.collect_list(F.struct("window_start", "activity", "directness"))
    )
    return checkpoint(
        candles.withColumn(
            "size", F.expr(f"ln(ln(high_price / low_price) + {_RANGE_EPSILON})")
        )
        .withColumn("number", time_bucket(micros, settings.interval_minutes * MINUTE))
        .withColumns(features)
        .groupBy("pair", "stretch")
        .agg(steps.alias("steps"))
        .select("pair", "steps.window_start", "steps.activity", "steps.directness")
    )


def _forward_backward(
    model: RegimeModel, activity: pd.Series, directness: pd.Series
) -> tuple:
    """Return padded features, state posteriors and expected transition counts for a batch."""
    lengths = activity.map(len).to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    features = np.zeros((*mask.shape, 2))
    features[mask] = np.column_stack(
        [np.concatenate(s.to_list()) for s in (activity, directness)]
    )

    squared_errors = (features[:, :, None] - model.means) ** 2
    deviance = (squared_errors / model.variances + np.log(model.variances)).sum(3)
    # Padding has the same likelihood in every state, so it does not affect the preceding steps.
    emissions = np.where(
        mask[:, :, None], np.exp((deviance.min(2, keepdims=True) - deviance) / 2), 1.0
    )

    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    predicted = model.initial
    for step in range(emissions.shape[1]):
        emissions[:, step] /= (predicted * emissions[:, step]).sum(1, keepdims=True)
        forward[:, step] = predicted * emissions[:, step]
        predicted = forward[:, step] @ model.transitions
    for step in range(emissions.shape[1] - 1, 0, -1):
        backward[:, step - 1] = (
            emissions[:, step] * backward[:, step]
        ) @ model.transitions.T

    backward *= mask[:, :, None]
    transitions = (
        np.einsum("sti,stj->ij", forward[:, :-1], (emissions * backward)[:, 1:])
        * model.transitions
    )
    return features, forward * backward, transitions


def _bucket_by_length(sequences: pd.DataFrame) -> list[pd.DataFrame]:
    """Bucket sequences by length, so that padding grows each bucket by at most a factor of 8."""
    return [
        bucket
        for _, bucket in sequences.groupby(np.log2(sequences["activity"].map(len)) // 3)
    ]


def _compute_expected_counts(
    model: RegimeModel, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in (bucket for pdf in batches for bucket in _bucket_by_length(pdf)):
        features, posteriors, transitions = _forward_backward(
            model, batch["activity"], batch["directness"]
        )
        moments = (
            np.einsum("stk,stf->kf", posteriors, features**power) for power in (0, 1, 2)
        )
        counts = np.column_stack(
            [posteriors[:, 0].sum(0), transitions, *moments]
        ).ravel()
        yield pd.DataFrame({"cell": np.arange(len(counts)), "expected": counts})


def _reestimate_model(counts: np.ndarray) -> RegimeModel:
    initial, transitions, weights, sums, squares = np.split(
        counts.reshape(3, -1), [1, 4, 6, 8], axis=1
    )
    initial, transitions, weights = (
        part + _PRIOR_COUNT for part in (initial, transitions, weights)
    )
    prior_squares = _INITIAL_MODEL.variances + _INITIAL_MODEL.means**2
    means = (sums + _PRIOR_COUNT * _INITIAL_MODEL.means) / weights
    variances = (squares + _PRIOR_COUNT * prior_squares) / weights - means**2
    return RegimeModel(
        initial.ravel() / initial.sum(),
        transitions / transitions.sum(1, keepdims=True),
        means,
        np.maximum(np.average(variances, axis=0, weights=weights), _MIN_VARIANCE),
    )


def fit_regimes(
    sequences: DataFrame, max_passes: int = 99, tolerance: float = 0.01
) -> RegimeModel:
    """Fit until all parameter changes are below ``tolerance``. States follow ``REGIMES`` order."""
    model = _INITIAL_MODEL
    features = sequences.select("activity", "directness")
    for _ in range(max_passes):
        counts = features.mapInPandas(
            partial(_compute_expected_counts, model), _COUNTS_SCHEMA
        )
        totals = sorted(counts.groupBy("cell").sum("expected").collect())
        if not totals:
            break
        prev_model, model = model, _reestimate_model(
            np.array([total for _, total in totals])
        )
        if (
            max(np.abs(new - old).max() for new, old in zip(model, prev_model))
            < tolerance
        ):
            break
    else:
        log.warning("the regimes had not settled after %d passes", max_passes)

    trending = model.means[:, 1].argmax()
    calm, turbulent = (
        state for state in model.means[:, 0].argsort() if state != trending
    )
    order = [calm, trending, turbulent]
    transitions = model.transitions[np.ix_(order, order)]
    return RegimeModel(
        model.initial[order], transitions, model.means[order], model.variances
    )


def label_regimes(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each candle's most likely ``regime`` and its probability, given the full sequence."""

    def decode_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        _, posteriors, _ = _forward_backward(
            model, bucket["activity"], bucket["directness"]
        )
        unpadded = [
            padded[: len(sequence)]
            for padded, sequence in zip(posteriors, bucket["activity"])
        ]
        states = [p.argmax(1) for p in unpadded]
        confidence = [p.max(1).clip(0, 1) for p in unpadded]
        return pd.DataFrame({"state": states, "confidence": confidence}, bucket.index)

    @F.pandas_udf("state array<int>, confidence array<double>")
    def decode(activity: pd.Series, directness: pd.Series) -> pd.DataFrame:
        pdf = pd.DataFrame({"activity": activity, "directness": directness})
        return pd.concat(map(decode_bucket, _bucket_by_length(pdf))).sort_index()

    candle_cols = ("window_start", "state", "confidence", "activity", "directness")
    return (
        sequences.withColumn("decoded", decode("activity", "directness"))
        .select("*", "decoded.*")
        .select("pair", F.inline(F.arrays_zip(*candle_cols)))
        .withColumn("state", F.lit(list(REGIMES))[F.col("state")])
        .withColumnRenamed("state", "regime")
    )


def with_alert_counts(
    regimes: DataFrame, alerts: DataFrame, settings: CandleSettings = CandleSettings()
) -> DataFrame:
    """Add each candle's ``alert_count``. Alerts matter more in calm regimes than turbulent ones."""
    window = window_start("alert_time", settings.interval_minutes * MINUTE).alias(
        "window_start"
    )
    counts = alerts.groupBy("pair", window).agg(F.count("*").alias("alert_count"))
    return regimes.join(counts, ["pair", "window_start"], "left").fillna(
        0, "alert_count"
    )
