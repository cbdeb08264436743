"""Per-pair multivariate anomaly detection on price move, spread and trade size.

A fixed threshold is too tight for a volatile pair and too loose for a pegged one. Instead, each
pair's baseline is fitted with statistics that are robust to outliers, and a tick is scored by its
Mahalanobis distance from that baseline.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import spread_bps
from tickloom.functions.times import MINUTE, SECOND, elapsed
from tickloom.operators.lookup import lookup_table
from tickloom.operators.series import with_previous
from tickloom.session import checkpoint

# Minimum scale for each signal, so that a near-constant pair isn't flagged on every small change.
SIGNALS = {"move_bps": 1.0, "spread_bps": 0.5, "log_volume": 0.1}

# From the 10th to the 90th percentile, a normal distribution spans this many standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Correlations are computed on clipped z-scores, then shrunk so the matrix is always invertible.
_CLIP, _SHRINKAGE = 3, 0.9


def compute_tick_signals(ticks: DataFrame) -> DataFrame:
    """Compute ``SIGNALS`` for every tick with a positive price. Moves are scaled to one minute."""
    quoted_spread = F.when(F.expr("bid_price > 0 AND ask_price > 0"), spread_bps())
    priced_ticks = ticks.filter("price > 0").select(
        "pair",
        "ingested_at",
        "price",
        quoted_spread.alias("spread_bps"),
        F.log("last_trade_volume").alias("log_volume"),
    )
    gap_minutes = (
        F.greatest(elapsed("previous_ingested_at", "ingested_at"), F.lit(SECOND))
        / MINUTE
    )
    return (
        with_previous(priced_ticks, ["pair"], "ingested_at", ["price"])
        .withColumn(
            "move_bps",
            F.expr("10000 * ln(price / previous_price)") / F.sqrt(gap_minutes),
        )
        .select("pair", "ingested_at", "price", *SIGNALS)
    )


def _standardise_signals(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    z_scores = (
        f"({name} - {name}_centre) / {name}_scale AS {name}_z" for name in SIGNALS
    )
    return signals.join(baselines, "pair").selectExpr("*", *z_scores)


def _safe_correlation(a: Column, b: Column) -> Column:
    """Return the Pearson correlation, or 0 for a constant series, where Spark's built-in fails."""
    denominator = F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))
    return F.coalesce(F.try_divide(F.regr_sxy(a, b), denominator), F.lit(0))


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's median and robust scale, and the signal correlations, per pair."""
    deciles = (
        F.percentile_approx(name, [0.1, 0.5, 0.9], 1000).alias(name) for name in SIGNALS
    )
    centres = (f"{name}[1] AS {name}_centre" for name in SIGNALS)
    scales = (
        f"greatest(({name}[2] - {name}[0]) / {_INTERDECILE_RANGE_SIGMAS}, {min_scale}) AS {name}_scale"
        for name, min_scale in SIGNALS.items()
    )
    marginals = (
        signals.groupBy("pair").agg(*deciles).selectExpr("pair", *centres, *scales)
    )
    clipped = [
        F.expr(f"signum({name}_z) * least(abs({name}_z), {_CLIP})") for name in SIGNALS
    ]
    correlations = (
        _safe_correlation(a, b) * _SHRINKAGE for a, b in combinations(clipped, 2)
    )
    return (
        _standardise_signals(signals, lookup_table(marginals))
        .groupBy(*marginals.columns)
        .agg(F.array(*correlations).alias("correlations"))
    )


def score_ticks(
    signals: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Add the ``anomaly_score``, in standard deviations, and the signal that deviates most.

    A null signal gets a z-score of 0. The distance uses an unrolled Cholesky decomposition: each
    signal contributes the residual that the preceding signals don't explain.
    """
    z1, z2, z3 = (f"coalesce({name}_z, 0)" for name in SIGNALS)
    r12, r13, r23 = (f"correlations[{index}]" for index in range(3))
    magnitudes = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in SIGNALS
    )
    return (
        _standardise_signals(signals, lookup_table(baselines))
        .selectExpr(
            "*",
            f"({z2} - {r12} * {z1}) / sqrt(1 - {r12} * {r12}) AS own_second",
            f"({r23} - {r12} * {r13}) / sqrt(1 - {r12} * {r12}) AS loading",
        )
        .selectExpr(
            "*",
            f"""({z3} - {r13} * {z1} - loading * own_second)
                / sqrt(1 - {r13} * {r13} - loading * loading) AS own_third""",
        )
        .selectExpr(
            *signals.columns,
            f"hypot({z1}, hypot(own_second, own_third)) AS anomaly_score",
            f"greatest({magnitudes}).name AS main_signal",
        )
        .withColumn("is_anomaly", F.col("anomaly_score") >= threshold)
    )


def tick_anomalies(ticks: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Fit per-pair baselines on ``ticks`` and score those same ticks."""
    signals = checkpoint(compute_tick_signals(ticks))
    return score_ticks(signals, fit_baselines(signals), threshold)
