"""Clustering of pairs by liquidity and volatility, so similar pairs can share alert settings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import checkpoint

FEATURES = {
    "log_spread": "ln(ask_price / bid_price - 1)",
    "log_turnover": "ln(price * volume_24h)",
    "log_range": "ln(high_24h / low_24h)",
}
_VALID_TICK_CONDITION = """
    price > 0 AND volume_24h > 0 AND low_24h > 0 AND high_24h > 0 AND bid_price > 0
    AND ask_price > bid_price"""

# Round features to this precision, as floating-point error can make means of equal values differ.
_FEATURE_DECIMALS = 10
# Stop restarting k-means once the fraction of unexplained variance is at most this value.
_GOOD_FIT_THRESHOLD = 0.5
_MAX_INITIALISATIONS = 8


def build_pair_profiles(ticks: DataFrame, min_ticks: int = 10) -> DataFrame:
    """Average ``FEATURES`` over valid ticks for each pair with at least ``min_ticks`` of them."""
    return (
        ticks.filter(_VALID_TICK_CONDITION)
        .groupBy("pair")
        .agg(
            F.count("*").alias("ticks"),
            *(F.expr(f"avg({expr}) AS {name}") for name, expr in FEATURES.items()),
        )
        .filter(F.col("ticks") >= min_ticks)
        .drop("ticks")
    )


def cluster_pairs(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised features.

    If there are at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles = checkpoint(profiles)
    features = [F.round(name, _FEATURE_DECIMALS) for name in FEATURES]
    num_pairs, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    scaled = [
        (feature - mean) / sd
        for feature, mean, sd in zip(features, means, stddevs)
        if sd
    ]
    if not scaled:
        return profiles.withColumn("cluster_id", F.lit(0))

    point = F.array(*scaled)
    distinct_points = sorted(
        row[0] for row in profiles.select(point).distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        position = F.array_position(F.lit(distinct_points), point)
        return profiles.withColumn("cluster_id", position.cast("int") - 1)

    features_df = profiles.withColumn("features", array_to_vector(point))
    model = _fit_best_kmeans(
        features_df, num_clusters, total_variance=num_pairs * len(scaled)
    )
    return model.transform(features_df).drop("features")


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    """Fit k-means with restarts, as one run can end in a poor local optimum or an empty cluster."""
    fits = []
    for seed in range(_MAX_INITIALISATIONS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
        ).fit(features_df)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        fits.append((num_empty, model.summary.trainingCost, seed, model))
        if (
            not num_empty
            and model.summary.trainingCost <= _GOOD_FIT_THRESHOLD * total_variance
        ):
            break
    return min(fits)[-1]
