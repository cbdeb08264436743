"""Co-movement analysis: correlation of pairs with the benchmark and with each other.

``returns`` is the five-minute output of ``compute_log_returns``. Each pair has at most 288 returns
per day regardless of tick count, so hot pairs do not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.market import RETURN_INTERVAL
from tickloom.functions.times import HOUR, SECOND, time_bucket
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import correlated_series
from tickloom.operators.time_joins import nearest_join
from tickloom.session import checkpoint
from tickloom.settings import BENCHMARK_PAIR

# Minimum number of windows (one hour of data) required to report a correlation.
MIN_WINDOWS = 12

_RETURN_COLUMNS = ("log_return", "market")


def priced_in_benchmark(
    ticks: DataFrame, benchmark: str = BENCHMARK_PAIR, tolerance_seconds: int = 30
) -> DataFrame:
    """Express each non-benchmark tick's price as a ratio to the benchmark price nearest in time.

    The tolerance applies to the time difference truncated to whole seconds.
    """
    is_benchmark = F.col("pair") == benchmark
    benchmark_ticks = ticks.filter(is_benchmark & (F.col("price") > 0))
    return nearest_join(
        ticks.filter(~is_benchmark).select("pair", "ingested_at", "price"),
        benchmark_ticks.selectExpr(
            "ingested_at AS benchmark_time", "price AS benchmark_price"
        ),
        probe_time="ingested_at",
        fact_time="benchmark_time",
        tolerance=(tolerance_seconds + 1) * SECOND - 1,
    ).withColumn("price_ratio", F.try_divide("price", "benchmark_price"))


def _join_benchmark_returns(returns: DataFrame, benchmark: str) -> DataFrame:
    """Inner join the other pairs' returns to the benchmark return (``market``) by window."""
    is_benchmark = F.col("pair") == benchmark
    market_returns = returns.filter(is_benchmark).selectExpr(
        "window_start", "log_return AS market"
    )
    return returns.filter(~is_benchmark).join(market_returns, "window_start")


def _safe_correlation(
    covariance: Column, pair_variance: Column, market_variance: Column
) -> Column:
    """Return the Pearson correlation, or null on zero variance, where Spark's built-in fails."""
    return F.try_divide(covariance, F.sqrt(pair_variance * market_variance)).alias(
        "correlation"
    )


def betas(returns: DataFrame, benchmark: str = BENCHMARK_PAIR) -> DataFrame:
    """Compute each pair's beta and correlation against the benchmark."""
    # Merging partial variances adds floating-point error, so use min/max to detect constant series.
    pair_var, market_var = (
        F.when(F.min(name) < F.max(name), F.var_pop(name)) for name in _RETURN_COLUMNS
    )
    covariance = F.covar_pop(*_RETURN_COLUMNS)
    return (
        _join_benchmark_returns(returns, benchmark)
        .groupBy("pair")
        .agg(
            F.count("*").alias("window_count"),
            F.try_divide(covariance, market_var).alias("beta"),
            _safe_correlation(covariance, pair_var, market_var),
        )
        .filter(F.col("window_count") >= MIN_WINDOWS)
    )


def trailing_correlation(
    returns: DataFrame, benchmark: str = BENCHMARK_PAIR, hours: int = 6
) -> DataFrame:
    """Compute each pair's rolling correlation with the benchmark over the trailing ``hours``."""
    pair_window = Window.partitionBy("pair").orderBy(F.unix_micros("window_start"))
    trailing_window = pair_window.rangeBetween(1 - hours * HOUR, 0)
    # Window frames are aggregated row by row, so a constant series has exactly zero variance.
    moments = (F.covar_pop(*_RETURN_COLUMNS), *map(F.var_pop, _RETURN_COLUMNS))
    return (
        _join_benchmark_returns(returns, benchmark)
        .select(
            "pair",
            "window_start",
            F.count("*").over(trailing_window).alias("window_count"),
            _safe_correlation(*(moment.over(trailing_window) for moment in moments)),
        )
        .filter(F.col("window_count") >= MIN_WINDOWS)
    )


def strong_couples(returns: DataFrame, min_correlation: float = 0.8) -> DataFrame:
    """Find pairwise return correlations that meet ``min_correlation`` over shared windows."""
    correlations = correlated_series(
        returns.withColumn(
            "step", time_bucket(F.unix_micros("window_start"), RETURN_INTERVAL)
        ),
        "pair",
        "step",
        "log_return",
        min_overlap=MIN_WINDOWS,
        min_correlation=min_correlation,
    )
    return correlations.toDF("pair_a", "pair_b", "window_count", "correlation")


def group_correlated_pairs(raw_ticks: DataFrame, correlations: DataFrame) -> DataFrame:
    """Assign each pair to its connected component in the ``strong_couples`` graph.

    Pairs with no strong correlation form singleton groups.
    """
    edges = checkpoint(correlations.select("pair_a", "pair_b"))
    components = connected_components(edges, "pair_a", "pair_b").withColumnRenamed(
        "node", "pair"
    )
    degrees = (
        edges.selectExpr("explode(array(pair_a, pair_b)) AS pair")
        .groupBy("pair")
        .count()
    )
    component_sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    return (
        raw_ticks.select("pair")
        .distinct()
        .join(
            components.join(component_sizes, "component").join(degrees, "pair"),
            "pair",
            "left",
        )
        .selectExpr(
            "pair",
            "coalesce(component, pair) AS group_name",
            "coalesce(members, 1) AS group_size",
            "coalesce(count, 0) AS link_count",
        )
    )
