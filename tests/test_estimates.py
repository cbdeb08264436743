"""Tests that approximate queries match exact results within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from tests.support import get_capture_dir, collect, run_sql
from tickloom.analytics import queries
from tickloom.specifications import load_specification


@pytest.fixture(params=["recorded", "odd"])
def data_dir(request, odd_capture):
    return odd_capture if request.param == "odd" else get_capture_dir("sf0.1")


def is_near_quantile(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
) -> bool:
    count = len(sorted_values)
    min_rank = max(1, math.floor((quantile - rank_error) * count))
    max_rank = min(count, math.ceil((quantile + rank_error) * count))
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_spread_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT pair, list_sort(list((ask_price - bid_price) / ((ask_price + bid_price) / 2) * 1e4))
        FROM ({load_specification("distinct_ticks")})
        WHERE bid_price > 0 AND ask_price >= bid_price GROUP BY pair"""
    spreads = dict(run_sql(exact_sql, data_dir))
    rows = collect(queries.approx_spread_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (pair, len(values)) for pair, values in spreads.items()
    )
    for pair, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert is_near_quantile(estimate, spreads[pair], quantile, 0.005)


def test_suggested_thresholds(spark, data_dir):
    exact_sql = f"""
        SELECT pair, list_sort(list(percent_change)) FROM ({load_specification("lookback_price_change")})
        WHERE percent_change IS NOT NULL AND NOT is_gap_comparison
        GROUP BY pair HAVING count(*) >= 20"""
    changes = dict(run_sql(exact_sql, data_dir))
    rows = collect(queries.approx_alert_thresholds(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (pair, len(values), sum(abs(change) >= 1 for change in values))
        for pair, values in changes.items()
    )
    for pair, _, _, drop_threshold, spike_threshold in rows:
        assert is_near_quantile(drop_threshold, changes[pair], 0.01, 0.002)
        assert is_near_quantile(spike_threshold, changes[pair], 0.99, 0.002)


def test_distinct_counts(spark, data_dir):
    exact_sql = """
        SELECT coalesce(day, 'ALL'), count(*), count(DISTINCT (pair, ingested_at)),
               count(DISTINCT pair)
        FROM (SELECT *, ingested_at::DATE::VARCHAR AS day FROM ticks)
        GROUP BY ROLLUP (day) ORDER BY 1"""
    rows = collect(queries.approx_distinct_ticks(spark, data_dir))
    for approx_row, exact_row in zip(rows, run_sql(exact_sql, data_dir), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
