"""Test that reports on stored tables match the equivalent queries on the capture."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from tests.support import assert_matches_spec, collect
from tickloom import layouts
from tickloom.plans.incremental import GOLD_MODELS, update_silver
from tickloom.reports import REPORTS, run_report
from tickloom.sources.captures import read_capture, read_raw_ticks
from tickloom.sources.table import Table

SPECIFICATIONS = {
    "newest_alerts": "alert_history",
    "alerts_by_type": "alert_distribution",
    "alerts_per_hour": "alert_frequency",
    "candle_chart": "candle_series",
    "fill_candle_gaps": "ohlc_gap_filled",
    "hourly_vwap_deviation": "vwap_deviation_series",
    "index_chart": "price_index_series",
    "daily_movers": "top_movers",
    "daily_summary": "daily_market_summary",
    "breadth": "market_breadth",
    "follow_through": "alert_follow_through",
    "betas": "benchmark_beta",
    "outages": "feed_gaps",
}


@pytest.fixture(scope="module")
def tables_dir(spark, odd_capture, tmp_path_factory):
    root_dir = str(tmp_path_factory.mktemp("tables"))
    silver = Table(spark, root_dir, layouts.SILVER)
    update_silver(silver, read_raw_ticks(spark, odd_capture))
    for model in GOLD_MODELS:
        model.update(Table(spark, root_dir, model.layout), silver.read())
    return root_dir


@pytest.mark.parametrize("name", REPORTS)
def test_report(side_by_side, odd_capture, tables_dir, name):
    def check(spark, name: str) -> None:
        report_args = {
            "listed_pairs": read_capture(spark, odd_capture, "listed_pairs"),
            "pair": "XBTUSD",
            "first": date(2026, 3, 3),
            "last": date(2026, 3, 5),
        }
        accepted_params = (
            report_args.keys() & inspect.signature(REPORTS[name]).parameters.keys()
        )
        result_df = run_report(
            spark,
            name,
            tables_dir,
            **{key: report_args[key] for key in accepted_params},
        )
        if name in SPECIFICATIONS:
            assert_matches_spec(result_df, SPECIFICATIONS[name], odd_capture)
        else:
            assert collect(result_df)

    side_by_side(check)
