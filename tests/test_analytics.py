"""Tests for analytics edge cases that rarely occur in a randomly generated feed."""

from __future__ import annotations

import math

import pytest

from tests.support import assert_rows_equal, make_timestamp, collect, create_df
from tickloom.analytics import alert_studies, comovement, dashboard, vwap_studies
from tickloom.quality import feed
from tickloom.session import session_settings

ALERTS_SCHEMA = (
    "pair string, alert_time timestamp, alert_type string, percent_change double"
)
RETURNS_SCHEMA = "pair string, window_start timestamp, log_return double"


@pytest.mark.parametrize("steady", ["XBTUSD", "OTHER"])
def test_correlation_is_null_for_constant_returns(spark, steady):
    rows = [
        (pair, make_timestamp(5 * step), 0.1 if pair == steady else math.sin(step))
        for pair in ("XBTUSD", "OTHER")
        for step in range(77)
    ]
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "7"}):
        returns = create_df(spark, rows, RETURNS_SCHEMA)
        ((_, n_windows, beta, correlation),) = collect(comovement.betas(returns))
        assert (n_windows, correlation) == (77, None)
        assert beta == (None if steady == "XBTUSD" else pytest.approx(0))
        assert {
            row[-1] for row in collect(comovement.trailing_correlation(returns))
        } == {None}


def test_gaps_at_exact_threshold_continue_episode_and_end_cooldown(spark):
    alerts = create_df(
        spark,
        [("A", make_timestamp(m), "DROP", -2.0) for m in (0, 5, 10.001, 29.999, 30)],
        ALERTS_SCHEMA,
    )
    episodes = alert_studies.episodes(alerts).select(
        "episode_start", "alert_count", "peak_time"
    )
    assert_rows_equal(
        episodes,
        [
            (make_timestamp(m), n, make_timestamp(m))
            for m, n in ((0, 2), (10.001, 1), (29.999, 2))
        ],
    )
    sent_alerts = alert_studies.alerts_to_send(alerts).select(
        "alert_time", "send_no", "suppressed"
    )
    assert_rows_equal(
        sent_alerts, [(make_timestamp(0), 1, 3), (make_timestamp(30), 2, 0)]
    )


def test_trailing_vwap_keeps_precision_after_large_trade_leaves_window(spark):
    trades = [
        ("A", make_timestamp(0), 1e12, 1e12),
        ("A", make_timestamp(1440), 0.003, 1.0),
        ("A", make_timestamp(1441), 0.001, 3.0),
    ]
    schema = """pair string, ingested_at timestamp, price double, last_trade_volume double,
                vwap_24h double"""
    averages = collect(vwap_studies.trailing_vwap(create_df(spark, trades, schema)))
    assert [row[3] for row in averages] == [1, 2, 2]
    assert averages[-1][4:] == pytest.approx((0.0015, 0.002), rel=1e-12)


def test_newest_alerts_breaks_timestamp_ties_in_utf8_order(spark):
    names = ["", "Z", "a", "Ｘ", "\U0001d417"]
    alerts = create_df(
        spark, [(name, make_timestamp()) for name in reversed(names)], ALERTS_SCHEMA
    )
    assert [
        row[1] for row in collect(dashboard.newest_alerts(alerts, count=4))
    ] == names[:4]


def test_ambiguous_pair_name_gets_no_suggestion(spark):
    listed_pairs = create_df(spark, [("ETHUSD",), ("AB/C",), ("A/BC",)], "pair string")
    rows = [(name, make_timestamp()) for name in (" ｅｔｈ/usd", "abc", "", "ETHUSD")]
    suggestions = feed.suggest_pairs(
        create_df(spark, rows, "pair string, ingested_at timestamp"), listed_pairs
    )
    assert_rows_equal(
        suggestions, [(" ｅｔｈ/usd", 1, "ETHUSD"), ("abc", 1, None), ("", 1, None)]
    )


def test_comma_separated_names_get_suggestion_only_if_they_match_same_pair(spark):
    listed_pairs = create_df(spark, [("ETHUSD",), ("XBTUSD",)], "pair string")
    rows = [
        ("ETHUSD,XBTUSD,junk", make_timestamp()),
        ("ETHUSD,eth/usd,", make_timestamp()),
    ]
    suggestions = feed.suggest_pairs(
        create_df(spark, rows, "pair string, ingested_at timestamp"), listed_pairs
    )
    assert [row[-1] for row in collect(suggestions)] == [None, "ETHUSD"]
