"""Tests for silver and gold transformations on small inputs with hand-calculated results."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.odd_capture import make_ticker
from tests.support import assert_rows_equal, make_timestamp, collect, create_df
from tickloom.layouts import STAGED_COLUMNS
from tickloom.models.alerts import price_alerts, price_changes
from tickloom.models.candles import candles
from tickloom.models.price_index import price_index
from tickloom.models.queries import stage_ticks
from tickloom.models.silver import distinct_ticks, to_silver, with_gaps
from tickloom.models.vwap import vwap_deviation
from tickloom.settings import AlertSettings, CandleSettings, IndexSettings
from tickloom.sources.captures import SCHEMAS, capture_path

TICKS_SCHEMA = "pair string, ingested_at timestamp, price double, vwap_24h double, volume_24h double"


def parse_time_of_day(time: str) -> datetime:
    return datetime.fromisoformat(f"2026-03-01T{time}+00:00")


@pytest.fixture(scope="module")
def ticks(spark):
    raw_ticks = [
        ("XBTUSD", parse_time_of_day("10:00:00"), 100.0, 100.0, 1000),
        ("XBTUSD", parse_time_of_day("10:01:00"), 100.5, 100.0, 1001),
        ("XBTUSD", parse_time_of_day("10:01:00"), 100.5, 100.0, 1001),
        ("XBTUSD", parse_time_of_day("10:29:59.999"), 99.0, 100.0, 1002),
        ("XBTUSD", parse_time_of_day("10:30:30"), 102.0, 0.0, 1003),
        ("XBTUSD", parse_time_of_day("12:40:00"), 102.0, None, 1004),
        ("ETHUSD", parse_time_of_day("10:00:30.900"), 10.0, 10.0, 500),
        ("ETHUSD", parse_time_of_day("10:01:31"), 10.1, 10.0, 501),
        ("ETHUSD", parse_time_of_day("10:30:00"), 10.05, 10.05, None),
    ]
    return distinct_ticks(create_df(spark, raw_ticks, TICKS_SCHEMA))


def test_gaps_count_whole_seconds(ticks):
    gaps = collect(
        with_gaps(ticks).select("pair", "ingested_at", "seconds_since_last_tick")
    )
    assert [seconds for *_, seconds in gaps] == [
        None,
        60,
        1709,
        None,
        60,
        1739,
        30,
        7770,
    ]


def test_deduplication_keeps_lowest_conflicting_row_intact(spark):
    versions = [(None, 1.0), (5.0, None), (5.0, 9.0), (5.0, 9.0), (6.0, 0.0)]
    staged = [
        {
            "pair": "XBTUSD",
            "ingested_at": make_timestamp(),
            "price": price,
            "bid_price": bid,
        }
        for price, bid in versions
    ]
    silver = to_silver(create_df(spark, staged, STAGED_COLUMNS))
    assert collect(silver.select("price", "bid_price", "previous_ingested_at")) == [
        (5, 9, None)
    ]


def test_candles(ticks):
    assert collect(candles(ticks).drop("window_end", "event_date")) == [
        (
            "ETHUSD",
            parse_time_of_day("10:00"),
            10.0,
            10.1,
            10.0,
            10.1,
            501,
            2,
            1.0,
            "UP",
        ),
        (
            "ETHUSD",
            parse_time_of_day("10:30"),
            10.05,
            10.05,
            10.05,
            10.05,
            None,
            1,
            0.0,
            "FLAT",
        ),
        (
            "XBTUSD",
            parse_time_of_day("10:00"),
            100.0,
            100.5,
            99.0,
            99.0,
            1002,
            3,
            -1.0,
            "DOWN",
        ),
        (
            "XBTUSD",
            parse_time_of_day("10:30"),
            102.0,
            102.0,
            102.0,
            102.0,
            1003,
            1,
            0.0,
            "FLAT",
        ),
        (
            "XBTUSD",
            parse_time_of_day("12:30"),
            102.0,
            102.0,
            102.0,
            102.0,
            1004,
            1,
            0.0,
            "FLAT",
        ),
    ]


def test_candle_spanning_midnight_is_one_row_and_preserves_null_open(spark):
    midnight_ticks = create_df(
        spark,
        [("A", make_timestamp(-0.5), None), ("A", make_timestamp(0.5), 3.0)],
        TICKS_SCHEMA,
    )
    candles_df = candles(midnight_ticks, CandleSettings(interval_minutes=7))
    actual = candles_df.select("event_date", "open_price", "close_price", "direction")
    assert collect(actual) == [(make_timestamp(-1).date(), None, 3.0, "FLAT")]


def test_price_changes_and_alerts(ticks):
    assert collect(price_changes(ticks).dropna().drop("price")) == [
        (
            "ETHUSD",
            parse_time_of_day("10:30:00"),
            parse_time_of_day("10:00:30.900"),
            10.0,
            29,
            0.5,
            False,
        ),
        (
            "XBTUSD",
            parse_time_of_day("10:29:59.999"),
            parse_time_of_day("10:00:00"),
            100.0,
            29,
            -1.0,
            False,
        ),
        (
            "XBTUSD",
            parse_time_of_day("10:30:30"),
            parse_time_of_day("10:00:00"),
            100.0,
            30,
            2.0,
            False,
        ),
        (
            "XBTUSD",
            parse_time_of_day("12:40:00"),
            parse_time_of_day("10:30:30"),
            102.0,
            129,
            0.0,
            True,
        ),
    ]
    alerts = price_alerts(ticks).select("alert_time", "alert_type")
    assert collect(alerts) == [
        (parse_time_of_day("10:29:59.999"), "DROP"),
        (parse_time_of_day("10:30:30"), "SPIKE"),
    ]


def test_alert_settings(ticks):
    settings = AlertSettings(
        -0.1, 0.5, lookback_minutes=1, max_gap_minutes=0, early_slack_minutes=0
    )
    alerts = price_alerts(ticks, settings).select("alert_time", "percent_change")
    assert collect(alerts) == [(parse_time_of_day("10:01:00"), 0.5)]


@pytest.mark.parametrize(
    ("ages", "chosen"),
    [
        ([27.999], None),
        ([28, 150], 28),
        ([150], 150),
        ([150.001], None),
        ([29.1, 29.9, 31], 29.1),
        ([28.5, 31.9], 31.9),
        ([28.5, 32], 28.5),
        ([29.99, 30.2, 30.9], 30.2),
    ],
)
def test_reference_tick_is_nearest_in_whole_minutes_with_latest_as_tiebreaker(
    spark, ages, chosen
):
    history = [("A", make_timestamp(-minutes), 1.0) for minutes in (0, *ages)] + [
        ("A", make_timestamp(-30), None)
    ]
    latest_change = collect(price_changes(create_df(spark, history, TICKS_SCHEMA)))[-1]
    assert latest_change[3] == (chosen and make_timestamp(-chosen))


def test_vwap_deviation(ticks):
    deviations = collect(vwap_deviation(ticks.filter("pair = 'XBTUSD'")))
    assert [row[4:7] for row in deviations] == [
        (0.0, 0.0, "AT_VWAP"),
        (0.5, 0.5, "ABOVE_VWAP"),
        (-1.0, -1.0, "BELOW_VWAP"),
        (102.0, None, "ABOVE_VWAP"),
        (None, None, "AT_VWAP"),
    ]


def test_index_matches_ticks_less_than_31_seconds_apart(ticks):
    expected = [
        (parse_time_of_day("10:00:00"), 100.0, 100.0),
        (parse_time_of_day("10:01:00"), 100.5, 100.0),
        (parse_time_of_day("10:29:59.999"), 99.0, 100.5),
        (parse_time_of_day("10:30:30"), 102.0, 100.5),
    ]
    assert_rows_equal(
        price_index(ticks).select("ingested_at", "btc_indexed", "eth_indexed"), expected
    )


def test_index_settings(ticks):
    swapped_settings = IndexSettings(
        "ETHUSD", "XBTUSD", tolerance_seconds=0, base_value=1
    )
    index = price_index(ticks, swapped_settings).drop("event_date")
    assert collect(index) == [(parse_time_of_day("10:30:00"), 10.05, 99.0, 1.0, 1.0)]


def test_staging_view_includes_newly_appended_rows(spark, tmp_path):
    def append_bronze_row(price: float) -> None:
        df = create_df(
            spark,
            [("XBTUSD", json.dumps(make_ticker(price)), make_timestamp())],
            SCHEMAS["bronze_raw"],
        )
        df.write.mode("append").parquet(capture_path(str(tmp_path), "bronze_raw"))

    append_bronze_row(1.0)
    stage_ticks(spark, str(tmp_path), view="growing")
    append_bronze_row(2.0)
    assert collect(spark.table("growing").select("price")) == [(1.0,), (2.0,)]
