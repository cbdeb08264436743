"""Tests for rounding and time arithmetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect, create_df
from tickloom.functions.prices import percent_change, round_half_up
from tickloom.functions.times import (
    MINUTE,
    format_iso,
    format_hour_path,
    utc_date,
    window_start,
)
from tickloom.session import session_settings


def test_round_half_up_matches_spark_round(spark):
    rng = random.Random(2)
    midpoints = [rng.randrange(-(10**9), 10**9) / 10**4 + 0.00005 for _ in range(2000)]
    random_values = [rng.gauss(0, 10 ** rng.randrange(-5, 9)) for _ in range(5000)]
    rows = [
        (value,)
        for value in (*midpoints, *random_values, 0.03125, -0.03125, -1e-9, 1e308, None)
    ]
    rounded = create_df(spark, rows, "x double").select(
        round_half_up(F.col("x")), F.round("x", 4)
    )
    assert all(repr(actual) == repr(expected) for actual, expected in collect(rounded))


def test_percent_change_is_null_for_zero_base_or_null_input(spark):
    prices = create_df(
        spark, [(99, 100), (1, 0), (1, None), (None, 1)], "now double, was double"
    )
    assert_rows_equal(
        prices.select(percent_change("now", "was")),
        [(-1.0,), (None,), (None,), (None,)],
    )


def test_time_functions_use_utc_during_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 120_000, UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        times = create_df(spark, [(dst_gap_time,), (before_epoch,)], "t timestamp")
        window_start_seconds = F.unix_seconds(window_start("t", 7 * MINUTE))
        assert collect(
            times.select(format_iso("t"), format_hour_path("t"), utc_date("t"))
        ) == [
            ("1969-12-31T23:59:59", "1969/12/31/23", date(1969, 12, 31)),
            ("2026-03-08T02:30:00.120000", "2026/03/08/02", date(2026, 3, 8)),
        ]
        assert_rows_equal(
            times.select(window_start_seconds),
            [(-420,), (dst_gap_time.timestamp() // 420 * 420,)],
        )
