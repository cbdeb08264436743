"""Test operators against brute-force results, with slices shorter and longer than their windows."""

from __future__ import annotations

import random
import statistics
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    make_timestamp,
    collect,
    create_df,
)
from tickloom.functions.times import HOUR, MINUTE, SECOND
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import block_count, correlated_series
from tickloom.operators.medians import MAX_COLLECTED_VALUES, exact_medians
from tickloom.operators.series import maximum_before, collapse_runs, with_previous
from tickloom.operators.slices import SLICE_SECONDS, slice_width
from tickloom.operators.smoothing import with_ema
from tickloom.operators.throttle import throttle
from tickloom.operators.time_joins import (
    asof_join,
    band_join,
    nearest_join,
    with_asof_values,
)
from tickloom.operators.trailing import trailing_aggregate
from tickloom.session import session_settings


def make_series() -> dict[str, list[tuple]]:
    """Return ordered (time, value) points by key: dense, sparse, bursty and single-point series."""
    rng = random.Random(3)
    offsets_by_key = {
        "dense": rng.sample(range(1200), 400),
        "sparse": rng.sample(range(4000), 30),
        "": [*range(60), *range(900, 930, 3), 3600],
        "single": [60],
    }
    return {
        key: [
            (make_timestamp(seconds=s), rng.choice((None, 1, 1, 1, 2, -7)))
            for s in sorted(offsets)
        ]
        for key, offsets in offsets_by_key.items()
    }


SERIES = make_series()
POINTS = [
    (key, time, value) for key, points in SERIES.items() for time, value in points
]


def elapsed_seconds(start, end) -> float:
    return (end - start).total_seconds()


@pytest.fixture(params=[7, 60, 10_800], ids="slices_of_{}s".format)
def rows(request, spark):
    with session_settings(spark, {SLICE_SECONDS: str(request.param)}):
        yield create_df(spark, POINTS, "key string, time timestamp, value int")


def test_slice_width_decreases_with_more_shuffle_partitions(spark):
    def get_width(num_partitions: int) -> int:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return slice_width(spark.range(1), ["id"])

    assert [get_width(8), get_width(432), get_width(50_000)] == [
        3 * HOUR,
        10 * MINUTE,
        MINUTE,
    ]


def test_correlation_block_count_scales_with_cores_and_series():
    assert [block_count(*args) for args in ((10, 8), (108, 8), (15_001, 8))] == [
        1,
        4,
        15,
    ]


def test_with_previous(rows):
    expected = [
        (key, *point, *previous)
        for key, points in SERIES.items()
        for previous, point in zip([(None, None), *points], points)
    ]
    assert_rows_equal(
        with_previous(rows, ["key"], "time", ["value"], rows.union(rows)), expected
    )


def test_maximum_before(rows):
    expected = [
        (
            time,
            max((v for _, t, v in POINTS if t < time and v is not None), default=None),
        )
        for time in {time for _, time, _ in POINTS}
    ]
    assert_rows_equal(maximum_before(rows, "time", "value", "peak"), expected)


@pytest.mark.parametrize("min_rows", [1, 3])
def test_collapse_runs(rows, min_rows):
    expected = []
    for key, time, value in POINTS:
        last_run = expected[-1] if expected else None
        if (
            last_run
            and last_run[:2] == (key, value)
            and elapsed_seconds(last_run[3], time) <= 9
        ):
            expected[-1] = (*last_run[:3], time, last_run[4] + 1)
        else:
            expected.append((key, value, time, time, 1))
    has_min_rows = F.col("row_count") >= min_rows
    result_df = collapse_runs(
        rows, ["key"], "time", same=["value"], max_gap=9 * SECOND, wanted=has_min_rows
    )
    assert_rows_equal(
        result_df.select("key", "value", "run_start", "run_end", "row_count"),
        [run for run in expected if run[4] >= min_rows],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_values_at_multiple_offsets(rows, forward):
    def get_asof_value(key, time, offset):
        candidates = (
            (elapsed_seconds(time, t) if forward else elapsed_seconds(t, time), v, t)
            for t, v in SERIES[key]
        )
        in_range = (
            point
            for point in candidates
            if offset <= point[0] <= 150 and point[1] is not None
        )
        return min(in_range, default=(0, None, None))[1:]

    result_df = with_asof_values(
        rows,
        ["key"],
        "time",
        "value",
        distances={"near": 20 * SECOND, "far": 45 * SECOND},
        tolerance=150 * SECOND,
        forward=forward,
    )
    assert_rows_equal(
        result_df,
        [
            (k, t, v, *get_asof_value(k, t, 20), *get_asof_value(k, t, 45))
            for k, t, v in POINTS
        ],
    )


def test_asof_join_without_keys(rows):
    facts_df = rows.filter("key = 'sparse'").drop("key")
    joined_df = asof_join(
        rows,
        facts_df,
        keys=[],
        probe_time="time",
        fact_time="time",
        tolerance=2 * MINUTE,
        name="fact",
    )
    expected = [
        (
            key,
            time,
            max(
                (
                    t
                    for t, _ in SERIES["sparse"]
                    if 0 <= elapsed_seconds(t, time) <= 120
                ),
                default=None,
            ),
        )
        for key, time, _ in POINTS
    ]
    assert_rows_equal(joined_df.select("key", "time", "fact.time"), expected)


def test_nearest_join_breaks_ties_by_earlier_timestamp(rows):
    def find_nearest_time(time):
        distance, nearest_time = min(
            (abs(elapsed_seconds(t, time)), t) for t, _ in SERIES["dense"]
        )
        return nearest_time if distance <= 2 else None

    facts_df = rows.filter("key = 'dense'").selectExpr("time AS found")
    joined_df = nearest_join(
        rows, facts_df, probe_time="time", fact_time="found", tolerance=2 * SECOND
    )
    assert_rows_equal(
        joined_df,
        [(key, time, value, find_nearest_time(time)) for key, time, value in POINTS],
    )


def test_band_join(spark):
    left, right = ([(time,) for time, _ in SERIES[key]] for key in ("dense", ""))
    joined_df = band_join(
        create_df(spark, left, "a timestamp"),
        create_df(spark, right, "b timestamp"),
        left_time="a",
        right_time="b",
        tolerance=5 * SECOND,
    )
    assert_rows_equal(
        joined_df,
        [(a, b) for (a,) in left for (b,) in right if abs(elapsed_seconds(a, b)) <= 5],
    )


@pytest.mark.parametrize(("nearest", "farthest"), [(0, 200), (28, 151)])
def test_trailing_aggregate(rows, nearest, farthest):
    def aggregate_window(key, time):
        in_range = (
            value
            for t, value in SERIES[key]
            if nearest <= elapsed_seconds(t, time) <= farthest
        )
        values = [value for value in in_range if value is not None]
        return sum(values), min(values, default=None), max(values, default=None)

    measures = {
        f"{agg_name}_of_values": (agg_name, F.col("value"))
        for agg_name in ("sum", "min", "max")
    }
    result_df = trailing_aggregate(
        rows,
        ["key"],
        "time",
        nearest=nearest * SECOND,
        farthest=farthest * SECOND,
        measures=measures,
    )
    assert_rows_equal(
        result_df,
        [
            (key, time, value, *aggregate_window(key, time))
            for key, time, value in POINTS
        ],
    )


def test_throttle(rows):
    expected = []
    for key, points in SERIES.items():
        emitted = []
        for time, value in points:
            if emitted and elapsed_seconds(emitted[-1][1], time) < 20:
                emitted[-1][-1] += 1
            else:
                emitted.append([key, time, value, len(emitted) + 1, 0])
        expected += map(tuple, emitted)
    result_df = throttle(rows, ["key"], "time", 20 * SECOND)
    assert_rows_equal(
        result_df.select("key", "time", "value", "pass_no", "suppressed"), expected
    )


def test_medians_are_exact_for_groups_of_any_size(spark, tmp_path):
    rng = random.Random(4)
    large_size = MAX_COLLECTED_VALUES + 2
    sizes = (
        1,
        2,
        3,
        998,
        999,
        1000,
        1001,
        1251,
        2500,
        40_000,
        60_001,
        large_size,
        large_size + 1,
    )
    groups = [[rng.random() for _ in range(size)] for size in sizes]
    groups += [
        [1.0] * 5000,
        [1.0] * 2500 + [2.0] * 2500,
        [1.0, 2.0] * (large_size // 2),
    ]
    values = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    values += [(0, None), (-1, None)] + [(-2, None)] * large_size
    pq.write_table(
        create_arrow_table(values, "number int, value double"), tmp_path / "values"
    )
    result_df = exact_medians(
        spark.read.parquet(str(tmp_path / "values")), ["number"], "value"
    )
    expected = [
        (group_id, len(group), statistics.median_low(group), statistics.median(group))
        for group_id, group in enumerate(groups)
    ]
    assert collect(result_df) == [(-2, 0, None, None), (-1, 0, None, None), *expected]


@pytest.mark.parametrize("span", [2, 26])
def test_ema_over_long_series(spark, span):
    rng = random.Random(5)
    values = [rng.uniform(1, 2) * (1e9 if step == 100 else 1) for step in range(7000)]
    alpha = 2 / (span + 1)
    ema = values[0]
    expected = []
    for step, value in enumerate(values):
        ema = alpha * value + (1 - alpha) * ema
        expected.append(("key", step, value, ema))
    series_df = create_df(spark, expected, "key string, step int, value double")
    assert_rows_equal(
        with_ema(series_df, ["key"], "step", "value", span=span, name="ema"), expected
    )


def test_connected_components_of_long_chain_star_and_clique(spark):
    nodes = random.Random(6).sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    clique = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *combinations(clique, 2),
    ]
    result_df = connected_components(
        create_df(spark, edges * 2, "a int, b int"), "a", "b"
    )
    assert_rows_equal(
        result_df,
        [(node, min(group)) for group in (chain, star, clique) for node in group],
    )


@pytest.mark.parametrize("block_series", [4, 1000])
def test_correlated_series_finds_all_correlated_pairs(spark, block_series):
    rng = random.Random(7)
    market = {step: rng.gauss(0, 1) for step in range(-600, 600, 10)}
    series = {
        f"s{index:02}": {
            step: market[step] + rng.gauss(0, index / 20)
            for step in rng.sample(sorted(market), rng.randrange(10, 120))
        }
        for index in range(25)
    }
    series["constant"] = dict.fromkeys(market, 0.1)
    series["offset"] = {step: 1e6 + value for step, value in market.items()}

    expected = []
    for a, b in combinations(sorted(series), 2):
        overlap = sorted(series[a].keys() & series[b].keys())
        if len(overlap) >= 12 and "constant" not in (a, b):
            correlation = np.corrcoef(
                [[series[key][s] for s in overlap] for key in (a, b)]
            )[0, 1]
            expected += (
                [(a, b, len(overlap), float(correlation))] if correlation >= 0.8 else []
            )
    points = [
        (key, *point) for key, values in series.items() for point in values.items()
    ]
    result_df = correlated_series(
        create_df(spark, points, "name string, step bigint, value double"),
        "name",
        "step",
        "value",
        min_overlap=12,
        min_correlation=0.8,
        block_series=block_series,
    )
    assert len(expected) > 30
    assert_rows_equal(result_df, expected)
