"""Tests for alert rule comparison: lookbacks share one sort but use their own reference prices."""

from __future__ import annotations

import random
import re

import pytest

from tests.support import assert_rows_equal, make_timestamp, create_df
from tickloom.analytics.alert_studies import compare_rules
from tickloom.functions.times import DAY
from tickloom.operators.slices import SLICE_SECONDS, WIDTH, widths_by_density
from tickloom.session import session_settings
from tickloom.settings import AlertSettings

TICKS_SCHEMA = "pair string, ingested_at timestamp, price double"
RULES = {
    1: AlertSettings(-1, 1, 30, 120),
    2: AlertSettings(-30, 30, 30, 120),
    3: AlertSettings(-1, 1, 30, 0),
    4: AlertSettings(0, 0, 5, 10),
    5: AlertSettings(-1, 1, 600, 2000),
    2**40: AlertSettings(-1, 1, 1440, 240),
}


def make_ticks() -> list[tuple]:
    """Build ticks for dense, sparse, unnamed and unpriced pairs, with null/zero prices and duplicates."""
    rng = random.Random(5)
    ticks = [
        (
            pair,
            make_timestamp(seconds=30 * step),
            rng.choice((None, 0.0, 4.0, 5.0, 5.0, 8.0)),
        )
        for pair, count in (
            ("DENSE", 600),
            ("SPARSE", 12),
            ("", 60),
            (None, 60),
            ("SINGLE", 1),
        )
        for step in rng.sample(range(5 * 2880), count)
    ]
    return [
        *ticks,
        *ticks[::9],
        ("UNPRICED", make_timestamp(0), None),
        ("UNPRICED", make_timestamp(30), None),
    ]


def count_alerts_brute_force(
    series: list[tuple], rule: AlertSettings
) -> tuple[int, ...]:
    lookback, outcomes = rule.lookback_minutes, []
    for timestamp, price in series:
        ages_and_prices = (
            ((timestamp - t).total_seconds() / 60, p)
            for t, p in series
            if p is not None
        )
        candidates = [
            c for c in ages_and_prices if -2 <= c[0] - lookback <= rule.max_gap_minutes
        ]
        if not candidates:
            continue
        age_minutes, reference_price = min(
            candidates, key=lambda c: (abs(int(c[0]) - lookback), c[0])
        )
        if price is not None and reference_price:
            percent_change = round((price / reference_price - 1) * 100, 4)
            is_drop = percent_change <= rule.drop_threshold
            is_spike = not is_drop and percent_change >= rule.spike_threshold
            outcomes.append(
                (
                    1,
                    is_drop,
                    is_spike,
                    (is_drop or is_spike) and int(age_minutes) > lookback + 5,
                )
            )
    return tuple(sum(outcome[i] for outcome in outcomes) for i in range(4))


@pytest.mark.parametrize(
    "slicing",
    [{}, {SLICE_SECONDS: "600"}, {"spark.sql.shuffle.partitions": "30"}],
    ids=str,
)
def test_counts_match_brute_force_for_each_rule(spark, slicing):
    rows = make_ticks()
    expected = [
        (
            rule_id,
            pair,
            *count_alerts_brute_force([r[1:] for r in rows if r[0] == pair], rule),
        )
        for rule_id, rule in RULES.items()
        for pair in {row[0] for row in rows}
    ]
    with session_settings(spark, slicing):
        ticks = create_df(spark, rows, TICKS_SCHEMA)
        assert_rows_equal(compare_rules(ticks, RULES, ticks.union(ticks)), expected)


def test_empty_ticks_or_rules_return_no_rows(spark):
    no_ticks = compare_rules(create_df(spark, [], TICKS_SCHEMA), RULES)
    no_rules = compare_rules(create_df(spark, make_ticks(), TICKS_SCHEMA), {})
    assert no_ticks.collect() == no_rules.collect() == []
    assert no_ticks.dtypes == no_rules.dtypes


def test_all_lookbacks_share_one_shuffle_by_slice(spark, capsys):
    compare_rules(create_df(spark, make_ticks(), TICKS_SCHEMA), RULES).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange hashpartitioning\((_cell|_slice)#", plan)) == 1


def test_slice_width_limits_hot_key_to_half_of_rows_per_task(spark):
    ticks = spark.range(0, 8 * 86_400, 10).selectExpr(
        "if(id % 1000 = 0, 'SPARSE', 'HOT') AS pair",
        "timestamp_seconds(id) AS ingested_at",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        add_slice_width = widths_by_density(
            ticks, ["pair"], "ingested_at", spread=2, longest=4 * DAY
        )
        widths = dict(add_slice_width(ticks).select("pair", WIDTH).distinct().collect())
    assert widths == {"SPARSE": 4 * DAY, "HOT": pytest.approx(DAY / 2, rel=0.02)}
