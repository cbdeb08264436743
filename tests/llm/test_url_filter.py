"""Tests for URL filtering against the lists in effect at fetch time. All hosts and lists are synthetic."""

from __future__ import annotations

import random

from tests.llm.support import assert_native_plan, column
from tests.support import make_timestamp, collect, create_df
from tickloom.llm.url_filter import ACTIONS, classify_urls, validity_intervals

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)
CAPTURES_SCHEMA = (
    "doc_id bigint, url string, fetched_at timestamp, verdict string, capture string"
)


def run_url_filter(spark, captures: list[tuple], entries: list[tuple]):
    rows = [(doc_id, *capture) for doc_id, capture in enumerate(captures)]
    return classify_urls(
        create_df(spark, rows, CAPTURES_SCHEMA),
        create_df(spark, entries, ENTRIES_SCHEMA),
    )


def test_builds_validity_intervals_from_change_log(spark):
    entries = [
        ("spam", "a.example", "block", None),
        ("spam", "A.example/", "remove", make_timestamp(10)),
        ("spam", "a.example", "allow", make_timestamp(20)),
        ("spam", "a.example", "BLOCK", make_timestamp(20)),
        ("spam", "a.example", "ignore", make_timestamp(30)),
        ("spam", "a.example", None, make_timestamp(30)),
        ("spam", None, "block", make_timestamp(0)),
    ]
    intervals = validity_intervals(create_df(spark, entries * 2, ENTRIES_SCHEMA))
    assert collect(intervals.select("action", "valid_from", "valid_to")) == [
        ("block", None, make_timestamp(10)),
        ("block", make_timestamp(20), None),
    ]


def test_url_normalization_and_edge_cases(spark):
    entries = [
        (None, "bad.example", "block", make_timestamp(10)),
        ("appeals", "bad.example/news", "allow", None),
        ("spam", "[2001:db8::1]/a b", "block", None),
    ]
    cases = [
        ("https://bad.example", make_timestamp(9), False),
        ("https://bad.example", make_timestamp(10), True),
        ("https://bad.example", make_timestamp(10), True),
        ("https://bad.example", None, True),
        (" HTTP://me:x@WWW.Bad.Example.:8080/?q=/news#top", make_timestamp(11), True),
        ("bad.example/newsletter", make_timestamp(11), True),
        ("//bad.example/news/../100%", make_timestamp(11), True),
        ("http://bad.example//%6Eews/1", make_timestamp(11), False),
        ("http://notbad.example", make_timestamp(11), False),
        ("http://bad.example@good.example/bad.example", make_timestamp(11), False),
        ("http://bad.example\\@good.example/", make_timestamp(11), True),
        ("http://b%41d%2Eexample/", make_timestamp(11), True),
        ("http://bad\N{IDEOGRAPHIC FULL STOP}example/", make_timestamp(11), True),
        ("http://[2001:db8::1]:80/a%20b/c", make_timestamp(11), True),
        (
            f"http://{'x.' * 20_000}bad.example{'/y' * 200_000}",
            make_timestamp(11),
            True,
        ),
        (None, make_timestamp(11), False),
        ("", None, False),
    ]
    result = run_url_filter(spark, [case[:2] for case in cases], entries)
    assert column(result, "verdict.blocked") == [blocked for *_, blocked in cases]
    assert result.columns == ["doc_id", "url", "fetched_at", "verdict", "capture"]
    assert_native_plan(result)


def test_matches_change_log_replay_for_long_histories(spark, without_broadcasts):
    rng = random.Random(1)
    patterns = ["a.example", "a.example/x", "w.a.example"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            make_timestamp(minute),
        )
        for minute in rng.choices(range(300), k=400)
    ]
    patterns_by_url = {
        "a.example/y": patterns[:1],
        "a.example/x": patterns[:2],
        "w.a.example/x": patterns,
    }
    captures = [
        (url, make_timestamp(minute))
        for url in patterns_by_url
        for minute in range(-5, 305)
    ]

    def get_expected_action(url: str, fetched_at) -> str | None:
        log = sorted(entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2])))
        state = {
            (name, pattern): action
            for name, pattern, action, effective_at in log
            if effective_at <= fetched_at
        }
        active_rules = [
            (patterns.index(pattern), action)
            for (_, pattern), action in state.items()
            if pattern in patterns_by_url[url] and action != "remove"
        ]
        return max(active_rules, default=(0, None))[1]

    actual = column(run_url_filter(spark, captures, entries), "verdict.action")
    assert actual == [get_expected_action(*capture) for capture in captures]


def test_empty_tables(spark):
    assert (
        run_url_filter(spark, [], [("spam", "a.example", "block", None)]).collect()
        == []
    )
    assert column(
        run_url_filter(spark, [("a.example", make_timestamp())], []), "verdict.blocked"
    ) == [False]
