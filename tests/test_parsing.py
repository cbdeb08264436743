"""Test that line, response and ticker parsing exactly matches Python's strict JSON parser.

The malformed payloads in this module are synthetic.
"""

from __future__ import annotations

import json
import math
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from tests.odd_capture import make_message, make_ticker
from tests.support import assert_rows_equal, make_timestamp, collect, create_df
from tickloom.functions.strict_json import matches_template
from tickloom.models.messages import bronze_rows, to_records, unwrap_responses
from tickloom.models.staging import stage
from tickloom.models.ticker import TICKER_FIELDS, TICKER_TEMPLATE
from tickloom.sources.captures import SCHEMAS

TICKER_JSON = json.dumps(make_ticker(100.45))
INVALID_JSON_OBJECTS = (
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "{},{}",
    "{} {}",
    "{}x",
    "{'c': 1}",
    '{"c": 1,}',
)
NUMBER_PATTERNS = {
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "bigint": r"[+-]?\d+",
}


def generate_mutations(text: str, count: int = 1500) -> list[str]:
    """Return the text, its compact form, invalid JSON objects and random single-character edits."""
    rng = random.Random(1)
    mutations = [text, text.replace(" ", ""), *INVALID_JSON_OBJECTS]
    for _ in range(count):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'"\\{}[],:. 01-ed\té'])
        mutations.append(
            text[:position] + replacement + text[position + rng.randrange(2) :]
        )
    return mutations


def parse_strict_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_expected_staged_value(
    data: dict | None, key: str, index: int | None, sql_type: str
):
    value = (data or {}).get(key)
    if index is not None:
        value = value[index] if isinstance(value, list) and len(value) > index else None
    text = str(value).strip(" ")
    if not re.fullmatch(NUMBER_PATTERNS[sql_type], text):
        return None
    if sql_type == "bigint":
        return int(text) if -(2**63) <= int(text) < 2**63 else None
    return float(text) if math.isfinite(float(text)) else None


def parse_utc_timestamp(value: object) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", str(value)):
        return None
    try:
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    except ValueError:
        return None


def test_staged_values(spark):
    numeric_edge_cases = (
        "1d",
        "0x1p3",
        "Infinity",
        "9" * 400,
        "1.2.3",
        ".",
        "+.5",
        "5.",
        str(2**63),
    )
    payloads = generate_mutations(TICKER_JSON) + [
        TICKER_JSON.replace('"1"', f'"{number}"') for number in numeric_edge_cases
    ]
    payloads += [
        TICKER_JSON.replace("0.01", number) for number in numeric_edge_cases
    ] + ['{"o": NaN, "c": [1]}']
    bronze_df = create_df(
        spark,
        [(text, text, make_timestamp()) for text in payloads],
        SCHEMAS["bronze_raw"],
    )
    expected = [
        (
            text,
            *(
                get_expected_staged_value(parse_strict_object(text), *field[1:])
                for field in TICKER_FIELDS
            ),
        )
        for text in payloads
    ]
    assert_rows_equal(
        stage(bronze_df).select("pair", *(f.column for f in TICKER_FIELDS)), expected
    )


def test_exchange_json_format_matches_fast_path_template(spark):
    payloads_df = create_df(
        spark, [(TICKER_JSON,), (TICKER_JSON.replace(" ", ""),)], "data string"
    )
    assert payloads_df.filter(matches_template("data", TICKER_TEMPLATE)).count() == 2


def test_strict_staging_rejects_unparseable_values_and_allows_missing_values(spark):
    def stage_strict(data: str) -> list[tuple]:
        bronze_df = create_df(
            spark, [("XBTUSD", data, make_timestamp())], SCHEMAS["bronze_raw"]
        )
        return stage(bronze_df, strict=True).select("price", "trades_today").collect()

    assert stage_strict('{"c": ["1.5"]}') == [(1.5, None)]
    with pytest.raises(PySparkException, match="unreadable trades_today: 1.000"):
        stage_strict('{"c": ["1.5"], "t": ["1.000"]}')


def test_bronze_rows(spark):
    lines = generate_mutations(
        make_message(
            "XBTUSD", make_ticker(100.45), make_timestamp(600, microseconds=123_456)
        )
    )
    lines += [
        make_message("A", data, make_timestamp())
        for data in (None, "{}", 'a"b', "null", [1], 0, False)
    ]
    actual = collect(
        bronze_rows(
            create_df(spark, [(line,) for line in lines], "line string"), "line"
        )
    )
    expected = [
        (
            line,
            parsed.get("pair"),
            json.dumps(parsed.get("data")),
            parsed.get("ingestion_time"),
        )
        for line in lines
        if (parsed := parse_strict_object(line)) is not None
    ]
    assert_rows_equal(
        [
            (*row[:2], json.dumps(json.loads(row[2] or "null")), row[3])
            for row in actual
        ],
        [(*row[:3], parse_utc_timestamp(row[3])) for row in expected],
    )


def get_expected_outcome(body: str | None) -> str:
    response = None if body is None else parse_strict_object(body)
    if response is None:
        return "NO_ANSWER" if body is None else "MALFORMED"
    if response.get("error") not in (None, []):
        return "ERROR"
    result = response.get("result")
    has_data = (
        isinstance(result, dict) and next(iter(result.values()), None) is not None
    )
    return "PUBLISHED" if has_data else "EMPTY"


def test_unwrap_responses_classifies_outcomes(spark):
    bodies = [
        None,
        *generate_mutations(
            json.dumps({"error": [], "result": {"XXBTZUSD": make_ticker(5)}})
        ),
    ]
    bodies += [
        json.dumps({"error": error, "result": {"A": {}}})
        for error in ("[]", 0, None, [""])
    ]
    polls = [
        (index, "XBTUSD", make_timestamp(), body) for index, body in enumerate(bodies)
    ]
    outcomes_df = unwrap_responses(create_df(spark, polls, SCHEMAS["ticker_responses"]))
    assert_rows_equal(
        outcomes_df.select("body", "outcome"),
        [(body, get_expected_outcome(body)) for body in bodies],
    )


def test_published_messages_round_trip(spark):
    messages = [
        (
            'quote" back\\slash\n[x]',
            make_ticker(1),
            make_timestamp(microseconds=500_000),
        ),
        ("", "a string", make_timestamp(days=400)),
        ("ＸBT", [1, {"deep": None}], make_timestamp(-1, microseconds=1)),
    ]
    polls = [
        (index, pair, time, json.dumps({"result": {"Z": data, "A": 1}}, indent=1))
        for index, (pair, data, time) in enumerate(messages)
    ]
    records_df = to_records(
        unwrap_responses(create_df(spark, polls, SCHEMAS["ticker_responses"]))
    )
    payloads = [
        payload for _, payload in collect(records_df.select("record_offset", "payload"))
    ]
    assert [json.loads(text) for text in payloads] == [
        json.loads(make_message(*row)) for row in messages
    ]
    assert not any("\n" in text for text in payloads)
    parsed_df = bronze_rows(records_df.withColumnRenamed("payload", "line")).drop(
        "data"
    )
    assert_rows_equal(parsed_df, [(pair, time) for pair, _, time in messages])


@pytest.mark.parametrize(
    "data", ['{"c":[1e400,-0.1234567890123456789],"1\\"2":"3.0"}', "1E+400"]
)
def test_unwrap_responses_preserves_numeric_literals(spark, data):
    responses_df = create_df(
        spark, [('{"result": {"X": ' + data + "}}",)], "body string"
    )
    assert unwrap_responses(responses_df).first().data == data
