"""Tick messages: built from exchange API responses and parsed back into bronze rows.

A message is one line of JSON with the requested ``pair``, the exchange's ticker object as ``data``
and the ``ingestion_time`` as a UTC string without an offset. As with tickers, responses and
messages that match the expected template take a fast path; only the rest need the JSON parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import strict_json as json
from tickloom.functions.evaluation import let, evaluate_once
from tickloom.functions.times import format_iso, parse_iso_sql
from tickloom.models.ticker import TICKER_TEMPLATE

PUBLISHED = "PUBLISHED"
SKIP_REASONS = ("NO_ANSWER", "MALFORMED", "ERROR", "EMPTY")

BRONZE_COLUMNS = (
    "message.pair AS pair",
    "message.data AS data",
    f"{parse_iso_sql('message.ingestion_time')} AS ingestion_time",
)

_RESPONSE_TEMPLATE = '{"error": [], "result": {"*": ' + TICKER_TEMPLATE + "}}"
_MESSAGE_TEMPLATE = (
    '{"pair": "*", "data": ' + TICKER_TEMPLATE + ', "ingestion_time": "*"}'
)


def _parse_response_sql(body: str) -> str:
    """Return SQL for a struct of a response's ``outcome`` and its ticker as ``data``."""
    marked_ticker = "get(map_values(marked.` result`), 0)"
    result = f"from_json({json.encode_numbers_as_strings(body)}, 'result map<string, string>').result"
    ticker = json.restore_numbers(f"get(map_values({result}), 0)")
    outcome = f"""
        CASE WHEN {body} IS NULL THEN 'NO_ANSWER'
             WHEN marked IS NULL THEN 'MALFORMED'
             WHEN marked.` error` <> '[]' THEN 'ERROR'
             WHEN {marked_ticker} IS NULL THEN 'EMPTY'
             ELSE '{PUBLISHED}' END"""
    marked_schema = "` error` string, ` result` map<string, string>"
    parsed = let(
        "marked",
        json.parse_object(json.mark_strings(body), marked_schema),
        f"struct({outcome} AS outcome, {json.as_json(ticker, marked_ticker)} AS data)",
    )
    fast_path = (
        f"struct('{PUBLISHED}' AS outcome, {json.innermost_object(body)} AS data)"
    )
    return (
        f"if({json.matches_template(body, _RESPONSE_TEMPLATE)}, {fast_path}, {parsed})"
    )


def _parse_message_sql(line: str) -> str:
    """Return SQL for a struct of message fields as strings, or null if not a JSON object."""

    def build_struct_sql(pair: str, data: str, time: str) -> str:
        return f"struct({pair} AS pair, {data} AS data, {time} AS ingestion_time)"

    marked_data = f"from_json({json.mark_strings(line)}, '` data` string').` data`"
    message = build_struct_sql(
        "found.pair", json.as_json("found.data", marked_data), "found.ingestion_time"
    )
    parsed = let(
        "found",
        json.parse_object(line, "pair string, data string, ingestion_time string"),
        f"if(found IS NULL, NULL, {message})",
    )
    fast_path = build_struct_sql(
        json.nth_string(line, 2), json.innermost_object(line), json.last_string(line)
    )
    return (
        f"if({json.matches_template(line, _MESSAGE_TEMPLATE)}, {fast_path}, {parsed})"
    )


_MESSAGE = f"{evaluate_once(_parse_message_sql('line'))} AS message"


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Parse each response ``body`` into an ``outcome`` and the ticker JSON string as ``data``.

    The exchange keys the ticker by its own name for the pair, so the first value of ``result`` is
    used regardless of its key. A response that reports an error is invalid even with a result.
    """
    unwrapped = responses.selectExpr(
        "*", f"{evaluate_once(_parse_response_sql('body'))} AS response"
    )
    return unwrapped.select(*responses.columns, "response.*")


def to_records(unwrapped: DataFrame) -> DataFrame:
    """Build a topic record for each valid response, with its message as ``payload``."""
    message = F.concat(
        F.lit('{"pair":'),
        F.expr(json.quote("pair")),
        F.lit(',"data":'),
        "data",
        F.lit(',"ingestion_time":"'),
        format_iso("received_at"),
        F.lit('"}'),
    )
    return unwrapped.filter(F.col("outcome") == PUBLISHED).select(
        F.lit(0).alias("topic_partition"),
        F.col("poll_id").alias("record_offset"),
        F.col("received_at").alias("appended_at"),
        message.alias("payload"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into a ``message`` struct of three strings, or null if not a JSON object."""
    return lines.selectExpr("*", _MESSAGE)


def bronze_rows(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the bronze columns ``pair``, ``data`` and ``ingestion_time`` of parseable lines."""
    return (
        parse_lines(lines)
        .filter("message IS NOT NULL")
        .selectExpr(*passthrough_cols, *BRONZE_COLUMNS)
    )


def bronze_view_sql(relation: str) -> str:
    """Return view SQL equivalent to ``bronze_rows`` over the lines in ``relation``."""
    parsed = f"SELECT {_MESSAGE} FROM {relation}"
    return (
        f"SELECT {', '.join(BRONZE_COLUMNS)} FROM ({parsed}) WHERE message IS NOT NULL"
    )
