"""Generate a small capture with edge cases for every job.

All data is synthetic, including the malformed JSON. Timestamps fall on window boundaries, around
midnight and around the points where a replay pauses.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, make_timestamp
from tickloom.sources.captures import SCHEMAS, capture_path

# Maps each pair to its base price and market beta. The last few names are malformed, and
# two of those sort differently in UTF-8 and UTF-16.
_PAIRS = {
    "XBTUSD": (60_000, 1.0),
    "ETHUSD": (2_000, 1.3),
    "SOLUSD": (90, 2.0),
    "DOGEEUR": (0.007, -1.0),
    "USDTUSD": (1, 0.0),
    "xbtusd": (60_000, 1.0),
    "": (5, 1.0),
    "ＸBT/USD ": (60_000, 1.0),
    "\U0001d417'\"\\": (7, 1.5),
}
# Inclusive ranges during which the poller ran, in minutes since the start of the test week.
_ACTIVE_MINUTE_RANGES = (
    (0, 45),
    (1390, 1480),
    (1580, 1590),
    (2850, 2930),
    (5730, 5800),
    (6440, 6530),
)

_EDGE_CASE_VALUES = (
    None,
    "n/a",
    "NaN",
    "",
    "1,5",
    "1.000",
    " 7 ",
    "1e3",
    "1e999",
    "-4",
    12.5,
    7,
    True,
)
_EDGE_CASE_FIELDS = (
    None,
    "5.5",
    [],
    ["3"],
    [["1"], {"x": 1}],
    {"0": "1"},
    ["1", "2", "3", "4"],
)
_EDGE_CASE_TICKERS = ({}, [], "text", "{}", 5, False)
_EDGE_CASE_RESULTS = (None, {}, [], "{}", 3, {"Z": None, "A": 1})
_EDGE_CASE_TIMESTAMPS = (
    None,
    5,
    "2026-03-01",
    "2026-02-30T10:00:00",
    "2026-03-01T24:00:00",
    "2026-03-01 10",
)


def make_ticker(price: float, vwap: float = 100.0) -> dict:
    """Build a ticker object in the exchange's format."""
    ask, bid, last, mean = (
        f"{v:.7f}" for v in (price * 1.001, price * 0.999, price, vwap)
    )
    return {
        "a": [ask, "1", "1.000"],
        "b": [bid, "2", "2.000"],
        "c": [last, "0.01"],
        "v": ["10.5", "20.5"],
        "p": [mean, mean],
        "t": [5, 10],
        "l": [bid, bid],
        "h": [ask, ask],
        "o": mean,
    }


def make_message(pair: object, data: object, timestamp: datetime | str | None) -> str:
    """Serialize a JSON message in the publisher's format."""
    ingestion_time = (
        timestamp.replace(tzinfo=None).isoformat()
        if isinstance(timestamp, datetime)
        else timestamp
    )
    return json.dumps(
        {"pair": pair, "data": data, "ingestion_time": ingestion_time},
        ensure_ascii=False,
    )


def write_capture(output_dir: Path, tables: Mapping[str, list]) -> str:
    """Write every capture table to Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            capture_path(str(output_dir), name),
        )
    return str(output_dir)


def write_edge_case_capture(output_dir: Path) -> str:
    rng = random.Random(7)
    ticks = list(_generate_ticks(rng))
    ticks += rng.sample(ticks, 60) + [ticks[100]] * 500
    rng.shuffle(ticks)
    sampled_ticks = [tick for tick in ticks if tick["price"] and rng.random() < 0.5]
    lines = [
        (tick["arrived_at"], _make_message_line(tick, rng)) for tick in sampled_ticks
    ]
    payloads = lines + [
        (make_timestamp(3), None),
        (make_timestamp(4), "two\nlines"),
        (make_timestamp(5), lines[0][1] + "\r\n"),
    ]
    extensions = [".jsonl"] * 20 + [".jsonl.tmp", ".JSONL", ""]
    tables = {
        "ticks": ticks,
        "ticker_responses": [
            (
                response_id,
                tick["pair"],
                tick["ingested_at"],
                _make_response_body(tick, rng),
            )
            for response_id, tick in enumerate(sampled_ticks)
        ],
        "topic_records": [
            (n % 3, 2 * n, timestamp, text)
            for n, (timestamp, text) in enumerate(payloads)
        ],
        "bronze_lines": [
            (
                f"bronze/{timestamp:%Y/%m/%d/%H/ticks_%M}{rng.choice(extensions)}",
                line_number,
                timestamp,
                text,
            )
            for line_number, (timestamp, text) in enumerate(lines, start=1)
        ],
        "bronze_raw": [_make_bronze_row(tick, rng) for tick in sampled_ticks],
        "listed_pairs": [
            ("XBTUSD", "XBT", "USD", 1),
            ("ETHUSD", "ETH", "USD", 60),
            ("SOLUSD", "SOL", "USD", 0),
            ("DOGEEUR", "DOGE", "EUR", 300),
            ("USDTUSD", "USDT", "USD", 2_000_000_000),
            ("SILENTUSD", "SILENT", "USD", -5),
        ],
        "alert_rules": [
            (1, -1.0, 1.0, 30, 120),
            (2, -2.0, 0.5, 30, 120),
            (3, -0.5, 0.5, 2, 0),
            (4, 0.5, -0.5, 1440, 600),
        ],
    }
    return write_capture(output_dir, tables)


def _generate_ticks(rng: random.Random) -> Iterator[dict]:
    market_log_return = 0.0
    for minute in (
        minute
        for start, end in _ACTIVE_MINUTE_RANGES
        for minute in range(start, end + 1)
    ):
        market_log_return += rng.gauss(0, 0.002)
        for pair_index, (pair, (base_price, beta)) in enumerate(_PAIRS.items()):
            n_polls = (
                6
                if pair == "XBTUSD" and minute % 7 == 0
                else rng.random() > pair_index / 12
            )
            for micros in rng.sample(
                (0, 1, 28_999_999, 30e6, 31e6, 59_999_999), n_polls
            ):
                price = base_price * math.exp(
                    beta * (market_log_return + rng.gauss(0, 0.0005))
                )
                yield _make_tick(
                    pair,
                    make_timestamp(minute, microseconds=micros),
                    price,
                    base_price,
                    rng,
                )
    yield {
        "pair": "ONCE",
        "ingested_at": make_timestamp(30),
        "arrived_at": make_timestamp(days=7),
        "price": None,
    }
    for minute, price in ((0, 100.0), (28, 101.0), (178, 99.0), (328.001, 50.0)):
        yield {
            "pair": "EDGES",
            "ingested_at": make_timestamp(minute),
            "arrived_at": make_timestamp(minute),
            "price": price,
        }


def _make_tick(
    pair: str,
    ingested_at: datetime,
    price: float,
    base_price: float,
    rng: random.Random,
) -> dict:
    def maybe_corrupt_value(value: float) -> float | None:
        if pair == "USDTUSD" or rng.random() > 0.04:
            return value
        return rng.choice((None, None, 0, -value, value * 10))

    def add_noise(value: float) -> float | None:
        return maybe_corrupt_value(value * rng.uniform(0.999, 1.001))

    minute_of_day = ingested_at.hour * 60 + ingested_at.minute
    volume_update_minutes = 12 if pair == "SOLUSD" else 1
    delay_seconds = rng.choices((-3, 20, 300, 3601, 2 * 86_400), (2, 88, 3, 3, 4))[0]
    return {
        "pair": pair,
        "ingested_at": ingested_at,
        "arrived_at": ingested_at + timedelta(seconds=delay_seconds),
        "price": maybe_corrupt_value(price),
        "last_trade_volume": add_noise(2),
        "volume_today": maybe_corrupt_value(minute_of_day * 3.5),
        "volume_24h": maybe_corrupt_value(
            5000.0 + minute_of_day // volume_update_minutes
        ),
        "vwap_today": add_noise(base_price),
        "vwap_24h": maybe_corrupt_value(base_price),
        "trades_today": maybe_corrupt_value(minute_of_day * 2),
        "trades_24h": maybe_corrupt_value(3000),
        "low_today": add_noise(base_price * 0.97),
        "low_24h": add_noise(base_price * 0.95),
        "high_today": add_noise(base_price * 1.03),
        "high_24h": add_noise(base_price * 1.05),
        "open_today": maybe_corrupt_value(base_price),
        "ask_price": add_noise(price * 1.0005),
        "ask_whole_lot_volume": maybe_corrupt_value(3),
        "bid_price": add_noise(price * 0.9995),
        "bid_whole_lot_volume": maybe_corrupt_value(4),
    }


def _make_edge_case_ticker(tick: dict, rng: random.Random) -> object:
    data = make_ticker(tick["price"], tick.get("vwap_24h") or 0)
    corruption_draw = rng.random()
    field = rng.choice("abcvptlh")
    if corruption_draw < 0.10:
        data[field][rng.randrange(2)] = rng.choice(_EDGE_CASE_VALUES)
    elif corruption_draw < 0.16:
        data[rng.choice((field, "o", "C", 'new "one"'))] = rng.choice(_EDGE_CASE_FIELDS)
    elif corruption_draw < 0.19:
        data = dict(rng.sample(sorted(data.items()), 7))
    elif corruption_draw < 0.22:
        return rng.choice((*_EDGE_CASE_TICKERS, None))
    return data


def _maybe_corrupt(text: str, rng: random.Random) -> str:
    corrupted = (
        text[:-1],
        text[:40],
        text + text,
        text + "x",
        f"[{text}]",
        "",
        " \t",
        "null",
        "ok",
    )
    return rng.choice((*corrupted, f" {text} ", "{}")) if rng.random() < 0.08 else text


def _make_message_line(tick: dict, rng: random.Random) -> str:
    pair = tick["pair"]
    timestamp = tick["ingested_at"]
    if rng.random() < 0.03:
        pair = rng.choice((None, 17, ["XBTUSD"]))
    if rng.random() < 0.05:
        timestamp = rng.choice(_EDGE_CASE_TIMESTAMPS)
    return _maybe_corrupt(
        make_message(pair, _make_edge_case_ticker(tick, rng), timestamp), rng
    )


def _make_response_body(tick: dict, rng: random.Random) -> str | None:
    response = {"error": [], "result": {"XNAME": _make_edge_case_ticker(tick, rng)}}
    if rng.random() < 0.06:
        response["error"] = rng.choice(
            (None, ["EGeneral:Busy"], "[]", "", {}, False, 0)
        )
    if rng.random() < 0.06:
        response["result"] = rng.choice(
            (*_EDGE_CASE_RESULTS, {"Z": make_ticker(1.5), "A": None})
        )
    body = json.dumps(response, indent=2 if rng.random() < 0.02 else None)
    return None if rng.random() < 0.01 else _maybe_corrupt(body, rng)


def _make_bronze_row(tick: dict, rng: random.Random) -> tuple:
    data = _maybe_corrupt(json.dumps(_make_edge_case_ticker(tick, rng)), rng)
    row = (tick["pair"], data, tick["ingested_at"])
    return tuple(None if rng.random() < 0.01 else value for value in row)
