"""Schema and JSON parsing for the exchange's ticker object.

Parsing is the most expensive part of a build. Nearly all tickers have identical formatting, so a
fast path uses one regex match to validate the string and then extracts values by position. The rest
fall back to the JSON parser and per-number validation. Both paths return the same values.
"""

from __future__ import annotations

from typing import NamedTuple

from tickloom.functions import strict_json as json
from tickloom.functions.evaluation import let


class TickerField(NamedTuple):
    """Maps a staging column to a ticker JSON member and array position (``None`` for scalars)."""

    column: str
    member: str
    position: int | None
    sql_type: str = "double"

    def text(self, ticker: str, member_prefix: str = "") -> str:
        """Return SQL for this field's string value in a ticker parsed with ``ticker_schema``."""
        member = f"{ticker}.`{member_prefix}{self.member}`"
        return member if self.position is None else f"get({member}, {self.position})"


# The exchange's ticker format: last trade, then [today, last 24 hours] metrics, open, ask and bid.
TICKER_FIELDS = (
    TickerField("price", "c", 0),
    TickerField("last_trade_volume", "c", 1),
    TickerField("volume_today", "v", 0),
    TickerField("volume_24h", "v", 1),
    TickerField("vwap_today", "p", 0),
    TickerField("vwap_24h", "p", 1),
    TickerField("trades_today", "t", 0, "bigint"),
    TickerField("trades_24h", "t", 1, "bigint"),
    TickerField("low_today", "l", 0),
    TickerField("low_24h", "l", 1),
    TickerField("high_today", "h", 0),
    TickerField("high_24h", "h", 1),
    TickerField("open_today", "o", None),
    TickerField("ask_price", "a", 0),
    TickerField("ask_whole_lot_volume", "a", 1, "bigint"),
    TickerField("bid_price", "b", 0),
    TickerField("bid_whole_lot_volume", "b", 1, "bigint"),
)

# The exchange's standard ticker formatting, used as the template for ``json.matches_template``.
TICKER_TEMPLATE = (
    '{"a": ["1", "1", "1"], "b": ["1", "1", "1"], "c": ["1", "1"], "v": ["1", "1"],'
    ' "p": ["1", "1"], "t": [0, 0], "l": ["1", "1"], "h": ["1", "1"], "o": "1"}'
)


def ticker_schema(member_prefix: str = "") -> str:
    """Return the ticker DDL schema. All values are strings, so a bad one can't affect the rest."""
    member_types = {
        f.member: "string" if f.position is None else "array<string>"
        for f in TICKER_FIELDS
    }
    return ", ".join(
        f"`{member_prefix}{name}` {sql_type}" for name, sql_type in member_types.items()
    )


def ticker_values(data: str, strict: bool = False) -> str:
    """Return SQL that parses the JSON string ``data`` into a struct of the ``TICKER_FIELDS``.

    Values that are missing or are not valid numbers of their type become null, and doubles that
    overflow become infinite. With ``strict``, any malformed value fails the job.
    """
    parsed = let(
        "ticker",
        json.parse_object(data, ticker_schema()),
        f"struct({', '.join(_parsed_value_sql(field, strict) for field in TICKER_FIELDS)})",
    )
    if strict:
        return parsed
    fast_path = let(
        "pieces",
        f"""split({data}, '"')""",
        f"struct({', '.join(map(_fast_path_value_sql, TICKER_FIELDS))})",
    )
    return f"if({json.matches_template(data, TICKER_TEMPLATE)}, {fast_path}, {parsed})"


def _parsed_value_sql(field: TickerField, strict: bool) -> str:
    raw_value = field.text("ticker")
    value = json.number(raw_value, field.sql_type)
    if strict:
        error_sql = f"raise_error(concat('unreadable {field.column}: ', {raw_value}))"
        finite_value = json.finite_or_null(value, field.sql_type)
        value = f"if({raw_value} IS NULL, NULL, coalesce({finite_value}, {error_sql}))"
    return f"{value} AS {field.column}"


def _fast_path_value_sql(field: TickerField) -> str:
    """Return SQL that extracts ``field`` from a ticker split on double quotes.

    Each string is its own token, while a member's unquoted counts all share one token.
    """
    tokens = TICKER_TEMPLATE.split('"')
    value_start = tokens.index(field.member) + 1
    position = field.position or 0
    if "0" in tokens[value_start]:
        raw_value = rf"regexp_extract_all(pieces[{value_start}], r'\d+', 0)[{position}]"
    else:
        raw_value = f"pieces[{value_start + 1 + 2 * position}]"
    return f"try_cast({raw_value} AS {field.sql_type}) AS {field.column}"
