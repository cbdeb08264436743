"""Staging: parse the raw ticker JSON of bronze rows into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.prices import DECIMALS
from tickloom.functions.strict_json import finite_or_null
from tickloom.functions.times import utc_date_sql
from tickloom.models.ticker import TICKER_FIELDS, ticker_values

IS_COMPLETE = "pair IS NOT NULL AND data IS NOT NULL AND ingestion_time IS NOT NULL"

_SPREAD = f"round(ask_price - bid_price, {DECIMALS}) AS bid_ask_spread"
_EVENT_DATE = f"{utc_date_sql('ingested_at')} AS event_date"


def _select_lists(strict: bool) -> list[list[str]]:
    """Return the staging projections: parse the ticker, flatten it, then add derived columns."""
    field_exprs = (
        f"{finite_or_null(f'ticker.{f.column}', f.sql_type)} AS {f.column}"
        for f in TICKER_FIELDS
    )
    return [
        [
            "pair",
            "ingestion_time AS ingested_at",
            f"{ticker_values('data', strict)} AS ticker",
        ],
        ["pair", "ingested_at", *field_exprs],
        [
            "pair",
            *(field.column for field in TICKER_FIELDS),
            _SPREAD,
            "ingested_at",
            _EVENT_DATE,
        ],
    ]


def flatten(
    bronze: DataFrame, *passthrough_cols: str, strict: bool = False
) -> DataFrame:
    """Flatten each bronze row into the 21 staging columns, preceded by ``passthrough_cols``.

    A missing or malformed value nulls only its own column. With ``strict``, a malformed value
    fails the job instead.
    """
    for projection in _select_lists(strict):
        bronze = bronze.selectExpr(*passthrough_cols, *projection)
    return bronze


def stage(bronze: DataFrame, *passthrough_cols: str, strict: bool = False) -> DataFrame:
    """Apply ``flatten`` to bronze rows with a non-null pair, data and ingestion time."""
    return flatten(bronze.filter(IS_COMPLETE), *passthrough_cols, strict=strict)


def staging_view_sql(relation: str) -> str:
    """Return view SQL equivalent to ``stage`` over the bronze rows in ``relation``."""
    query = f"SELECT * FROM {relation} WHERE {IS_COMPLETE}"
    for projection in _select_lists(strict=False):
        query = f"SELECT {', '.join(projection)} FROM ({query})"
    return query


def with_derived_columns(ticks: DataFrame) -> DataFrame:
    """Add ``bid_ask_spread`` and ``event_date`` to ticks that are already typed."""
    return ticks.selectExpr("*", _SPREAD, _EVENT_DATE)
