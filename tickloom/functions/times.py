"""Time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations throughout the library are integer microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def midnight(day: date) -> datetime:
    """Return the start of the day for a UTC date or datetime."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def to_whole_units(duration: Column, unit: int) -> Column:
    """Convert a duration to whole units, truncating toward zero."""
    return F.call_function("div", duration, F.lit(unit))


def time_bucket(micros: Column, width: int) -> Column:
    """Return the index of the epoch-aligned bucket that contains ``micros``."""
    return to_whole_units(micros - F.pmod(micros, F.lit(width)), width)


def window_start(time_col: Column | str, width: Column | int) -> Column:
    """Return the start of the epoch-aligned window that contains the timestamp."""
    micros = F.unix_micros(time_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def add_duration(time_col: Column | str, duration: Column | int) -> Column:
    """Add a duration in microseconds to a timestamp column."""
    return F.timestamp_micros(F.unix_micros(time_col) + duration)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in whole seconds, truncated toward zero."""
    return to_whole_units(elapsed(start, end), SECOND)


def time_bucket_sql(micros: str, width: int | str) -> str:
    """Return the SQL equivalent of ``time_bucket``."""
    return f"(({micros} - pmod({micros}, {width})) div {width})"


def utc_date_sql(time_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(int({time_bucket_sql(f'unix_micros({time_expr})', DAY)}))"
    )


def utc_date(time_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_date_sql(time_col))


def parse_iso_sql(text: str) -> str:
    """Return SQL that parses ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as UTC, and anything else as null."""
    pattern = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
    return f"if({text} RLIKE r'{pattern}', try_cast(concat({text}, 'Z') AS TIMESTAMP), NULL)"


def _format_utc_sql(time_expr: str) -> str:
    """Return SQL that formats a timestamp in UTC as ``YYYY-MM-DD HH:MM:SS``."""
    since_epoch = f"unix_micros({time_expr}) * INTERVAL '0.000001' SECOND"
    return (
        f"substring_index(string(TIMESTAMP_NTZ '1970-01-01' + {since_epoch}), '.', 1)"
    )


def format_hour_path(time_col: str) -> Column:
    """Format the UTC hour of a timestamp column as ``YYYY/MM/DD/HH``."""
    return F.expr(
        f"translate(substring_index({_format_utc_sql(time_col)}, ':', 1), '- ', '//')"
    )


def format_iso(time_col: str) -> Column:
    """Format a timestamp as ISO 8601 UTC with no offset, and six-digit microseconds if nonzero."""
    micros = f"pmod(unix_micros({time_col}), {SECOND})"
    fraction = f"if({micros} = 0, '', concat('.', lpad(string({micros}), 6, '0')))"
    return F.expr(f"concat(replace({_format_utc_sql(time_col)}, ' ', 'T'), {fraction})")
