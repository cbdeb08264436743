"""Shared test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.captures import SCHEMAS, capture_path
from tickloom.specifications import load_specification

START_TIME = datetime(2026, 3, 1, tzinfo=UTC)

# JSON string columns, compared without regard to whitespace or escaping.
_JSON_COLUMNS = ("data", "message")
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "double": "DOUBLE",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def get_capture_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_timestamp(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from START_TIME, the start of the test week."""
    return START_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def create_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        exact_values = [value for i, value in enumerate(row) if i not in float_indices]
        rounded_values = [
            row[i] and float(f"{row[i]:.9g}") for i in sorted(float_indices)
        ]
        return [(value is not None, value) for value in exact_values + rounded_values]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        collect(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement against a capture's tables and return the rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{capture_path(data_dir, name)}'"
            )
        return connection.execute(sql).fetchall()


def assert_matches_spec(df: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the named SQL specification."""
    sql = load_specification(spec_name)
    columns = [(column, _DUCKDB_TYPES[dtype]) for column, dtype in df.dtypes]
    assert columns == [row[:2] for row in run_sql(f"DESCRIBE ({sql})", data_dir)]
    json_indices = [i for i, column in enumerate(df.columns) if column in _JSON_COLUMNS]
    actual, expected = (
        [_normalize_json(row, json_indices) for row in rows]
        for rows in (collect(df), run_sql(sql, data_dir))
    )
    assert_rows_equal(actual, expected)


def _normalize_json(row: tuple, json_indices: list[int]) -> tuple:
    return tuple(
        (
            json.dumps(json.loads(value), sort_keys=True)
            if i in json_indices and value
            else value
        )
        for i, value in enumerate(row)
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """List data files recursively so tests can check whether a job rewrote any."""
    return set(Path(directory).rglob("part-*"))
