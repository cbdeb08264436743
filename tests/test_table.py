"""Test table merges and overwrites, and that writes preserve unaffected data."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_timestamp, collect, list_data_files, create_df
from tickloom.functions.times import utc_date
from tickloom.plans.drills import FaultInjectingTable, SimulatedWriterCrash
from tickloom.sources.table import Layout, Table

PRICES_LAYOUT = Layout(
    name="prices",
    schema="pair string, time timestamp, price double, event_date date",
    key=("pair", "time"),
    time="time",
)
EXISTING_ROWS = [
    ("A", make_timestamp(days=0), 1.0),
    ("A", make_timestamp(days=1), 2.0),
    ("B", make_timestamp(5, days=1), 3.0),
]


def rows(spark, *values: tuple):
    prices_df = create_df(spark, values, "pair string, time timestamp, price double")
    return prices_df.withColumn("event_date", utc_date("time"))


def content(table: Table) -> list[tuple]:
    return collect(table.read().drop("event_date"))


@pytest.fixture
def table(spark, tmp_path):
    prices_table = Table(spark, str(tmp_path), PRICES_LAYOUT)
    prices_table.merge(rows(spark, *EXISTING_ROWS))
    return prices_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path), PRICES_LAYOUT)
    assert (content(missing_table), missing_table.high_water_mark()) == ([], None)
    assert missing_table.read().columns == PRICES_LAYOUT.columns


def test_merge_upserts_without_rewriting_other_partitions(spark, table):
    first_day_files = list_data_files(f"{table.path}/event_date=2026-03-01")
    table.merge(
        rows(
            spark,
            ("B", make_timestamp(5, days=1), None),
            ("C", make_timestamp(days=2), 4.0),
        )
    )
    assert content(table) == [
        *EXISTING_ROWS[:2],
        ("B", make_timestamp(5, days=1), None),
        ("C", make_timestamp(days=2), 4.0),
    ]
    assert first_day_files and first_day_files <= list_data_files(table.path)
    assert table.high_water_mark() == make_timestamp(days=2)


def test_merge_can_delete_all_rows_in_partition(spark, table):
    table.merge(rows(spark, *EXISTING_ROWS[1:]), delete_if=F.col("price") > 0)
    assert content(table) == EXISTING_ROWS[:1]
    assert table.high_water_mark() == make_timestamp(days=0)


def test_merge_rejects_duplicate_source_keys(spark, table):
    with pytest.raises(Exception, match="repeat a key"):
        table.merge(
            rows(spark, ("A", make_timestamp(), 5.0), ("A", make_timestamp(), 6.0))
        )
    assert content(table) == EXISTING_ROWS


def test_merge_since_skips_rewrite_when_cutoff_exceeds_high_water_mark(spark, table):
    files_before = list_data_files(table.path)
    high_water_mark = table.high_water_mark()
    table.merge_since(
        rows(spark, ("B", make_timestamp(6, days=1), 4.0)),
        make_timestamp(6, days=1),
        high_water_mark,
    )
    assert files_before < list_data_files(table.path)
    table.merge_since(
        rows(spark, ("B", high_water_mark, 5.0)),
        high_water_mark,
        table.high_water_mark(),
    )
    assert [price for *_, price in content(table)] == [1.0, 2.0, 5.0, 4.0]


def test_insert_missing_is_idempotent(spark, table):
    for _ in range(2):
        table.insert_missing(
            rows(
                spark, ("A", make_timestamp(days=1), 99.0), ("C", make_timestamp(), 4.0)
            )
        )
    assert content(table) == [*EXISTING_ROWS, ("C", make_timestamp(), 4.0)]


def test_overwrite_clears_partitions_with_no_source_rows(spark, table):
    table.overwrite(
        rows(spark, ("Z", make_timestamp(days=5), 9.0)), partitions=["2026-03-02"]
    )
    assert content(table) == EXISTING_ROWS[:1]
    table.overwrite(rows(spark, ("Z", make_timestamp(days=5), 9.0)))
    assert content(table) == [("Z", make_timestamp(days=5), 9.0)]


@pytest.mark.parametrize("write", [Table.append, Table.overwrite])
def test_failed_write_is_not_visible(spark, tmp_path, table, write):
    no_rebalance_table = Table(
        spark, str(tmp_path), replace(PRICES_LAYOUT, rebalance=False)
    )
    failing_df = table.read().filter("raise_error(pair) IS NULL")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(
            no_rebalance_table,
            rows(spark, ("Y", make_timestamp(), 8.0)).union(failing_df),
        )
    table.append(rows(spark, ("Z", make_timestamp(), 9.0)))
    assert content(table) == [*EXISTING_ROWS, ("Z", make_timestamp(), 9.0)]


@pytest.mark.parametrize("write", [Table.append, Table.merge, Table.overwrite])
def test_interrupted_commit_is_atomic_and_completed_by_next_write(spark, table, write):
    source_rows = [
        ("A", make_timestamp(1), 5.0),
        ("A", make_timestamp(days=1), 6.0),
        ("A", make_timestamp(days=2), 7.0),
    ]
    reference_table = Table(spark, f"{table.root}/undisturbed", PRICES_LAYOUT)
    reference_table.append(table.read())
    write(reference_table, rows(spark, *source_rows))
    with pytest.raises(SimulatedWriterCrash):
        write(
            FaultInjectingTable(spark, table.root, PRICES_LAYOUT),
            rows(spark, *source_rows),
        )
    assert content(table) == content(reference_table)
    assert collect(spark.read.parquet(table.path)) != collect(reference_table.read())

    for target in (table, reference_table):
        target.insert_missing(rows(spark, *source_rows, ("Z", make_timestamp(), 9.0)))
    assert collect(spark.read.parquet(table.path)) == collect(reference_table.read())


def test_merge_skips_rewrite_when_existing_rows_are_unchanged(spark, table):
    files_before = list_data_files(table.path)
    table.merge(rows(spark, *EXISTING_ROWS, ("C", make_timestamp(), 4.0)))
    assert files_before < list_data_files(table.path)
    assert content(table) == [*EXISTING_ROWS, ("C", make_timestamp(), 4.0)]


def test_append_auto_compacts_small_files(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), replace(PRICES_LAYOUT, period_hours=3, spare_files=2)
    )
    for minute in range(5):
        table.append(rows(spark, ("A", make_timestamp(minute), 1.0)))
    assert len(list_data_files(table.path)) == 2 and len(content(table)) == 5


def test_compaction_writes_one_file_clustered_by_pair(spark, table):
    for minute, pair in enumerate("CBCA", start=1):
        table.append(rows(spark, (pair, make_timestamp(minute), 0.0)))
    rows_before = content(table)
    table.compact(["2026-03-01"])
    (file,) = list_data_files(f"{table.path}/event_date=2026-03-01")
    assert pq.read_table(file)["pair"].to_pylist() == list("AABCC")
    assert content(table) == rows_before
    table.compact(["2026-03-01"])
    assert file.exists()
