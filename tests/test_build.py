"""Tests for builds and incremental refreshes, using bronze files written by the tests."""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.odd_capture import make_message, make_ticker
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    collect,
    list_data_files,
    create_df,
    run_sql,
)
from tickloom import layouts, replay
from tickloom.models.alerts import price_alerts
from tickloom.models.candles import candles
from tickloom.models.price_index import price_index
from tickloom.models.silver import distinct_ticks, to_silver
from tickloom.plans import catalog, incremental, late
from tickloom.plans.build import BuildError, Lakehouse, Status, recover, refresh
from tickloom.plans.compaction import compact
from tickloom.plans.drills import FaultInjectingTable, SimulatedWriterCrash
from tickloom.plans.reconciliation import control_totals
from tickloom.settings import CandleSettings, RefreshSettings, Settings
from tickloom.sources.bronze import list_changed_folders, read_lines
from tickloom.sources.captures import (
    read_raw_ticks,
    read_finished_lines,
    read_deduplicated_ticks,
)
from tickloom.sources.table import Table, create_empty_dataframe


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "bronze"), str(tmp_path / "tables"))


@pytest.fixture(scope="module")
def listed(spark):
    return create_df(spark, [("XBTUSD",), ("ETHUSD",)], "pair string")


def write_bronze_file(
    lake: Lakehouse, *ticks: tuple, suffix: str = ".jsonl", hour: str = "2026/03/01/00"
):
    """Write one bronze file with a message for each (pair, minute, price)."""
    file = Path(lake.bronze_dir, hour, uuid.uuid4().hex + suffix)
    file.parent.mkdir(parents=True, exist_ok=True)
    lines = (
        make_message(pair, make_ticker(price) if price else {}, make_timestamp(m))
        for pair, m, price in ticks
    )
    file.write_text("\n".join(lines))
    return file


def make_hourly_ticks(spark, *ticks: tuple[str, float]):
    """Return a deduplicated DataFrame with one tick for each (pair, hour)."""
    rows = [(pair, make_timestamp(hours=hour), 1.0) for pair, hour in ticks]
    return distinct_ticks(
        create_df(spark, rows, "pair string, ingested_at timestamp, price double")
    )


def get_row_counts(lake: Lakehouse) -> list[int]:
    """Return row counts for the quarantine, silver, candle, alert, deviation and index tables."""
    return [lake.table(layout).read().count() for layout in catalog.TABLES]


def test_refresh_updates_all_tables_and_is_idempotent(lake, listed):
    write_bronze_file(
        lake, ("XBTUSD", 0, 100), ("ETHUSD", 0, 10), ("XBTUSD", 1, None), ("DOGE", 2, 1)
    )
    write_bronze_file(lake, ("XBTUSD", 9999, 1), suffix=".jsonl.tmp")
    refresh(lake, listed_pairs=listed)
    write_bronze_file(
        lake, ("XBTUSD", 30, 105), ("XBTUSD", 30, 105), ("ETHUSD", -5, 10)
    )
    refresh(lake, listed_pairs=listed)
    assert get_row_counts(lake) == [2, 3, 3, 1, 3, 1]
    reasons = lake.table(layouts.QUARANTINE).read().select("pair", "reason")
    assert collect(reasons) == [("DOGE", "UNLISTED_PAIR"), ("XBTUSD", "NO_PRICE")]

    totals = collect(control_totals(lake, catalog.TABLES))
    silver_files = list_data_files(lake.table(layouts.SILVER).path)
    refresh(lake, listed_pairs=listed)
    assert_rows_equal(control_totals(lake, catalog.TABLES), totals)
    assert list_data_files(lake.table(layouts.SILVER).path) == silver_files


def test_refresh_reads_each_file_once_regardless_of_timestamp(spark, tmp_path):
    lake = Lakehouse(
        spark, str(tmp_path / "it's 100% [bronze]+"), str(tmp_path / "tables")
    )
    first_file = write_bronze_file(lake, ("XBTUSD", 0, 100))
    os.utime(first_file, (4e9, 4e9))
    refresh(lake, models=())
    first_file.write_text(make_message("XBTUSD", make_ticker(999), make_timestamp(9)))
    os.utime(write_bronze_file(lake, ("XBTUSD", 1, 101)), (0, 0))
    write_bronze_file(lake, ("XBTUSD", 2, 102), hour="2020/01/01/00")
    refresh(lake, models=())
    assert collect(lake.table(layouts.SILVER).read().select("price")) == [
        (100,),
        (101,),
        (102,),
    ]
    refresh(lake, models=(), full_refresh=True)
    assert collect(lake.table(layouts.SILVER).read().select("price")) == [
        (101,),
        (102,),
        (999,),
    ]


def test_only_changed_folders_are_relisted(spark, lake):
    for hour in ("2026/03/01/00", "2026/03/01/01", "2026/03/02/00"):
        os.utime(write_bronze_file(lake, hour=hour).parent, (1, 1))
    initial_listing = list_changed_folders(spark, lake.bronze_dir, {})
    assert initial_listing.paths == [lake.bronze_dir]
    assert list_changed_folders(spark, lake.bronze_dir, initial_listing.folders) == (
        [],
        initial_listing.folders,
    )
    late_file = write_bronze_file(lake, hour="2026/03/01/01")
    non_leaf_file = write_bronze_file(lake, hour="2026")
    paths, _ = list_changed_folders(spark, lake.bronze_dir, initial_listing.folders)
    assert set(paths) == {str(late_file.parent), str(non_leaf_file)}


def test_refresh_with_allowed_lateness_skips_old_partitions(lake):
    settings = Settings(refresh=RefreshSettings(lateness_minutes=60))
    write_bronze_file(
        lake,
        ("ETHUSD", 0, 10),
        ("ETHUSD", 30, 20),
        ("XBTUSD", 5000, 1),
        ("XBTUSD", 5040, 2),
    )
    write_bronze_file(lake, ("XBTUSD", 4500, 1), ("XBTUSD", 4530, 2))
    for _ in range(2):
        refresh(lake, settings, models=[incremental.ALERTS])
    silver = lake.table(layouts.SILVER)
    alerts = lake.table(layouts.ALERTS)
    for table in (silver, alerts):
        (file,) = list_data_files(f"{table.path}/event_date=2026-03-01")
        file.write_text("deliberately corrupted for this test")

    write_bronze_file(lake, ("XBTUSD", 5010, 2), ("ETHUSD", 5041, 20))
    refresh(lake, settings, models=[incremental.ALERTS])
    latest_ticks = silver.read(["2026-03-04"]).filter("pair = 'ETHUSD'")
    assert collect(latest_ticks.select("previous_ingested_at")) == [
        (make_timestamp(30),)
    ]
    assert collect(alerts.read(["2026-03-04"]).select("alert_time")) == [
        (make_timestamp(4530),)
    ]


def test_incremental_refresh_completes_commit_after_writer_crash(lake, monkeypatch):
    write_bronze_file(lake, ("XBTUSD", 0, 100))
    refresh(lake, models=())
    write_bronze_file(
        lake, ("XBTUSD", 1, 100), ("XBTUSD", 1500, 100), ("XBTUSD", 3000, 100)
    )
    with monkeypatch.context() as patcher, pytest.raises(SimulatedWriterCrash):
        patcher.setattr("tickloom.plans.build.Table", FaultInjectingTable)
        refresh(lake, models=())
    refresh(lake, models=[incremental.VWAP_DEVIATION])
    for layout in (layouts.SILVER, layouts.VWAP_DEVIATION):
        assert lake.spark.read.parquet(lake.table(layout).path).count() == 4


def test_recovery_quarantines_invalid_rows_and_unblocks_refresh(lake):
    daily_ticks = (
        ("XBTUSD", 0, 1),
        ("XBTUSD", 1500, None),
        ("XBTUSD", 3000, 1),
        ("XBTUSD", 4500, 1),
    )
    write_bronze_file(lake, *daily_ticks, ("DOGE", 9000, None))
    with pytest.raises(BuildError):
        refresh(lake)
    silver = lake.table(layouts.SILVER)
    files_before = list_data_files(silver.path)
    for _ in range(2):
        recover(lake)
    refresh(lake)
    assert {
        file.parent.name[-2:] for file in files_before & list_data_files(silver.path)
    } == {"01", "04"}
    assert collect(silver.read().select("previous_ingested_at")) == [
        (None,),
        (make_timestamp(),),
        (make_timestamp(3000),),
    ]
    assert collect(lake.table(layouts.QUARANTINE).read().select("reason")) == [
        ("not_null(price)",),
        ("not_null(price) accepted_values(pair)",),
    ]


def test_full_refresh_overwrites_all_existing_data(lake, listed, tmp_path):
    other_lake = replace(lake, bronze_dir=str(tmp_path / "other"))
    write_bronze_file(
        other_lake,
        ("XBTUSD", 5000, 1),
        ("ETHUSD", 5000, 1),
        ("XBTUSD", 5030, 2),
        ("DOGE", 5000, 1),
    )
    refresh(other_lake, listed_pairs=listed)
    write_bronze_file(lake, ("XBTUSD", 0, 100))
    refresh(lake, listed_pairs=listed, full_refresh=True)
    assert get_row_counts(lake) == [0, 1, 1, 0, 1, 0]


def test_failed_silver_checks_block_gold_on_subsequent_runs(lake):
    write_bronze_file(lake, ("XBTUSD", 0, 100))
    refresh(lake)
    candle_files = list_data_files(lake.table(layouts.CANDLES).path)
    for tick in (("xbtusd", 1, None), ("XBTUSD", 3000, 100), ("XBTUSD", 6000, 100)):
        write_bronze_file(lake, tick)
        with pytest.raises(
            BuildError, match=r"not_null.price. accepted_values.pair."
        ) as exc_info:
            refresh(lake)
    assert [result.status for result in exc_info.value.results] == ["FAILED"] + [
        "SKIPPED"
    ] * 4
    assert lake.table(layouts.SILVER).read().count() == 4
    assert list_data_files(lake.table(layouts.CANDLES).path) == candle_files


def test_old_invalid_rows_from_failed_full_refresh_fail_next_refresh(lake):
    write_bronze_file(lake, ("XBTUSD", 5000, 100))
    refresh(lake, models=())
    write_bronze_file(lake, ("XBTUSD", 0, None))
    for full_refresh in (True, False):
        with pytest.raises(BuildError, match=r"not_null\(price\)"):
            refresh(lake, models=(), full_refresh=full_refresh)


def test_gold_model_failure_does_not_block_other_models(lake):
    write_bronze_file(lake, ("XBTUSD", 0, 100))
    failing_model = replace(
        incremental.ALERTS, compute=lambda ticks, settings: ticks.select("missing")
    )
    with pytest.raises(BuildError) as exc_info:
        refresh(lake, models=[failing_model, incremental.CANDLES])
    assert [r.status for r in exc_info.value.results] == [
        Status.OK,
        Status.ERROR,
        Status.OK,
    ]
    assert "missing" in str(exc_info.value.__cause__)


def test_bootstrap_handles_empty_bronze_and_preserves_bronze_files(spark, lake):
    catalog.bootstrap(lake, "market")
    assert (
        spark.table("market.staging").isEmpty()
        and spark.table("market.gold_ohlc").isEmpty()
    )
    files = {
        write_bronze_file(lake, ("XBTUSD", 0, 100)),
        write_bronze_file(lake, ("XBTUSD", 1500, 101)),
    }
    assert spark.table("market.staging").count() == 2
    catalog.bootstrap(lake, "market")
    for name in ("bronze", "staging", "silver_prices", "gold_ohlc"):
        assert spark.table(f"market.{name}").count() == 2
    assert {
        path for path in Path(lake.bronze_dir).rglob("*") if path.is_file()
    } == files


def test_incremental_refresh_matches_full_build_with_sufficient_lateness(
    spark, odd_capture, lake
):
    raw_ticks = read_raw_ticks(spark, odd_capture)
    silver = lake.table(layouts.SILVER)
    settings = Settings(refresh=RefreshSettings(lateness_minutes=8 * 24 * 60))
    for run in replay.iter_runs(raw_ticks, "arrived_at"):
        incremental.update_silver(silver, run.new, settings)
        incremental.CANDLES.update(lake.table(layouts.CANDLES), silver.read(), settings)
    assert_rows_equal(silver.read(), to_silver(raw_ticks))
    assert_rows_equal(lake.table(layouts.CANDLES).read(), candles(silver.read()))


def test_linked_runs_with_full_lookback_match_full_build(spark, odd_capture, tmp_path):
    ticks = read_deduplicated_ticks(spark, odd_capture)
    silver, alerts = (
        Table(spark, str(tmp_path), layout)
        for layout in (layouts.SILVER, layouts.ALERTS)
    )
    settings = Settings(refresh=RefreshSettings(link_runs=True, full_lookback=True))
    for run in replay.iter_runs(ticks, "ingested_at"):
        incremental.update_silver(silver, run.visible, settings)
        incremental.ALERTS.update(alerts, silver.read(), settings)
    assert_rows_equal(silver.read(), to_silver(ticks))
    assert_rows_equal(alerts.read(), price_alerts(ticks))


def test_price_index_update_does_not_rewrite_old_partitions(spark, odd_capture, lake):
    ticks = read_deduplicated_ticks(spark, odd_capture)
    table = lake.table(layouts.PRICE_INDEX)
    first_day_files = []
    for run in replay.iter_runs(
        ticks,
        "ingested_at",
        [make_timestamp(2880.2), make_timestamp(5760), make_timestamp(6500)],
    ):
        incremental.PRICE_INDEX.update(table, run.visible)
        assert_rows_equal(table.read(), price_index(run.visible))
        first_day_files.append(list_data_files(f"{table.path}/event_date=2026-03-01"))
    assert first_day_files[0] and first_day_files[0] == first_day_files[-1]


@pytest.mark.parametrize(
    "model", incremental.KEYED_MODELS, ids=lambda model: model.layout.name
)
def test_backfill_reads_ticks_from_adjacent_dates(spark, odd_capture, model):
    ticks = read_deduplicated_ticks(spark, odd_capture)
    day = date(2026, 3, 2)
    settings = Settings(candles=CandleSettings(interval_minutes=7))
    table = replay.create_temp_table(
        model.compute(ticks.filter("pair = 'ETHUSD'"), settings), model.layout
    )
    next_day_files = list_data_files(f"{table.path}/event_date=2026-03-03")
    model.backfill(table, ticks, day, day, settings)
    expected = model.compute(ticks, settings).filter(
        f"pair = 'ETHUSD' OR event_date = '{day}'"
    )
    assert_rows_equal(table.read(), expected)
    assert next_day_files and next_day_files <= list_data_files(table.path)


def test_late_merge_rewrites_only_partitions_with_updated_ticks(spark, tmp_path):
    table, partition_ends = (
        Table(spark, str(tmp_path), layout)
        for layout in (late.LINKED_TICKS, late.PARTITION_ENDS)
    )

    def merge_and_get_rewritten_partitions(run_no: int, *hours: float) -> set[str]:
        files_before = list_data_files(table.path)
        ticks = [("A", make_timestamp(hours=hour), 1.0) for hour in hours]
        incoming_ticks = create_df(
            spark, ticks, "pair string, ingested_at timestamp, price double"
        )
        late.merge_late_ticks(
            table, partition_ends, distinct_ticks(incoming_ticks), run_no
        )
        return {
            str(file.parent)[-12:]
            for file in files_before - list_data_files(table.path)
        }

    merge_and_get_rewritten_partitions(1, 0, 4, 8, 100)
    assert merge_and_get_rewritten_partitions(2, 101, 130) == set()
    assert merge_and_get_rewritten_partitions(3, 3.5) == {"01/period=03"}
    assert merge_and_get_rewritten_partitions(4, 30) == {"05/period=03"}
    assert merge_and_get_rewritten_partitions(5, 30, 4) == set()
    audit_rows = collect(
        table.read().select("ingested_at", "inserted_run", "updated_run")
    )
    assert [row[1] for row in audit_rows] == [1, 3, 1, 1, 4, 1, 2, 2]
    assert [row[2] for row in audit_rows] == [1, 3, 3, 1, 4, 4, 2, 2]


def test_late_tick_does_not_relink_other_pairs(spark, tmp_path):
    table, partition_ends = (
        Table(spark, str(tmp_path), layout)
        for layout in (late.LINKED_TICKS, late.PARTITION_ENDS)
    )
    batches = [
        [
            ("A", make_timestamp(300)),
            ("B", make_timestamp(0)),
            ("B", make_timestamp(300)),
        ],
        [("A", make_timestamp(299))],
    ]
    for run_no, ticks in enumerate(batches, start=1):
        incoming_ticks = create_df(
            spark, ticks, "pair string, ingested_at timestamp, price double"
        )
        late.merge_late_ticks(
            table, partition_ends, distinct_ticks(incoming_ticks), run_no
        )
    other_pair_links = (
        table.read().filter("pair = 'B'").select("previous_ingested_at", "updated_run")
    )
    assert collect(other_pair_links) == [(None, 1), (make_timestamp(0), 1)]


def test_retry_relinks_next_tick_when_crash_follows_partition_ends_write(
    spark, tmp_path
):
    table, partition_ends = (
        Table(spark, str(tmp_path), layout)
        for layout in (late.LINKED_TICKS, late.PARTITION_ENDS)
    )
    late.merge_late_ticks(
        table, partition_ends, make_hourly_ticks(spark, ("A", 0), ("A", 50)), 1
    )
    late_tick = make_hourly_ticks(spark, ("A", 10))
    with patch.object(table, "change", side_effect=SimulatedWriterCrash), pytest.raises(
        SimulatedWriterCrash
    ):
        late.merge_late_ticks(table, partition_ends, late_tick, 2)
    late.merge_late_ticks(table, partition_ends, late_tick, 2)
    links = table.read().select("ingested_at", "previous_ingested_at")
    assert collect(links) == [
        (make_timestamp(0), None),
        (make_timestamp(hours=10), make_timestamp(0)),
        (make_timestamp(hours=50), make_timestamp(hours=10)),
    ]


def corrupt_older_partitions(table: Table) -> None:
    latest_date = table.partitions()[-1][:10]
    older_files = [
        file for file in list_data_files(table.path) if latest_date not in str(file)
    ]
    assert older_files
    for file in older_files:
        file.write_text("deliberately corrupted for this test")


def test_late_merge_links_inactive_pair_without_reading_old_partition_ends(
    spark, tmp_path
):
    table, partition_ends = (
        Table(spark, str(tmp_path), layout)
        for layout in (late.LINKED_TICKS, late.PARTITION_ENDS)
    )
    late.merge_late_ticks(
        table,
        partition_ends,
        make_hourly_ticks(spark, ("A", 0), ("B", 50), ("B", 75)),
        1,
    )
    late.merge_late_ticks(table, partition_ends, make_hourly_ticks(spark, ("A", 30)), 2)
    for target_table in (table, partition_ends):
        corrupt_older_partitions(target_table)
    late.merge_late_ticks(
        table,
        partition_ends,
        make_hourly_ticks(spark, ("A", 99), ("B", 99), ("C", 99)),
        3,
    )
    links = table.read(["2026-03-05"]).select("pair", "previous_ingested_at")
    assert collect(links) == [
        ("A", make_timestamp(hours=30)),
        ("B", make_timestamp(hours=75)),
        ("C", None),
    ]


def test_silver_links_inactive_pair_using_only_latest_summary(spark, lake):
    silver = lake.table(layouts.SILVER)
    refresh_settings = RefreshSettings(lateness_minutes=60)

    def ingest_ticks(*ticks: tuple[str, float]) -> None:
        empty_df = create_empty_dataframe(spark, layouts.SILVER.schema)
        staged = make_hourly_ticks(spark, *ticks).unionByName(
            empty_df, allowMissingColumns=True
        )
        incremental.update_silver(silver, staged, Settings(refresh=refresh_settings))

    ingest_ticks(("A", 2), ("B", 30))
    ingest_ticks(("B", 54))
    ingest_ticks(("B", 55))
    for target_table in (silver, lake.table(layouts.SILVER_DAY_ENDS)):
        corrupt_older_partitions(target_table)
    ingest_ticks(("A", 56))
    latest_ticks = silver.read(["2026-03-03"]).filter("pair = 'A'")
    assert collect(latest_ticks.select("previous_ingested_at")) == [
        (make_timestamp(hours=2),)
    ]


def test_compaction_preserves_all_lines_and_overwrites_previous_output(
    spark, odd_capture, tmp_path
):
    lines = read_finished_lines(spark, odd_capture)
    small_file_stats = compact(lines, str(tmp_path), file_bytes=20_000).collect()
    large_file_stats = compact(lines, str(tmp_path)).collect()
    assert all(day.files_after <= day.files_before for day in small_file_stats)
    assert (
        max(day.files_after for day in small_file_stats)
        > max(day.files_after for day in large_file_stats)
        == 1
    )
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).select("line"), lines.select("line")
    )
    expected_sql = """
        SELECT flushed_at::DATE, count(DISTINCT file_path), count(*), count(DISTINCT line),
               sum(strlen(line)), 1
        FROM bronze_lines WHERE ends_with(file_path, '.jsonl') GROUP BY 1"""
    assert_rows_equal(large_file_stats, run_sql(expected_sql, odd_capture))
