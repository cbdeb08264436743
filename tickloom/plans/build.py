"""Build silver and all gold tables from bronze files, with data quality tests between layers."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from enum import StrEnum

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import layouts
from tickloom.functions.times import midnight, utc_date
from tickloom.models.messages import bronze_rows
from tickloom.models.silver import last_ticks, with_gaps
from tickloom.models.staging import stage
from tickloom.plans.incremental import (
    GOLD_MODELS,
    GoldModel,
    KeyedModel,
    Ticks,
    update_silver,
)
from tickloom.quality.column_tests import (
    ColumnTest,
    collect_test_failures,
    silver_tests,
    with_failures,
)
from tickloom.session import checkpoint, session_settings
from tickloom.settings import Settings
from tickloom.sources import filesystem
from tickloom.sources.bronze import SCAN_SETTINGS, list_changed_folders, read_lines
from tickloom.sources.table import WRITE_SETTINGS, Layout, Table, create_empty_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lakehouse:
    """Locations of the bronze files and the tables built from them."""

    spark: SparkSession
    bronze_dir: str
    tables_dir: str

    def table(self, layout: Layout) -> Table:
        return Table(self.spark, self.tables_dir, layout)


class Status(StrEnum):
    """OK: written and tested. FAILED: written, but a test failed. ERROR: the job raised."""

    OK = "OK"
    FAILED = "FAILED"
    ERROR = "ERROR"
    SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class ModelResult:
    """The build result for one table."""

    layout: Layout
    status: Status
    failed_tests: tuple[str, ...] = ()
    error: BaseException | None = None
    tested_until: datetime | None = None

    def __str__(self) -> str:
        return " ".join([self.layout.name, self.status, *self.failed_tests])


class BuildError(RuntimeError):
    """Raised when any table in a run is not OK. ``results`` covers all tables."""

    def __init__(self, results: Sequence[ModelResult]) -> None:
        super().__init__(
            "; ".join(str(result) for result in results if result.status != Status.OK)
        )
        self.results = list(results)


@dataclass
class _BuildCheckpoint:
    """Saved state for incremental runs. Without it, all folders are listed and all dates tested.

    ``folders`` holds the fully loaded bronze folders, and ``tested_until`` holds each table's
    high-water mark as of its last passing test run.
    """

    folders: dict[str, int] = field(default_factory=dict)
    tested_until: dict[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, lake: Lakehouse) -> _BuildCheckpoint:
        saved = filesystem.read_line(lake.spark, f"{lake.tables_dir}/_progress")
        return cls(**json.loads(saved or "{}"))

    def save(self, lake: Lakehouse) -> None:
        filesystem.write_line(
            lake.spark, f"{lake.tables_dir}/_progress", json.dumps(asdict(self))
        )

    def mark(self, layout: Layout) -> datetime | None:
        watermark = self.tested_until.get(layout.name)
        return datetime.fromisoformat(watermark) if watermark else None


def refresh(
    lake: Lakehouse,
    settings: Settings = Settings(),
    listed_pairs: DataFrame | None = None,
    *,
    full_refresh: bool = False,
    models: Sequence[GoldModel] = GOLD_MODELS,
) -> list[ModelResult]:
    """Refresh the silver and gold tables. A scheduler calls this every five minutes.

    Each bronze file is read once, regardless of folder or timestamp. Missing tables are created and
    existing ones resume from their own high-water marks; ``full_refresh`` rebuilds all of them.
    With ``listed_pairs``, ticks with an unlisted pair or no price are quarantined. Otherwise they
    are loaded into silver and fail its tests until ``recover`` quarantines them.

    Gold is built from the persisted silver table, and only if silver passes its tests. Gold tables
    are independent, so they are built concurrently and one failure does not stop the others.
    Raises ``BuildError`` unless every table is OK.
    """
    silver = lake.table(layouts.SILVER)
    manifest = lake.table(layouts.LOADED_FILES)
    with _concurrent_submitter(lake, settings) as submit:
        silver.settle()
        if full_refresh or not silver.partitions():
            _BuildCheckpoint().save(lake)
            manifest.clear()
        progress = _BuildCheckpoint.load(lake)
        paths, progress.folders = list_changed_folders(
            lake.spark, lake.bronze_dir, progress.folders
        )
        staged = _stage_files(lake, paths, settings, listed_pairs)
        quarantine_future = submit(
            _write_quarantine, lake, staged.filter("reason IS NOT NULL"), full_refresh
        )
        update_silver(silver, staged.filter("reason IS NULL"), settings, full_refresh)
        quarantine_future.result()

        loaded_files = staged.select("file_path", "flushed_at").distinct()
        manifest_future = submit(
            manifest.append,
            loaded_files.withColumn("flush_date", utc_date("flushed_at")),
        )
        results = _build_gold(
            lake, settings, listed_pairs, progress, models, full_refresh, submit
        )
        manifest_future.result()
    return _finalize_build(lake, progress, results)


def recover(
    lake: Lakehouse,
    settings: Settings = Settings(),
    listed_pairs: DataFrame | None = None,
) -> list[ModelResult]:
    """Recover a build blocked by failing silver tests, without rereading bronze.

    Invalid rows are quarantined with their failed tests as the ``reason``, and subsequent ticks are
    relinked to their new predecessors. Other partitions are not rewritten. Silver is then retested
    and gold is rebuilt. Raises ``BuildError`` unless every table is OK.
    """
    silver = lake.table(layouts.SILVER)
    key_cols = list(layouts.TICK_KEY)
    with _concurrent_submitter(lake, settings) as submit:
        silver.settle()
        tests = silver_tests(settings.quality, listed_pairs)
        invalid = checkpoint(
            with_failures(silver.read(), tests, "reason").filter("reason <> ''")
        )
        successors = silver.read().join(
            invalid.selectExpr("pair", "ingested_at AS previous_ingested_at"),
            ["pair", "previous_ingested_at"],
            "left_semi",
        )
        if affected_dates := silver.partitions_of(
            invalid.drop("reason").unionByName(successors)
        ):
            empty_df = create_empty_dataframe(lake.spark, layouts.QUARANTINE.schema)
            rejected = invalid.withColumn("file_path", F.lit(silver.layout.name))
            _write_quarantine(
                lake, rejected.unionByName(empty_df, allowMissingColumns=True), False
            )
            eod_snapshots = lake.table(layouts.SILVER_DAY_ENDS)
            eod_snapshots.clear(
                [day for day in eod_snapshots.partitions() if day >= affected_dates[0]]
            )
            boundary_ticks = last_ticks(
                silver.read().filter(~silver.is_in(affected_dates)), "event_date"
            )
            valid = silver.read(affected_dates).join(invalid, key_cols, "left_anti")
            relinked = with_gaps(
                valid.unionByName(boundary_ticks, allowMissingColumns=True)
            )
            silver.overwrite(relinked, affected_dates)
        progress = _BuildCheckpoint(folders=_BuildCheckpoint.load(lake).folders)
        results = _build_gold(
            lake, settings, listed_pairs, progress, GOLD_MODELS, True, submit
        )
    return _finalize_build(lake, progress, results)


def build_model(
    model: GoldModel,
    table: Table,
    ticks: Ticks,
    settings: Settings,
    full_refresh: bool = False,
    tested_until: datetime | None = None,
) -> ModelResult:
    """Update one gold table and test the partitions that may have changed since it last passed."""
    model.update(table, ticks, settings, full_refresh)
    oldest_change = tested_until and model.oldest_change(settings, tested_until)
    return run_tests(table, model.tests(settings), oldest_change)


def backfill(
    model: KeyedModel,
    table: Table,
    ticks: Ticks,
    start_date: date,
    end_date: date,
    settings: Settings = Settings(),
) -> None:
    """Recompute an inclusive date range of a gold table. Raises ``BuildError`` if tests fail."""
    model.backfill(table, ticks, start_date, end_date, settings)
    result = run_tests(table, model.tests(settings), midnight(start_date))
    if result.status != Status.OK:
        raise BuildError([result])


def run_tests(
    table: Table, tests: Sequence[ColumnTest], start: datetime | None = None
) -> ModelResult:
    """Test the whole table, or only the partitions from the date of ``start`` onward."""
    if not tests:
        return ModelResult(table.layout, Status.OK)
    df = table.read(start and table.partitions_since(start))
    failed_tests, watermark = collect_test_failures(df, tests, table.layout.time)
    if failed_tests:
        return ModelResult(table.layout, Status.FAILED, failed_tests)
    return ModelResult(table.layout, Status.OK, tested_until=watermark)


@contextmanager
def _concurrent_submitter(
    lake: Lakehouse, settings: Settings
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits jobs to a thread pool."""
    pool = ThreadPoolExecutor(settings.refresh.threads)

    def submit(job: Callable, *args: object) -> Future:
        return pool.submit(inheritable_thread_target(lake.spark)(job), *args)

    # Apply the settings once for the whole pool so that one thread cannot reset them for another.
    with session_settings(lake.spark, WRITE_SETTINGS), pool:
        yield submit


def _build_gold(
    lake: Lakehouse,
    settings: Settings,
    listed_pairs: DataFrame | None,
    progress: _BuildCheckpoint,
    models: Sequence[GoldModel],
    full_refresh: bool,
    submit: Callable[..., Future],
) -> list[ModelResult]:
    """Test silver and, if it passes, update the gold tables from it."""
    silver = lake.table(layouts.SILVER)
    watermark = progress.mark(layouts.SILVER)
    tests = silver_tests(settings.quality, listed_pairs)
    silver_result = run_tests(
        silver, tests, watermark and watermark - settings.refresh.lateness
    )
    if silver_result.status != Status.OK:
        return [
            silver_result,
            *(ModelResult(model.layout, Status.SKIPPED) for model in models),
        ]

    def build(model: GoldModel) -> ModelResult:
        table = lake.table(model.layout)
        tested_until = progress.mark(model.layout)
        return build_model(model, table, silver, settings, full_refresh, tested_until)

    futures = [submit(build, model) for model in models]
    return [
        silver_result,
        *(
            _get_model_result(model.layout, future)
            for model, future in zip(models, futures, strict=True)
        ),
    ]


def _finalize_build(
    lake: Lakehouse, progress: _BuildCheckpoint, results: list[ModelResult]
) -> list[ModelResult]:
    for result in results:
        if result.tested_until:
            progress.tested_until[result.layout.name] = result.tested_until.isoformat()
    progress.save(lake)
    log.info("build finished: %s", "; ".join(map(str, results)))
    if any(result.status != Status.OK for result in results):
        raise BuildError(results) from next((r.error for r in results if r.error), None)
    return results


def _stage_files(
    lake: Lakehouse,
    paths: list[str],
    settings: Settings,
    listed_pairs: DataFrame | None,
) -> DataFrame:
    """Parse and checkpoint ticks from new files, setting ``reason`` on rows to quarantine."""
    lines = read_lines(
        lake.spark, paths, settings.bronze.file_pattern, _list_loaded_files(lake, paths)
    )
    lineage_cols = ("file_path", "flushed_at")
    staged = stage(
        bronze_rows(lines, *lineage_cols),
        *lineage_cols,
        strict=settings.quality.strict_casts,
    )
    reason = "string(NULL)"
    if listed_pairs is not None:
        staged = staged.join(
            listed_pairs.selectExpr("pair", "true AS listed"), "pair", "left"
        )
        reason = """
            CASE WHEN price IS NULL THEN 'NO_PRICE' WHEN listed IS NULL THEN 'UNLISTED_PAIR' END"""
    with session_settings(lake.spark, SCAN_SETTINGS):
        return checkpoint(staged.withColumn("reason", F.expr(reason)))


def _list_loaded_files(lake: Lakehouse, paths: list[str]) -> list[str]:
    """List files already loaded from ``paths``. The result is no larger than Spark's listing."""
    manifest = lake.table(layouts.LOADED_FILES)
    if not (paths and manifest.partitions()):
        return []
    path_patterns = (re.escape(path.removeprefix(lake.bronze_dir)) for path in paths)
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    loaded_files = (
        manifest.read()
        .filter(decoded_path.rlike("|".join(path_patterns)))
        .select("file_path")
    )
    return loaded_files.toArrow()["file_path"].to_pylist()


def _write_quarantine(lake: Lakehouse, rejected: DataFrame, full_refresh: bool) -> None:
    table = lake.table(layouts.QUARANTINE)
    if full_refresh:
        table.overwrite(rejected)
    else:
        table.insert_missing(rejected)


def _get_model_result(layout: Layout, future: Future) -> ModelResult:
    error = future.exception()
    return (
        future.result()
        if error is None
        else ModelResult(layout, Status.ERROR, error=error)
    )
