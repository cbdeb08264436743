"""Batch jobs replayed against the captured data in ``data_dir``.

Each query starts with an empty workspace in the shared folder. Queries that simulate a recurring
job run it once per arrival cutoff in ``cuts``, then once more on all the data.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import layouts, replay
from tickloom.functions.times import MINUTE, elapsed
from tickloom.models.alerts import price_alerts
from tickloom.models.candles import candles
from tickloom.models.silver import distinct_ticks
from tickloom.operators.lookup import lookup_table
from tickloom.plans import catalog, incremental, late
from tickloom.plans.build import (
    BuildError,
    Lakehouse,
    ModelResult,
    Status,
    backfill,
    build_model,
    recover,
    refresh,
)
from tickloom.plans.compaction import compact
from tickloom.plans.drills import interrupt_and_retry
from tickloom.plans.incremental import GOLD_MODELS, GoldModel
from tickloom.plans.publish import publish_responses
from tickloom.plans.reconciliation import control_totals, measure_drift, pair_funnel
from tickloom.replay import CUTS, RESTORED_FILES_SETTINGS
from tickloom.session import new_workspace
from tickloom.settings import BronzeSettings, QualitySettings, RefreshSettings, Settings
from tickloom.sources.captures import (
    read_capture,
    read_raw_ticks,
    read_finished_lines,
    read_deduplicated_ticks,
)
from tickloom.sources.table import Table
from tickloom.sources.topic import FolderTopic
from tickloom.streaming.landing import start_landing

log = logging.getLogger(__name__)

Cuts = Sequence[datetime]

_REFRESHED_TABLES = (layouts.SILVER, *(model.layout for model in GOLD_MODELS))


def _empty_lakehouse(spark: SparkSession) -> Lakehouse:
    workspace = new_workspace(spark)
    return Lakehouse(spark, f"{workspace}/bronze", f"{workspace}/tables")


def _restored_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = _empty_lakehouse(spark)
    replay.restore_bronze_files(
        read_capture(spark, data_dir, "bronze_lines"), lake.bronze_dir
    )
    return lake


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid responses and read the messages back, with their pair, time and ask."""
    topic = FolderTopic(new_workspace(spark))
    publish_responses(read_capture(spark, data_dir, "ticker_responses"), topic)
    schema = "pair string, data struct<a: array<string>>, ingestion_time string"
    return (
        topic.read(spark)
        .select("payload", F.from_json("payload", schema).alias("sent"))
        .selectExpr(
            "sent.pair",
            "sent.ingestion_time",
            "get(sent.data.a, 0) AS ask_text",
            "payload AS message",
        )
    )


def compact_bronze_files(
    spark: SparkSession,
    data_dir: str,
    file_bytes: int = BronzeSettings.compacted_file_bytes,
) -> DataFrame:
    """Compact the bronze files into a few per day and report their line counts."""
    return compact(
        read_finished_lines(spark, data_dir), new_workspace(spark), file_bytes
    )


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quarantine, silver and gold from bronze and return each table's daily totals."""
    lake = _restored_lakehouse(spark, data_dir)
    listed_pairs = read_capture(spark, data_dir, "listed_pairs")
    refresh(lake, RESTORED_FILES_SETTINGS, listed_pairs, full_refresh=True)
    return control_totals(lake, catalog.TABLES, "event_date")


def _build_with_test_gate(
    lake: Lakehouse, settings: Settings = RESTORED_FILES_SETTINGS
) -> list[ModelResult]:
    try:
        return refresh(lake, settings, full_refresh=True)
    except BuildError as error:
        if any(result.status == Status.ERROR for result in error.results):
            raise
        log.warning("the tests stopped the build: %s", error)
        return error.results


def build_test_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build without a quarantine, so that the column tests determine whether gold is built."""
    lake = _restored_lakehouse(spark, data_dir)
    results = _build_with_test_gate(lake)

    def summarize_result(result: ModelResult) -> DataFrame:
        was_built = F.lit(result.status != Status.SKIPPED)
        df = lake.table(result.layout).read()
        return df.select(
            F.lit(result.layout.name).alias("model"),
            F.lit(result.status.value).alias("status"),
            F.when(was_built, F.count("*")).alias("row_count"),
            F.when(was_built, len(result.failed_tests)).alias("failed_tests"),
        )

    return reduce(DataFrame.unionByName, map(summarize_result, results))


def gate_failure_recovery(
    spark: SparkSession,
    data_dir: str,
    accepted_pairs: Sequence[str] = QualitySettings.accepted_pairs,
) -> DataFrame:
    """Quarantine the rows that fail a build's tests, resume, and report each table's status."""
    settings = replace(
        RESTORED_FILES_SETTINGS,
        quality=QualitySettings(accepted_pairs=(*accepted_pairs,)),
    )
    lake = _restored_lakehouse(spark, data_dir)

    def get_status(results: list[ModelResult]) -> Column:
        names = [r.layout.name for r in results]
        statuses = [r.status.value for r in results]
        return F.map_from_arrays(F.lit(names), F.lit(statuses))[F.col("model")]

    first_status = get_status(_build_with_test_gate(lake, settings))
    final_status = get_status(recover(lake, settings))
    return control_totals(lake, catalog.TABLES, with_details=True).select(
        "model",
        first_status.alias("first_status"),
        final_status.alias("final_status"),
        "row_count",
        "value_sum",
        F.when(F.col("model") == layouts.SILVER.name, F.col("detail_sum")).alias(
            "gap_seconds"
        ),
    )


def catalog_follows_files(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS
) -> DataFrame:
    """Register bronze and staging once, then query them by name as files land and expire."""
    lake = _empty_lakehouse(spark)
    database = f"ticks_{uuid.uuid4().hex}"
    catalog.register_sources(lake, database, RESTORED_FILES_SETTINGS)
    lines = read_capture(spark, data_dir, "bronze_lines")
    open_times = lines.groupBy("file_path").agg(F.min("flushed_at").alias("opened_at"))
    timestamped_lines = lines.join(lookup_table(open_times), "file_path")
    early_lines, middle_lines, recent_lines = (
        run.new for run in replay.iter_runs(timestamped_lines, "opened_at", cuts)
    )
    history = replay.SnapshotHistory("step_no")

    def summarize_table(name: str, time_col: str, price_sum_expr: str) -> DataFrame:
        return spark.table(catalog.sql_name(database, name)).selectExpr(
            f"'{name}' AS object_name",
            "count(*) AS row_count",
            "count(DISTINCT pair) AS pair_count",
            f"min({time_col}) AS first_time",
            f"max({time_col}) AS last_time",
            f"double({price_sum_expr}) AS price_sum",
        )

    def record_snapshot() -> None:
        staging = summarize_table("staging", "ingested_at", "coalesce(sum(price), 0)")
        history.record(
            summarize_table("bronze", "ingestion_time", "NULL").union(staging)
        )

    record_snapshot()
    replay.restore_bronze_files(middle_lines, lake.bronze_dir)
    record_snapshot()
    replay.restore_bronze_files(recent_lines, lake.bronze_dir)
    with replay.bronze_files_for_a_while(early_lines, lake.bronze_dir):
        record_snapshot()
    record_snapshot()
    return history.rows()


def bootstrap_lakehouse(
    spark: SparkSession, data_dir: str, database: str = ""
) -> DataFrame:
    """Bootstrap a new database twice, reporting whether each object existed and its row count."""
    database = database or f"ticks_{uuid.uuid4().hex}"
    lake = _restored_lakehouse(spark, data_dir)
    listed_pairs = read_capture(spark, data_dir, "listed_pairs")
    history = replay.SnapshotHistory("call_no")
    for _ in range(2):
        existing_objects = catalog.object_kinds(spark, database)
        catalog.bootstrap(lake, database, RESTORED_FILES_SETTINGS, listed_pairs)
        summaries = (
            spark.table(catalog.sql_name(database, name)).select(
                F.lit(name).alias("object_name"),
                F.lit(kind).alias("kind"),
                F.lit(name in existing_objects).alias("existed_before"),
                F.count("*").alias("row_count"),
            )
            for name, kind in catalog.object_kinds(spark, database).items()
        )
        history.record(reduce(DataFrame.unionByName, summaries))
    return history.rows()


def _replay_refreshes(
    spark: SparkSession,
    data_dir: str,
    cuts: Cuts,
    models_by_run: Mapping[int, list[GoldModel]],
) -> DataFrame:
    """Refresh as the files arrive. Build errors are tolerated only for ``models_by_run`` runs."""
    lake = _empty_lakehouse(spark)
    listed_pairs = read_capture(spark, data_dir, "listed_pairs")
    history = replay.SnapshotHistory()
    for run in replay.iter_runs(
        read_capture(spark, data_dir, "bronze_lines"), "flushed_at", cuts
    ):
        replay.restore_bronze_files(run.new, lake.bronze_dir)
        try:
            refresh(
                lake,
                RESTORED_FILES_SETTINGS,
                listed_pairs,
                models=models_by_run.get(run.number, GOLD_MODELS),
            )
        except BuildError as error:
            if run.number not in models_by_run:
                raise
            log.warning("run %d failed: %s", run.number, error)
        history.record(control_totals(lake, _REFRESHED_TABLES))
    return history.rows()


def scheduled_refresh(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS
) -> DataFrame:
    """Run the scheduled refresh as bronze files arrive and return each table's totals per run."""
    return _replay_refreshes(spark, data_dir, cuts, {})


def refresh_with_lateness(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS, lateness_minutes: int = 60
) -> DataFrame:
    """Refresh with an allowed lateness, keeping results consistent across run boundaries.

    Returns each table's daily totals after each run.
    """
    settings = replace(
        RESTORED_FILES_SETTINGS, refresh=RefreshSettings(lateness_minutes)
    )
    lake = _empty_lakehouse(spark)
    history = replay.SnapshotHistory()
    for run in replay.iter_runs(
        read_capture(spark, data_dir, "bronze_lines"), "flushed_at", cuts
    ):
        replay.restore_bronze_files(run.new, lake.bronze_dir)
        refresh(lake, settings, read_capture(spark, data_dir, "listed_pairs"))
        history.record(
            control_totals(lake, _REFRESHED_TABLES, "event_date", with_details=True)
        )
    return history.rows()


def atomic_merge_recovery(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS
) -> DataFrame:
    """Inject failures into merge commits, then retry the merges.

    Returns each date's state before the merge, after the failure and after the retry.
    """
    lake = _empty_lakehouse(spark)
    history = replay.SnapshotHistory()

    def run_recovery_drill(run: replay.Run) -> DataFrame:
        merges = {
            layouts.SILVER: lambda table: incremental.update_silver(table, run.visible),
            layouts.ALERTS: lambda table: late.apply_changes(
                table, late.alert_changes(table, run.visible, run.new)
            ),
        }
        reports = (
            interrupt_and_retry(lake, layout, merge, dies=run.number > 1)
            for layout, merge in merges.items()
        )
        return reduce(DataFrame.unionByName, reports)

    for run in replay.iter_runs(read_raw_ticks(spark, data_dir), "arrived_at", cuts):
        history.record(run_recovery_drill(run))
    return history.rows()


def refresh_resume_after_failure(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS, failing_run: int = 2
) -> DataFrame:
    """Fail one run after silver and the candles are built, and let the next run catch up."""

    def inject_failure(model: GoldModel) -> GoldModel:
        def compute(ticks: DataFrame, settings: Settings) -> DataFrame:
            failing_df = spark.range(1).filter(
                "raise_error(concat('recovery drill ', id)) IS NULL"
            )
            return model.compute(ticks, settings).unionByName(
                failing_df, allowMissingColumns=True
            )

        return GoldModel(layout=model.layout, compute=compute)

    models = [
        model if model is incremental.CANDLES else inject_failure(model)
        for model in GOLD_MODELS
    ]
    return _replay_refreshes(spark, data_dir, cuts, {failing_run: models})


def responses_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, land and build end to end, and return each pair's row count at every stage."""
    responses = read_capture(spark, data_dir, "ticker_responses")
    topic = FolderTopic(new_workspace(spark))
    lake = _empty_lakehouse(spark)
    publish_responses(responses, topic)
    checkpoint_dir = new_workspace(spark)
    landing_query = start_landing(
        topic.stream(spark), lake.bronze_dir, checkpoint_dir, replay.UNTIL_IDLE
    )
    landing_query.awaitTermination()
    refresh(
        lake,
        listed_pairs=read_capture(spark, data_dir, "listed_pairs"),
        full_refresh=True,
    )
    return pair_funnel(responses, lake)


def silver_incremental(
    spark: SparkSession,
    data_dir: str,
    cuts: Cuts = CUTS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build silver incrementally, loading only ticks past its high-water mark in each run."""
    table = Table(spark, new_workspace(spark), layouts.SILVER)
    for run in replay.iter_runs(read_raw_ticks(spark, data_dir), "arrived_at", cuts):
        incremental.update_silver(table, run.visible, settings)
    return table.read()


def _replay_model(
    spark: SparkSession, data_dir: str, model: GoldModel, cuts: Cuts, settings: Settings
) -> Table:
    table = Table(spark, new_workspace(spark), model.layout)
    result = ModelResult(model.layout, Status.SKIPPED)
    for run in replay.iter_runs(read_raw_ticks(spark, data_dir), "arrived_at", cuts):
        ticks = distinct_ticks(run.visible)
        result = build_model(
            model, table, ticks, settings, tested_until=result.tested_until
        )
        if result.status != Status.OK:
            raise BuildError([result])
    return table


def ohlc_incremental(
    spark: SparkSession,
    data_dir: str,
    cuts: Cuts = CUTS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build candles incrementally, recomputing and merging only the latest windows in each run."""
    return _replay_model(spark, data_dir, incremental.CANDLES, cuts, settings).read()


def alerts_incremental(
    spark: SparkSession,
    data_dir: str,
    cuts: Cuts = CUTS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build alerts incrementally, starting each run shortly before the latest stored alert."""
    return _replay_model(spark, data_dir, incremental.ALERTS, cuts, settings).read()


def vwap_incremental(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS
) -> DataFrame:
    """Build the VWAP deviation table incrementally, adding only ticks past its high-water mark."""
    return _replay_model(
        spark, data_dir, incremental.VWAP_DEVIATION, cuts, Settings()
    ).read()


def incremental_drift(
    spark: SparkSession,
    data_dir: str,
    cuts: Cuts = CUTS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report, per date, how incremental candles and alerts have drifted from a full rebuild."""
    ticks = read_deduplicated_ticks(spark, data_dir)
    reports = (
        measure_drift(
            _replay_model(spark, data_dir, model, cuts, settings),
            model.compute(ticks, settings),
        )
        for model in (incremental.CANDLES, incremental.ALERTS)
    )
    return reduce(DataFrame.unionByName, reports)


def price_index_refresh(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS
) -> DataFrame:
    """Return a snapshot of the price index after each run.

    Every run is a full refresh, because one late tick can change every row.
    """
    table = Table(spark, new_workspace(spark), layouts.PRICE_INDEX)
    history = replay.SnapshotHistory()
    for run in replay.iter_runs(read_raw_ticks(spark, data_dir), "arrived_at", cuts):
        incremental.PRICE_INDEX.update(
            table, distinct_ticks(run.visible), full_refresh=True
        )
        history.record(table.read())
    return history.rows()


def ohlc_date_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 2),
    last: date = date(2026, 3, 4),
    timely_minutes: int = 5,
) -> DataFrame:
    """Build candles from on-time ticks, then backfill a date range from all ticks."""
    raw_ticks = read_raw_ticks(spark, data_dir)
    on_time_ticks = raw_ticks.filter(
        elapsed("ingested_at", "arrived_at") <= timely_minutes * MINUTE
    )
    table = replay.create_temp_table(
        candles(distinct_ticks(on_time_ticks)), layouts.CANDLES
    )
    incremental.CANDLES.backfill(
        table, read_deduplicated_ticks(spark, data_dir), first, last
    )
    return table.read()


def alerts_date_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 3),
    last: date = date(2026, 3, 5),
    timely_minutes: int = 5,
) -> DataFrame:
    """Build alerts from on-time ticks, then backfill a date range from all ticks."""
    raw_ticks = read_raw_ticks(spark, data_dir)
    on_time_ticks = raw_ticks.filter(
        elapsed("ingested_at", "arrived_at") <= timely_minutes * MINUTE
    )
    table = replay.create_temp_table(
        price_alerts(distinct_ticks(on_time_ticks)), layouts.ALERTS
    )
    backfill(
        incremental.ALERTS, table, read_deduplicated_ticks(spark, data_dir), first, last
    )
    return table.read()


def silver_late_merge(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS
) -> DataFrame:
    """Return ticks and their gaps after runs that merge late ticks and update their successors."""
    workspace = new_workspace(spark)
    table = Table(spark, workspace, late.LINKED_TICKS)
    ends_table = Table(spark, workspace, late.PARTITION_ENDS)
    for run in replay.iter_runs(read_raw_ticks(spark, data_dir), "arrived_at", cuts):
        late.merge_late_ticks(table, ends_table, run.new, run.number)
    return table.read()


def alerts_late_retraction(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS
) -> DataFrame:
    """Return the change log of alerts inserted, updated and deleted as late ticks arrive."""
    workspace = new_workspace(spark)
    alerts = Table(spark, workspace, late.LIVE_ALERTS)
    change_log = Table(spark, workspace, late.ALERT_CHANGES)
    for run in replay.iter_runs(read_raw_ticks(spark, data_dir), "arrived_at", cuts):
        late.reconcile_alerts(alerts, change_log, run.visible, run.new, run.number)
    return change_log.read()


def latest_quote_upsert(
    spark: SparkSession, data_dir: str, cuts: Cuts = CUTS
) -> DataFrame:
    """Return each pair's latest stored quote after each run."""
    table = Table(spark, new_workspace(spark), late.LATEST_QUOTES)
    history = replay.SnapshotHistory()
    for run in replay.iter_runs(read_raw_ticks(spark, data_dir), "arrived_at", cuts):
        late.upsert_latest_quotes(table, run.new, run.number)
        history.record(table.read().drop(table.layout.partition_by))
    return history.rows()
