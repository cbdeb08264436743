"""Command-line entry points for running the jobs from a scheduler or process supervisor."""

from __future__ import annotations

import json
import logging
import tomllib
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom import layouts
from tickloom.functions.times import midnight
from tickloom.plans import catalog
from tickloom.plans.build import BuildError, Lakehouse, backfill, recover, refresh
from tickloom.plans.compaction import compact
from tickloom.plans.incremental import KEYED_MODELS
from tickloom.plans.publish import publish_responses
from tickloom.plans.reconciliation import measure_drift
from tickloom.queries import QUERIES
from tickloom.reports import REPORTS, run_report
from tickloom.session import get_session, session_settings
from tickloom.settings import Settings
from tickloom.sources.bronze import SCAN_SETTINGS, read_lines
from tickloom.sources.captures import SCHEMAS
from tickloom.sources.table import Table
from tickloom.sources.topic import topic_at
from tickloom.streaming.chain import start_pipeline
from tickloom.streaming.jobs import LIVE_JOBS
from tickloom.streaming.landing import (
    DEAD_LETTERS,
    TYPED_TICKS,
    start_landing,
    start_typing,
    extract_valid_ticks,
)

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "responses": {"help": "Parquet table of the poller's responses"},
    "topic": {
        "type": topic_at,
        "help": "kafka://SERVERS/NAME, or a folder that stands in for it",
    },
    "bronze_dir": {"help": "folder of the landed line files"},
    "tables_dir": {"help": "folder of the tables"},
    "target_dir": {"help": "folder of the compacted line files, outside of bronze_dir"},
    "checkpoint_dir": {"help": "folder of this job's saved progress"},
    "data_dir": {"help": "folder of a capture"},
    "first": {"type": date.fromisoformat, "help": "first date, as YYYY-MM-DD"},
    "last": {"type": date.fromisoformat, "help": "last date, included"},
    "job": {"choices": LIVE_JOBS},
    "report": {
        "choices": REPORTS,
        "metavar": "report",
        "help": "one of those listed below",
    },
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of those listed below",
    },
    "--listed-pairs": {
        "help": "Parquet table of pairs; other pairs' ticks go to the quarantine"
    },
    "--database": {"help": "catalog database that names the tables"},
    "database": {"help": "catalog database that names the tables"},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild every table from all files",
    },
    "--until-idle": {
        "action": "store_true",
        "help": "work off what is there, then stop",
    },
    "--set": {
        "action": "append",
        "default": [],
        "help": "an argument in TOML, such as count=5",
    },
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}


def _publish(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Publish valid ticker responses to the topic."""
    publish_responses(
        _read_optional_table(spark, args.responses, "ticker_responses"), args.topic
    )


def _land(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Land raw topic records as line-delimited files partitioned by hour."""
    records = args.topic.stream(spark)
    start_landing(
        records, args.bronze_dir, args.checkpoint_dir, settings.stream
    ).awaitTermination()


def _validate(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Route the topic's records to a typed tick table or a dead-letter table."""
    tables = (
        Table(spark, args.tables_dir, layout) for layout in (TYPED_TICKS, DEAD_LETTERS)
    )
    records = args.topic.stream(spark)
    start_typing(
        records, *tables, args.checkpoint_dir, settings.stream
    ).awaitTermination()


def _stream_model(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Stream updates to one model directly from the topic."""
    job = LIVE_JOBS[args.job]
    ticks = extract_valid_ticks(args.topic.stream(spark))
    job.start(ticks, args.tables_dir, args.checkpoint_dir, settings).awaitTermination()


def _stream_pipeline(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Stream the topic into the silver, candle, alert, deviation and dead-letter tables."""
    records = args.topic.stream(spark)
    start_pipeline(
        records, args.tables_dir, args.checkpoint_dir, settings
    ).awaitTermination()


def _bootstrap(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Create the database and its catalog entries if missing, and run a full build."""
    lake = Lakehouse(spark, args.bronze_dir, args.tables_dir)
    listed_pairs = _read_optional_table(spark, args.listed_pairs, "listed_pairs")
    catalog.bootstrap(lake, args.database, settings, listed_pairs)


def _refresh(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Refresh the silver and gold tables. Schedule this every five minutes."""
    lake = Lakehouse(spark, args.bronze_dir, args.tables_dir)
    listed_pairs = _read_optional_table(spark, args.listed_pairs, "listed_pairs")
    refresh(lake, settings, listed_pairs, full_refresh=args.full_refresh)
    if args.database:
        catalog.register_sources(lake, args.database, settings)
        catalog.register_tables(lake, args.database)


def _recover(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Quarantine silver rows that fail data quality checks, and rebuild gold."""
    listed_pairs = _read_optional_table(spark, args.listed_pairs, "listed_pairs")
    recover(Lakehouse(spark, args.bronze_dir, args.tables_dir), settings, listed_pairs)


def _audit(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Show the dates on which a keyed gold table differs from a recomputation from silver."""
    ticks = Table(spark, args.tables_dir, layouts.SILVER).read()
    for model in KEYED_MODELS:
        drift = measure_drift(
            Table(spark, args.tables_dir, model.layout), model.compute(ticks, settings)
        )
        for row in drift.filter("needs_backfill").orderBy("event_date").collect():
            print(json.dumps(row.asDict(), default=str))


def _backfill(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Recompute the keyed gold tables from silver for a date range."""
    silver = Table(spark, args.tables_dir, layouts.SILVER)
    for model in KEYED_MODELS:
        table = Table(spark, args.tables_dir, model.layout)
        backfill(model, table, silver, args.first, args.last, settings)


def _compact_bronze(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Copy the small bronze files in a date range into a few large files per day."""
    lines = read_lines(spark, args.bronze_dir, settings.bronze.file_pattern)
    lines = lines.filter(lines.flushed_at >= midnight(args.first))
    lines = lines.filter(lines.flushed_at < midnight(args.last) + timedelta(days=1))
    with session_settings(spark, SCAN_SETTINGS):
        compact(lines, args.target_dir, settings.bronze.compacted_file_bytes).show()


def _compact_tables(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Compact the silver and gold partitions in a date range. Stop their writer first."""
    for layout in catalog.TABLES:
        table = Table(spark, args.tables_dir, layout)
        dates = [
            day
            for day in table.partitions()
            if str(args.first) <= day <= str(args.last)
        ]
        streaming_table = Table(spark, args.tables_dir, layouts.live(layout))
        (streaming_table if streaming_table.partitions(dates) else table).compact(dates)


def _report(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Compute a dashboard series, an analysis or a feed audit from the stored tables."""
    options = tomllib.loads("\n".join(args.set))
    if args.listed_pairs:
        options["listed_pairs"] = _read_optional_table(
            spark, args.listed_pairs, "listed_pairs"
        )
    _write_or_show(
        run_report(spark, args.report, args.tables_dir, settings, **options),
        args.output,
    )


def _query(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run a predefined query on a capture. It uses its own defaults, not the settings file."""
    options = tomllib.loads("\n".join(args.set))
    _write_or_show(QUERIES[args.query](spark, args.data_dir, **options), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _read_optional_table(
    spark: SparkSession, path: str | None, table_name: str
) -> DataFrame | None:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path) if path else None


def _format_help_listing(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name:30}{func.__doc__.splitlines()[0]}" for name, func in functions.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom", description="Market-tick analytics on Spark."
    )
    parser.add_argument(
        "--settings", type=Path, help="TOML file that overrides default settings"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str, registry: Mapping | None = None
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=registry and _format_help_listing(registry),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler, until_idle=False)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    stream_args = ("checkpoint_dir", "--until-idle")
    build_args = ("bronze_dir", "tables_dir", "--listed-pairs")
    add_command("publish", _publish, "responses", "topic")
    add_command("land", _land, "topic", "bronze_dir", *stream_args)
    add_command("bootstrap", _bootstrap, *build_args, "database")
    add_command("refresh", _refresh, *build_args, "--database", "--full-refresh")
    add_command("recover", _recover, *build_args)
    add_command("audit", _audit, "tables_dir")
    add_command("backfill", _backfill, "tables_dir", "first", "last")
    add_command(
        "compact-bronze", _compact_bronze, "bronze_dir", "target_dir", "first", "last"
    )
    add_command("compact-tables", _compact_tables, "tables_dir", "first", "last")
    add_command("validate", _validate, "topic", "tables_dir", *stream_args)
    add_command("live", _stream_model, "job", "topic", "tables_dir", *stream_args)
    add_command("live-chain", _stream_pipeline, "topic", "tables_dir", *stream_args)
    result_args = ("--set", "--output")
    add_command(
        "report",
        _report,
        "report",
        "tables_dir",
        "--listed-pairs",
        *result_args,
        registry=REPORTS,
    )
    add_command("query", _query, "query", "data_dir", *result_args, registry=QUERIES)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the build failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    settings = Settings.from_toml(
        args.settings.read_text("utf-8") if args.settings else ""
    )
    if args.until_idle:
        settings = replace(settings, stream=replace(settings.stream, until_idle=True))
    try:
        args.run(spark or get_session(), args, settings)
    except BuildError as exc:
        log.error("the build failed: %s", exc, exc_info=exc.__cause__)
        return 1
    return 0
