"""Ingestion jobs that land the tick topic as raw bronze files or parse it into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.evaluation import evaluate_once
from tickloom.functions.times import format_hour_path, utc_date
from tickloom.layouts import SPARE_FILES, STAGED_COLUMNS
from tickloom.models.messages import BRONZE_COLUMNS, parse_lines
from tickloom.models.staging import IS_COMPLETE, flatten
from tickloom.session import checkpoint
from tickloom.settings import StreamSettings
from tickloom.sources.bronze import HOUR_PARTITION_COLUMNS
from tickloom.sources.table import Layout, Table
from tickloom.streaming.runner import start, start_foreach_batch

IS_TICK = "status IN ('OK', 'NO_PRICE')"

_RECORD_KEY = ("topic_partition", "record_offset")
_RECORD_COLUMNS = "topic_partition bigint, record_offset bigint, appended_at timestamp"

TYPED_TICKS = Layout(
    name="typed_ticks",
    schema=f"{_RECORD_COLUMNS}, {STAGED_COLUMNS}",
    key=_RECORD_KEY,
    time="appended_at",
    spare_files=SPARE_FILES,
)

DEAD_LETTERS = Layout(
    name="dead_letters",
    schema=f"{_RECORD_COLUMNS}, status string, payload string, append_date date",
    key=_RECORD_KEY,
    time="appended_at",
    cluster_by=("status",),
    partition_by="append_date",
    spare_files=SPARE_FILES,
)


def start_landing(
    records: DataFrame,
    bronze_dir: str,
    checkpoint_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Write each raw payload as a line of text to bronze, partitioned by hour.

    The hour comes from the broker timestamp, so a retried batch writes to the same partitions.
    Payloads that are null or contain a line break can't be written as one line and are dropped.
    """
    partition_exprs = (
        f"folders[{i}] AS {name}" for i, name in enumerate(HOUR_PARTITION_COLUMNS)
    )
    writer = (
        records.filter(
            "NOT contains(payload, chr(10)) AND NOT contains(payload, chr(13))"
        )
        .withColumn("folders", F.split(format_hour_path("appended_at"), "/"))
        .selectExpr("payload", *partition_exprs)
        .writeStream.partitionBy(*HOUR_PARTITION_COLUMNS)
    )
    return start(
        writer.format("text").option("path", bronze_dir), checkpoint_dir, settings
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse every record into the staging columns and add a validation ``status``."""
    metadata_cols = (*_RECORD_KEY, "appended_at")
    bronze_df = (
        parse_lines(records.withColumnRenamed("payload", "line"))
        .selectExpr(
            *metadata_cols, "line", "message IS NULL AS malformed", *BRONZE_COLUMNS
        )
        .selectExpr("*", f"{IS_COMPLETE} AS complete")
    )
    status_expr = """
        CASE WHEN malformed THEN 'MALFORMED' WHEN NOT complete THEN 'INCOMPLETE'
             WHEN price IS NULL THEN 'NO_PRICE' ELSE 'OK' END"""
    return (
        flatten(bronze_df, *metadata_cols, "line", "malformed", "complete")
        .selectExpr("*", f"{evaluate_once(status_expr)} AS status")
        .selectExpr("*", "if(status = 'OK', NULL, line) AS payload")
        .withColumn("append_date", utc_date("appended_at"))
        .drop("line", "malformed", "complete")
    )


def extract_valid_ticks(records: DataFrame) -> DataFrame:
    """Return valid ticks, including those with no price, with their ``arrived_at`` timestamp."""
    valid_df = validate_records(records).filter(IS_TICK).drop("status", "payload")
    return valid_df.withColumnRenamed("appended_at", "arrived_at")


def start_typing(
    records: DataFrame,
    ticks: Table,
    dead_letters: Table,
    checkpoint_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Route ``OK`` records to ``ticks`` and the rest, with their payload, to ``dead_letters``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(validate_records(batch_df))
        ticks.insert_missing(validated_df.filter("status = 'OK'"))
        dead_letters.insert_missing(validated_df.filter("status <> 'OK'"))

    return start_foreach_batch(records, process_batch, checkpoint_dir, settings)
