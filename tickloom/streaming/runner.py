"""Shared trigger configuration and micro-batch helpers for the streaming jobs.

No job uses a watermark, since Spark would silently drop ticks older than it. State is stored in
time-partitioned tables instead, and each batch reads only the hours that its ticks fall in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.ranges import get_covering_ranges
from tickloom.layouts import TICK_KEY, live
from tickloom.models.silver import distinct_ticks
from tickloom.session import checkpoint, session_settings
from tickloom.settings import StreamSettings
from tickloom.sources.table import WRITE_SETTINGS, Layout, Table

SEEN_TICKS = live(
    Layout(
        name="seen_ticks",
        schema="pair string, ingested_at timestamp, batch_id bigint, event_date date",
        key=TICK_KEY,
        time="ingested_at",
    )
)


def deduplicate_batch(seen: Table, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the distinct ticks not seen in earlier batches and record their keys in ``seen``.

    Retrying a batch returns the same ticks.
    """
    seen_df = seen.read_ranges(get_covering_ranges(batch_df, "ingested_at")).drop(
        "event_date"
    )
    new_ticks_df = checkpoint(
        distinct_ticks(batch_df)
        .join(seen_df, list(TICK_KEY), "left")
        .filter(f"batch_id IS NULL OR batch_id = {batch_id}")
    )
    seen.append(
        new_ticks_df.filter("batch_id IS NULL").withColumn("batch_id", F.lit(batch_id))
    )
    return new_ticks_df.drop("batch_id")


def start(
    writer: DataStreamWriter, checkpoint_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that checkpoints to ``checkpoint_dir`` and resumes from there on restart."""
    if settings.until_idle:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.flush_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint_dir).start()


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID.

    The last batch is retried after a failure, so ``batch_handler`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, WRITE_SETTINGS):
            batch_handler(batch_df, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(run_batch), checkpoint_dir, settings
    )
