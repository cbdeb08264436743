"""Streaming jobs replayed against the captured data in ``data_dir``.

Captured records are replayed in arrival order. Each job is stopped once mid-stream and resumed
from its checkpoint. The result is the final contents of its sinks.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import layouts, replay
from tickloom.replay import UNTIL_IDLE
from tickloom.session import new_workspace
from tickloom.settings import Settings, StreamSettings
from tickloom.sources.bronze import read_landed
from tickloom.sources.captures import read_capture
from tickloom.sources.table import FILE_BYTES, Table
from tickloom.sources.topic import FolderTopic
from tickloom.streaming import chain, landing
from tickloom.streaming.jobs import LIVE_JOBS, LiveJob


def land_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into hourly bronze partitions and count the copies of each line per hour."""
    workspace = new_workspace(spark)
    topic = FolderTopic(f"{workspace}/topic")
    bronze_dir = f"{workspace}/bronze"
    topic.publish(read_capture(spark, data_dir, "topic_records"))
    ckpt_dir = f"{workspace}/progress"
    landing.start_landing(
        topic.stream(spark), bronze_dir, ckpt_dir, UNTIL_IDLE
    ).awaitTermination()
    bronze_df = read_landed(spark, bronze_dir)
    return bronze_df.groupBy("landing_hour", "line").agg(F.count("*").alias("copies"))


def land_bronze_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze ingestion three times and return hourly line and byte counts after each run.

    The first run ingests part of the topic, the second the rest, and the third has no new records.
    """
    workspace = new_workspace(spark)
    topic = FolderTopic(f"{workspace}/topic")
    bronze_dir = f"{workspace}/bronze"
    history = replay.SnapshotHistory("start_no")

    def ingest_and_snapshot() -> None:
        records = topic.stream(spark)
        ckpt_dir = f"{workspace}/progress"
        landing.start_landing(
            records, bronze_dir, ckpt_dir, UNTIL_IDLE
        ).awaitTermination()
        lines_by_hour = read_landed(spark, bronze_dir).groupBy("landing_hour")
        bytes_total = F.sum(F.octet_length("line")).alias("bytes_total")
        history.record(
            lines_by_hour.agg(F.count("*").alias("lines_total"), bytes_total)
        )

    captured_df = read_capture(spark, data_dir, "topic_records")
    for run in replay.iter_runs(captured_df, "appended_at", replay.CUTS[:1]):
        topic.publish(run.new)
        ingest_and_snapshot()
    ingest_and_snapshot()
    prev = F.lag("lines_total", 1, 0).over(
        Window.partitionBy("landing_hour").orderBy("start_no")
    )
    return history.rows().withColumn("lines_added", F.col("lines_total") - prev)


def stream_topic_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic into the tick and dead-letter tables and return each record's status."""
    workspace = new_workspace(spark)
    ticks = Table(spark, workspace, landing.TYPED_TICKS)
    dead_letters = Table(spark, workspace, landing.DEAD_LETTERS)
    ckpt_dir = f"{workspace}/progress"
    replay.stream_through(
        read_capture(spark, data_dir, "topic_records"),
        "appended_at",
        lambda records: landing.start_typing(
            records, ticks, dead_letters, ckpt_dir, UNTIL_IDLE
        ),
    )
    key_cols = ticks.layout.key
    tick_cols = (
        "pair",
        "ingested_at",
        "price",
        "vwap_24h",
        "volume_24h",
        "bid_ask_spread",
    )
    valid_df = ticks.read().selectExpr(*key_cols, "'OK' AS status", *tick_cols)
    invalid_df = dead_letters.read().select(*key_cols, "status")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def stream_topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic to silver and gold and return candles with the other tables' metrics."""
    workspace = new_workspace(spark)
    topic = FolderTopic(f"{workspace}/topic")
    ckpt_dir = f"{workspace}/progress"
    captured_df = read_capture(spark, data_dir, "topic_records")
    for run in replay.iter_runs(captured_df, "appended_at", replay.CUTS[:1]):
        topic.publish(run.new)
        settings = Settings(stream=UNTIL_IDLE)
        chain.start_pipeline(
            topic.stream(spark), workspace, ckpt_dir, settings
        ).awaitTermination()
    return chain.build_candle_overview(spark, workspace)


def _read_captured_ticks(spark: SparkSession, data_dir: str, job: LiveJob) -> DataFrame:
    ticks_df = read_capture(spark, data_dir, "ticks")
    return ticks_df.select(*layouts.TICK_KEY, "arrived_at", *job.measures)


def _replay_ticks(
    spark: SparkSession,
    data_dir: str,
    job: LiveJob,
    stream: StreamSettings = UNTIL_IDLE,
) -> DataFrame:
    """Run a streaming job on the captured ticks and read its result."""
    workspace = new_workspace(spark)
    replay.stream_through(
        _read_captured_ticks(spark, data_dir, job),
        "arrived_at",
        lambda df: job.start(
            df, workspace, f"{workspace}/progress", Settings(stream=stream)
        ),
    )
    return job.read(spark, workspace)


def compact_live_table(
    spark: SparkSession, data_dir: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Stop a streaming job, compact its table, then resume the job and compact again.

    Return per-date statistics from before and after each compaction.
    """
    job = LIVE_JOBS["vwap-deviation"]
    workspace = new_workspace(spark)
    table = Table(spark, workspace, job.tables[0])
    history = replay.SnapshotHistory("stage_no")
    settings = Settings(stream=UNTIL_IDLE)

    def record_snapshot() -> None:
        history.record(
            table.read()
            .withColumn("file", F.input_file_name())
            .groupBy("event_date")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count(DISTINCT pair) AS pair_count"),
                F.expr("count_if(vwap_position = 'ABOVE_VWAP') AS above_vwap"),
                F.expr("coalesce(sum(price), 0) AS price_sum"),
                F.expr("count(DISTINCT file) AS file_count"),
            )
        )

    for run in replay.stream_in_runs(
        _read_captured_ticks(spark, data_dir, job),
        "arrived_at",
        lambda df: job.start(df, workspace, f"{workspace}/progress", settings),
        replay.CUTS,
    ):
        if run.number >= len(replay.CUTS):
            record_snapshot()
            table.compact(table.partitions(), file_bytes)
            record_snapshot()
    return history.rows()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed ticks with duplicate deliveries removed."""
    return _replay_ticks(spark, data_dir, LIVE_JOBS["dedup"]).drop("event_date")


def stream_vwap_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed tick's premium or discount to the exchange's VWAP."""
    return _replay_ticks(spark, data_dir, LIVE_JOBS["vwap-deviation"])


def stream_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streamed ticks of the index's two pairs within a 30-second tolerance."""
    return _replay_ticks(spark, data_dir, LIVE_JOBS["matches"]).drop("event_date")


def stream_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles from the tick stream, restarting the job mid-candle."""
    return _replay_ticks(spark, data_dir, LIVE_JOBS["candles"])


def stream_rolling_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-low range over 30-minute windows that slide by five minutes."""
    return _replay_ticks(spark, data_dir, LIVE_JOBS["rolling-range"]).drop("event_date")


def stream_tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between consecutive ticks of each pair, corrected for late arrivals."""
    gaps_df = _replay_ticks(spark, data_dir, LIVE_JOBS["tick-gaps"])
    return gaps_df.select(
        "pair", "ingested_at", "previous_ingested_at", "seconds_since_last_tick"
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert table built from the tick stream."""
    return _replay_ticks(spark, data_dir, LIVE_JOBS["alerts"])


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's ticks, starting a new session after a gap of over five minutes."""
    sessions_df = _replay_ticks(spark, data_dir, LIVE_JOBS["sessions"])
    return sessions_df.select("pair", "first_tick", "last_tick", "tick_count")


def stream_late_split(
    spark: SparkSession,
    data_dir: str,
    allowed_minutes: int = StreamSettings.allowed_lateness_minutes,
) -> DataFrame:
    """Return each candle's accepted and late tick counts, and the close of its accepted ticks."""
    stream = replace(UNTIL_IDLE, allowed_lateness_minutes=allowed_minutes)
    candles_df = _replay_ticks(spark, data_dir, LIVE_JOBS["late-split"], stream)
    return candles_df.select(
        "pair", "window_start", "accepted_ticks", "late_ticks", "close_price"
    )
