"""Test that streaming results are independent of micro-batch boundaries and batch replays."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.odd_capture import make_message, make_ticker, write_capture
from tests.support import (
    assert_rows_equal,
    assert_matches_spec,
    make_timestamp,
    collect,
    create_df,
    run_sql,
)
from tickloom import replay
from tickloom.settings import Settings, StreamSettings
from tickloom.sources.bronze import read_landed, read_lines
from tickloom.sources.captures import SCHEMAS, read_capture
from tickloom.sources.table import Table
from tickloom.sources.topic import FolderTopic, KafkaTopic, topic_at
from tickloom.specifications import load_specification
from tickloom.streaming import chain, landing
from tickloom.streaming.jobs import LIVE_JOBS
from tickloom.streaming.queries import compact_live_table

SETTINGS = Settings(stream=StreamSettings(until_idle=True))
BATCH_BOUNDARIES = (make_timestamp(1445), make_timestamp(5750))
SPECIFICATIONS = {
    "dedup": "stream_dedup",
    "vwap-deviation": "stream_vwap_deviation",
    "matches": "stream_band_join",
    "candles": "stream_ohlc",
    "rolling-range": "stream_rolling_range",
    "tick-gaps": "stream_tick_gaps",
    "alerts": "stream_alerts",
    "sessions": "stream_feed_sessions",
    "late-split": "stream_late_split",
}


def with_commit_failures(start_job, checkpoint_dir: Path):
    """Wrap a job to delete each written batch's commit file, forcing a replay on restart."""

    def start_with_replay(stream_df):
        start_job(stream_df).awaitTermination()
        last_batch_id = max(
            int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
        )
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (checkpoint_dir / "commits" / filename).unlink(missing_ok=True)
        return start_job(stream_df)

    return start_with_replay


@pytest.fixture(scope="module")
def captures(odd_capture, tmp_path_factory):
    """Return the edge-case capture and one with event times weeks before and after arrival."""
    # (event time in minutes, arrival time in minutes, price)
    on_time_ticks = [
        (minute, minute, 100.0 + minute % 7) for minute in range(0, 9000, 140)
    ]
    anomalous_ticks = [
        (30 * 1440, 5, 50.0),
        (-10 * 1440, 6000, 60.0),
        (6030, 6030, None),
        (6050, 6050, 9.0),
    ]
    ticks = [
        (pair, make_timestamp(event_minute), make_timestamp(arrival_minute), price)
        for pair in ("XBTUSD", "ETHUSD")
        for event_minute, arrival_minute, price in on_time_ticks + anomalous_ticks
    ]
    out_of_order_capture = write_capture(
        tmp_path_factory.mktemp("unruly"), {"ticks": ticks}
    )
    return {"odd": odd_capture, "unruly": out_of_order_capture}


@pytest.mark.parametrize("name", LIVE_JOBS)
@pytest.mark.parametrize("feed", ["odd", "unruly"])
def test_live_job_recovers_from_commit_failures(
    side_by_side, captures, tmp_path, feed, name
):
    def check(spark, feed: str, name: str) -> None:
        job = LIVE_JOBS[name]
        output_dir = tmp_path / feed / name
        capture = captures[feed]

        def start(stream_df):
            return job.start(
                stream_df, str(output_dir), str(output_dir / "progress"), SETTINGS
            )

        ticks_df = read_capture(spark, capture, "ticks")
        ten_days_later = F.col("arrived_at") + F.expr("INTERVAL 240 HOURS")
        input_df = ticks_df.withColumn("clock", ticks_df.arrived_at).union(
            ticks_df.withColumn("clock", ten_days_later).filter(F.lit(feed == "unruly"))
        )
        start_with_failures = with_commit_failures(start, output_dir / "progress")
        replay.stream_through(input_df, "clock", start_with_failures, BATCH_BOUNDARIES)
        columns = run_sql(
            f"DESCRIBE ({load_specification(SPECIFICATIONS[name])})", capture
        )
        result_df = job.read(spark, str(output_dir)).select(
            [column for column, *_ in columns]
        )
        assert_matches_spec(result_df, SPECIFICATIONS[name], capture)

    side_by_side(check)


def test_pipeline_replaces_tick_when_preferred_duplicate_arrives_last(spark, tmp_path):
    # (event time in minutes, arrival time in minutes, price)
    ticks = [
        (0, 0, 200),
        (30, 30, 100),
        (61, 61, 150),
        (30 * 1440, 62, 1),
        (0, 9000, 100),
    ]
    records = [
        (
            0,
            offset,
            make_timestamp(arrival_minute),
            make_message("XBTUSD", make_ticker(price), make_timestamp(event_minute)),
        )
        for offset, (event_minute, arrival_minute, price) in enumerate(ticks)
    ]
    capture = write_capture(
        tmp_path, {"topic_records": [*records, (1, 0, make_timestamp(), "{cut off")]}
    )
    tables_dir = str(tmp_path / "tables")
    checkpoint_dir = tmp_path / "progress"
    start_with_failures = with_commit_failures(
        lambda stream_df: chain.start_pipeline(
            stream_df, tables_dir, str(checkpoint_dir), SETTINGS
        ),
        checkpoint_dir,
    )
    replay.stream_through(
        read_capture(spark, capture, "topic_records"),
        "appended_at",
        start_with_failures,
    )
    assert_matches_spec(
        chain.build_candle_overview(spark, tables_dir), "stream_topic_to_gold", capture
    )
    dead_letters_df = Table(spark, tables_dir, landing.DEAD_LETTERS).read()
    assert collect(dead_letters_df.select("status", "payload")) == [
        ("MALFORMED", "{cut off")
    ]


def test_live_table_is_compacted_between_runs(spark, odd_capture):
    stages_df = compact_live_table(spark, odd_capture)
    expected_sql = f"""
        SELECT event_date, count(*), count(DISTINCT pair), count_if(vwap_position = 'ABOVE_VWAP'),
               coalesce(sum(price), 0), 1
        FROM ({load_specification("gold_vwap_deviation")}) GROUP BY 1"""
    before_df, after_df, final_df = (
        stages_df.filter(f"stage_no = {n}").drop("stage_no") for n in (1, 2, 4)
    )
    assert_rows_equal(after_df, before_df.withColumn("file_count", F.lit(1)))
    assert_rows_equal(final_df, run_sql(expected_sql, odd_capture))


def test_landing_recovers_from_commit_failures(spark, odd_capture, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    checkpoint_dir = tmp_path / "progress"

    def start(stream_df):
        return landing.start_landing(
            stream_df, bronze_dir, str(checkpoint_dir), SETTINGS.stream
        )

    records_df = read_capture(spark, odd_capture, "topic_records")
    replay.stream_through(
        records_df,
        "appended_at",
        with_commit_failures(start, checkpoint_dir),
        BATCH_BOUNDARIES,
    )
    hour_partition_dir = next(Path(bronze_dir).glob("year=*/*/*/*"))
    (hour_partition_dir / "part-of-a-killed-task.txt").write_text("never committed\n")

    expected = [
        row[:2] for row in run_sql(load_specification("landed_lines"), odd_capture)
    ]
    assert_rows_equal(read_landed(spark, bronze_dir), expected)
    assert read_lines(spark, bronze_dir).count() == len(expected)


def test_read_lines_includes_landed_and_uploaded_files_under_parent_dir(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    bronze_dir = tmp_path / "bronze"
    topic.publish(
        create_df(spark, [(0, 0, make_timestamp(), "landed")], SCHEMAS["topic_records"])
    )
    landing_dir = str(bronze_dir / "live")
    checkpoint_dir = str(tmp_path / "progress")
    landing.start_landing(
        topic.stream(spark), landing_dir, checkpoint_dir, SETTINGS.stream
    ).awaitTermination()
    (bronze_dir / "earlier.jsonl").write_text("uploaded\n")
    assert collect(read_lines(spark, str(bronze_dir)).select("line")) == [
        ("landed",),
        ("uploaded",),
    ]


def test_each_record_is_parsed_or_dead_lettered_exactly_once(
    spark, odd_capture, tmp_path
):
    ticks_table = Table(spark, str(tmp_path), landing.TYPED_TICKS)
    dead_letter_table = Table(spark, str(tmp_path), landing.DEAD_LETTERS)
    checkpoint_dir = tmp_path / "progress"

    def start(stream_df):
        return landing.start_typing(
            stream_df,
            ticks_table,
            dead_letter_table,
            str(checkpoint_dir),
            SETTINGS.stream,
        )

    records_df = read_capture(spark, odd_capture, "topic_records")
    replay.stream_through(
        records_df,
        "appended_at",
        with_commit_failures(start, checkpoint_dir),
        BATCH_BOUNDARIES,
    )
    invalid_df = records_df.join(
        ticks_table.read(), ["topic_partition", "record_offset"], "left_anti"
    )
    assert_rows_equal(dead_letter_table.read().select(records_df.columns), invalid_df)
    assert ticks_table.read().count() + len(collect(invalid_df)) == records_df.count()


def test_kafka_topic_read_and_write_options(spark, monkeypatch):
    topic = KafkaTopic("one:9092", "ticks", {"kafka.acks": "1"})
    captured = {}
    common_options = {"kafka.bootstrap.servers": "one:9092", "kafka.acks": "1"}
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, source: captured.update(to=source) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **kwargs: captured.update(kwargs) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: captured.update(writer._df.first().asDict()),
    )
    topic.publish(
        create_df(spark, [(3, 7, make_timestamp(), "é")], SCHEMAS["topic_records"])
    )
    expected_write = {
        "to": "kafka",
        "topic": "ticks",
        "kafka.retries": "5",
        "value": "é".encode(),
    }
    assert captured == common_options | expected_write

    reader = Mock()
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = create_df(
        spark, [(None, "é".encode(), "ticks", 3, 7, make_timestamp())], kafka_schema
    )
    reader.format.return_value.options.return_value.load.return_value = kafka_df
    assert collect(topic.stream(Mock(readStream=reader))) == [
        (3, 7, make_timestamp(), "é")
    ]
    reader.format.assert_called_once_with("kafka")
    options_mock = reader.format.return_value.options
    options_mock.assert_called_once_with(
        **common_options, subscribe="ticks", startingOffsets="earliest"
    )


def test_topic_uri_parsing():
    assert topic_at("kafka://one:9092,two:9092/ticks") == KafkaTopic(
        "one:9092,two:9092", "ticks"
    )
    assert topic_at("kafka://one/t?maxOffsetsPerTrigger=9").options == {
        "maxOffsetsPerTrigger": "9"
    }
    assert topic_at("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError, match="kafka://SERVERS/NAME"):
        topic_at("kafka://one:9092")
