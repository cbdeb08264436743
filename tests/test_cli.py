"""Tests for the CLI commands, run in deployment order, and for settings parsing."""

from __future__ import annotations

import json

import pytest

from tests.odd_capture import make_message, make_ticker, write_capture
from tests.support import assert_rows_equal, make_timestamp, collect, create_df
from tickloom import layouts
from tickloom.cli import main
from tickloom.settings import Settings
from tickloom.sources.bronze import read_lines
from tickloom.sources.captures import SCHEMAS, capture_path
from tickloom.sources.table import Table
from tickloom.sources.topic import FolderTopic
from tickloom.streaming.landing import TYPED_TICKS


def test_end_to_end_from_ticker_responses_to_gold(spark, tmp_path, capsys):
    def run_cli(command: str) -> int:
        args = f"--settings @settings.toml {command}".split()
        return main([arg.replace("@", f"{tmp_path}/") for arg in args], spark)

    def read_table(folder: str, layout=layouts.CANDLES):
        return Table(spark, str(tmp_path / folder), layout).read()

    polls = [
        (
            minute,
            "SOLUSD",
            make_timestamp(minute),
            json.dumps({"error": [], "result": {"S": make_ticker(minute)}}),
        )
        for minute in range(1, 20)
    ]
    write_capture(tmp_path, {"ticker_responses": polls, "listed_pairs": [("SOLUSD",)]})
    (tmp_path / "settings.toml").write_text("[candles]\ninterval_minutes = 10")
    listed_pairs_option = (
        f"--listed-pairs {capture_path(str(tmp_path), 'listed_pairs')}"
    )

    assert run_cli("publish @ticker_responses.parquet @topic") == 0
    assert run_cli("land @topic @bronze @landing --until-idle") == 0
    assert run_cli("refresh @bronze @strict") == 1
    assert run_cli(f"bootstrap @bronze @tables commands {listed_pairs_option}") == 0
    assert (
        run_cli(f"refresh @bronze @tables --database commands {listed_pairs_option}")
        == 0
    )
    assert collect(spark.sql("SELECT close_price FROM commands.gold_ohlc")) == [
        (9,),
        (19,),
    ]
    assert spark.table("commands.staging").count() == 19

    Table(spark, str(tmp_path / "tables"), layouts.CANDLES).overwrite(
        read_table("tables").limit(1)
    )
    assert run_cli("audit @tables") == 0
    assert json.loads(capsys.readouterr().out)["missing_rows"] == 1
    assert run_cli("backfill @tables 2026-03-01 2026-03-02") == 0
    assert run_cli("compact-tables @tables 2026-03-01 2026-03-02") == 0
    assert run_cli("live candles @topic @live @candles --until-idle") == 0
    assert_rows_equal(read_table("live"), read_table("tables"))

    chart_options = "--set pair='SOLUSD' --set first=2026-03-01 --set last=2026-03-01"
    assert run_cli(f"report candle_chart @tables {chart_options}") == 0
    assert capsys.readouterr().out.count("UP") == 2

    assert run_cli("validate @topic @live @validation --until-idle") == 0
    assert run_cli("compact-bronze @bronze @compacted 2000-01-01 2999-01-01") == 0
    assert run_cli("query poll_outcomes @ --output @outcomes") == 0
    assert read_table("live", TYPED_TICKS).count() == 19
    assert read_lines(spark, str(tmp_path / "compacted")).count() == 19
    assert spark.read.parquet(str(tmp_path / "outcomes")).first().polls == 19


def test_streaming_job_counts_null_price_and_late_ticks_and_supports_compaction(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    tables_dir = f"{tmp_path}/tables"
    for batch in ([(0, 1), (30 * 1440, 5)], [(1, 2), (0, 1), (2, None)]):
        records = [
            (
                0,
                m,
                make_timestamp(m),
                make_message("A", make_ticker(p) if p else {}, make_timestamp(m)),
            )
            for m, p in batch
        ]
        topic.publish(create_df(spark, records, SCHEMAS["topic_records"]))
        live_args = [
            "live",
            "candles",
            topic.path,
            tables_dir,
            f"{tmp_path}/progress",
            "--until-idle",
        ]
        assert main(live_args, spark) == 0
        assert (
            main(["compact-tables", tables_dir, "2026-03-01", "2026-03-31"], spark) == 0
        )
    candles = Table(spark, tables_dir, layouts.CANDLES).read()
    actual = candles.select("tick_count", "close_price", "direction")
    assert collect(actual) == [(1, 5.0, "FLAT"), (3, None, "FLAT")]


def test_settings_file_overrides_only_specified_keys():
    settings = Settings.from_toml('[quality]\naccepted_pairs = ["SOLUSD"]')
    assert settings.quality.accepted_pairs == ("SOLUSD",)
    assert settings.quality.accepted_alert_types == ("DROP", "SPIKE")
    assert settings.alerts == Settings().alerts


@pytest.mark.parametrize(
    "text", ["[candle]", "[candles]\ninterval = 5", "[candles]\ninterval_minutes = 0"]
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)
