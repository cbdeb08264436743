"""Test the physical plan properties that let jobs scale to a large, skewed feed."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import make_timestamp, collect
from tickloom import layouts, replay
from tickloom.analytics import alert_studies, comovement, dashboard, vwap_studies
from tickloom.functions.times import HOUR, MINUTE
from tickloom.models.alerts import price_changes
from tickloom.models.candles import candles
from tickloom.models.messages import bronze_rows
from tickloom.models.silver import to_silver, with_gaps
from tickloom.models.staging import stage
from tickloom.operators.lookup import lookup_table
from tickloom.operators.series import collapse_runs
from tickloom.operators.slices import WIDTH, widths_by_density
from tickloom.plans.incremental import GOLD_MODELS, since
from tickloom.queries import QUERIES
from tickloom.session import session_settings
from tickloom.settings import Settings
from tickloom.sources.captures import (
    read_capture,
    read_raw_ticks,
    read_deduplicated_ticks,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def silver(spark, odd_capture):
    return replay.create_temp_table(
        to_silver(read_raw_ticks(spark, odd_capture)), layouts.SILVER
    ).read()


@pytest.mark.parametrize("model", GOLD_MODELS, ids=lambda model: model.layout.name)
def test_gold_models_prune_columns_and_avoid_nested_loops_and_python_udfs(
    silver, plan_of, model
):
    plan = plan_of(model.compute(silver, Settings()))
    assert not re.search("Cartesian|NestedLoop|Python|ask_price", plan)


def test_candles_use_one_shuffle_and_no_sort(silver, plan_of):
    plan = plan_of(candles(silver))
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_cutoff_uses_partition_pruning_and_predicate_pushdown(silver, plan_of):
    plan = plan_of(silver.where(since(make_timestamp(days=2))))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2026-03-03", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ingested_at", plan)


def test_candle_chart_pushes_down_pair_and_date_filters(silver, plan_of):
    candles_df = replay.create_temp_table(candles(silver), layouts.CANDLES).read()
    plan = plan_of(
        dashboard.candle_chart(candles_df, "ETHUSD", date(2026, 3, 2), date(2026, 3, 3))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*<= 2026-03-03", plan)
    assert "EqualTo(pair,ETHUSD)" in plan


def test_staging_parses_each_line_and_ticker_once(spark, odd_capture, plan_of):
    plan = plan_of(stage(bronze_rows(read_capture(spark, odd_capture, "bronze_lines"))))
    assert (plan.count('"pair": ?'), plan.count("split(")) == (1, 1)


def test_ticks_are_partially_deduplicated_before_shuffle(spark, odd_capture, plan_of):
    assert "partial_first" in plan_of(
        read_deduplicated_ticks(spark, odd_capture).select("price")
    )
    assert "1, Partial" in plan_of(to_silver(read_raw_ticks(spark, odd_capture)))


@pytest.mark.parametrize(
    "name", ["alert_frequency", "daily_market_summary", "trailing_vwap_24h"]
)
def test_reused_ticks_are_deduplicated_once(spark, odd_capture, plan_of, name):
    result_df = QUERIES[name](spark, odd_capture)
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"- Exchange hashpartitioning\([^)]*ingested_at#", final_plan))
        == 1
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, plan_of):
    def get_join_plan(max_bytes: int) -> str:
        return plan_of(
            spark.range(10**9).join(lookup_table(spark.range(100), max_bytes), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10_000)
    assert "SortMergeJoin" in get_join_plan(100)


@pytest.mark.parametrize(
    "job",
    [
        with_gaps,
        price_changes,
        alert_studies.candidate_ranges,
        vwap_studies.trailing_vwap,
        comovement.priced_in_benchmark,
    ],
)
def test_skewed_pair_is_distributed_across_partitions(spark, job):
    ticks_df = spark.range(0, 7 * 86_400, 30).selectExpr(
        "if(id % 997 = 0, 'XBTUSD', 'HOT') AS pair",
        "timestamp_seconds(id) AS ingested_at",
        *(
            f"double(id) AS {name}"
            for name in ("price", "vwap_24h", "last_trade_volume")
        ),
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        partition_ids = (
            job(ticks_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.06


def test_only_dense_pairs_use_narrow_slices_on_large_cluster(spark):
    ticks_df = spark.range(30_000).selectExpr(
        "if(id % 120 = 0, 'SPARSE', 'DENSE') AS pair",
        "timestamp_seconds(id) AS ingested_at",
        "double(id % 97) AS price",
    )
    expected = [collect(job(ticks_df)) for job in (with_gaps, price_changes)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4320"}):
        widths_df = widths_by_density(ticks_df, ["pair"], "ingested_at")(ticks_df)
        widths = dict(widths_df.select("pair", WIDTH).distinct().collect())
        assert [
            collect(job(ticks_df)) for job in (with_gaps, price_changes)
        ] == expected
    assert widths["DENSE"] < 3 * MINUTE and widths["SPARSE"] == 3 * HOUR


@pytest.mark.parametrize(
    "job",
    [
        alert_studies.candidate_ranges,
        vwap_studies.trailing_vwap,
        lambda df: collapse_runs(
            df, ["pair"], "ingested_at", same=["vwap_24h"], max_gap=HOUR
        ),
    ],
)
def test_per_pair_slice_widths_do_not_change_ranges_or_runs(spark, job):
    def make_ticks(pair: str, step: int, seconds: int):
        return spark.range(-seconds, seconds, step, 1).selectExpr(
            f"'{pair}' AS pair",
            "timestamp_seconds(id) AS ingested_at",
            "double(pmod(id, 97) + 1) AS price",
            "double(pmod(id, 5)) AS last_trade_volume",
            "double(id div 20000 + 100) AS vwap_24h",
        )

    ticks_df = (
        make_ticks("DENSE", 1, 2000)
        .union(make_ticks("BUSY", 23, 60_000))
        .union(make_ticks("SLOW", 300, 150_000))
    )
    expected = collect(job(ticks_df))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert collect(job(ticks_df)) == expected
