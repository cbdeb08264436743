"""The end-to-end streaming pipeline, from the raw topic to silver, candles, alerts and deviations.

A single job merges each micro-batch into silver, then recomputes the affected gold rows from
silver. Every step is idempotent, so a partially failed batch can safely be retried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.ranges import get_covering_ranges
from tickloom.functions.times import MINUTE, window_start
from tickloom.layouts import SILVER, TICK_KEY, VWAP_DEVIATION, live
from tickloom.models.vwap import vwap_deviation
from tickloom.plans import late
from tickloom.session import checkpoint
from tickloom.settings import CandleSettings, Settings
from tickloom.sources.table import Table
from tickloom.streaming.growing import LIVE_CANDLES, update_candles
from tickloom.streaming.landing import DEAD_LETTERS, IS_TICK, validate_records
from tickloom.streaming.runner import start_foreach_batch

RESULT_TABLES = (live(SILVER), LIVE_CANDLES, late.LIVE_ALERTS, live(VWAP_DEVIATION))


def start_pipeline(
    records: DataFrame,
    tables_dir: str,
    checkpoint_dir: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Start or resume the pipeline. Records without a valid tick go to the dead-letter table."""
    layouts = (*RESULT_TABLES, late.PARTITION_ENDS, DEAD_LETTERS)
    tables = [Table(records.sparkSession, tables_dir, layout) for layout in layouts]
    for table in tables:
        table.settle()
    silver, candles, alerts, deviations, partition_ends, dead_letters = tables

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(validate_records(batch_df))
        ticks = validated_df.filter(IS_TICK)
        dead_letters.insert_missing(validated_df.filter(f"NOT {IS_TICK}"))
        late.merge_late_ticks(silver, partition_ends, ticks, batch_id + 1)

        update_candles(candles, silver, ticks, settings.candles)
        late.apply_changes(
            alerts, late.alert_changes(alerts, silver, ticks, settings.alerts)
        )
        silver_df = silver.read_ranges(get_covering_ranges(ticks, "ingested_at"))
        deviations.merge(
            vwap_deviation(silver_df.join(ticks, list(TICK_KEY), "left_semi"))
        )

    return start_foreach_batch(records, process_batch, checkpoint_dir, settings.stream)


def build_candle_overview(
    spark: SparkSession, tables_dir: str, settings: CandleSettings = CandleSettings()
) -> DataFrame:
    """Return each candle with its total gap time, alert counts and count of ticks above VWAP."""
    silver, candles, alerts, deviations = (
        Table(spark, tables_dir, t) for t in RESULT_TABLES
    )
    join_keys = list(candles.layout.key)
    interval_micros = settings.interval_minutes * MINUTE

    def aggregate_by_candle(table: Table, *agg_exprs: str) -> DataFrame:
        window = window_start(table.layout.time, interval_micros).alias("window_start")
        return table.read().groupBy("pair", window).agg(*map(F.expr, agg_exprs))

    price_cols = ("open_price", "high_price", "low_price", "close_price")
    metric_dfs = (
        candles.read().select(*join_keys, *price_cols, "tick_count", "direction"),
        aggregate_by_candle(silver, "sum(seconds_since_last_tick) AS gap_seconds"),
        aggregate_by_candle(
            alerts,
            "count_if(alert_type = 'DROP') drops",
            "count_if(alert_type = 'SPIKE') spikes",
        ),
        aggregate_by_candle(
            deviations, "count_if(vwap_position = 'ABOVE_VWAP') AS above_vwap"
        ),
    )
    joined_df = reduce(lambda acc, df: acc.join(df, join_keys, "left"), metric_dfs)
    return joined_df.fillna(0, ["gap_seconds", "drops", "spikes", "above_vwap"])
