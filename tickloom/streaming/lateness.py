"""Streaming candles with bounded lateness and a side output for late ticks.

Spark's watermark drops late rows silently, and which rows it drops depends on micro-batch
boundaries. Here each tick is compared with the ticks that arrived before it, and is written to a
side table if it exceeds the allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, elapsed, utc_date, window_start
from tickloom.layouts import SPARE_FILES, TICK_KEY
from tickloom.operators.series import maximum_before
from tickloom.session import checkpoint
from tickloom.settings import Settings
from tickloom.sources.table import Layout, Table
from tickloom.streaming.runner import deduplicate_batch, start_foreach_batch

ON_TIME_CANDLES = Layout(
    name="timely_candles",
    schema="""
        pair string, window_start timestamp, accepted_ticks bigint, late_ticks bigint,
        close_price double, close_time timestamp, batch_id bigint, event_date date""",
    key=("pair", "window_start"),
    time="window_start",
)

LATE_TICKS = Layout(
    name="late_ticks",
    schema="""
        pair string, ingested_at timestamp, arrived_at timestamp, price double, event_date date""",
    key=TICK_KEY,
    time="ingested_at",
    spare_files=SPARE_FILES,
)

# The maximum event time at the latest arrival time, and the maximum before it. Batches alternate
# between two slots, so a retried batch can still read the previous batch's state.
HIGH_WATERMARK = Layout(
    name="arrival_frontier",
    schema="arrived_at timestamp, ingested_at timestamp, slot int",
    key=("slot", "arrived_at"),
    time="arrived_at",
    cluster_by=(),
    partition_by="slot",
)


def start_late_split(
    ticks: DataFrame,
    candles: Table,
    late_ticks: Table,
    frontier: Table,
    seen: Table,
    checkpoint_dir: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Aggregate on-time ticks into ``candles`` and route the rest to ``late_ticks``.

    Ticks must be delivered in arrival order.
    """
    max_lateness = settings.stream.allowed_lateness_minutes * MINUTE

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = _flag_late_ticks(
            deduplicate_batch(seen, batch_df, batch_id),
            batch_id,
            frontier,
            max_lateness,
        )
        late_ticks.insert_missing(flagged_df.filter("is_late"))
        _merge_window_counts(
            candles, flagged_df, batch_id, settings.candles.interval_minutes * MINUTE
        )

    prices = ticks.select(*TICK_KEY, "arrived_at", "price")
    return start_foreach_batch(prices, process_batch, checkpoint_dir, settings.stream)


def _flag_late_ticks(
    ticks: DataFrame, batch_id: int, frontier: Table, max_lateness: int
) -> DataFrame:
    """Flag ticks more than ``max_lateness`` behind an earlier arrival and advance the watermark."""
    current_slot = batch_id % 2
    previous_state = frontier.read([str(1 - current_slot)]).drop("slot")
    arrivals = ticks.select("arrived_at", "ingested_at").unionByName(previous_state)

    last_arrival = arrivals.agg(F.max("arrived_at")).scalar()
    new_state = (
        arrivals.withColumn("is_last", F.col("arrived_at") == last_arrival)
        .groupBy("is_last")
        .agg(
            F.max("arrived_at").alias("arrived_at"),
            F.max("ingested_at").alias("ingested_at"),
        )
    )
    frontier.overwrite(
        new_state.withColumn("slot", F.lit(current_slot)), [str(current_slot)]
    )

    watermarks = maximum_before(arrivals, "arrived_at", "ingested_at", "mark")
    is_late = F.coalesce(elapsed("ingested_at", "mark") > max_lateness, F.lit(False))
    derived_cols = {"is_late": is_late, "event_date": utc_date("ingested_at")}
    return checkpoint(ticks.join(watermarks, "arrived_at").withColumns(derived_cols))


def _merge_window_counts(
    candles: Table, flagged_df: DataFrame, batch_id: int, interval_micros: int
) -> None:
    """Merge a batch into the window aggregates without double counting on retries."""
    increments_df = flagged_df.select(
        "pair",
        window_start("ingested_at", interval_micros).alias("window_start"),
        F.expr("bigint(NOT is_late) AS accepted_ticks"),
        F.expr("bigint(is_late) AS late_ticks"),
        F.expr("price AS close_price"),
        F.expr("if(is_late, NULL, ingested_at) AS close_time"),
    ).withColumn("event_date", utc_date("window_start"))
    partitions = candles.partitions_of(increments_df)
    count_exprs = (
        F.expr(
            f"coalesce(max(if(batch_id = {batch_id}, {name}, NULL)), sum({name})) AS {name}"
        )
        for name in ("accepted_ticks", "late_ticks")
    )
    updated_df = (
        increments_df.unionByName(candles.read(partitions), allowMissingColumns=True)
        .groupBy("pair", "window_start", "event_date")
        .agg(
            *count_exprs,
            F.expr("max_by(close_price, close_time) AS close_price"),
            F.expr("max(close_time) AS close_time"),
            F.expr(f"max(coalesce(batch_id, {batch_id})) AS batch_id"),
        )
    )
    candles.overwrite(updated_df, partitions)
