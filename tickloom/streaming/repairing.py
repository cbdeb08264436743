"""Streaming models in which late ticks update or retract previously written rows.

Spark's stateful operators can't retract rows, and state keyed by pair would put a hot pair on one
core. These jobs therefore store state in their tables and recompute the affected hours per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, elapsed, from_micros, utc_date
from tickloom.layouts import TICK_KEY
from tickloom.operators.series import collapse_runs
from tickloom.plans.late import alert_changes, apply_changes, merge_late_ticks
from tickloom.session import checkpoint
from tickloom.settings import Settings
from tickloom.sources.table import Layout, Table
from tickloom.streaming.runner import deduplicate_batch, start_foreach_batch

# Partitioned by end date, so finding the sessions a tick can extend only requires reading
# partitions from the tick's timestamp (minus the maximum gap) onward.
SESSIONS = Layout(
    name="feed_sessions",
    schema="""
        pair string, first_tick timestamp, last_tick timestamp, tick_count bigint, batch_id bigint,
        end_date date""",
    key=("pair", "last_tick"),
    time="last_tick",
    partition_by="end_date",
)


def start_tick_gaps(
    ticks: DataFrame,
    table: Table,
    ends: Table,
    checkpoint_dir: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Maintain the gap between each tick and its predecessor, regardless of arrival order."""

    def update_gaps(batch_df: DataFrame, batch_id: int) -> None:
        merge_late_ticks(table, ends, batch_df, run_no=batch_id + 1)

    dated_ticks_df = ticks.withColumn("event_date", utc_date("ingested_at"))
    return start_foreach_batch(
        dated_ticks_df, update_gaps, checkpoint_dir, settings.stream
    )


def start_alerts(
    ticks: DataFrame,
    alerts: Table,
    history: Table,
    checkpoint_dir: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Emit alerts immediately, then update or retract them if a late tick is a better reference."""

    def reconcile_alerts(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df)
        apply_changes(alerts, alert_changes(alerts, history, batch_df, settings.alerts))

    prices_df = ticks.select(
        *TICK_KEY, "price", utc_date("ingested_at").alias("event_date")
    )
    return start_foreach_batch(
        prices_df, reconcile_alerts, checkpoint_dir, settings.stream
    )


def start_sessions(
    ticks: DataFrame,
    table: Table,
    seen: Table,
    checkpoint_dir: str,
    settings: Settings = Settings(),
    max_gap_minutes: int = 5,
) -> StreamingQuery:
    """Maintain gap-based tick sessions for each pair, including sessions that are still open."""

    def sessionize(batch_df: DataFrame, batch_id: int) -> None:
        new_ticks_df = deduplicate_batch(seen, batch_df, batch_id)
        extend_sessions(table, new_ticks_df, batch_id, max_gap_minutes * MINUTE)

    return start_foreach_batch(
        ticks.select(*TICK_KEY), sessionize, checkpoint_dir, settings.stream
    )


def extend_sessions(
    table: Table, new_ticks_df: DataFrame, batch_id: int, max_gap: int
) -> None:
    """Add previously unseen ticks to the stored sessions, merging any sessions they connect.

    Each session stores the ID of the batch that last updated it, so retrying that batch does not
    double-count its ticks.
    """
    batch_sessions_df = checkpoint(
        collapse_runs(
            new_ticks_df, ["pair"], "ingested_at", max_gap=max_gap
        ).selectExpr(
            "pair",
            "run_start AS first_tick",
            "run_end AS last_tick",
            "row_count AS tick_count",
        )
    )
    earliest_micros = batch_sessions_df.agg(F.min(F.unix_micros("first_tick"))).first()[
        0
    ]
    if earliest_micros is None:
        return
    candidate_dates = table.partitions_since(from_micros(earliest_micros - max_gap))
    new_dates = table.partitions_of(
        batch_sessions_df.withColumn("end_date", utc_date("last_tick"))
    )

    # Sessions are more than max_gap apart, so each pair has few per day regardless of tick volume.
    pair_window = Window.partitionBy("pair").orderBy("first_tick")
    prev_max_end = F.max("last_tick").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.coalesce(
        elapsed(prev_max_end, "first_tick") <= max_gap, F.lit(False)
    )
    prev_attempt_count = F.max(
        F.when(F.col("batch_id") == batch_id, F.col("tick_count"))
    )
    merged_sessions_df = (
        batch_sessions_df.unionByName(
            table.read(candidate_dates), allowMissingColumns=True
        )
        .withColumn("start", F.when(~is_within_gap, F.col("first_tick")))
        .withColumn("first_tick", F.max("start").over(pair_window))
        .groupBy("pair", "first_tick")
        .agg(
            F.max("last_tick").alias("last_tick"),
            F.coalesce(prev_attempt_count, F.sum("tick_count")).alias("tick_count"),
            F.max(F.coalesce("batch_id", F.lit(batch_id))).alias("batch_id"),
        )
        .withColumn("end_date", utc_date("last_tick"))
    )
    table.overwrite(merged_sessions_df, {*candidate_dates, *new_dates})
