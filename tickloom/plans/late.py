"""Incremental updates that merge late-arriving ticks and correct the rows they affect.

A high-water mark is cheap but drops late ticks. These updates take the newly arrived ticks
instead, however late, and read and rewrite only the hours that those can affect. They are
idempotent, so a failed run can simply be retried.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.ranges import in_ranges, get_covering_ranges
from tickloom.functions.times import HOUR, MINUTE, time_bucket, utc_date
from tickloom.layouts import ALERTS, TICK_KEY, live
from tickloom.models.alerts import alerts_from_changes, price_changes
from tickloom.models.silver import (
    GAP_COLUMNS,
    HAS_KEY,
    distinct_ticks,
    last_ticks,
    resolve_conflicts,
    with_gaps,
)
from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint
from tickloom.settings import AlertSettings
from tickloom.sources.table import Layout, Table

LINKED_TICKS = live(
    Layout(
        name="linked_ticks",
        schema="""
            pair string, ingested_at timestamp, price double, event_date date,
            previous_ingested_at timestamp, seconds_since_last_tick bigint, inserted_run int,
            updated_run int""",
        key=TICK_KEY,
        time="ingested_at",
    )
)

# Each pair's last tick in each partition of a linked ticks table, used to find adjacent ticks
# without scanning other partitions. Each date also carries forward every pair's last earlier
# tick, so the earlier partitions of this index don't need to be read either.
PARTITION_ENDS = Layout(
    name="partition_ends",
    schema="pair string, ingested_at timestamp, listed_on date",
    key=(*TICK_KEY, "listed_on"),
    time="ingested_at",
    cluster_by=(),
    partition_by="listed_on",
)

LIVE_ALERTS = live(ALERTS)

ALERT_CHANGES = Layout(
    name="alert_changes",
    schema="""
        run_no int, pair string, alert_time timestamp, change_type string,
        reference_time timestamp, percent_change double, alert_type string""",
    key=("run_no", "pair", "alert_time"),
    time="alert_time",
    partition_by="run_no",
)

_QUOTE_COLUMNS = ("price", "bid_price", "ask_price", "vwap_24h", "volume_24h")
_QUOTE_BUCKETS = 4
LATEST_QUOTES = Layout(
    name="latest_quotes",
    schema="""
        pair string, ingested_at timestamp, price double, bid_price double, ask_price double,
        vwap_24h double, volume_24h double, written_run int, pair_bucket int""",
    key=("pair",),
    time="ingested_at",
    partition_by="pair_bucket",
)


def merge_late_ticks(
    table: Table, ends_table: Table, incoming: DataFrame, run_no: int
) -> None:
    """Insert incoming ticks that aren't stored yet and recompute the gaps of their successors.

    Conflicting rows for a key are resolved as in silver, regardless of arrival order. Ticks after
    their pair's last stored tick are appended. A partition is rewritten only if a row changes.

    ``table`` has tick columns and the gap columns. If it has ``inserted_run`` and ``updated_run``,
    they record the runs that inserted a row and that last changed its predecessor.
    """
    key = list(TICK_KEY)
    audit_cols = ("inserted_run", "updated_run")
    tick_cols = [
        name for name in table.layout.columns if name not in (*GAP_COLUMNS, *audit_cols)
    ]
    incoming = incoming.filter(HAS_KEY).select(*tick_cols)
    matched = table.read_ranges(get_covering_ranges(incoming, "ingested_at")).join(
        incoming, key, "left_semi"
    )
    candidates = incoming.unionByName(
        matched.select(*tick_cols, F.lit(True).alias("_known")),
        allowMissingColumns=True,
    )
    upserts = checkpoint(
        resolve_conflicts(candidates, "_known").filter("_known IS NULL").drop("_known")
    )
    dates = ends_table.partitions_of(
        upserts.withColumnRenamed("event_date", "listed_on")
    )
    if not dates:
        return

    stored_dates = ends_table.partitions()
    next_idx = bisect_right(stored_dates, dates[0])
    stored_ends = checkpoint(
        _partition_ends(table, ends_table.read(stored_dates[max(next_idx - 1, 0) :]))
    )
    rewrite_partitions = _partitions_with_successors(table, upserts, stored_ends)
    # Write the partition ends first: if they get ahead of the table, a retry only rewrites more.
    updated_ends = _partition_ends(
        table, upserts.select(*key).union(stored_ends.select(*key))
    )
    dates = sorted({*dates, *stored_dates[next_idx:]})
    ends_table.change(_expand_ends_to_dates(dates, updated_ends), dates)

    stored = table.read(rewrite_partitions).withColumnRenamed(
        "previous_ingested_at", "stored_previous"
    )
    predecessors = stored_ends.filter(~table.is_in(rewrite_partitions)).withColumn(
        "_outside", F.lit(True)
    )
    linked = with_gaps(
        stored.join(upserts, key, "left_anti")
        .unionByName(upserts, allowMissingColumns=True)
        .unionByName(predecessors, allowMissingColumns=True)
    ).filter("_outside IS NULL")
    if audit_cols[0] in linked.columns:
        preserved_run = F.expr(
            "if(previous_ingested_at <=> stored_previous, updated_run, NULL)"
        )
        linked = linked.withColumn("updated_run", preserved_run).fillna(
            run_no, audit_cols
        )
    table.change(linked, rewrite_partitions)


def _partition_ends(table: Table, ticks: DataFrame) -> DataFrame:
    dated_ticks = ticks.withColumn("event_date", utc_date("ingested_at"))
    return last_ticks(dated_ticks, table.layout.partition)


def _expand_ends_to_dates(dates: list[str], partition_ends: DataFrame) -> DataFrame:
    """Repeat each partition end for the ``dates`` from its own through its pair's next end."""
    next_date = F.lead("event_date").over(
        Window.partitionBy("pair").orderBy("ingested_at")
    )
    covered_dates = F.filter(
        F.lit(dates).cast("array<date>"),
        lambda day: day.between(F.col("event_date"), F.coalesce("following", day)),
    )
    return partition_ends.withColumn("following", next_date).withColumn(
        "listed_on", F.explode(covered_dates)
    )


def _partitions_with_successors(
    table: Table, upserts: DataFrame, stored_ends: DataFrame
) -> list[str]:
    """Return the partitions that hold an upserted tick's key or the next stored tick."""
    # After a failed run, a new tick is already its partition's end and must not mask its successor.
    exclusive_end = F.timestamp_micros(F.unix_micros(F.max("ingested_at")) + 1)
    bounds = upserts.groupBy("pair", table.layout.partition).agg(
        F.array(F.min("ingested_at"), exclusive_end).alias("times")
    )
    markers = bounds.select(
        "pair", F.explode("times").alias("ingested_at"), F.lit(True).alias("new")
    )
    pair_window = Window.partitionBy("pair").orderBy("ingested_at", F.desc("new"))
    return table.partitions_of(
        markers.unionByName(stored_ends, allowMissingColumns=True)
        .withColumn("follows_new", F.lag("new").over(pair_window))
        .filter("new IS NULL AND follows_new")
    )


def alert_changes(
    alerts: Table,
    raw_ticks: DataFrame | Table,
    incoming: DataFrame,
    settings: AlertSettings = AlertSettings(),
) -> DataFrame:
    """Return the changes that sync ``alerts`` with ``raw_ticks``, which now includes ``incoming``.

    The result has the alert columns (the old values for a delete) and a ``change_type`` of INSERT,
    UPDATE or DELETE. A tick affects only its own alert and those of ticks that may use it as their
    reference, so only those hours of its pair are read and recomputed.
    """
    lookback_micros = (settings.lookback_minutes + settings.max_gap_minutes) * MINUTE
    scan_hours = lookup_table(_affected_hours(incoming, lookback_micros))
    affected_hours = scan_hours.filter("is_affected")
    ranges = [
        (n * HOUR, (n + 1) * HOUR - 1)
        for (n,) in scan_hours.select("hour").distinct().collect()
    ]
    if isinstance(raw_ticks, Table):
        raw_ticks = raw_ticks.read_ranges(ranges)

    def filter_to_hours(
        df: DataFrame, time_col: str, pair_hours: DataFrame
    ) -> DataFrame:
        filtered = df.filter(in_ranges(time_col, ranges))
        filtered = filtered.withColumn(
            "hour", time_bucket(F.unix_micros(time_col), HOUR)
        )
        return filtered.join(pair_hours, ["pair", "hour"], "left_semi").drop("hour")

    scanned_ticks = filter_to_hours(
        raw_ticks.select(*TICK_KEY, "price"), "ingested_at", scan_hours
    )
    changes = price_changes(
        distinct_ticks(scanned_ticks), settings, outline=scanned_ticks
    )
    recomputed = filter_to_hours(
        alerts_from_changes(changes, settings), "alert_time", affected_hours
    )
    stored = filter_to_hours(alerts.read_ranges(ranges), "alert_time", affected_hours)
    return diff_rows(stored, recomputed, alerts.layout)


def diff_rows(stored: DataFrame, expected: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows that differ from ``stored`` to ``expected``, with their ``change_type``."""
    old, new = (
        df.select(*layout.key, F.struct(*layout.columns).alias(name))
        for df, name in ((stored, "old"), (expected, "new"))
    )
    change_type = """
        CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END"""
    return (
        new.join(old, list(layout.key), "full")
        .filter("NOT (new <=> old)")
        .selectExpr(f"{change_type} AS change_type", "coalesce(new, old) AS changed")
        .selectExpr("change_type", "changed.*")
    )


def apply_changes(table: Table, changes: DataFrame) -> None:
    """Merge the output of ``diff_rows``. Partitions with only inserts keep their files."""
    table.merge(changes, delete_if=F.col("change_type") == "DELETE")


def reconcile_alerts(
    alerts: Table,
    change_log: Table,
    raw_ticks: DataFrame,
    incoming: DataFrame,
    run_no: int,
    settings: AlertSettings = AlertSettings(),
) -> None:
    """Compute, log and apply ``alert_changes``. Logging first ensures every change is recorded."""
    changes = checkpoint(alert_changes(alerts, raw_ticks, incoming, settings))
    change_log.insert_missing(changes.withColumn("run_no", F.lit(run_no)))
    apply_changes(alerts, changes)


def _affected_hours(incoming: DataFrame, lookback_micros: int) -> DataFrame:
    """Return, per pair, the hours whose alerts may change and the lookback hours they need."""
    micros = F.unix_micros("ingested_at")
    first_scan_hour = time_bucket(F.col("own_hour") * HOUR - lookback_micros, HOUR)
    return (
        incoming.groupBy("pair", time_bucket(micros, HOUR).alias("own_hour"))
        .agg(time_bucket(F.max(micros) + lookback_micros, HOUR).alias("last_affected"))
        .withColumn("hour", F.explode(F.sequence(first_scan_hour, "last_affected")))
        .groupBy("pair", "hour")
        .agg(F.expr("bool_or(hour >= own_hour) AS is_affected"))
    )


def upsert_latest_quotes(table: Table, incoming: DataFrame, run_no: int) -> None:
    """Upsert each pair's latest incoming tick, unless the stored one is at least as recent."""
    latest = incoming.groupBy("pair").agg(
        F.max("ingested_at").alias("ingested_at"),
        *(F.max_by(name, "ingested_at").alias(name) for name in _QUOTE_COLUMNS),
    )
    bucket = F.pmod(F.xxhash64("pair"), F.lit(_QUOTE_BUCKETS)).cast("int")
    table.merge(
        latest.join(
            table.read().selectExpr("pair", "ingested_at AS stored_at"), "pair", "left"
        )
        .filter("stored_at IS NULL OR ingested_at > stored_at")
        .withColumns({"written_run": F.lit(run_no), "pair_bucket": bucket})
    )
