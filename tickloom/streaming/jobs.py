"""Registry of the streaming jobs and the tables that each one maintains."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans import late
from tickloom.settings import Settings
from tickloom.sources.table import Layout, Table
from tickloom.streaming import growing, lateness, repairing
from tickloom.streaming.runner import SEEN_TICKS


@dataclass(frozen=True)
class LiveJob:
    """A streaming job's ``start_*`` function, tables (output first) and input measure columns."""

    starter: Callable[..., StreamingQuery]
    tables: tuple[Layout, ...]
    measures: tuple[str, ...] = ("price",)

    def start(
        self, ticks: DataFrame, tables_dir: str, checkpoint_dir: str, settings: Settings
    ) -> StreamingQuery:
        """Start or resume the job. No other job may write to its tables in ``tables_dir``."""
        tables = [
            Table(ticks.sparkSession, tables_dir, layout) for layout in self.tables
        ]
        for table in tables:
            table.settle()
        return self.starter(ticks, *tables, checkpoint_dir, settings)

    def read(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Read the job's output table."""
        return Table(spark, tables_dir, self.tables[0]).read()


def _namespace_layout(layout: Layout, job_name: str) -> Layout:
    """Prefix a table name with the job name, so that jobs can share a directory."""
    return replace(layout, name=f"{job_name}_{layout.name}")


LIVE_JOBS = {
    "dedup": LiveJob(
        growing.start_dedup,
        (growing.UNIQUE_TICKS,),
        ("price", "vwap_24h", "volume_24h"),
    ),
    "vwap-deviation": LiveJob(
        growing.start_vwap_deviation, (growing.LIVE_DEVIATIONS,), ("price", "vwap_24h")
    ),
    "matches": LiveJob(
        growing.start_matching,
        (growing.MATCHED_TICKS, _namespace_layout(growing.PRICE_HISTORY, "matches")),
    ),
    "candles": LiveJob(
        growing.start_candles,
        (growing.LIVE_CANDLES, growing.CANDLE_HISTORY),
        ("price", "volume_24h"),
    ),
    "rolling-range": LiveJob(
        growing.start_rolling_range,
        (growing.ROLLING_RANGES, _namespace_layout(growing.PRICE_HISTORY, "ranges")),
    ),
    "tick-gaps": LiveJob(
        repairing.start_tick_gaps, (late.LINKED_TICKS, late.PARTITION_ENDS)
    ),
    "alerts": LiveJob(
        repairing.start_alerts,
        (late.LIVE_ALERTS, _namespace_layout(growing.PRICE_HISTORY, "alerts")),
    ),
    "sessions": LiveJob(
        repairing.start_sessions,
        (repairing.SESSIONS, _namespace_layout(SEEN_TICKS, "sessions")),
        (),
    ),
    "late-split": LiveJob(
        lateness.start_late_split,
        (
            lateness.ON_TIME_CANDLES,
            lateness.LATE_TICKS,
            lateness.HIGH_WATERMARK,
            _namespace_layout(SEEN_TICKS, "split"),
        ),
    ),
}
