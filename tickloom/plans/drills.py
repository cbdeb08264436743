"""Fault injection drills for the worst-case writer failure: a crash partway through a commit."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.build import Lakehouse
from tickloom.plans.reconciliation import control_totals
from tickloom.session import checkpoint
from tickloom.sources.table import CommitIntent, Layout, Table

log = logging.getLogger(__name__)


class SimulatedWriterCrash(RuntimeError):
    """Raised to simulate a writer crash during a drill."""


class FaultInjectingTable(Table):
    """A table whose writer crashes after committing the first partition, without cleaning up."""

    def _put_in_place(self, intent: CommitIntent, partitions: set[str]) -> None:
        super()._put_in_place(intent, {min(partitions)})
        raise SimulatedWriterCrash(
            f"{self.layout.name} after 1 of {len(partitions)} partitions"
        )


def interrupt_and_retry(
    lake: Lakehouse, layout: Layout, merge: Callable[[Table], None], dies: bool = True
) -> DataFrame:
    """Crash a merge mid-commit, retry it, and return the row counts per date at each phase."""

    def snapshot_totals(phase: str) -> DataFrame:
        totals = control_totals(lake, [layout], "event_date")
        return checkpoint(totals.withColumn("moment", F.lit(phase)))

    def build_total_sql(phase: str, metric: str = "row_count") -> str:
        return f"coalesce(sum({metric}) FILTER (WHERE moment = '{phase}'), 0)"

    initial_totals = snapshot_totals("before")
    try:
        merge(
            (FaultInjectingTable if dies else Table)(
                lake.spark, lake.tables_dir, layout
            )
        )
        interim_totals = snapshot_totals("between")
    except SimulatedWriterCrash as exc:
        log.warning("the writer died as planned: %s", exc)
        interim_totals = snapshot_totals("between")
        merge(lake.table(layout))
    return (
        initial_totals.union(interim_totals)
        .union(snapshot_totals("after"))
        .groupBy("model", "event_date")
        .agg(
            F.expr(build_total_sql("before")).alias("rows_before"),
            F.expr(build_total_sql("between")).alias("rows_between"),
            F.expr(build_total_sql("after")).alias("row_count"),
            F.expr(build_total_sql("after", "value_sum")).alias("value_sum"),
        )
    )
