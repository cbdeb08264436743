"""Table reconciliation: control totals, drift from a full rebuild, and row counts per stage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import layouts
from tickloom.models.messages import bronze_rows
from tickloom.plans.build import Lakehouse
from tickloom.sources.bronze import read_lines
from tickloom.sources.table import Layout, Table

# The column summed for each table's control total.
CONTROL_COLUMNS = {
    layouts.QUARANTINE: "price",
    layouts.SILVER: "price",
    layouts.CANDLES: "close_price",
    layouts.ALERTS: "reference_price",
    layouts.VWAP_DEVIATION: "vwap_24h",
    layouts.PRICE_INDEX: "eth_price",
}
# Columns that depend on adjacent rows, so their sums expose inconsistencies at run boundaries.
DETAIL_COLUMNS = {
    layouts.SILVER: "seconds_since_last_tick",
    layouts.CANDLES: "tick_count",
    layouts.ALERTS: "actual_lookback_minutes",
}


def control_totals(
    lake: Lakehouse,
    tables: Sequence[Layout],
    *group_cols: str,
    with_details: bool = False,
) -> DataFrame:
    """Return ``row_count`` and ``value_sum`` for each table (``model``), overall or per group.

    ``with_details`` adds a ``detail_sum``, which is 0 for a table without a detail column.
    """

    def compute_totals(layout: Layout) -> DataFrame:
        value_sum = F.expr(f"coalesce(sum({CONTROL_COLUMNS[layout]}), 0) AS value_sum")
        detail_sum = F.expr(
            f"coalesce(sum({DETAIL_COLUMNS.get(layout, 0)}), 0) AS detail_sum"
        )
        sums = [value_sum, detail_sum] if with_details else [value_sum]
        totals = (
            lake.table(layout)
            .read()
            .groupBy(*group_cols)
            .agg(F.expr("count(*) AS row_count"), *sums)
        )
        return totals.selectExpr(f"'{layout.name}' AS model", "*")

    return reduce(DataFrame.unionByName, map(compute_totals, tables))


def measure_drift(table: Table, rebuilt: DataFrame) -> DataFrame:
    """Compare a keyed table with a full rebuild and count the differences per date.

    A refresh never reprocesses ticks that arrived too late, and never deletes a row. This finds
    the dates left with missing, surplus or changed rows, so that they can be backfilled.
    """
    join_keys = ["event_date", *table.layout.key]
    stored = table.read().selectExpr(*join_keys, "struct(*) AS stored")
    expected = rebuilt.select(*join_keys, F.struct(*table.layout.columns).alias("due"))
    return (
        stored.join(expected, join_keys, "full")
        .groupBy(F.lit(table.layout.name).alias("model"), "event_date")
        .agg(
            F.expr("count(stored) AS stored_rows"),
            F.expr("count_if(stored IS NULL) AS missing_rows"),
            F.expr("count_if(due IS NULL) AS surplus_rows"),
            F.expr("count_if(stored <> due) AS changed_rows"),
        )
        .selectExpr(
            "*", "missing_rows + surplus_rows + changed_rows > 0 AS needs_backfill"
        )
    )


def pair_funnel(responses: DataFrame, lake: Lakehouse) -> DataFrame:
    """Return each polled pair's row count at every stage from poll to gold, and its last close."""
    candles = lake.table(layouts.CANDLES).read()
    deviations = lake.table(layouts.VWAP_DEVIATION).read()
    stages = {
        "polls": responses,
        "landed": bronze_rows(read_lines(lake.spark, lake.bronze_dir)),
        "quarantined": lake.table(layouts.QUARANTINE).read(),
        "silver_rows": lake.table(layouts.SILVER).read(),
        "candles": candles,
        "alerts": lake.table(layouts.ALERTS).read(),
        "above_vwap": deviations.filter("vwap_position = 'ABOVE_VWAP'"),
    }
    tagged_dfs = (
        df.selectExpr("pair", f"'{name}' AS stage") for name, df in stages.items()
    )
    last_close = F.max_by("close_price", "window_start").alias("last_close")
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("pair")
        .agg(*(F.expr(f"count_if(stage = '{name}') AS {name}") for name in stages))
        .filter("polls > 0")
        .join(candles.groupBy("pair").agg(last_close), "pair", "left")
    )
