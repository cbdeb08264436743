"""Silver: one row per pair and timestamp, with the time since the pair's previous tick."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import seconds_between, utc_date
from tickloom.layouts import SILVER, TICK_KEY
from tickloom.models.ticker import TICKER_FIELDS
from tickloom.operators.series import with_previous

GAP_COLUMNS = ("previous_ingested_at", "seconds_since_last_tick")
TICK_COLUMNS = tuple(name for name in SILVER.columns if name not in GAP_COLUMNS)
_MEASURES = tuple(
    field.column for field in TICKER_FIELDS if field.column in TICK_COLUMNS
)

# Applied up front: joins would otherwise infer this filter for only some consumers of the
# deduplicated ticks, which prevents shuffle reuse.
HAS_KEY = "pair IS NOT NULL AND ingested_at IS NOT NULL"


def distinct_ticks(df: DataFrame) -> DataFrame:
    """Deduplicate ticks by pair and timestamp, assuming rows with the same key are identical."""
    ticks = df.filter(HAS_KEY).dropDuplicates(list(TICK_KEY))
    # Recompute the date from the key so that date filters can still be pushed down to the scan.
    return ticks.withColumn("event_date", utc_date("ingested_at"))


def resolve_conflicts(staged: DataFrame, *tiebreakers: str) -> DataFrame:
    """Keep one whole row per pair and timestamp when duplicates may have conflicting values.

    The first row ordered by its measures (ascending, nulls last) is kept, so the result does not
    depend on input order. Spark selects the top row per input partition before the shuffle.
    """
    order_cols = [name for name in (*_MEASURES, *tiebreakers) if name in staged.columns]
    window = Window.partitionBy(*TICK_KEY).orderBy(*map(F.asc_nulls_last, order_cols))
    ranked = staged.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def with_gaps(ticks: DataFrame, outline: DataFrame | None = None) -> DataFrame:
    """Add the timestamp of the pair's previous tick and the elapsed time in whole seconds."""
    return with_previous(ticks, ["pair"], "ingested_at", outline=outline).withColumn(
        "seconds_since_last_tick",
        seconds_between("previous_ingested_at", "ingested_at"),
    )


def last_ticks(ticks: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Return the timestamp and date of each pair's latest tick, optionally per ``group_cols``."""
    latest = ticks.groupBy("pair", *group_cols).agg(
        F.max("ingested_at").alias("ingested_at")
    )
    return latest.select(*TICK_KEY, utc_date("ingested_at").alias("event_date"))


def to_silver(staged: DataFrame) -> DataFrame:
    """Build silver rows by deduplicating staged ticks and adding the gap columns."""
    return with_gaps(
        resolve_conflicts(staged.selectExpr(*TICK_COLUMNS)), outline=staged
    )
