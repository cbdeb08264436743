"""Incremental table updates based on each table's high-water mark.

Each update reads the high-water mark from its target table, so it is idempotent and catches up
automatically after a failed run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import layouts
from tickloom.functions.times import midnight
from tickloom.models.alerts import price_alerts
from tickloom.models.candles import candles
from tickloom.models.price_index import price_index
from tickloom.models.silver import TICK_COLUMNS, last_ticks, to_silver
from tickloom.models.vwap import vwap_deviation
from tickloom.plans.late import apply_changes, diff_rows
from tickloom.quality.column_tests import ColumnTest, alert_tests
from tickloom.settings import Settings
from tickloom.sources.table import Layout, Table

# Deduplicated ticks. Passing a Table limits file listing to the required date partitions.
Ticks = DataFrame | Table

# Timestamp resolution: a cutoff this far past a high-water mark selects exactly the rows after it.
_ONE_MICROSECOND = timedelta(microseconds=1)


def since(cutoff: datetime, time_col: str = "ingested_at") -> Column:
    """Return a filter for rows at or after a UTC cutoff, with a date bound to prune partitions."""
    return (F.col(time_col) >= F.lit(cutoff)) & (F.col("event_date") >= cutoff.date())


def _read_ticks(
    ticks: Ticks, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Read all ticks, or those from ``start`` (inclusive) to an optional ``end`` (exclusive)."""
    if start is None:
        return ticks.read() if isinstance(ticks, Table) else ticks
    if isinstance(ticks, Table):
        dates = ticks.partitions_since(start)
        ticks = ticks.read(
            [day for day in dates if end is None or day <= str(end.date())]
        )
    if end is not None:
        ticks = ticks.filter(
            (ticks.ingested_at < F.lit(end)) & (ticks.event_date <= end.date())
        )
    return ticks.filter(since(start))


def update_silver(
    table: Table,
    staged: DataFrame,
    settings: Settings = Settings(),
    full_refresh: bool = False,
) -> None:
    """Merge staged ticks past the high-water mark minus lateness, or all if the table is empty."""
    eod_snapshots = Table(table.spark, table.root, layouts.SILVER_DAY_ENDS)
    watermark = None if full_refresh else table.high_water_mark()
    if watermark is None:
        eod_snapshots.clear()
        table.overwrite(to_silver(staged))
        return
    cutoff = watermark + _ONE_MICROSECOND - settings.refresh.lateness
    eod_snapshots.clear(eod_snapshots.partitions_since(cutoff))
    is_pending = since(cutoff)
    ticks = staged.filter(is_pending).selectExpr(*TICK_COLUMNS)
    if settings.refresh.link_runs or settings.refresh.lateness:
        recent = table.read(table.partitions_since(cutoff)).selectExpr(*TICK_COLUMNS)
        prior_ticks = last_ticks(recent.filter(~is_pending)).union(
            _last_ticks_before_date(table, eod_snapshots, cutoff)
        )
        ticks = ticks.unionByName(recent.filter(is_pending))
        ticks = ticks.unionByName(last_ticks(prior_ticks), allowMissingColumns=True)
    table.merge_since(to_silver(ticks).filter(is_pending), cutoff, watermark)


def _last_ticks_before_date(
    silver: Table, eod_snapshots: Table, cutoff: datetime
) -> DataFrame:
    """Return each pair's last tick before the cutoff date, adding a new snapshot if needed."""
    eod_snapshots.settle()
    non_empty_dates = (
        day
        for day in reversed(eod_snapshots.partitions())
        if eod_snapshots.files_and_bytes(day)[0]
    )
    latest_date = next(non_empty_dates, "")
    snapshot = eod_snapshots.read([latest_date] if latest_date else [])
    if not (
        missing_dates := [
            day for day in silver.partitions() if latest_date < day < str(cutoff.date())
        ]
    ):
        return snapshot
    combined = snapshot.union(silver.read(missing_dates).select(*snapshot.columns))
    eod_snapshots.append(
        last_ticks(combined).withColumn("event_date", F.lit(missing_dates[-1]))
    )
    return eod_snapshots.read(missing_dates[-1:])


@dataclass(frozen=True, kw_only=True)
class GoldModel:
    """A gold table's transformation and tests. By default, every run overwrites the whole table."""

    layout: Layout
    compute: Callable[[DataFrame, Settings], DataFrame]
    tests: Callable[[Settings], list[ColumnTest]] = lambda settings: []

    def update(
        self,
        table: Table,
        ticks: Ticks,
        settings: Settings = Settings(),
        full_refresh: bool = False,
    ) -> None:
        """Update ``table`` from ``ticks``."""
        table.settle()
        watermark = None if full_refresh else table.high_water_mark()
        if watermark is None:
            table.overwrite(self.compute(_read_ticks(ticks), settings))
        else:
            self._extend(table, ticks, settings, watermark)

    def oldest_change(self, settings: Settings, watermark: datetime) -> datetime | None:
        """Return the earliest time an update from ``watermark`` can affect; None if unbounded."""
        return None

    def _extend(
        self, table: Table, ticks: Ticks, settings: Settings, watermark: datetime
    ) -> None:
        table.overwrite(self.compute(_read_ticks(ticks), settings))


@dataclass(frozen=True, kw_only=True)
class KeyedModel(GoldModel):
    """A gold table whose latest rows are recomputed and upserted by key.

    ``reread`` is how far before the high-water mark recomputation starts. ``reach`` is the maximum
    time between an output row and the ticks it depends on.
    """

    reread: Callable[[Settings], timedelta]
    reach: Callable[[Settings], timedelta] = lambda settings: timedelta()

    def oldest_change(self, settings: Settings, watermark: datetime) -> datetime:
        return watermark - self.reread(settings) - settings.refresh.lateness

    def _extend(
        self, table: Table, ticks: Ticks, settings: Settings, watermark: datetime
    ) -> None:
        cutoff = self.oldest_change(settings, watermark)
        use_lookback = settings.refresh.full_lookback or settings.refresh.lateness
        recomputed = self.compute(
            _read_ticks(ticks, cutoff - self.reach(settings) * bool(use_lookback)),
            settings,
        )
        is_pending = since(cutoff, self.layout.time)
        if use_lookback and cutoff <= watermark:
            existing = table.read(table.partitions_since(cutoff)).filter(is_pending)
            apply_changes(
                table, diff_rows(existing, recomputed.filter(is_pending), self.layout)
            )
        else:
            table.merge_since(recomputed.filter(is_pending), cutoff, watermark)

    def backfill(
        self,
        table: Table,
        ticks: Ticks,
        start_date: date,
        end_date: date,
        settings: Settings = Settings(),
    ) -> None:
        """Recompute only the partitions from ``start_date`` to ``end_date``, inclusive."""
        dates = [
            str(start_date + timedelta(days=n))
            for n in range((end_date - start_date).days + 1)
        ]
        start = midnight(start_date)
        end = midnight(end_date) + timedelta(days=1)
        input_ticks = _read_ticks(
            ticks, start - self.reach(settings), end + self.reach(settings)
        )
        table.overwrite(self.compute(input_ticks, settings), dates)


class IndexModel(GoldModel):
    """The price index model. It has no merge key, so its latest partitions are overwritten instead.

    Every row depends on the first match, so the ticks around that match are also read. The result
    is exact for sources appended in time order, such as silver. Other sources need a full refresh.
    """

    def _extend(
        self, table: Table, ticks: Ticks, settings: Settings, watermark: datetime
    ) -> None:
        margin = timedelta(seconds=settings.index.tolerance_seconds + 1)
        cutoff = midnight(watermark - settings.refresh.lateness - margin)
        first_match = table.low_water_mark()
        if cutoff - margin <= first_match + margin:
            super()._extend(table, ticks, settings, watermark)
            return
        baseline_ticks = _read_ticks(ticks, first_match - margin, first_match + margin)
        input_ticks = baseline_ticks.unionByName(_read_ticks(ticks, cutoff - margin))
        table.overwrite_since(self.compute(input_ticks, settings), cutoff)


def _candle_length(settings: Settings) -> timedelta:
    return timedelta(minutes=settings.candles.interval_minutes)


def _lookback_plus(settings: Settings, minutes: int) -> timedelta:
    return timedelta(minutes=settings.alerts.lookback_minutes + minutes)


# The latest stored candle may be incomplete, and late-arriving ticks may affect earlier candles.
CANDLES = KeyedModel(
    layout=layouts.CANDLES,
    compute=lambda ticks, settings: candles(ticks, settings.candles),
    reread=lambda settings: settings.candles.reread_intervals
    * _candle_length(settings),
    reach=_candle_length,
)
# Reread enough history for ticks after the latest alert to find a reference within a normal gap.
ALERTS = KeyedModel(
    layout=layouts.ALERTS,
    compute=lambda ticks, settings: price_alerts(ticks, settings.alerts),
    reread=lambda settings: _lookback_plus(settings, settings.alerts.gap_slack_minutes),
    reach=lambda settings: _lookback_plus(settings, settings.alerts.max_gap_minutes),
    tests=lambda settings: alert_tests(settings.quality),
)
VWAP_DEVIATION = KeyedModel(
    layout=layouts.VWAP_DEVIATION,
    compute=lambda ticks, settings: vwap_deviation(ticks),
    reread=lambda settings: -_ONE_MICROSECOND,
)
PRICE_INDEX = IndexModel(
    layout=layouts.PRICE_INDEX,
    compute=lambda ticks, settings: price_index(ticks, settings.index),
)

KEYED_MODELS = (CANDLES, ALERTS, VWAP_DEVIATION)
GOLD_MODELS = (*KEYED_MODELS, PRICE_INDEX)
