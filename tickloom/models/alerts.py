"""Price alerts for ticks whose change over the lookback period reaches a threshold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.evaluation import evaluate_once
from tickloom.functions.prices import percent_change
from tickloom.functions.times import MINUTE, utc_date
from tickloom.layouts import ALERTS
from tickloom.operators.time_joins import with_asof_values
from tickloom.settings import AlertSettings


def price_changes(
    ticks: DataFrame,
    settings: AlertSettings | Mapping[str, AlertSettings] = AlertSettings(),
    outline: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each tick with its reference price, percent change and the columns in ``keep``.

    The reference is the tick with a non-null price whose age in whole minutes is closest to the
    lookback, with ties going to the latest. It is always the latest tick of its age, so there are
    few candidates: the latest tick at least N minutes old, for each N from the lookback minus the
    early slack up to the lookback. A few as-of lookups over one sort thus replace a range join.

    If ``ticks`` has a pending deduplication, pass the raw ticks as ``outline`` to avoid running it
    twice. To share the sort across several ``settings``, pass a mapping keyed by column prefix.
    """
    rules_by_prefix = settings if isinstance(settings, Mapping) else {"": settings}
    min_ages, tolerances = {}, {}
    for prefix, rule in rules_by_prefix.items():
        for name, min_age in _reference_candidates(prefix, rule).items():
            min_ages[name] = min_age
            tolerances[name] = (rule.lookback_minutes + rule.max_gap_minutes) * MINUTE
    matched = with_asof_values(
        ticks.select("pair", "ingested_at", "price", *keep),
        ["pair"],
        "ingested_at",
        "price",
        distances=min_ages,
        tolerance=tolerances,
        outline=outline,
    )

    change_cols = []
    for prefix, rule in rules_by_prefix.items():
        ref_col = f"_{prefix}winner"
        matched = _with_nearest_reference(
            matched,
            ref_col,
            [*_reference_candidates(prefix, rule)],
            rule.lookback_minutes,
        )
        age = _minutes_since(f"{ref_col}.time")
        spans_gap = (
            f"({age} > {rule.lookback_minutes + rule.gap_slack_minutes}) IS TRUE"
        )
        change_cols += [
            F.expr(f"{ref_col}.time AS {prefix}reference_time"),
            F.expr(f"{ref_col}.price AS {prefix}reference_price"),
            F.expr(f"{age} AS {prefix}actual_lookback_minutes"),
            percent_change("price", f"{ref_col}.price").alias(
                f"{prefix}percent_change"
            ),
            F.expr(f"{spans_gap} AS {prefix}is_gap_comparison"),
        ]
    return matched.select("pair", "ingested_at", "price", *change_cols, *keep)


def _reference_candidates(prefix: str, settings: AlertSettings) -> dict[str, int]:
    """Map each reference candidate's column name to its minimum age, most recent first."""
    lookback = settings.lookback_minutes
    ages = range(lookback - settings.early_slack_minutes, lookback + 1)
    return {f"_{prefix}finalist_{i}": age * MINUTE for i, age in enumerate(ages)}


def _with_nearest_reference(
    matched: DataFrame, output_col: str, candidates: list[str], lookback: int
) -> DataFrame:
    """Add a struct with the time and price of the candidate whose age is closest to the lookback."""
    deviations = (
        f"abs({_minutes_since(f'{c}_time')} - {lookback}) AS {c}_miss"
        for c in candidates
    )
    min_deviation = f"least({', '.join(f'{c}_miss' for c in candidates)}, NULL)"
    cases_latest_first = (
        f"WHEN {c}_miss THEN ({c}_time AS time, {c} AS price)" for c in candidates
    )
    nearest = f"CASE {min_deviation} {' '.join(cases_latest_first)} END"
    return matched.selectExpr("*", *deviations).selectExpr(
        "*", f"{evaluate_once(nearest)} AS {output_col}"
    )


def _minutes_since(time_col: str) -> str:
    return f"(unix_micros(ingested_at) - unix_micros({time_col})) div {MINUTE}"


def alert_type(settings: AlertSettings, change_col: str = "percent_change") -> Column:
    """Return DROP or SPIKE when the percent change reaches a threshold, otherwise null."""
    percent = F.col(change_col)
    is_drop = percent <= settings.drop_threshold
    is_spike = percent >= settings.spike_threshold
    return F.when(is_drop, "DROP").when(is_spike, "SPIKE")


def alerts_from_changes(
    changes: DataFrame, settings: AlertSettings = AlertSettings()
) -> DataFrame:
    """Return the ``price_changes`` rows that reach a threshold, in the alerts schema."""
    derived_cols = {
        "alert_type": alert_type(settings),
        "event_date": utc_date("ingested_at"),
    }
    return (
        changes.withColumns(derived_cols)
        .filter("alert_type IS NOT NULL")
        .withColumnsRenamed({"ingested_at": "alert_time", "price": "current_price"})
        .selectExpr(*ALERTS.columns)
    )


def price_alerts(
    ticks: DataFrame, settings: AlertSettings = AlertSettings()
) -> DataFrame:
    """Return one alert per tick whose rounded change from its reference reaches a threshold."""
    return alerts_from_changes(price_changes(ticks, settings), settings)
