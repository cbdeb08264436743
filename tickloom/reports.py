"""Dashboard series, analyses and feed audits computed from stored lakehouse tables."""

from __future__ import annotations

import inspect
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom import layouts
from tickloom.analytics import (
    alert_studies,
    comovement,
    dashboard,
    market,
    vwap_studies,
)
from tickloom.learning import anomalies
from tickloom.models.alerts import price_changes
from tickloom.models.price_index import indexed_matches
from tickloom.quality import feed
from tickloom.settings import Settings
from tickloom.sources.table import Layout, Table

REPORTS = {
    report.__name__: report
    for report in (
        dashboard.newest_alerts,
        dashboard.alerts_by_type,
        dashboard.alerts_per_hour,
        dashboard.candle_chart,
        dashboard.fill_candle_gaps,
        dashboard.hourly_vwap_deviation,
        dashboard.index_chart,
        dashboard.daily_movers,
        dashboard.daily_summary,
        dashboard.breadth,
        alert_studies.episodes,
        alert_studies.alerts_to_send,
        alert_studies.follow_through,
        alert_studies.suggest_thresholds,
        vwap_studies.trailing_vwap,
        vwap_studies.crossings,
        vwap_studies.reversion,
        market.traded_volume,
        market.spread_quantiles,
        market.daily_volatility,
        market.trend,
        market.ranked_indexes,
        comovement.priced_in_benchmark,
        comovement.betas,
        comovement.trailing_correlation,
        comovement.strong_couples,
        feed.freshness,
        feed.outages,
        feed.contradictions,
        feed.frozen_runs,
        feed.bad_prints,
        anomalies.tick_anomalies,
    )
}


def run_report(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    settings: Settings = Settings(),
    **options,
) -> DataFrame:
    """Run the named report from ``REPORTS`` on the tables in ``tables_dir``.

    Input tables are injected by parameter name. If the report has a ``settings`` parameter, it
    receives the section matching the type of its default. ``options`` are passed through as
    keyword arguments.
    """

    def read_table(layout: Layout) -> DataFrame:
        return Table(spark, tables_dir, layout).read()

    read_silver = partial(read_table, layouts.SILVER)
    readers = {
        "ticks": read_silver,
        "deliveries": read_silver,
        "candles": partial(read_table, layouts.CANDLES),
        "alerts": partial(read_table, layouts.ALERTS),
        "deviations": partial(read_table, layouts.VWAP_DEVIATION),
        "changes": lambda: price_changes(read_silver(), settings.alerts),
        "matches": lambda: indexed_matches(read_silver(), settings.index),
        "returns": lambda: market.compute_log_returns(read_silver()),
    }
    parameters = inspect.signature(REPORTS[name]).parameters
    kwargs = {table: read() for table, read in readers.items() if table in parameters}
    if "settings" in parameters:
        sections_by_type = {
            type(section): section for section in vars(settings).values()
        }
        kwargs["settings"] = sections_by_type[type(parameters["settings"].default)]
    return REPORTS[name](**kwargs, **options)
