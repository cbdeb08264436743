"""Low-cost feed volume monitoring based on compact daily summaries.

Distinct counts are not additive across days, but their HyperLogLog sketches can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.table import Layout

# 2^14 buckets: at most 16 KB per sketch, with a standard error of about 0.8 percent.
_SKETCH_PRECISION = 14

DAILY_SKETCHES = Layout(
    name="daily_sketches",
    schema="event_date date, last_tick timestamp, row_count bigint, ticks binary, pairs binary",
    key=("event_date",),
    time="last_tick",
    cluster_by=(),
)


def build_daily_sketches(raw_ticks: DataFrame) -> DataFrame:
    """Compute each date's exact row count and HyperLogLog sketches of distinct ticks and pairs."""
    return raw_ticks.groupBy("event_date").agg(
        F.max("ingested_at").alias("last_tick"),
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("pair", "ingested_at"), _SKETCH_PRECISION).alias(
            "ticks"
        ),
        F.hll_sketch_agg(F.xxhash64("pair"), _SKETCH_PRECISION).alias("pairs"),
    )


def estimate_volume_by_period(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct counts per date, plus an overall ``ALL`` row."""
    estimates = (
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(ticks)) AS distinct_ticks"),
        F.expr("hll_sketch_estimate(hll_union_agg(pairs)) AS distinct_pairs"),
    )
    daily = sketches.groupBy(F.expr("string(event_date) AS period_name")).agg(
        *estimates
    )
    return daily.unionByName(
        sketches.select(F.lit("ALL").alias("period_name"), *estimates)
    )
