"""Time ranges covered by a batch, as predicates that can be pushed down to Parquet scans."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, time_bucket

# Inclusive start and end, in epoch microseconds.
TimeRange = tuple[int, int]

_MAX_RANGES = 24


def get_covering_ranges(
    df: DataFrame, time_col: str, padding: int = 0
) -> list[TimeRange]:
    """Return the min-max time range of each non-empty hour, extended both ways by ``padding``."""
    micros = F.unix_micros(time_col)
    hourly_bounds = (
        df.groupBy(time_bucket(micros, HOUR))
        .agg(F.min(micros), F.max(micros))
        .dropna()
        .collect()
    )
    return [(start - padding, end + padding) for _, start, end in hourly_bounds]


def in_ranges(time_col: str, ranges: Iterable[TimeRange]) -> Column:
    """Build a predicate that matches every timestamp in ``ranges``.

    To limit its size, it excludes only the widest gaps, so timestamps in smaller gaps may match.
    """
    ranges = sorted(ranges)
    if not ranges:
        return F.lit(False)
    max_ends = list(accumulate((end for _, end in ranges), max))
    gaps = [
        (end, start) for end, (start, _) in zip(max_ends, ranges[1:]) if start > end + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        max_ends[-1],
    ]
    return F.expr(
        " OR ".join(
            f"{time_col} >= timestamp_micros({start}) AND {time_col} <= timestamp_micros({end})"
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
    )
