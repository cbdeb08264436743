"""Rolling aggregates over a trailing time window."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, time_bucket_sql
from tickloom.operators.slices import (
    CELL,
    SLICE,
    WIDTH,
    cell_window,
    slice_width,
    widths_by_density,
    with_cell,
)


def _null_safe_sum(*parts: Column) -> Column:
    return sum(F.coalesce(part, F.lit(0)) for part in parts)


# Maps each measure type to its aggregate function and the function that merges partial results.
_AGGREGATORS = {
    "sum": (F.sum, _null_safe_sum),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def _aligned_slice_width(duration: int, num_slices: int) -> Column:
    """Return the largest multiple of the base width, up to ``WIDTH``, that divides ``duration``."""
    widths = [
        duration // count
        for count in range(1, num_slices + 1)
        if num_slices % count == 0
    ]
    candidates = (F.when(F.col(WIDTH) >= width, width) for width in widths[:-1])
    return F.coalesce(*candidates, F.lit(widths[-1])).cast("long")


def trailing_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    nearest: int,
    farthest: int,
    measures: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Add per-key aggregates over the range from ``farthest`` to ``nearest`` before each row.

    Both bounds are inclusive. ``measures`` maps each new column to ``"sum"``, ``"min"`` or
    ``"max"`` and the expression to aggregate. Nulls are ignored; an empty sum is 0.

    A sliding window frame would re-aggregate the whole range for every row, in one task per key.
    Instead, each row is replicated at its own time, the time it enters other rows' ranges, and the
    time it leaves them. A row's result combines the rows entering earlier in its slice, the rows
    leaving later in its slice, and the totals of the full slices in between. No subtraction is
    used, so sums keep their precision next to very large values.

    A sparse key's slice spans several base slices and takes the index of the first, so a single
    window frame selects the intermediate slices regardless of key density.
    """
    duration = farthest - nearest
    if nearest < 0 or duration <= 0 or duration % SECOND:
        raise ValueError(
            "the range must lie in the past and last a whole number of seconds"
        )
    min_slices = math.ceil(duration / slice_width(df, keys))
    num_slices = next(
        count for count in itertools.count(min_slices) if duration % count == 0
    )

    shifts = [F.lit(shift).cast("long") for shift in sorted({0, nearest, farthest})]
    shift = F.col("_shift")
    shifted = (
        widths_by_density(df, keys, time_col)(df)
        .withColumn(WIDTH, _aligned_slice_width(duration, num_slices))
        .withColumn("_shift", F.explode(F.array(*shifts)))
        .withColumn("_at", F.unix_micros(time_col) + shift)
        .withColumn(
            SLICE,
            F.expr(
                f"{time_bucket_sql('_at', WIDTH)} * ({WIDTH} div {duration // num_slices})"
            ),
        )
        .drop(WIDTH)
    )

    prefix_window = cell_window(keys).orderBy("_at")
    suffix_window = cell_window(keys).orderBy(F.desc("_at"))
    between_window = (
        Window.partitionBy(*keys).orderBy(SLICE).rangeBetween(1 - num_slices, -1)
    )
    prefix_aggs = {}
    suffix_aggs = {}
    slice_aggs = []
    between_aggs = []
    output_cols = []
    for name, (agg_type, value) in measures.items():
        aggregate, combine = _AGGREGATORS[agg_type]
        entering_agg = aggregate(F.when(shift == nearest, value))
        prefix_aggs[f"_entered_{name}"] = entering_agg.over(prefix_window)
        suffix_aggs[f"_leaving_{name}"] = aggregate(
            F.when(shift == farthest, value)
        ).over(suffix_window)
        slice_aggs.append(entering_agg.alias(name))
        between_aggs.append(
            aggregate(name).over(between_window).alias(f"_between_{name}")
        )
        parts = (
            ["entered", "leaving", "between"]
            if num_slices > 1
            else ["entered", "leaving"]
        )
        output_cols.append(
            combine(*(F.col(f"_{part}_{name}") for part in parts)).alias(name)
        )

    partials = (
        with_cell(shifted, keys)
        .withColumns(prefix_aggs)
        .filter(shift.isin(0, farthest))
        .withColumns(suffix_aggs)
        .filter(shift == 0)
    )
    if num_slices > 1:
        slice_totals = (
            shifted.filter(shift != farthest).groupBy(*keys, SLICE).agg(*slice_aggs)
        )
        between_totals = with_cell(
            slice_totals.select(*keys, SLICE, *between_aggs), keys
        )
        partials = partials.join(between_totals, [CELL, SLICE, *keys], "left")
    return partials.select(*df.columns, *output_cols)
