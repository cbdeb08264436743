"""Order-dependent time series operators: lag, running maximum, and runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import elapsed
from tickloom.operators.slices import (
    SLICE,
    WIDTH,
    cell_window,
    slice_width,
    widths_by_density,
    with_cell,
    with_slice,
)

# An aggregate that gives the same result when applied to its own partial results: sum, min, max.
Combiner = Callable[[Column | str], Column]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous_<name>`` for ``time_col`` and ``columns``, taken from the key's previous row.

    Applies ``lag`` within each slice, seeded with the last row of the key's preceding non-empty
    slice. Finding those boundary rows takes a second pass, which reads ``outline`` if given: a
    version of the same series that is cheaper to compute and may contain duplicates.
    """
    lag_cols = [time_col, *columns]
    outline = df if outline is None else outline
    with_width = widths_by_density(outline, keys, time_col)
    next_slice = F.lead(SLICE).over(Window.partitionBy(*keys).orderBy(SLICE))
    boundary_rows = (
        with_slice(with_width(outline), time_col, WIDTH)
        .groupBy(*keys, SLICE)
        .agg(
            F.max(time_col).alias(time_col),
            *(F.max_by(name, time_col).alias(name) for name in columns),
        )
        .select(
            *keys, *lag_cols, next_slice.alias(SLICE), F.lit(True).alias("_carried")
        )
        .filter(f"{SLICE} IS NOT NULL")
    )
    seeded = with_slice(with_width(df), time_col, WIDTH).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    window = cell_window(keys).orderBy(time_col)
    previous_cols = {f"previous_{name}": F.lag(name).over(window) for name in lag_cols}
    lagged = with_cell(seeded, keys).withColumns(previous_cols)
    return lagged.filter("_carried IS NULL").selectExpr(*df.columns, *previous_cols)


def maximum_before(
    df: DataFrame, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each distinct timestamp with the maximum ``value_col`` at strictly earlier times."""
    max_per_time = df.groupBy(time_col).agg(F.max(value_col).alias(value_col))
    sliced = with_slice(max_per_time, time_col, slice_width(df, []))
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices = Window.orderBy(SLICE).rowsBetween(*preceding_frame)
    max_before_slice = (
        sliced.groupBy(SLICE)
        .agg(F.max(value_col).alias(value_col))
        .select(SLICE, F.max(value_col).over(preceding_slices).alias("_carried"))
    )
    max_in_slice = F.max(value_col).over(
        Window.partitionBy(SLICE).orderBy(time_col).rowsBetween(*preceding_frame)
    )
    return sliced.join(max_before_slice, SLICE).select(
        time_col, F.greatest(max_in_slice, "_carried").alias(output_col)
    )


def earliest(measure: Column | str) -> Column:
    """Return the value of ``measure`` in a run's first row. For use as a ``Combiner``."""
    return F.min_by(measure, "run_end")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    same: Sequence[str] = (),
    max_gap: int | None = None,
    measures: Mapping[str, Combiner] | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows of a key into runs.

    A run continues while the ``same`` columns are unchanged (null-safe comparison) and no gap
    exceeds ``max_gap``. The result has the keys, the ``same`` columns, ``run_start``, ``run_end``,
    ``row_count`` and each column of ``measures`` aggregated over the run. Only runs that satisfy
    the ``wanted`` predicate are returned.

    Runs are built per slice first. Only a slice's first and last run can cross a slice boundary,
    so only those two are merged per key.
    """
    combiners = {"run_end": F.max, "row_count": F.sum, **(measures or {})}

    def merge_runs(
        runs: DataFrame, partition_col: str, is_boundary: Callable[..., Column]
    ) -> DataFrame:
        window = Window.partitionBy(partition_col, *keys).orderBy("run_start")
        gap = elapsed(F.lag("run_end").over(window), "run_start")
        is_run_start = gap.isNull() | is_boundary(window)
        if max_gap is not None:
            is_run_start |= gap > max_gap
        for name in same:
            is_run_start |= ~F.lag(name).over(window).eqNullSafe(F.col(name))
        return (
            runs.withColumn("_starts", is_run_start)
            .withColumn(
                "run_start", F.max(F.expr("if(_starts, run_start, NULL)")).over(window)
            )
            .groupBy(*keys, partition_col, "run_start", *same)
            .agg(*(combine(name).alias(name) for name, combine in combiners.items()))
        )

    single_row_runs = with_slice(
        widths_by_density(df, keys, time_col)(df), time_col, WIDTH
    ).withColumns(
        {
            "run_start": F.col(time_col),
            "run_end": F.col(time_col),
            "row_count": F.lit(1),
        }
    )
    slice_runs = merge_runs(single_row_runs, SLICE, lambda window: F.lit(False))
    slice_window = Window.partitionBy(SLICE, *keys).orderBy("run_start")
    is_interior = (
        F.lag(SLICE).over(slice_window).isNotNull()
        & F.lead(SLICE).over(slice_window).isNotNull()
    )
    tagged_runs = slice_runs.withColumn("_lane", F.when(is_interior, F.col(SLICE)))
    wanted = F.lit(True) if wanted is None else wanted
    candidate_runs = tagged_runs.filter(F.col("_lane").isNull() | wanted)
    merged_runs = merge_runs(
        candidate_runs,
        "_lane",
        lambda window: F.lag(SLICE).over(window) == F.col(SLICE),
    )
    return merged_runs.filter(wanted).drop("_lane")
