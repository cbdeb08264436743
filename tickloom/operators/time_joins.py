"""Time-based joins: as-of, nearest and band.

The as-of and nearest joins never materialize candidate pairs. Both sides are sorted together per
time slice and matches are forward-filled, so the work is linear regardless of series density.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import elapsed, time_bucket, time_bucket_sql
from tickloom.operators.slices import (
    SLICE,
    WIDTH,
    cell_window,
    slice_width,
    repartition_by_slice,
    widths_by_density,
    with_cell,
)

_AT = "_at"
_TIME = "_time"
_FACT = "_fact"

# Replicating rows to the next slice is cheaper than a second pass up to this ratio of extra rows.
_MAX_OVERLAP_RATIO = 0.25


def _slots_between(start: str, end: str, width: int | str) -> str:
    return f"sequence({time_bucket_sql(start, width)}, {time_bucket_sql(end, width)})"


def _slots_around(micros: str, distance: int, width: int) -> Column:
    slots = _slots_between(f"{micros} - {distance}", f"{micros} + {distance}", width)
    return F.explode(F.expr(slots))


class _DistanceBand(NamedTuple):
    """A range of lookup distances close enough to share the same replicated rows."""

    nearest: int
    farthest: int
    tolerance: int


def _group_into_bands(
    distances: Mapping[str, int], tolerances: Mapping[str, int], width: int
) -> list[_DistanceBand]:
    """Group the distances into bands, starting a new band at any gap wider than one slice."""
    bands: list[_DistanceBand] = []
    for distance, tolerance in sorted(
        (distances[name], tolerances[name]) for name in distances
    ):
        if bands and distance - bands[-1].farthest <= width:
            bands[-1] = _DistanceBand(
                bands[-1].nearest, distance, max(bands[-1].tolerance, tolerance)
            )
        else:
            bands.append(_DistanceBand(distance, distance, tolerance))
    for index, band in enumerate(bands):
        if 0 < band.tolerance - band.farthest <= _MAX_OVERLAP_RATIO * width:
            bands[index] = band._replace(farthest=band.tolerance)
    return bands


def with_asof_values(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    distances: Mapping[str, int],
    tolerance: int | Mapping[str, int],
    forward: bool = False,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Run an as-of self-join at several time offsets using a single sort.

    For each name in ``distances``, adds ``<name>`` and ``<name>_time``: the key's latest non-null
    ``value_col`` that is at least that distance and at most ``tolerance`` before the row. With
    ``forward``, uses the earliest such value after the row. ``tolerance`` may be set per name.

    Each row is sorted in its own slice and replicated to the slices where it first becomes eligible
    to match. Later slices need only the last row per slice. A second pass finds these rows, reading
    ``outline`` if given: a cheaper-to-compute form of the same series that may contain duplicates.

    Distances more than a slice apart would each require a copy of every row. In that case sparse
    keys use wider slices to limit replication, and copies of dense keys are spread over more tasks.
    """
    outline = df if outline is None else outline
    if not isinstance(tolerance, Mapping):
        tolerance = dict.fromkeys(distances, tolerance)
    min_width = slice_width(df, keys)
    bands = _group_into_bands(distances, tolerance, min_width)
    max_width = int((bands[-1].farthest - bands[0].farthest) / _MAX_OVERLAP_RATIO)
    with_width = widths_by_density(outline, keys, time_col, len(bands), max_width)
    sign = "-" if forward else ""
    sort_key = f"{sign}unix_micros({time_col}) AS {_AT}"

    source_slice = time_bucket_sql(_AT, WIDTH)
    slots = (
        _slots_between(f"{_AT} + {b.nearest}", f"{_AT} + {b.farthest}", WIDTH)
        for b in bands
    )
    target_slices = reduce("array_union({}, {})".format, slots)
    timeline = (
        with_width(df)
        .selectExpr("*", sort_key)
        .selectExpr(
            "*",
            f"posexplode(array_prepend({target_slices}, {source_slice})) AS (_copy, {SLICE})",
        )
        .filter(f"_copy = 0 OR {value_col} IS NOT NULL AND {SLICE} <> {source_slice}")
    )
    if spans := {
        b.farthest: b.tolerance - b.farthest for b in bands if b.tolerance > b.farthest
    }:
        span_entries = ", ".join(
            f"{farthest}L, {span}L" for farthest, span in spans.items()
        )
        last_target_slice = F.expr(
            f"{time_bucket_sql(f'{_AT} + _farthest', WIDTH)} AS {SLICE}"
        )
        last_per_slice = (
            with_width(outline)
            .filter(f"{value_col} IS NOT NULL")
            .selectExpr(*keys, WIDTH, time_col, value_col, sort_key)
            .selectExpr("*", f"explode(map({span_entries})) AS (_farthest, _span)")
            .groupBy(*keys, WIDTH, "_farthest", "_span", last_target_slice)
            .agg(
                *(
                    F.expr(f"max_by({name}, {_AT}) AS {name}")
                    for name in (time_col, value_col)
                )
            )
        )
        carried = _carry_forward(last_per_slice, keys, max(spans.values()), min_width)
        timeline = timeline.unionByName(carried, allowMissingColumns=True)
    timeline = timeline.select(*df.columns, "_copy", SLICE)
    if len(bands) > 1:
        timeline = repartition_by_slice(timeline, keys, len(bands))

    window = cell_window(keys).orderBy(_AT)
    asof_cols, output_exprs = {}, []
    for name, distance in distances.items():
        lookup_window = window.rangeBetween(Window.unboundedPreceding, -distance)
        within_tolerance = (
            f"{_AT} - {sign}unix_micros({name}_time) <= {tolerance[name]}"
        )
        for output_col, source_col in (
            (name, value_col),
            (f"{name}_time", "_value_time"),
        ):
            asof_cols[output_col] = F.last(source_col, ignorenulls=True).over(
                lookup_window
            )
            output_exprs.append(
                f"if({within_tolerance}, {output_col}, NULL) AS {output_col}"
            )
    return (
        with_cell(timeline, keys)
        .selectExpr(
            "*", sort_key, f"if({value_col} IS NULL, NULL, {time_col}) AS _value_time"
        )
        .withColumns(asof_cols)
        .filter("_copy = 0")
        .selectExpr(*df.columns, *output_exprs)
    )


def _carry_forward(
    last_per_slice: DataFrame, keys: Sequence[str], max_span: int, min_width: int
) -> DataFrame:
    """Replicate each row to later slices within ``_span``. Long keyed spans end at the next row."""
    end_slice = F.expr(f"{SLICE} + (_span + {WIDTH} - 1) div {WIDTH}")
    if keys and max_span > 2 * min_width:
        band_window = Window.partitionBy(*keys, "_farthest").orderBy(SLICE)
        end_slice = F.least(end_slice, F.lead(SLICE).over(band_window))
    next_slices = F.expr(f"explode(sequence({SLICE} + 1, _until))")
    return (
        last_per_slice.withColumn("_until", end_slice)
        .withColumn(SLICE, next_slices)
        .drop("_until")
    )


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    *,
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
    tolerance: int,
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Join each probe to its key's latest fact at or before it, or the next fact if ``forward``.

    The new column ``name`` is a struct of the fact's non-key columns, or null if there is no match
    within ``tolerance`` of the probe.
    """
    fact_struct = F.struct(*(column for column in facts.columns if column not in keys))
    packed = facts.select(
        *keys, F.col(fact_time).alias(_TIME), fact_struct.alias(_FACT)
    )
    combined = probes.withColumn(_TIME, F.col(probe_time)).unionByName(
        packed, allowMissingColumns=True
    )
    matched = with_asof_values(
        combined,
        keys,
        _TIME,
        _FACT,
        distances={name: 0},
        tolerance=tolerance,
        forward=forward,
        outline=combined,
    )
    return matched.filter(f"{_FACT} IS NULL").select(*probes.columns, name)


def nearest_join(
    probes: DataFrame,
    facts: DataFrame,
    *,
    probe_time: str,
    fact_time: str,
    tolerance: int,
) -> DataFrame:
    """Add the columns of each probe's nearest fact within ``tolerance``, in either direction.

    Ties resolve to the earlier fact. Unmatched probes get nulls.
    """
    width = max(slice_width(probes, []), 2 * tolerance)
    sort_key = F.col(_AT)
    packed = facts.select(
        F.unix_micros(fact_time).alias(_AT), F.struct("*").alias(_FACT)
    )
    timeline = (
        probes.withColumn(_AT, F.unix_micros(probe_time))
        .withColumn(SLICE, time_bucket(sort_key, width))
        .unionByName(
            packed.withColumn(SLICE, _slots_around(_AT, tolerance, width)),
            allowMissingColumns=True,
        )
    )
    slice_window = Window.partitionBy(SLICE)
    neighbours = {
        "_before": F.last(_FACT, ignorenulls=True).over(slice_window.orderBy(sort_key)),
        "_after": F.last(_FACT, ignorenulls=True).over(
            slice_window.orderBy(sort_key.desc())
        ),
    }
    gap_before = elapsed(f"_before.{fact_time}", probe_time)
    gap_after = elapsed(probe_time, f"_after.{fact_time}")
    nearest = F.when(
        gap_before <= F.least(gap_after, F.lit(tolerance)), F.col("_before")
    ).when(gap_after <= tolerance, F.col("_after"))
    return (
        timeline.withColumns(neighbours)
        .filter(F.col(_FACT).isNull())
        .withColumn(_FACT, nearest)
        .select(*probes.columns, f"{_FACT}.*")
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Return all pairs of left and right rows that are at most ``tolerance`` apart.

    Time bins turn the range condition into an equi-join. Each right row is replicated to the two
    bins its band overlaps, so pass the sparser side as ``right``. The inputs must not share column
    names. Streaming inputs are supported; the time condition lets Spark expire their state.
    """
    width = 2 * tolerance + 1
    right_bins = _slots_around(f"unix_micros({right_time})", tolerance, width)
    band = F.expr(f"INTERVAL {tolerance} MICROSECONDS")
    in_band = F.col(left_time).between(
        F.col(right_time) - band, F.col(right_time) + band
    )
    return (
        left.withColumn("_left_bin", time_bucket(F.unix_micros(left_time), width))
        .join(
            right.withColumn("_right_bin", right_bins),
            (F.col("_left_bin") == F.col("_right_bin")) & in_band,
        )
        .drop("_left_bin", "_right_bin")
    )
