"""Exact medians for groups of any size.

Spark's ``median`` keeps all distinct values of a group in one task's memory. Here the groups are
counted first, and only small ones are collected and sorted. For a large group, a bounded-size
quantile sketch brackets the median, and a second pass ranks only the values inside that bracket,
about 0.1% of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint

MAX_COLLECTED_VALUES = 200_000

_ACCURACY = 10_000
# Half-width of the bracket as a fraction of the group: four times the sketch's maximum rank error.
_MARGIN = 4 / _ACCURACY


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median of each group's non-null values, along with ``extra_aggs``.

    ``value_count`` counts those values. ``lower_median`` is the lower of the middle two and
    ``median`` their mean; both are the middle value for an odd count and null without values.
    Group sizes are computed from ``outline`` if given, which may be a superset of ``df``.
    """
    keys = list(keys)

    def aggregate_groups(subset: DataFrame, median_agg: Column) -> DataFrame:
        count = F.count(value_col).alias("value_count")
        return subset.groupBy(*keys).agg(
            count, median_agg.alias("_middle"), *extra_aggs
        )

    def compute_by_sorting(subset: DataFrame) -> DataFrame:
        middle_indices = (
            F.expr("int((value_count - 1) div 2)"),
            F.expr("int(value_count div 2)"),
        )
        collected = aggregate_groups(subset, F.sort_array(F.collect_list(value_col)))
        return collected.withColumn(
            "_middle", F.array(*(F.get("_middle", i) for i in middle_indices))
        )

    def compute_by_bracketing(subset: DataFrame) -> DataFrame:
        bracket = F.percentile_approx(
            value_col, [0.5 - _MARGIN, 0.5 + _MARGIN], _ACCURACY
        )
        brackets = checkpoint(aggregate_groups(subset, bracket))
        middle_values = _medians_within_brackets(
            subset, lookup_table(brackets), keys, value_col
        )
        return brackets.drop("_middle").join(middle_values, keys, "left")

    group_sizes = (df if outline is None else outline).groupBy(*keys).count()
    hot_keys = group_sizes.filter(F.col("count") > MAX_COLLECTED_VALUES).drop("count")
    if hot_keys.isEmpty():
        groups = compute_by_sorting(df)
    else:
        hot_keys = lookup_table(hot_keys)
        small_groups, large_groups = (
            df.join(hot_keys, keys, how) for how in ("left_anti", "left_semi")
        )
        groups = compute_by_sorting(small_groups).unionByName(
            compute_by_bracketing(large_groups)
        )
    return groups.withColumns(
        {
            "lower_median": F.expr("_middle[0]"),
            "median": F.expr("(_middle[0] + _middle[1]) / 2"),
        }
    ).drop("_middle")


def _medians_within_brackets(
    df: DataFrame, brackets: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Return each group's two middle values. Values below the group's bracket are only counted."""
    counts = (
        df.select(*keys, value_col)
        .join(brackets.select(*keys, "value_count", "_middle"), keys)
        .filter(f"{value_col} <= _middle[1]")
        .withColumn(
            value_col, F.expr(f"if({value_col} >= _middle[0], {value_col}, NULL)")
        )
        .groupBy(*keys, "value_count", value_col)
        .count()
    )
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(value_col))
    lower = F.expr(f"min({value_col}) FILTER (WHERE 2 * _reached >= value_count)")
    upper = F.expr(f"min({value_col}) FILTER (WHERE 2 * _reached > value_count)")
    return (
        counts.withColumn("_reached", F.sum("count").over(window))
        .groupBy(*keys)
        .agg(F.array(lower, upper).alias("_middle"))
    )
