"""Declarative column tests, all evaluated in a single table scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import from_micros
from tickloom.settings import QualitySettings


@dataclass(frozen=True)
class NotNull:
    """Check that the column contains no nulls."""

    column: str
    name = "not_null"

    def flag_failures(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, F.col(self.column).isNull())


@dataclass(frozen=True)
class AcceptedValues:
    """Check that every non-null value in the column is in ``values``.

    ``values`` is a list, or a DataFrame of any size that has a column of the same name.
    """

    column: str
    values: Sequence[object] | DataFrame
    name = "accepted_values"

    def flag_failures(self, df: DataFrame, flag_col: str) -> DataFrame:
        value = F.col(self.column)
        if not isinstance(self.values, DataFrame):
            return df.withColumn(
                flag_col, value.isNotNull() & ~value.isin(list(self.values))
            )
        accepted = self.values.select(
            self.column, F.lit(False).alias(flag_col)
        ).distinct()
        joined = df.join(accepted, self.column, "left")
        return joined.withColumn(flag_col, F.coalesce(flag_col, value.isNotNull()))


ColumnTest = NotNull | AcceptedValues


def silver_tests(
    settings: QualitySettings = QualitySettings(), listed_pairs: DataFrame | None = None
) -> list[ColumnTest]:
    """Return the silver table's tests. ``listed_pairs`` overrides the accepted pairs setting."""
    pairs = settings.accepted_pairs if listed_pairs is None else listed_pairs
    return [
        *map(NotNull, settings.required_silver_columns),
        AcceptedValues("pair", pairs),
    ]


def alert_tests(settings: QualitySettings = QualitySettings()) -> list[ColumnTest]:
    """Return the alert table's tests."""
    return [
        NotNull("alert_type"),
        AcceptedValues("alert_type", settings.accepted_alert_types),
    ]


def evaluate_tests(model: str, df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return failing row and distinct value counts per test, so that no failure masks another."""
    group_cols, results = [], []
    for i, test in enumerate(tests):
        flag_col = f"_fails_{i}"
        failing_value_col = f"_culprit_{i}"
        df = test.flag_failures(df, flag_col)
        group_cols += [
            flag_col,
            F.expr(
                f"if({flag_col}, string({test.column}), NULL) AS {failing_value_col}"
            ),
        ]
        distinct_count = (
            "0L"
            if isinstance(test, NotNull)
            else f"count(DISTINCT {failing_value_col})"
        )
        results.append(
            F.struct(
                F.lit(model).alias("model"),
                F.lit(test.column).alias("column_name"),
                F.lit(test.name).alias("test_name"),
                F.expr("coalesce(sum(count), 0) AS rows_checked"),
                F.expr(f"coalesce(sum(if({flag_col}, count, 0)), 0) AS failing_rows"),
                F.expr(f"{distinct_count} AS failing_values"),
            )
        )
    return (
        df.groupBy(*group_cols)
        .count()
        .agg(F.array(*results).alias("outcomes"))
        .selectExpr("inline(outcomes)")
        .selectExpr("*", "failing_rows = 0 AS passed")
    )


def collect_test_failures(
    df: DataFrame, tests: Sequence[ColumnTest], time_col: str
) -> tuple[tuple[str, ...], datetime | None]:
    """Run the tests now: those that fail, such as ``not_null(price)``, and the newest time seen."""
    flag_cols = [f"_fails_{i}" for i in range(len(tests))]
    for test, flag_col in zip(tests, flag_cols):
        df = test.flag_failures(df, flag_col)
    failure_exprs = (f"bool_or({flag_col})" for flag_col in flag_cols)
    max_micros, *results = df.selectExpr(
        f"unix_micros(max({time_col}))", *failure_exprs
    ).first()
    failed_tests = (
        f"{test.name}({test.column})" for test, failed in zip(tests, results) if failed
    )
    return tuple(failed_tests), from_micros(max_micros)


def with_failures(
    df: DataFrame, tests: Sequence[ColumnTest], output_col: str
) -> DataFrame:
    """Add the names of the tests that each row fails, separated by spaces; empty if none."""
    tests_by_flag = {f"_fails_{i}": test for i, test in enumerate(tests)}
    for flag_col, test in tests_by_flag.items():
        df = test.flag_failures(df, flag_col)
    names = (
        F.when(F.col(flag_col), f"{test.name}({test.column})")
        for flag_col, test in tests_by_flag.items()
    )
    return df.withColumn(output_col, F.concat_ws(" ", *names)).drop(*tests_by_flag)
