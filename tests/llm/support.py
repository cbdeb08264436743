"""Helpers for building small test corpora and inspecting results. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def generate_words(
    rng: random.Random, count: int, letters: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    lengths = (1, 2, 5, 6, 7)
    return ["".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(count)]


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id").column(1).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan for node in ("Python", "Pandas", "InArrow", "Cartesian", "Nested")
    )
