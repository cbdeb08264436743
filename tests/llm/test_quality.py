"""Tests for the subword quality classifier on synthetic prose and deliberately corrupted copies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import column, create_documents_df, generate_words
from tests.support import create_df
from tickloom.llm.quality import fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def written(number: int, length: int = 60) -> str:
    """Generate clean text if ``number`` is even, otherwise one of three corrupted variants."""
    words = generate_words(random.Random(number), length)
    corrupted = (
        "### ".join(words),
        " ".join(words).upper(),
        " ".join(words[:1] * length),
    )
    return corrupted[number % 3] if number % 2 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = create_df(
        spark, [*((n, 1 - n % 2) for n in range(300)), (0, 1), (1, None)], LABELS_SCHEMA
    )
    return fit_quality_model(
        create_documents_df(spark, map(written, range(300))), labels, steps=3000
    )


def test_accuracy_on_held_out_texts(spark, model):
    docs = create_documents_df(spark, map(written, range(1000, 1200)))
    scores = column(score_quality(docs, model), "quality_score")
    assert sum((score >= 0.7) == (n % 2 == 0) for n, score in enumerate(scores)) >= 196


def test_edge_case_rows_and_corruption_after_long_clean_prefix(spark, model):
    texts = [None, "", written(0), written(0, 5_000) + written(3, 60_000), written(0)]
    docs = (
        create_documents_df(spark, texts)
        .withColumn("quality_score", F.lit("mine"))
        .coalesce(1)
    )
    null, empty, clean, corrupted, duplicate = column(
        score_quality(docs, model), "quality_score"
    )
    assert 0 <= null == empty <= 1
    assert corrupted < 0.3 < 0.7 < clean == duplicate


def test_empty_inputs_and_single_class_labels(spark, model):
    assert score_quality(create_documents_df(spark, []), model).collect() == []
    docs = create_documents_df(spark, ["a", "b", "c"])
    for labels, expected in (([], 0.5), ([(0, 1), (1, 1), (2, 1)], 0.8)):
        constant_model = fit_quality_model(
            docs, create_df(spark, labels, LABELS_SCHEMA)
        )
        scores = column(score_quality(docs, constant_model), "quality_score")
        assert scores == pytest.approx([expected] * 3)
