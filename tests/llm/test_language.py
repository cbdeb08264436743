"""Tests for the byte-level CNN language identifier, on synthetic languages differing in alphabet."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import column, create_documents_df, generate_words
from tests.support import create_df
from tickloom.llm.language import WINDOW_BYTES, fit_language_model, identify_language
from tickloom.llm.training import softmax

ALPHABETS = {"first": "abcdefghij", "second": "fghijklmno", "third": "абвгдежзик"}
LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def generate_text(language: str, num_words: int, seed: int = -1) -> str:
    return " ".join(
        generate_words(random.Random(str(seed)), num_words, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, 40, n), lang)
        for n, lang in enumerate([*ALPHABETS] * 40)
    ]
    rows += [(200, None, "silent"), (201, "123", "digits"), (202, "abc", None)]
    return fit_language_model(create_df(spark, rows, LABELLED_DOCS_SCHEMA), steps=150)


def test_batched_inference_matches_convolution_with_max_pooling(model):
    windows = np.random.default_rng(1).integers(
        256, size=(3, WINDOW_BYTES), dtype=np.uint8
    )
    patches = [
        [model.byte_vectors[window[n : n + 4]].ravel() for n in range(WINDOW_BYTES - 3)]
        for window in windows
    ]
    features = np.maximum(patches @ model.filters.T + model.filter_bias, 0).max(axis=1)
    expected = softmax(features @ model.output + model.output_bias)
    assert np.allclose(model.probabilities(windows), expected, atol=1e-4)
    assert set(
        np.count_nonzero(model.filters, axis=1) // model.byte_vectors.shape[1]
    ) == {2, 3, 4}


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mostly_second = generate_text("first", 20_000) + generate_text("second", 60_000)
    texts = [
        *(generate_text(lang, 12).upper() for lang in ALPHABETS),
        mostly_second,
        None,
        "",
        "12 + 3 😀",
    ]
    docs = create_documents_df(spark, texts * 2).withColumn("language", F.lit(0))
    actual = column(identify_language(docs, model), "language")
    assert model.languages == tuple(ALPHABETS)
    assert [row["lang"] for row in actual] == [
        *ALPHABETS,
        "second",
        "und",
        "und",
        "und",
    ] * 2
    assert [row["score"] for row in actual[:7]] == pytest.approx(
        [1, 1, 1, 0.75, 0, 0, 0], abs=0.03
    )


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_language(create_documents_df(spark, []), model).collect() == []
    untrained_model = fit_language_model(create_df(spark, [], LABELLED_DOCS_SCHEMA))
    result = identify_language(create_documents_df(spark, ["abc"]), untrained_model)
    assert column(result, "language.lang") == ["und"]
