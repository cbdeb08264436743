"""Test the queries on a stored corpus for held-out accuracy and parity with plain Python."""

from __future__ import annotations

import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.support import get_capture_dir
from tickloom.llm import queries
from tickloom.llm.corpus import get_default_tokenizer_path
from tickloom.llm.pii_patterns import find_pattern_spans


def table(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{get_capture_dir(scale)}/{name}.parquet")


def run_query_with_documents(spark, query, scale: str) -> pd.DataFrame:
    docs = table(scale, "documents")
    result = query(spark, get_capture_dir(scale)).toPandas()
    assert sorted(result.doc_id) == sorted(docs.doc_id)
    return result.merge(docs, on="doc_id")


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 0, 5),
        (queries.quality_scores, "quality", 2, 4),
    ],
)
def test_classifiers_predict_both_classes_on_held_out_data(
    spark, query, label, fold, folds
):
    rows = run_query_with_documents(spark, query, "sf0.1")
    assert list(rows.held_out) == [
        crc32(str(doc_id).encode()) % folds == fold for doc_id in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    held_out = rows[rows.held_out].merge(table("sf0.1", "labels"), on="doc_id")
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.9
    assert (held_out.predicted == held_out[label]).mean() > 0.98


def test_identifies_languages_on_held_out_data(spark):
    rows = run_query_with_documents(spark, queries.languages, "sf0.01").query(
        "held_out"
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.98


def test_token_digests_match_tokenizer_output(spark):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for row in run_query_with_documents(
        spark, queries.token_digests, "sf0.01"
    ).itertuples():
        token_ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert row.n_tokens == len(token_ids)
        assert (
            row.ids_sha256 == sha256(np.array(token_ids, "<u4").tobytes()).hexdigest()
        )
        assert (
            row.decoded_sha256
            == sha256(tokenizer.decode(token_ids, False).encode()).hexdigest()
        )


def test_pii_model_adds_spans_without_flagging_plain_prose(spark):
    rows = run_query_with_documents(spark, queries.personal_data, "sf0.01")
    for row in rows.itertuples():
        pattern_spans = ",".join(
            ":".join(map(str, span)) for span in find_pattern_spans(row.text)
        )
        assert row.base_sha256 == sha256(pattern_spans.encode()).hexdigest()
        assert row.spans.startswith(
            pattern_spans
        ) and row.n_email == pattern_spans.count("email")
        assert not row.spans or re.search("[0-9]", row.text)
    assert rows.spans.str.contains("secret").any()


def test_benchmark_leaks_counts_items_contained_in_each_document(spark):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for text in table("sf0.01", "benchmark").text]
    rows = run_query_with_documents(spark, queries.benchmark_leaks, "sf0.01")
    assert rows.contaminated.any()
    expected = [
        sum(item in text for item in items) for text in map(normalize, rows.text)
    ]
    assert list(rows.n_items) == expected
