"""Tests for word hashing, shingling, row packing and labelled sampling."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect, create_df
from tickloom.llm.arrays import (
    lengths_to_offsets,
    pack_rows,
    iter_batch_slices,
    row_sums,
    unpack_rows,
)
from tickloom.llm.pii import tokenize
from tickloom.llm.quality import _build_feature_bags
from tickloom.llm.text import hash_shingles, words
from tickloom.llm.toxicity import fold
from tickloom.llm.training import sample_labelled_texts

TEXT_PROCESSORS = {
    "words": words,
    "folding": fold,
    "tokens": tokenize,
    "subwords": lambda texts: _build_feature_bags(pa.array(texts), 12).to_pylist(),
}


def test_word_hashes_ignore_case_punctuation_and_batch_position():
    hashes, offsets = words(["École, 42!", "", "...", "x école\n42", "漢字 ab"])
    assert list(offsets) == [0, 2, 2, 2, 5, 8]
    assert list(hashes[:2]) == list(hashes[3:5])
    assert len(set(hashes)) == 6


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "ab", "ba"]), max_size=8)),
    st.integers(1, 5),
)
def test_shingle_hashes_match_iff_words_match(texts, size):
    hashes, offsets = hash_shingles(*words([" ".join(text) for text in texts]), size)
    expected_shingles = [
        [
            tuple(text[n : n + size])
            for n in range(max(len(text) - size + 1, bool(text)))
        ]
        for text in texts
    ]
    flat_shingles = [shingle for text in expected_shingles for shingle in text]
    assert list(np.diff(offsets)) == list(map(len, expected_shingles))
    assert (
        len(set(zip(hashes, flat_shingles, strict=True)))
        == len(set(hashes))
        == len(set(flat_shingles))
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 99), max_size=4), min_size=1))
def test_packed_rows_round_trip_after_slicing(rows):
    values = np.array([value for row in rows for value in row], np.uint32)
    packed = pack_rows(values, lengths_to_offsets([len(row) for row in rows]))
    unpacked, offsets = unpack_rows(
        pa.chunked_array([packed[1:], packed[:1]]), np.uint32
    )
    assert [list(row) for row in np.split(unpacked, offsets[1:-1])] == rows[1:] + rows[
        :1
    ]
    assert list(row_sums(unpacked, offsets)) == [
        sum(row) for row in rows[1:] + rows[:1]
    ]


@pytest.mark.parametrize("scan", TEXT_PROCESSORS.values(), ids=TEXT_PROCESSORS)
@settings(deadline=None)
@given(
    st.lists(
        st.text("aB1é漢 \n\t$!.@\0\N{SOFT HYPHEN}\N{NO-BREAK SPACE}", max_size=40),
        min_size=1,
    ),
    st.integers(2, 9),
)
def test_chunked_scan_matches_unchunked_scan(scan, texts, chunk_size):
    expected = scan(texts)
    with patch("tickloom.llm.text.STRETCH_POINTS", chunk_size):
        np.testing.assert_equal(scan(texts), expected)


@pytest.mark.parametrize("scan", TEXT_PROCESSORS.values(), ids=TEXT_PROCESSORS)
def test_peak_memory_per_character_is_bounded_for_long_text(scan):
    text = "several rather ordinary words, repeated " * 250_000
    tracemalloc.start()
    try:
        scan([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 14 * len(text)


def test_oversized_row_gets_its_own_batch():
    assert list(iter_batch_slices(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n}", "common") for n in range(500)] + [(900, None, "rare")] * 50
    rows += [(None, "no id", "rare"), (901, "no label", None)]
    docs = create_df(spark, rows, "doc_id bigint, text string, kind string")
    sample, repartitioned_sample = (
        collect(sample_labelled_texts(df, df, "kind", "doc_id", "text", 20).texts)
        for df in (docs, docs.repartition(7))
    )
    assert sample == repartitioned_sample
    assert [label for _, label, _ in sample] == ["common"] * 10 + ["rare"]
    with pytest.raises(ValueError, match="more than 20 values"):
        sample_labelled_texts(docs, docs, "text", "doc_id", "text", 20)
