"""Tests for PII patterns, the CRF and redaction. All names, numbers and keys are synthetic."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import column, create_documents_df
from tickloom.llm import crf
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.pii import find_pii, fit_pii_model, redact_pii, tokenize
from tickloom.llm.pii_examples import generate_pii_examples
from tickloom.llm.pii_patterns import find_pattern_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_pii_examples(spark))


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + pos % 2)))) for pos, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from([*"a@._-+( )é01", "@b.c", "255.", "256", "1.", "4242", "+49 "])
    )
)
def test_linear_scan_matches_reference_patterns(fragments):
    for text in ("".join(fragments), "".join(fragment * 4 for fragment in fragments)):
        assert find_pattern_spans(text) == [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid_match(kind, match[0])
        ]


def score_all_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[(0, *path), (*path, 0)].sum()
        for path in itertools.product(range(len(transitions)), repeat=len(emissions))
    }


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([3, 1, 5, 2, 5])
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(offsets[-1], 3))
    path_scores = [
        score_all_paths(chain, transitions)
        for chain in np.split(emissions, offsets[1:-1])
    ]
    best_labels = [
        label for scores in path_scores for label in max(scores, key=scores.get)
    ]
    assert list(crf.viterbi(emissions, offsets, transitions)) == best_labels

    label_probs = np.zeros((5, 3))
    transition_counts = np.zeros((3, 3))
    normalizer = np.exp([*path_scores[4].values()]).sum()
    for path, score in path_scores[4].items():
        label_probs[range(5), path] += np.exp(score) / normalizer
        np.add.at(transition_counts, (path[:-1], path[1:]), np.exp(score) / normalizer)
    actual_probs, actual_counts = crf.compute_marginals(
        emissions[-5:, None], transitions
    )
    assert np.allclose(actual_probs[:, 0], label_probs) and np.allclose(
        actual_counts, transition_counts
    )


def test_pruning_background_tokens_preserves_labels(spark, model):
    tokens = tokenize(
        [row.text for row in generate_pii_examples(spark, 400, seed=5).collect()]
    )
    decoder = crf.Decoder(model.field)
    content_indices = np.flatnonzero(~tokens.is_border)
    emissions = decoder.emissions(
        np.pad(tokens.types, crf.CONTEXT_RADIUS, "edge"), content_indices
    )
    offsets = lengths_to_offsets(np.bincount(tokens.text[content_indices]))
    unpruned = crf.viterbi(emissions, offsets, model.field.transitions)
    assert unpruned.any()
    assert list(decoder(tokens.types, tokens.is_border)[content_indices]) == list(
        unpruned
    )


def test_span_precision_and_recall_on_held_out_data(spark, model):
    rows = find_pii(generate_pii_examples(spark, 1000, seed=1), model).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    actual = {
        (n, *span)
        for n, row in enumerate(rows)
        for span in row.pii
        if span[0] in model.kinds
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_redacts_handwritten_sentences(spark, model):
    cases = {
        "😀 Write to jo.doe@example.com or 10.0.0.1.": "😀 Write to [EMAIL] or [IP].",
        "Use 4242 4242 4242 4242, not 4242424242424241": "Use [CARD], not 4242424242424241",
        "Ring +1 (202) 555-0143 or (202) 555-0199 today": "Ring [PHONE] or [LOCAL_PHONE] today",
        "We met Dr. Jane Doe outside 221 Sample Street today.": (
            "We met Dr. [NAME] outside [ADDRESS] today."
        ),
        'Set token = "0f3a9c1d22b84e7fa0c1" first.': 'Set token = "[SECRET]" first.',
        "New York had 8,336,817 people on 2020-04-01. Version 2.0 is out.": None,
    }
    redacted = column(redact_pii(create_documents_df(spark, cases), model), "text")
    assert redacted == [after or before for before, after in cases.items()]


def test_edge_case_rows_and_pii_at_end_of_long_text(spark, model):
    long_text = "a" * 200_000 + " " + "1" * 200_000 + " and so on" * 20_000 + " a@b.co"
    docs = create_documents_df(
        spark, [None, "", "\0\0\0", long_text, long_text]
    ).withColumn("pii", F.lit(1))
    email_spans = [
        {"kind": "email", "start": len(long_text) - 6, "end": len(long_text)}
    ]
    assert column(find_pii(docs, model), "pii") == [
        [],
        [],
        [],
        email_spans,
        email_spans,
    ]
    assert column(redact_pii(docs, model), "text")[:3] == [None, "", "\0\0\0"]


def test_empty_input_and_empty_training_set(spark):
    untrained_model = fit_pii_model(generate_pii_examples(spark, 0))
    assert find_pii(create_documents_df(spark, []), untrained_model).collect() == []
    redacted = redact_pii(
        create_documents_df(spark, ["Dr. Jane Doe a@b.co"]), untrained_model
    )
    assert column(redacted, "text") == ["Dr. Jane Doe [EMAIL]"]
