"""Detect and redact personally identifiable information (PII).

Regular expressions match fixed-format PII. A conditional random field (CRF) adds entities that need
token shape and context, such as names, street addresses, local phone numbers and credentials. Its
features exclude the word itself: it uses only case, digits, length, spacing and cue-word group.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import crf
from tickloom.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tickloom.llm.text import (
    DIGIT,
    CHARACTER_CLASSES,
    SPACE,
    SYMBOL,
    UPPER,
    code_points,
    map_batches,
    iter_chunks,
    sanitize_text,
)

# Words that precede PII or appear within it, grouped by meaning.
_CUE_WORD_GROUPS = (
    "mr mrs ms miss dr prof herr frau mme madame monsieur sr sra",
    "name named surname nom nombre",
    "street avenue ave road rd lane drive blvd",
    "call tel phone mobile fax telefon",
    "ssn passport",
    "token password passwd secret key apikey bearer",
    "at",
    "dot",
    "com org net edu gov",
    "is",
)
_LENGTH_CLASS = np.searchsorted([1, 2, 3, 4, 5, 8, 9, 12, 19], np.arange(21))
_CASES, _LENGTHS, _SYMBOLS, _GAPS = 16, 10, 128, 3
_NUM_SHAPES = _SYMBOLS + _CASES * _LENGTHS
# Padding between texts, wide enough that no context window reaches into another text.
_DOCUMENT_SEPARATOR = "\n" + "\0" * crf.CONTEXT_RADIUS + "\n"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True, eq=False)
class PiiModel:
    """A trained CRF and its PII kinds. Kind ``n`` has BIO tags ``2n + 1`` (B), ``2n + 2`` (I)."""

    kinds: tuple[str, ...]
    field: crf.Crf


class Tokens(NamedTuple):
    """Alphanumeric runs and single symbols, with offsets relative to their source text."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    is_border: np.ndarray
    may_match_pattern: np.ndarray


def _lookup_cue_groups(
    points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's 1-based cue group, or 0. Cues must fit in a uint64 (eight letters)."""
    cue_to_group = {
        word: group_id
        for group_id, group in enumerate(_CUE_WORD_GROUPS, 1)
        for word in group.split()
    }
    packed_cues = np.array([word.encode() for word in cue_to_group], "S8").view("<u8")
    letters = np.pad(np.minimum(points, 127).astype(np.uint8) | 0x20, (0, 8))
    windows = np.ndarray(len(points), "<u8", letters, strides=1)
    masks = np.array([(1 << 8 * length) - 1 for length in range(9)] + [0], np.uint64)
    cue_idx = pd.Index(packed_cues).get_indexer(
        windows[starts] & masks.take(lengths, mode="clip")
    )
    return np.array([*cue_to_group.values(), 0])[cue_idx]


def _tokenize_chunk(offset: int, points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each token's start, end and type, and whether it could be part of a regex match."""
    classes = CHARACTER_CLASSES.take(points, mode="clip")
    is_alnum = (classes != SPACE) & (classes != SYMBOL)
    is_boundary = ~(is_alnum[:-1] & is_alnum[1:])
    starts = np.flatnonzero(is_boundary & (classes[1:] != SPACE)) + 1
    ends = np.flatnonzero(is_boundary & (classes[:-1] != SPACE)) + 1

    first_char = points[starts]
    class_mask = np.bitwise_or.reduceat(classes, starts)
    lengths = ends - starts
    case = class_mask + 8 * (classes[starts] == UPPER)
    word_shape = _SYMBOLS + case * _LENGTHS + _LENGTH_CLASS.take(lengths, mode="clip")
    shape = np.where(
        class_mask == SYMBOL, np.minimum(first_char, _SYMBOLS - 1), word_shape
    )
    gap = np.add(
        classes[starts - 1] == SPACE, points[starts - 1] == ord("\n"), dtype=np.int8
    )
    types = (
        _lookup_cue_groups(points, starts, lengths) * _GAPS + gap
    ) * _NUM_SHAPES + shape
    return (
        starts + offset,
        ends + offset,
        types,
        (class_mask & DIGIT > 0) | (first_char == ord("@")),
    )


def tokenize(texts: list[str]) -> Tokens:
    """Tokenize texts, padding each with border tokens. A token type encodes shape, gap and cue."""
    points, offsets = code_points(texts, _DOCUMENT_SEPARATOR)
    chunk_tokens = starmap(_tokenize_chunk, iter_chunks(points))
    starts, ends, types, may_match = map(
        np.concatenate, zip(*chunk_tokens, strict=True)
    )
    token_offsets = np.searchsorted(starts, offsets)
    text_idx = np.repeat(np.arange(-1, len(texts)), np.diff(token_offsets, prepend=0))
    is_border = np.zeros(len(starts), bool)
    is_border[token_offsets[:, None] - np.arange(1, crf.CONTEXT_RADIUS + 1)] = True
    return Tokens(
        text_idx,
        starts - offsets[text_idx],
        ends - offsets[text_idx],
        types,
        is_border,
        may_match,
    )


def _token_type_features() -> np.ndarray:
    cue, gap, shape = np.indices(
        (len(_CUE_WORD_GROUPS) + 1, _GAPS, _NUM_SHAPES), np.int32
    ).reshape(3, -1)
    return np.column_stack((shape, _NUM_SHAPES + gap, _NUM_SHAPES + _GAPS + cue))


def fit_pii_model(
    labelled: DataFrame, max_rows: int = 20000, steps: int = 300
) -> PiiModel:
    """Train on at most ``max_rows`` short passages: ``text`` and its ``spans`` (kind, start, end).

    Null span arrays are treated as empty, and rows are deduplicated. A model trained without any
    spans adds nothing to the regex matches.
    """
    spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    rows = (
        labelled.select(
            sanitize_text("text").alias("text"),
            F.coalesce(spans, F.array()).alias("spans"),
        )
        .distinct()
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_rows)
        .collect()
    )
    kinds = sorted({span.kind for row in rows for span in row.spans})
    tokens = tokenize([row.text for row in rows])
    offsets = np.searchsorted(tokens.text, np.arange(len(rows) + 1))
    labels = np.zeros(len(tokens.types), np.intp)
    for row, start, end in zip(
        rows, offsets[:-1], offsets[1:] - crf.CONTEXT_RADIUS, strict=True
    ):
        for span in row.spans:
            overlaps = (tokens.ends[start:end] > span.start) & (
                tokens.starts[start:end] < span.end
            )
            token_idx = start + np.flatnonzero(overlaps)
            labels[token_idx] = 2 * kinds.index(span.kind) + 2
            labels[token_idx[:1]] -= 1
    crf_model = crf.train(
        _token_type_features(), tokens.types, labels, offsets, 2 * len(kinds) + 1, steps
    )
    return PiiModel(tuple(kinds), crf_model)


class _PiiDetector:
    """Detects PII spans in batches of texts."""

    def __init__(self, model: PiiModel) -> None:
        self._kinds = model.kinds
        self._decode = crf.Decoder(model.field) if model.kinds else None

    def _learnt_spans(self, tokens: Tokens) -> dict[int, list[Span]]:
        labels = self._decode(tokens.types, tokens.is_border)
        spans_by_text = {}
        tagged = np.flatnonzero(labels)
        kind = (labels[tagged] - 1) // 2
        prev_kind = (labels[tagged - 1] - 1) // 2
        span_starts = np.flatnonzero((labels[tagged] % 2 == 1) | (kind != prev_kind))
        for first, last in zip(
            span_starts, np.append(span_starts, len(tagged))[1:] - 1, strict=True
        ):
            span = (
                self._kinds[kind[first]],
                tokens.starts[tagged[first]],
                tokens.ends[tagged[last]],
            )
            spans_by_text.setdefault(tokens.text[tagged[first]], []).append(span)
        return spans_by_text

    def spans(self, texts: list[str]) -> list[list[Span]]:
        tokens = tokenize(texts)
        spans_by_text = [[] for _ in texts]
        for text_idx in np.unique(tokens.text[tokens.may_match_pattern]):
            spans_by_text[text_idx] = find_pattern_spans(texts[text_idx])
        kind_order = [*PATTERN_KINDS, *self._kinds]
        for text_idx, crf_spans in (
            self._learnt_spans(tokens).items() if self._kinds else ()
        ):
            spans_by_text[text_idx] += _drop_contained_spans(
                crf_spans, spans_by_text[text_idx]
            )
            spans_by_text[text_idx].sort(
                key=lambda span: (kind_order.index(span[0]), span[1])
            )
        return spans_by_text

    def listed(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.spans(texts.to_pylist()), _SPANS_TYPE)

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Return the redacted texts, with null for unchanged ones to avoid serialising them."""
        originals = texts.to_pylist()
        pairs = zip(originals, self.spans(originals), strict=True)
        redacted_texts = [
            _redact(text, spans) if spans else None for text, spans in pairs
        ]
        return pa.array(redacted_texts, pa.string())


def _drop_contained_spans(spans: list[Span], other_spans: list[Span]) -> list[Span]:
    """Return the spans that are not fully contained in any of ``other_spans``."""
    bounds = sorted((start, end) for _, start, end in other_spans)
    starts = [start for start, _ in bounds]
    max_ends = [0, *accumulate((end for _, end in bounds), max)]
    return [span for span in spans if span[2] > max_ends[bisect_right(starts, span[1])]]


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_pii(
    docs: DataFrame, model: PiiModel, text_col: str = "text", output_col: str = "pii"
) -> DataFrame:
    """Add a column of PII spans: ``kind``, with ``start`` and ``end`` offsets in code points.

    Regex matches come first. The model's kinds follow in alphabetical order, excluding spans
    contained in a regex match. Spans of the same kind are sorted, and spans of different kinds may
    overlap. Null or empty texts have no spans, and duplicate rows get identical results. No shuffle
    is required.
    """
    result_type = "array<struct<kind: string, start: int, end: int>>"
    spans = map_batches(
        sanitize_text(text_col), lambda: _PiiDetector(model).listed, result_type
    )
    return docs.withColumn(output_col, spans)


def redact_pii(
    docs: DataFrame,
    model: PiiModel,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace every ``find_pii`` span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. If given, ``length_col`` is updated
    to the new character count. Rows with no spans or with null text are left unchanged.
    """
    redacted = map_batches(
        sanitize_text(text_col), lambda: _PiiDetector(model).redacted, "string"
    )
    row = F.col("row")
    for name, value in (
        (text_col, F.col("redacted")),
        (length_col, F.length("redacted")),
    ):
        if name:
            row = row.withField(name, F.coalesce(value, F.col("row")[name]))
    rows = docs.select(F.struct("*").alias("row"), redacted.alias("redacted"))
    return rows.select(row.alias("row")).select("row.*")
