"""Utilities for processing text columns as batches of code points, words and shingles."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)

# Process texts in batches small enough for their arrays to fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 18
# Scan longer texts in chunks, so that only the code points and results grow with text length.
STRETCH_POINTS = 2 * MAX_BATCH_BYTES

# Character class bit flags. Caseless letters and combining marks count as LOWER.
SPACE, LOWER, UPPER, DIGIT, SYMBOL = 0, 1, 2, 4, 8

# Kana and Han are written without spaces, so each character is treated as a word.
_CJK_RANGE = range(0x3040, 0xA000)
_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    return DIGIT if category[0] == "N" else SPACE if character.isspace() else SYMBOL


# Lookup tables indexed by code point. Higher code points clip to the last entry, a rare ideograph.
_LOOKUP_CHARACTERS = "".join(map(chr, range(0x20001)))
CHARACTER_CLASSES = np.array(
    [_classify_character(character) for character in _LOOKUP_CHARACTERS], np.uint8
)
WORD_CHARACTERS = np.array(
    [ord(character.lower()[0]) for character in _LOOKUP_CHARACTERS], np.uint32
)
WORD_CHARACTERS[CHARACTER_CLASSES & (LOWER | UPPER | DIGIT) == 0] = 0


def sanitize_text(column: str | Column) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def batch_by_bytes(
    rows: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of up to ``max_bytes``. An oversized string gets its own batch."""
    return (
        rows[batch_slice]
        for batch_slice in iter_batch_slices(
            pc.binary_length(rows).to_numpy(), max_bytes
        )
    )


def map_batches(
    column: Column,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Map a string or binary column in batches, calling ``mapper_factory`` once per task."""

    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            yield from map(mapper, batch_by_bytes(batch, max_bytes))

    # Mark the UDF nondeterministic so the optimiser won't re-evaluate it for a filter on its result.
    return F.arrow_udf(mapped, result_type).asNondeterministic()(column)


def code_points(
    texts: list[str], separator: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with a separator around each text, and their start offsets."""
    joined = separator.join(["", *texts, ""])
    offsets = lengths_to_offsets([len(text) + len(separator) for text in texts]) + len(
        separator
    )
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def iter_chunks(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, chunk) pairs. Consecutive chunks overlap by one whitespace character."""
    start = 0
    for min_end in range(STRETCH_POINTS, len(points) - 1, STRETCH_POINTS):
        is_space = (
            CHARACTER_CLASSES.take(points[min_end:-1][:STRETCH_POINTS], mode="clip")
            == SPACE
        )
        if is_space.any():
            end = min_end + int(is_space.argmax())
            yield start, points[start : end + 1]
            start = end
    yield start, points[start:]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span from prefix sums, in constant time per span."""
    prefix_sums = np.full(len(values) + 1, _HASH_BASE, np.uint64)
    np.cumprod(prefix_sums, out=prefix_sums)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.full(len(prefix_sums), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    np.cumprod(inverse_powers, out=inverse_powers)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _hash_words(offset: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    characters = WORD_CHARACTERS.take(points, mode="clip")
    is_word_char = characters != 0
    is_non_cjk_word_char = is_word_char & (
        (characters < _CJK_RANGE.start) | (characters >= _CJK_RANGE.stop)
    )
    is_boundary = ~(is_non_cjk_word_char[:-1] & is_non_cjk_word_char[1:])
    starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
    ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
    return span_hashes(characters, starts, ends), starts + offset


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lower-cased alphanumeric tokens, and per-text offsets into them."""
    points, offsets = code_points(texts)
    hashes, starts = map(
        np.concatenate, zip(*starmap(_hash_words, iter_chunks(points)), strict=True)
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``shingle_size`` words. A shorter, non-empty text is one shingle."""
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, shingle_size)
    counts = lengths - widths + (lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    return span_hashes(
        hashes, starts, starts + np.repeat(widths, counts)
    ), lengths_to_offsets(counts)
