"""Language identification with a small byte-level convolutional network.

Each text is lowercased and split into fixed-length windows. The network embeds each byte, applies
convolution filters of several widths, max-pools each filter's activations and feeds them to a
softmax layer. A text's probabilities are the mean over its windows, weighted by unpadded length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_rows,
    concat_ranges,
    row_sums,
    unpack_rows,
)
from tickloom.llm.text import map_batches, sanitize_text
from tickloom.llm.training import Adam, sample_labelled_texts, softmax, sum_by_index

UNDETERMINED = "und"
WINDOW_BYTES = 96

_FILTER_WIDTHS = (2, 3, 4)
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
# Overlap windows so that every filter-width byte sequence fits entirely within one window.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_BYTE_EMBEDDING_DIM = 8
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Byte-level CNN language classifier. Filters are zero-padded to the maximum filter width."""

    languages: tuple[str, ...]
    byte_vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        # Put windows on the last axis so that each filter position reads one contiguous matrix.
        embeddings = (
            self.byte_vectors.take(windows, axis=0).reshape(len(windows), -1).T.copy()
        )
        pooled = np.full((len(self.filters), len(windows)), -np.inf, np.float32)
        for start in range(0, _STRIDE * _BYTE_EMBEDDING_DIM, _BYTE_EMBEDDING_DIM):
            activations = (
                self.filters @ embeddings[start : start + self.filters.shape[1]]
            )
            np.maximum(pooled, activations, out=pooled)
        features = np.maximum(pooled.T + self.filter_bias, 0)
        return softmax(features @ self.output + self.output_bias)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            windows, lengths, offsets = _build_windows(texts.filter(has_letter))
            batches = np.split(
                windows,
                range(_INFERENCE_BATCH_SIZE, len(windows), _INFERENCE_BATCH_SIZE),
            )
            window_probs = np.concatenate(
                [self.probabilities(batch) for batch in batches]
            )
            weighted_probs = row_sums(window_probs * lengths[:, None], offsets)
            labels[has_letter] = np.array(self.languages, object)[
                weighted_probs.argmax(axis=1)
            ]
            scores[has_letter] = weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded byte windows, their unpadded lengths and each text's window offsets."""
    data, byte_offsets = unpack_rows(pc.utf8_lower(texts), np.uint8)
    window_counts = -(-np.diff(byte_offsets) // _STRIDE)
    offsets = lengths_to_offsets(window_counts)
    text_indices = offsets_to_row_indices(offsets)
    starts = byte_offsets[text_indices] + _STRIDE * concat_ranges(0, window_counts)
    lengths = np.minimum(byte_offsets[text_indices + 1] - starts, WINDOW_BYTES)
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    return _mask_padding(windows, lengths), lengths, offsets


def _mask_padding(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return windows * (
        np.arange(WINDOW_BYTES, dtype=np.uint8) < lengths.astype(np.uint8)[:, None]
    )


def _compute_gradients(
    model: LanguageModel, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss, in model parameter order."""
    rows = np.arange(len(windows))
    byte_ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)
    patches = model.byte_vectors.take(byte_ngrams, axis=0).reshape(
        len(windows), _STRIDE, -1
    )
    max_positions = (model.filters @ patches.transpose(0, 2, 1)).argmax(axis=2)
    max_patches = patches[rows[:, None], max_positions]
    features = np.maximum(
        (max_patches * model.filters).sum(axis=2) + model.filter_bias, 0
    )

    logit_grads = softmax(features @ model.output + model.output_bias)
    logit_grads[rows, targets] -= 1
    logit_grads /= len(windows)
    pooled_grads = (logit_grads @ model.output.T) * (features > 0)
    byte_grads = (pooled_grads[:, :, None] * model.filters).reshape(
        -1, _BYTE_EMBEDDING_DIM
    )
    return [
        sum_by_index(
            byte_ngrams[rows[:, None], max_positions].ravel().astype(int),
            byte_grads,
            256,
        ),
        (pooled_grads[:, :, None] * max_patches).sum(axis=0),
        pooled_grads.sum(axis=0),
        features.T @ logit_grads,
        logit_grads.sum(axis=0),
    ]


def _train(
    windows: np.ndarray, labels: np.ndarray, filters_per_width: int, steps: int
) -> LanguageModel:
    languages, targets = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(0)
    widths = np.repeat(_FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * _BYTE_EMBEDDING_DIM)
        < widths[:, None] * _BYTE_EMBEDDING_DIM
    )
    parameters = [
        value.astype(np.float32)
        for value in (
            rng.normal(0, 0.3, (256, _BYTE_EMBEDDING_DIM)),
            rng.normal(0, 0.3, filter_mask.shape) * filter_mask,
            np.zeros(len(widths)),
            rng.normal(0, 0.1, (len(widths), len(languages))),
            np.zeros(len(languages)),
        )
    ]
    model = LanguageModel(tuple(map(str, languages)), *parameters)
    optimizer = Adam(parameters, 0.03, steps)
    for _ in range(steps if len(languages) > 1 else 0):
        batch = rng.integers(len(windows), size=_TRAIN_BATCH_SIZE)
        # Randomly truncate about half of the windows so the model learns to handle short texts.
        lengths = rng.integers(_MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, len(batch)).clip(
            max=WINDOW_BYTES
        )
        gradients = _compute_gradients(
            model, _mask_padding(windows[batch], lengths), targets[batch]
        )
        gradients[1] *= filter_mask
        optimizer.step(gradients)
    return model


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 8000,
    windows_per_row: int = 4,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train on up to ``max_rows`` labelled texts, ``windows_per_row`` evenly spaced windows each.

    Rows with no id, no label or no letters are ignored. If no rows remain, the model has no
    languages and predicts ``und`` for every text.
    """

    def sample_windows(texts: pa.Array) -> pa.Array:
        windows, _, offsets = _build_windows(texts)
        positions = (
            np.diff(offsets)[:, None] * np.arange(windows_per_row) // windows_per_row
        )
        sampled = windows[offsets[:-1, None] + positions]
        return pack_rows(
            sampled.ravel(), np.arange(len(texts) + 1) * windows_per_row * WINDOW_BYTES
        )

    sampled_windows = map_batches(F.col("text"), lambda: sample_windows, "binary")
    sample = (
        sample_labelled_texts(docs, docs, label_col, id_col, text_col, max_rows)
        .texts.filter(F.col("text").rlike(_LETTER_PATTERN))
        .select(F.col("label").cast("string"), sampled_windows.alias("windows"))
        .toArrow()
        .sort_by([("label", "ascending"), ("windows", "ascending")])
    )
    windows = unpack_rows(sample["windows"], np.uint8)[0].reshape(-1, WINDOW_BYTES)
    labels = np.repeat(sample["label"].to_pylist(), windows_per_row)
    return _train(windows, labels, filters_per_width, steps)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct of the predicted ``lang`` and its probability ``score``, without a shuffle.

    Texts that are null, empty or have no letters get ``und`` with a score of 0. Predictions for
    long texts are averaged over all windows. Ties go to the language that sorts first, and
    duplicate rows get identical results.
    """
    language = map_batches(
        sanitize_text(text_col),
        lambda: model.predict,
        "struct<lang: string, score: double>",
        1 << 20,
    )
    return docs.withColumn(output_col, language)
