"""A fastText-style quality classifier using supervised subword embeddings.

Words, skip-bigrams and character n-grams are hashed into a single embedding table. A text is
represented by the mean of its embeddings, which a softmax layer maps to probabilities (Joulin et
al., "Bag of Tricks for Efficient Text Classification", 2017). Character n-grams preserve case and
punctuation and cross word boundaries, since these are strong signals of low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import mix64, offsets_to_row_indices, pack_rows, row_sums
from tickloom.llm.text import (
    code_points,
    map_batches,
    iter_chunks,
    sanitize_text,
    words,
)
from tickloom.llm.training import sample_labelled_texts, softmax

_MAX_NGRAM_SIZE = 3
_PAIR_DISTANCE = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BAG_ENTRY = np.dtype([("bucket", "<u4"), ("share", "<f4")])


@dataclass(frozen=True, eq=False)
class QualityModel:
    """One embedding per hash bucket, and a softmax layer over the poor and good classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _hash_features(
    texts: list[str], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all features in batches, each with its per-text offsets."""
    # Padding marks text boundaries and ensures that empty texts still have features.
    padding = _MAX_NGRAM_SIZE - 1
    points, offsets = code_points(texts, "\n" * padding)
    for chunk_start, chunk in iter_chunks(points):
        start = max(chunk_start + 1, padding)
        end = chunk_start + len(chunk)
        hashes = np.ones(end - start, np.uint32)
        for lag in range(_MAX_NGRAM_SIZE):
            hashes ^= hashes >> np.uint32(15)
            hashes += points[start - lag : end - lag]
            hashes *= _HASH_MULTIPLIER
            yield hashes >> np.uint32(32 - bits), offsets.clip(start, end) - start

    hashes, offsets = words(texts)
    yield hashes >> np.uint64(64 - bits), offsets
    lagged = hashes
    for _ in range(_PAIR_DISTANCE):
        lagged = np.concatenate((np.zeros(1, np.uint64), lagged[: len(hashes)]))
        lagged[offsets] = 0
        # Hash pairs by their difference so that all pairs of identical words share a bucket.
        yield mix64(hashes - lagged[:-1]) >> np.uint64(64 - bits), offsets


def _build_feature_bags(texts: pa.Array, bits: int) -> pa.Array:
    """Pack each text's distinct buckets and their relative frequencies into a binary value."""
    batch_counts = [
        np.unique(
            offsets_to_row_indices(offsets) << bits | buckets.astype(np.int64),
            return_counts=True,
        )
        for buckets, offsets in _hash_features(texts.to_pylist(), bits)
    ]
    keys, counts = map(np.concatenate, zip(*batch_counts, strict=True))
    keys, inverse = np.unique(keys, return_inverse=True)
    counts = np.bincount(inverse, counts)
    text_idx = keys >> bits
    entries = np.empty(len(keys), _BAG_ENTRY)
    entries["bucket"] = keys & ((1 << bits) - 1)
    entries["share"] = counts / np.bincount(text_idx, counts)[text_idx]
    return pack_rows(entries, np.searchsorted(text_idx, np.arange(len(texts) + 1)))


def _train(
    bags: list[np.ndarray], labels: np.ndarray, bits: int, dimensions: int, steps: int
) -> QualityModel:
    """Train with stochastic gradient descent, one text per step, alternating between classes."""
    rng = np.random.default_rng(0)
    vectors = np.zeros((1 << bits, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(steps if all(map(len, indices_by_label)) else 0):
        label, lr = step % 2, 1 - step / steps
        bag = bags[indices_by_label[label][rng.integers(len(indices_by_label[label]))]]
        buckets = bag["bucket"].astype(np.intp)
        weights = bag["share"].copy()
        bag_vectors = vectors.take(buckets, axis=0)
        mean = weights @ bag_vectors
        error = softmax(mean @ output)
        error[label] -= 1
        # Normalise the update so that the change in the mean is independent of text length.
        vectors[buckets] = bag_vectors - np.outer(
            weights, output @ error * (0.5 * lr / (weights @ weights))
        )
        output -= 0.01 * lr * np.outer(mean, error)
    return QualityModel(vectors, output, np.zeros(2))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 3000,
    hash_bits: int = 17,
    dimensions: int = 8,
    steps: int = 12000,
) -> QualityModel:
    """Train on at most ``max_rows`` full texts that ``labels`` marks as good (1) or poor (0).

    Each text is collected as at most ``2 ** hash_bits`` counts, regardless of length. Null labels
    are ignored. If either class is missing, every score is the smoothed fraction of good labels.
    """
    binary_labels = labels.select(
        id_col, (F.col(label_col).cast("int") > 0).alias(label_col)
    )
    sample = sample_labelled_texts(
        docs, binary_labels, label_col, id_col, text_col, max_rows
    )
    bag = map_batches(
        F.col("text"),
        lambda: lambda texts: _build_feature_bags(texts, hash_bits),
        "binary",
    )
    rows = sorted(sample.texts.select("label", "id", bag.alias("bag")).collect())
    model = _train(
        [np.frombuffer(row.bag, _BAG_ENTRY) for row in rows],
        np.array([row.label for row in rows]),
        hash_bits,
        dimensions,
        steps,
    )
    # Training is class-balanced, so restore the class priors through the bias.
    model.bias[:] = np.log([sample.totals.get(label, 0) + 1 for label in (False, True)])
    return model


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output_col: str = "quality_score",
) -> DataFrame:
    """Add the probability that each full text is of good quality, without a shuffle.

    Null text is scored as an empty string, which has only boundary features. Duplicate rows get
    identical scores.
    """
    # The output layer is linear, so apply it once to the embedding table instead of to every mean.
    log_odds = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    prior = model.bias[1] - model.bias[0]
    bits = len(log_odds).bit_length() - 1

    def score_batch(texts: pa.Array) -> pa.Array:
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for buckets, offsets in _hash_features(texts.to_pylist(), bits):
            sums += row_sums(log_odds.take(buckets), offsets)
            counts += np.diff(offsets)
        return pa.array(0.5 + 0.5 * np.tanh(0.5 * (sums / counts + prior)))

    return docs.withColumn(
        output_col, map_batches(sanitize_text(text_col), lambda: score_batch, "double")
    )
