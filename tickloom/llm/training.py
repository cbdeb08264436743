"""Shared training utilities for the small models: labelled text sampling and the optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.text import map_batches, hash_shingles, sanitize_text, words
from tickloom.llm.weighted_sets import ELEMENT_DTYPE, ConsistentSampler

# Texts sharing two thirds of their shingles collide in at least one LSH band 99.6% of the time.
_SHINGLE_WORDS, _BANDS, _BAND_SAMPLES = 5, 16, 3


class Sample(NamedTuple):
    """Sampled ``texts`` (id, label, text) and the row count per label before sampling."""

    texts: DataFrame
    totals: dict


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    max_rows: int,
) -> Sample:
    """Return a stratified sample of at most ``max_rows`` texts, with an equal quota per label.

    Ids are sampled by hash, so the result doesn't depend on partitioning, and only the sampled
    texts are shuffled. Rows with a null id or label are ignored, and a duplicate id is sampled at
    most once per label.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")
    ).dropna()
    totals = dict(
        sorted(valid_labels.groupBy("label").count().limit(max_rows + 1).collect())
    )
    if len(totals) > max_rows:
        raise ValueError(f"{label_col} has more than {max_rows} values")
    max_per_label = max_rows // max(len(totals), 1)

    fraction = F.lit(0.0)
    if totals:
        totals_map = F.map_from_arrays(
            F.lit(list(totals)), F.lit(list(totals.values()))
        )
        fraction = 2.0 * (max_per_label + 10) / totals_map[F.col("label")]
    uniform_hash = F.pmod(F.xxhash64("id"), F.lit(1 << 52)) / (1 << 52)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(uniform_hash, "id"))
    candidates = (
        valid_labels.filter(uniform_hash < fraction)
        .distinct()
        .withColumn("place", rank)
    )

    texts = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(candidates.filter(F.col("place") <= max_per_label)), "id")
        .groupBy("id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )
    return Sample(texts, totals)


def _make_band_hasher() -> Callable[[pa.Array], pa.Array]:
    sampler = ConsistentSampler(_BANDS * _BAND_SAMPLES)

    def hash_bands(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(*words(texts.to_pylist()), _SHINGLE_WORDS)
        elements = np.ones(len(hashes), ELEMENT_DTYPE)
        elements["shingle"] = hashes
        signatures = np.array(
            [sampler(shingles) for shingles in np.split(elements, offsets[1:-1])]
        )
        return pa.array(
            [*signatures.reshape(len(texts), _BANDS, -1).sum(axis=2).view(np.int64)]
        )

    return hash_bands


def drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label from a bounded sample of distinct (label, text) rows.

    Edited copies of a text would otherwise inflate the document frequency of its words.
    """
    hashed = texts.withColumn("name", F.xxhash64("label", "text"))
    duplicates = (
        hashed.select(
            "label",
            "name",
            map_batches(F.col("text"), _make_band_hasher, "array<bigint>"),
        )
        .toDF("label", "name", "bands")
        .select("label", "name", F.explode("bands").alias("band"))
        .withColumn("first", F.min("name").over(Window.partitionBy("label", "band")))
        .filter("name > first")
        .select("name")
        .distinct()
    )
    return hashed.join(F.broadcast(duplicates), "name", "left_anti").drop("name")


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sum_by_index(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add row gradients into the gradient of a lookup table with ``size`` rows."""
    width = rows.shape[-1]
    flat_indices = indices[..., None] * width + np.arange(width)
    weights = np.broadcast_to(rows, flat_indices.shape)
    return np.bincount(flat_indices.ravel(), weights.ravel(), size * width).reshape(
        size, width
    )
