"""Consistent weighted sampling and exact Jaccard similarity for weighted shingle sets."""

from __future__ import annotations

import numpy as np

from tickloom.llm.arrays import mix64

ELEMENT_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f4"), ("count", "<f4")])
# Fields that can be used as element weights.
MEASURES = ("weight", "count")

_ELEMENT_BATCH_SIZE = 64
# Just under 2 ** -32, so that a uniform draw never rounds up to 1.
_UNIT = np.nextafter(np.float32(2**-32), np.float32(0))


def weighted_jaccard(
    left: bytes, right: bytes, total_weight: float, measure: str = "weight"
) -> float:
    """Return the weighted Jaccard similarity: the sum of minimum weights over the sum of maxima.

    The packed sets may omit elements that occur in no other set. ``total_weight`` is the combined
    weight of both sets, including those elements.
    """
    left = np.frombuffer(left, ELEMENT_DTYPE)
    right = np.frombuffer(right, ELEMENT_DTYPE)
    aligned = right.take(
        np.searchsorted(right["shingle"], left["shingle"]), mode="clip"
    )
    min_weights = np.minimum(left[measure], aligned[measure])[
        left["shingle"] == aligned["shingle"]
    ]
    intersection = min_weights.sum(dtype=np.float64)
    return intersection / (total_weight - intersection)


def parity_bitmap(elements: np.ndarray, num_occurrences: int) -> np.ndarray:
    """Build a bitmap with four to eight bits per occurrence, where each occurrence flips one bit.

    The Hamming distance between two bitmaps of equal size is a lower bound on the number of
    occurrences in which their sets differ (Sandes et al., 2017).
    """
    num_bits = max(64, 4 << num_occurrences.bit_length())
    flips = np.bincount(
        elements["shingle"].view(np.int64) % num_bits, elements["count"], num_bits
    )
    return np.packbits(flips % 2 == 1).view(np.int64)


class ConsistentSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The probability that two sets produce the same sample equals their weighted Jaccard similarity.
    An element's random variables are derived from a hash of its shingle and the sample index. Their
    tails must not be truncated, because extreme draws determine the minimum over a large set.
    """

    def __init__(self, num_samples: int) -> None:
        self._samples = num_samples
        # Each sample needs five uniform draws, and each 64-bit hash is split between two samples.
        seeds = np.arange(5 * -(-num_samples // 2), dtype=np.uint64)
        self._keys = mix64(seeds + np.uint64(1)).reshape(5, 1, -1)

    def _variables(
        self, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (r, ln c, beta) per shingle and sample, with r, c ~ Gamma(2, 1), beta uniform."""
        bits = mix64(shingles[:, None] ^ self._keys).view(np.uint32)[
            ..., : self._samples
        ]
        draws = (bits.astype(np.float32) + np.float32(0.5)) * _UNIT
        r, c = -np.log(draws[:2] * draws[2:4])
        return r, np.log(c), draws[4]

    def __call__(
        self, elements: np.ndarray, measures: tuple[str, ...] = ("weight",)
    ) -> np.ndarray:
        """Return a hash of the selected element and its quantised weight for each sample.

        Samples for the ``measures`` are concatenated in order and share the same random variables.
        """
        columns = np.arange(len(measures) * self._samples)
        min_log_a = np.full(len(columns), np.inf)
        samples = np.zeros(len(columns), np.uint64)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch = elements[start : start + _ELEMENT_BATCH_SIZE]
            r, log_c, beta = self._variables(batch["shingle"])
            quantized = [
                np.floor(np.log(batch[measure])[:, None] / r + beta)
                for measure in measures
            ]
            log_a = np.hstack([log_c - r * (steps - beta + 1) for steps in quantized])
            steps = np.hstack(quantized)
            min_idx = log_a.argmin(axis=0)
            candidates = batch["shingle"][min_idx] + steps[min_idx, columns].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(log_a[min_idx, columns] < min_log_a, candidates, samples)
            min_log_a = np.minimum(min_log_a, log_a[min_idx, columns])
        return mix64(mix64(samples) + columns.astype(np.uint64))
