"""A linear-chain conditional random field (CRF) over the features of a token and its neighbours.

Label 0 is the background label. Every sequence is assumed to start and end with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import run_offsets
from tickloom.llm.training import Adam, softmax, sum_by_index

CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
CONTEXT_RADIUS = max(map(abs, CONTEXT_OFFSETS))

_TRAIN_BATCH_SIZE = 48
_ERROR_TOLERANCE = 1e-4
_TOKENS_PER_BATCH = 1 << 13


@dataclass(frozen=True, eq=False)
class Crf:
    """CRF parameters: ``weights`` by (context offset, feature, label), and label ``transitions``.

    Tokens are represented by type ids. Row ``n`` of ``features`` lists the features of type ``n``.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute label marginals and expected transition counts with forward-backward.

    ``emissions`` is indexed by (step, sequence, label).
    """
    emission_probs = softmax(emissions)
    potentials = np.exp(transitions)
    forward = np.empty_like(emission_probs)
    backward = np.empty_like(emission_probs)
    forward_msg = potentials[0]
    backward_msg = potentials[:, 0]
    for step in range(len(emission_probs)):
        forward[step] = forward_msg * emission_probs[step]
        forward[step] /= forward[step].sum(axis=1, keepdims=True)
        forward_msg = forward[step] @ potentials
        backward[-1 - step] = backward_msg
        backward_msg = (backward_msg * emission_probs[-1 - step]) @ potentials.T
        backward_msg /= backward_msg.sum(axis=1, keepdims=True)
    next_scores = emission_probs[1:] * backward[1:]
    next_scores /= ((forward[:-1] @ potentials) * next_scores).sum(
        axis=2, keepdims=True
    )
    marginals = forward * backward
    expected_transitions = potentials * np.einsum(
        "sci,scj->ij", forward[:-1], next_scores
    )
    return marginals / marginals.sum(axis=2, keepdims=True), expected_transitions


def train(
    features: np.ndarray,
    type_ids: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    label_count: int,
    steps: int,
) -> Crf:
    """Fit a CRF by maximum likelihood. Each labelled sequence must end with a background token."""
    weights = np.zeros((len(CONTEXT_OFFSETS), features.max() + 1, label_count))
    transitions = np.zeros((label_count, label_count))
    flat_weights = weights.reshape(-1, label_count)
    padded = np.pad(type_ids, CONTEXT_RADIUS, "edge")
    active_features = np.hstack(
        [
            features[padded[CONTEXT_RADIUS + shift :][: len(type_ids)]]
            + index * weights.shape[1]
            for index, shift in enumerate(CONTEXT_OFFSETS)
        ]
    )
    rng = np.random.default_rng(0)
    optimiser = Adam([flat_weights, transitions], 0.15, steps)
    for _ in range(steps if len(offsets) > 1 else 0):
        sequence_ids = rng.integers(len(offsets) - 1, size=_TRAIN_BATCH_SIZE)
        starts = offsets[sequence_ids]
        ends = offsets[sequence_ids + 1]
        positions = np.minimum(
            starts + np.arange((ends - starts).max())[:, None], ends - 1
        )
        batch_features = active_features[positions]
        targets = labels[positions]
        errors, transition_grad = compute_marginals(
            flat_weights.take(batch_features.transpose(2, 0, 1), 0).sum(0), transitions
        )
        errors -= np.eye(label_count)[targets]
        np.subtract.at(transition_grad, (targets[:-1], targets[1:]), 1)
        has_error = np.abs(errors).max(axis=2) > _ERROR_TOLERANCE
        weight_grad = sum_by_index(
            batch_features[has_error], errors[has_error][:, None], len(flat_weights)
        )
        optimiser.step(
            [weight_grad + 0.001 * flat_weights, transition_grad + 0.001 * transitions]
        )
    return Crf(features, weights.astype(np.float32), transitions.astype(np.float32))


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring labels, vectorised over sequences. Ties go to the lower label."""
    order = np.argsort(-np.diff(offsets))
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    scores = emissions.astype(np.float64)
    scores[starts] += transitions[0]
    for step in range(1, len(batch_sizes)):
        positions = starts[: batch_sizes[step]] + step
        scores[positions] += (scores[positions - 1, :, None] + transitions).max(axis=1)

    labels = np.zeros(len(emissions), np.int8)
    next_labels = np.zeros(len(starts), np.intp)
    for step, count in reversed(list(enumerate(batch_sizes))):
        positions = starts[:count] + step
        next_labels[:count] = (
            scores[positions] + transitions.T[next_labels[:count]]
        ).argmax(axis=1)
        labels[positions] = next_labels[:count]
    return labels


class Decoder:
    """Exact decoder for long sequences that runs Viterbi only on candidate non-background spans.

    A span gets non-background labels only if they improve the score. Each token's gain has an upper
    bound, so a token outside every span with a positive sum of bounds must be background, and the
    sequence can be split there.
    """

    def __init__(self, model: Crf) -> None:
        type_scores = model.weights[:, model.features].sum(axis=2)
        self._gains = type_scores - type_scores[:, :, :1]
        self._transitions = transitions = model.transitions - model.transitions[0, 0]
        self._best_move = np.maximum(
            transitions[1:].max(axis=0), transitions[0] + transitions[1:, 0].max()
        )

    def emissions(
        self, padded: np.ndarray, positions: np.ndarray | slice
    ) -> np.ndarray:
        """Score tokens at ``positions``, given type ids padded by ``CONTEXT_RADIUS`` per side."""
        context_gains = zip(self._gains, CONTEXT_OFFSETS, strict=True)
        return sum(
            gains.take(padded[CONTEXT_RADIUS + shift :][positions], axis=0)
            for gains, shift in context_gains
        )

    def __call__(self, type_ids: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return the best label for each token, forcing sequence boundaries to background."""
        padded = np.pad(type_ids, CONTEXT_RADIUS, "edge")
        bounds = np.empty(len(type_ids))
        for start in range(0, len(type_ids), _TOKENS_PER_BATCH):
            batch = slice(start, min(start + _TOKENS_PER_BATCH, len(type_ids)))
            bounds[batch] = (
                (self.emissions(padded, batch) + self._best_move)
                .T[1:]
                .copy()
                .max(axis=0)
            )
        bounds[is_boundary] = -1 - bounds.clip(min=0).sum()
        prefix_sums = np.append(0, np.cumsum(bounds))
        gains = np.maximum.accumulate(prefix_sums[:0:-1])[::-1] - np.minimum.accumulate(
            prefix_sums[:-1]
        )
        candidates = np.flatnonzero(gains > 0)

        span_offsets = run_offsets(candidates - np.arange(len(candidates)))
        labels = np.zeros(len(type_ids), np.int8)
        labels[candidates] = viterbi(
            self.emissions(padded, candidates), span_offsets, self._transitions
        )
        return labels
