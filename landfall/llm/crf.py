"""A linear-chain conditional random field over hashed features (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from landfall.llm.arrays import sizes_to_offsets, ragged_indices
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LEARNING_RATE = 0.15
_PRIOR_CURVATURE = 1.0


class Features(NamedTuple):
    """Sparse features: ``feature[i]`` belongs to vocabulary index ``word[i]``. ``tokens`` holds each token's index."""

    word: np.ndarray
    feature: np.ndarray
    tokens: np.ndarray


class LabelledSequences(NamedTuple):
    """Concatenated sequences of the given lengths, with one label per token."""

    features: Features
    lengths: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with log-space parameters ``weights[feature, label]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Iterable[LabelledSequences], n_features: int, n_labels: int
    ) -> LinearChainCRF:
        """Train by gradient ascent on the conditional log-likelihood, with one AdaGrad step per batch."""
        model = cls(
            np.zeros((n_features, n_labels), np.float32), np.zeros((n_labels, n_labels))
        )
        grad_sq_sum = np.full_like(model.weights, _PRIOR_CURVATURE)
        transition_grad_sq_sum = np.full_like(model.transitions, _PRIOR_CURVATURE)
        for batch in batches:
            active_features, gradient, transition_gradient = model.gradients(batch)
            grad_sq_sum[active_features] += gradient**2
            transition_grad_sq_sum += transition_gradient**2
            model.weights[active_features] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_features])
            )
            model.transitions[:] += (
                _LEARNING_RATE * transition_gradient / np.sqrt(transition_grad_sq_sum)
            )
        return model

    def gradients(
        self, batch: LabelledSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active features, their gradient and the transition gradient (observed minus expected counts)."""
        features, lengths, labels = batch
        marginals, expected = forward_backward(
            self.scores(features), self.transitions, lengths
        )
        residuals = np.eye(len(self.transitions))[labels] - marginals
        active_features, inverse_idx = np.unique(features.feature, return_inverse=True)
        successor_idx = np.flatnonzero(ragged_indices(lengths)[1])
        observed = np.zeros_like(expected)
        np.add.at(observed, (labels[successor_idx - 1], labels[successor_idx]), 1)
        return (
            active_features,
            sum_by_group(
                inverse_idx, sum_by_group(features.tokens, residuals)[features.word]
            ),
            observed - expected,
        )

    def scores(self, features: Features) -> np.ndarray:
        """Compute the emission score for each token and label."""
        label_scores = [
            np.bincount(features.word, weights[features.feature])
            for weights in self.weights.T
        ]
        return np.column_stack(label_scores)[features.tokens]

    def marginals(self, features: Features, lengths: np.ndarray) -> np.ndarray:
        """Compute the marginal probability of each label at each token, given the full sequence."""
        return forward_backward(self.scores(features), self.transitions, lengths)[0]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute token marginals and expected transition counts for a batch of sequences.

    Tokens are packed in time-major order, longest sequence first, so each time step operates on one contiguous slice.
    """
    sequence_idx, step = ragged_indices(lengths)
    step_offsets = sizes_to_offsets(np.bincount(step)).tolist()
    packed_idx = (
        np.array(step_offsets)[step]
        + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_idx]
    )
    potentials = np.empty(scores.shape)
    transition_potentials = np.exp(transitions - transitions.max())
    potentials[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    ones = np.ones((len(transition_potentials), 1))

    forward = potentials.copy()
    scales = np.empty((len(scores), 1))
    for prev_start, start, end in zip(
        [None, *step_offsets], step_offsets, step_offsets[1:], strict=False
    ):
        if prev_start is not None:
            forward[start:end] *= (
                forward[prev_start : prev_start + end - start] @ transition_potentials
            )
        scales[start:end] = forward[start:end] @ ones
        forward[start:end] /= scales[start:end]

    backward = np.ones(scores.shape)
    expected = np.zeros_like(transition_potentials)
    for prev_start, start, end in reversed(
        list(zip(step_offsets, step_offsets[1:], step_offsets[2:], strict=False))
    ):
        message = potentials[start:end] * backward[start:end] / scales[start:end]
        backward[prev_start : prev_start + end - start] = (
            message @ transition_potentials.T
        )
        expected += forward[prev_start : prev_start + end - start].T @ message
    return (forward * backward)[packed_idx], expected * transition_potentials


def sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int = 0) -> np.ndarray:
    """Sum the rows of a matrix by group."""
    return np.column_stack([np.bincount(groups, column, n_groups) for column in rows.T])
