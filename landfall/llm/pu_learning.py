"""Positive-unlabelled (PU) learning for a linear classifier."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 3e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the positive class prior from any score that ranks positives higher (Garg et al., 2021).

    At a threshold that few negatives reach, the ratio of the unlabelled to the positive tail probability approximates
    the fraction of positives in the unlabelled data. Uses the threshold that minimises an upper confidence bound on
    this ratio.
    """
    thresholds = np.unique(positive_scores)
    positive_tail = 1 - np.searchsorted(np.sort(positive_scores), thresholds) / len(
        positive_scores
    )
    unlabelled_tail = 1 - np.searchsorted(np.sort(unlabelled_scores), thresholds) / len(
        unlabelled_scores
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * len(scores)))
        for scores in (positive_scores, unlabelled_scores)
    )
    best_idx = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_idx] / positive_tail[best_idx], 1.0))


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under sigmoid loss and the gradient for the next update (Kiryo et al., 2017).

    The negative-class risk is the risk on unlabelled data minus the positives' contribution. An estimate below zero
    indicates overfitting to the positives, so it is clipped to zero and the update performs gradient ascent on it.
    """
    positive_probs = sigmoid(positives @ weights)
    unlabelled_probs = sigmoid(unlabelled @ weights)
    positive_grad = (
        prior * (positive_probs * (1 - positive_probs)) @ positives / len(positives)
    )
    negative_grad = (unlabelled_probs * (1 - unlabelled_probs)) @ unlabelled / len(
        unlabelled
    ) - positive_grad
    positive_risk = prior * (1 - positive_probs.mean())
    negative_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
    if negative_risk < 0:
        return positive_risk, -negative_grad
    return positive_risk + negative_risk, negative_grad - positive_grad


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Run Adam with a small weight decay, clipping each weight to its upper bound after every step."""
    weights = initial_weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(weights) + _WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = np.minimum(weights - _LEARNING_RATE * update, upper_bounds)
    return weights
