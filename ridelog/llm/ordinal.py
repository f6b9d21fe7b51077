"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

All ordinal classes share one linear score, the sum of a row's feature weights:
P(label > k) = sigmoid(score - thresholds[k]), with thresholds in ascending order.
"""

from __future__ import annotations

import numpy as np

_STEPS = 600
_LEARNING_RATE = 0.3
_SLOPE_MEMORY, _SCALE_MEMORY = 0.9, 0.99


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(label > k) for each threshold k."""
    return (1 + np.tanh((scores - thresholds) / 2)) / 2


def fit_cumulative_link(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L1 `penalty`, using Adam.

    Sample `row_indices[i]` has feature `feature_indices[i]`. `labels` must be consecutive integers
    from 0. Weights are non-negative so that benign text cannot offset offensive content. Thresholds
    are parameterised as the first threshold and the log of each increment, which keeps them ordered.
    """
    exceedance_rates = 1 - np.cumsum(np.bincount(labels))[:-1] / len(labels)
    init_thresholds = np.log((1 - exceedance_rates) / exceedance_rates)
    params = np.concatenate(
        [np.zeros(n_features), init_thresholds[:1], np.log(np.diff(init_thresholds))]
    )
    weights = params[:n_features]
    threshold_params = params[n_features:]

    def get_increments() -> np.ndarray:
        return np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])

    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        scores = np.bincount(row_indices, weights[feature_indices], len(labels))
        score_grad, threshold_grad = _gradients(
            scores, np.cumsum(get_increments()), labels
        )
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1]
        threshold_param_grad[1:] *= get_increments()[1:]
        weight_grad = (
            np.bincount(feature_indices, score_grad[row_indices], n_features) + penalty
        )
        grad = np.concatenate([weight_grad, threshold_param_grad])

        first_moment += (1 - _SLOPE_MEMORY) * (grad - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-8
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / _STEPS)
        params -= learning_rate * first_moment / (1 - _SLOPE_MEMORY**step) / scale
        np.maximum(weights, 0, out=weights)
    return weights, np.cumsum(get_increments())


def _gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[labels], bounds[labels + 1]
    p_at_least = exceedance_probabilities(scores, lower)
    p_above = exceedance_probabilities(scores, upper)
    gap_term = 1 / np.expm1(upper - lower)
    bound_grad = np.bincount(labels, 1 - p_at_least + gap_term, len(bounds))
    bound_grad -= np.bincount(labels + 1, p_above + gap_term, len(bounds))
    return p_at_least + p_above - 1, bound_grad[1:-1]
