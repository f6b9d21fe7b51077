"""Fit weak supervision models from a small table of vote pattern counts.

A vote is 1 (positive), -1 (negative) or 0 (abstain). Labeler errors are assumed independent, with
a separate error rate per labeler (Dawid and Skene, 1979; Ratner et al., 2016).
"""

from __future__ import annotations

import numpy as np

_PRIOR_SHARE = 0.25
_PRIOR_RELIABILITY = 0.9
_PRIOR_VOTES = 20
_RIDGE = 0.02
_TOLERANCE = 1e-8
_MAX_STEPS = 200


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2


def posterior_probabilities(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each row's positive-class posterior, or the prior (0.25) if all labelers abstain."""
    return _sigmoid(_logit(_PRIOR_SHARE) + votes @ _logit(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation.

    Rows with a single vote are excluded because there is no other vote to compare it with.
    Estimates start at a high prior reliability and move only with evidence from other votes.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = posterior_probabilities(votes, reliabilities)[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        n_votes = counts @ (votes != 0)
        previous = reliabilities
        reliabilities = (n_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            n_votes + _PRIOR_VOTES
        )
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression coefficients to soft labels using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - soft_labels)) + _RIDGE * coefficients
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(coefficients)), gradient)
        step_norm = np.abs(step).max(initial=0)
        coefficients -= step / max(1, step_norm)
        if step_norm < _TOLERANCE:
            break
    return coefficients
