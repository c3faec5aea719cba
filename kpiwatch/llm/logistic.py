"""Logistic regression on sparse rows, calibrated by Platt scaling on out-of-fold margins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]

_NUM_FOLDS = 3
_NUM_EPOCHS = 6
_LEARNING_RATE = 2.0
_DAMPING = 1e-6
_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_calibrated(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    n_features: int,
    sample_weight: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias whose margin is the calibrated log-odds of label 1.

    Each row is a pair of unique column indices and their values. One model is trained per held-out
    fold, and the mean of the models is calibrated on the out-of-fold margins. ``sample_weight``
    applies only to the calibration step.
    """
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _NUM_FOLDS
    mean_weights = np.zeros(n_features)
    margins = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        weights = _fit_adagrad(
            [rows[i] for i in train_indices], labels[train_indices], n_features
        )
        mean_weights += weights / _NUM_FOLDS
        for i in np.flatnonzero(folds == fold):
            columns, values = rows[i]
            margins[i] = weights[columns] @ values
    slope, bias = fit_platt_scaling(margins, labels, sample_weight)
    return slope * mean_weights, bias


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray | float = 1.0
) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log-odds (Platt, 1999).

    Targets are smoothed by the class sizes, so the fit stays finite on separable data. With one
    class, no rows or margins negatively correlated with the labels, the slope is 0 and the bias is
    the log-odds of the smoothed positive rate.
    """
    n_pos = np.sum(sample_weight * (labels == 1))
    n_neg = np.sum(sample_weight * (labels == 0))
    params = prior = np.array([0.0, np.log((n_pos + 1) / (n_neg + 1))])
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack((margins, np.ones(len(margins))))

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        return np.sum(sample_weight * (np.logaddexp(0, log_odds) - targets * log_odds))

    for _ in range(_NEWTON_STEPS if n_pos and n_neg else 0):
        probs = sigmoid(design @ params)
        hessian = design.T * (
            sample_weight * probs * (1 - probs)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (sample_weight * (probs - targets)))
        params = min((params - step / 2**halvings for halvings in range(12)), key=loss)
    slope, bias = params if params[0] > 0 else prior
    return float(slope), float(bias)


def _fit_adagrad(
    rows: Sequence[SparseRow], labels: np.ndarray, n_features: int
) -> np.ndarray:
    weights = np.zeros(n_features, np.float32)
    grad_sq_sum = np.full(n_features, _DAMPING, np.float32)
    for _ in range(_NUM_EPOCHS):
        for (columns, values), label in zip(rows, labels.tolist()):
            error = sigmoid(weights.take(columns) @ values) - label
            if abs(error) > 1e-3:
                columns = columns.astype(np.intp)
                gradient = error * values
                grad_sq_sum[columns] += gradient**2
                weights[columns] -= (
                    _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[columns])
                )
    return weights
