"""Sigmoid function and probability calibration."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to probabilities through ``sigmoid`` (Platt scaling).

    Labels are smoothed so that a finite solution exists even if the classes are perfectly separable.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design_matrix @ weights)
            - targets * (design_matrix @ weights)
        )

    while True:
        predicted = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            predicted * (1 - predicted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - predicted))
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return tuple(weights.tolist())
        weights += step
