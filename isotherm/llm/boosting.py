"""Gradient-boosted decision trees for binary classification on binned integer features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from isotherm.llm.logistic import sigmoid

# Feature values must be in the range [0, NUM_FEATURE_BINS).
NUM_FEATURE_BINS = 64

_LEAF_L2_PENALTY = 1.0


class _Tree(NamedTuple):
    """Split features and thresholds per level, plus leaf values. Values at or below a threshold go left."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(features), np.intp)
        for level in self.levels:
            nodes = _route_to_children(features, nodes, *level)
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[_Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        count: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit ``count`` trees, each taking a Newton step on the logistic loss of the current ensemble."""
        trees, log_odds = [], np.zeros(len(labels))
        features = np.asfortranarray(features)
        for _ in range(count):
            probs = sigmoid(log_odds)
            trees.append(
                _fit_tree(
                    features, labels - probs, probs * (1 - probs), depth, learning_rate
                )
            )
            log_odds += trees[-1].predict(features)
        return cls(tuple(trees))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row by summing the predictions of all trees."""
        return sum(tree.predict(features) for tree in self.trees)


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        features[np.arange(len(nodes)), split_features[nodes]] > thresholds[nodes]
    )


def _fit_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> _Tree:
    def build_cumulative_histogram(weights: np.ndarray, num_nodes: int) -> np.ndarray:
        """Return cumulative sums of ``weights`` over the bins, with axes (node, feature, bin)."""
        histograms = [
            np.bincount(offsets + column, weights, num_nodes * NUM_FEATURE_BINS)
            for column in features.T
        ]
        return (
            np.reshape(histograms, (-1, num_nodes, NUM_FEATURE_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    levels = []
    nodes = np.zeros(len(features), np.intp)
    for level in range(depth):
        offsets = nodes * NUM_FEATURE_BINS
        cum_residual = build_cumulative_histogram(residuals, 1 << level)
        cum_hessian = build_cumulative_histogram(hessians, 1 << level)
        left_gain = cum_residual**2 / (cum_hessian + _LEAF_L2_PENALTY)
        right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + _LEAF_L2_PENALTY
        )
        levels.append(
            np.divmod(
                (left_gain + right_gain).reshape(1 << level, -1).argmax(axis=1),
                NUM_FEATURE_BINS,
            )
        )
        nodes = _route_to_children(features, nodes, *levels[-1])

    leaf_values = np.bincount(nodes, residuals, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + _LEAF_L2_PENALTY
    )
    return _Tree(levels, learning_rate * leaf_values)
