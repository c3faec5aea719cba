"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kpiwatch.llm.logistic import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``min_weight`` is the minimum sum of hessians in a leaf."""

    trees: int = 120
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_weight: float = 0.5
    feature_share: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, traversing all trees one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            goes_right = (
                samples[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return sigmoid(
            self.bias + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
    weights: np.ndarray | float = 1.0,
) -> Forest:
    """Fit a forest by minimising the logistic loss, using ``weights`` as sample weights.

    Features must be finite. With no training samples, the model always predicts 0.5.
    """
    n_internal_nodes = 2**params.depth - 1
    features = np.zeros((params.trees, n_internal_nodes), np.intp)
    thresholds = np.full((params.trees, n_internal_nodes), np.inf)
    leaves = np.zeros((params.trees, n_internal_nodes + 1))
    bias = float(
        np.log((np.sum(weights * labels) + 1) / (np.sum(weights * (1 - labels)) + 1))
    )
    if not len(labels):
        return Forest(features, thresholds, leaves, bias)

    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(labels), bias)
    rng = np.random.default_rng(0)
    for tree in range(params.trees):
        feature_subset = rng.permutation(len(edges))[
            : max(1, int(params.feature_share * len(edges)))
        ]
        probs = sigmoid(margins)
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        node_ids = np.zeros(len(labels), np.intp)
        for level in range(params.depth):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            split_features, last_left_bin = _find_best_splits(
                binned[:, feature_subset],
                node_ids,
                2**level,
                gradients,
                hessians,
                params,
            )
            split_features = feature_subset[split_features]
            features[tree, nodes], thresholds[tree, nodes] = (
                split_features,
                edges[split_features, last_left_bin],
            )
            goes_right = (
                binned[np.arange(len(labels)), split_features[node_ids]]
                > last_left_bin[node_ids]
            )
            node_ids = 2 * node_ids + goes_right
        grad_sums, hess_sums = (
            np.bincount(node_ids, v, n_internal_nodes + 1)
            for v in (gradients, hessians)
        )
        leaves[tree] = -params.learning_rate * grad_sums / (hess_sums + params.l2)
        margins += leaves[tree, node_ids]
    return Forest(features, thresholds, leaves, bias)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edge of each quantile bin. The last edge is infinite."""
    return np.append(np.quantile(column, np.arange(1, n_bins) / n_bins), np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_features, n_bins = binned.shape[1], params.bins
    flat_indices = (
        (node_ids[:, None] * n_features + np.arange(n_features)) * n_bins + binned
    ).ravel()

    def compute_child_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices, np.repeat(values, n_features), n_nodes * n_features * n_bins
        )
        left = histogram.reshape(n_nodes, n_features, n_bins).cumsum(axis=2)
        return np.array([left, left[:, :, -1:] - left])

    grad_sums = compute_child_sums(gradients)
    hess_sums = compute_child_sums(hessians)
    parent_score = grad_sums.sum(axis=0) ** 2 / (hess_sums.sum(axis=0) + params.l2)
    gain = (grad_sums**2 / (hess_sums + params.l2)).sum(axis=0) - parent_score
    gain = np.where(hess_sums.min(axis=0) >= params.min_weight, gain, 0).reshape(
        n_nodes, -1
    )
    split_features, last_left_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return split_features, np.where(gain.max(axis=1) > 0, last_left_bin, n_bins - 1)
