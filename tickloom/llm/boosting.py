"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits use the second-order gain of Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    """Training hyperparameters. `l2` regularizes leaf weights; `min_hessian` is the minimum hessian sum per child."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_hessian: float = 0.2


class Forest(NamedTuple):
    """Complete binary trees, stored one per row in level order: node i has children 2i + 1 and 2i + 2.

    Values above the threshold go to the right child. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Traversal is level by level, vectorized over rows and trees."""
        n_trees, n_splits = self.features.shape
        rows = np.arange(len(feature_matrix))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(feature_matrix), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    feature_matrix[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_forest(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest to finite features and 0/1 labels by minimizing logistic loss. With no rows, it always predicts 0.5."""
    n_leaves = 2**config.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, n_leaves - 1), np.int64),
        thresholds=np.full((config.trees, n_leaves - 1), np.inf),
        leaves=np.zeros((config.trees, n_leaves)),
    )
    if not len(labels):
        return forest
    bin_edges = np.stack(
        [_compute_bin_edges(column, config.bins) for column in feature_matrix.T]
    )
    binned = np.stack(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(bin_edges, feature_matrix.T, strict=True)
        ]
    )
    margins = np.full(len(labels), forest.bias)
    rows = np.arange(len(labels))
    for tree in range(config.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        node_idx = np.zeros(len(labels), np.int64)
        for width in 2 ** np.arange(config.depth):
            histograms = (
                _build_histograms(binned, node_idx, weights, width, config.bins)
                for weights in (gradients, hessians)
            )
            split_features, split_bins = _find_best_splits(*histograms, config)
            forest.features[tree, width - 1 : 2 * width - 1] = split_features
            forest.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                split_features, split_bins
            ]
            node_idx = 2 * node_idx + (
                binned[split_features[node_idx], rows] > split_bins[node_idx]
            )
        newton_steps = np.bincount(node_idx, gradients, n_leaves) / (
            np.bincount(node_idx, hessians, n_leaves) + config.l2
        )
        forest.leaves[tree] = -config.learning_rate * newton_steps
        margins += forest.leaves[tree, node_idx]
    return forest


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the upper edges of quantile bins. Each lies midway to the next distinct value; the last is infinite."""
    distinct_values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles
        + distinct_values[np.searchsorted(distinct_values, quantiles, side="right")]
    ) / 2


def _build_histograms(
    binned: np.ndarray,
    node_idx: np.ndarray,
    weights: np.ndarray,
    width: int,
    n_bins: int,
) -> np.ndarray:
    """Sum the per-row `weights` by node, feature and bin for a tree level with `width` nodes."""
    node_offsets = node_idx * n_bins
    histograms = [
        np.bincount(node_offsets + feature_bins, weights, width * n_bins).reshape(
            width, n_bins
        )
        for feature_bins in binned
    ]
    return np.stack(histograms, axis=1)


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin that goes left. If there is no gain, all bins go left."""

    def structure_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + config.l2)

    left_g = gradients.cumsum(axis=2)
    left_h = hessians.cumsum(axis=2)
    total_g = left_g[:, :, -1:]
    total_h = left_h[:, :, -1:]
    gains = (
        structure_score(left_g, left_h)
        + structure_score(total_g - left_g, total_h - left_h)
        - structure_score(total_g, total_h)
    )
    gains = np.where(
        np.minimum(left_h, total_h - left_h) >= config.min_hessian, gains, 0
    ).reshape(len(gains), -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return split_features, np.where(
        gains.max(axis=1) > 1e-9, split_bins, config.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
