"""Histogram-based gradient-boosted trees for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import sigmoid

NUM_BINS = 32
# Approximate sample size per tree. Rows with larger residuals are more likely to be sampled.
ROWS_PER_TREE = 8000


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order: node i splits on ``features[i] > thresholds[i]``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, columns: np.ndarray) -> np.ndarray:
        n_rows, flat = columns.shape[1], columns.ravel()
        nodes = np.zeros(n_rows, np.int64)
        rows = np.arange(n_rows)
        offsets = self.features * n_rows
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes + 1 + (flat[offsets[nodes] + rows] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict log-odds for ``columns`` of shape (n_features, n_samples)."""
        return sum(tree.predict(columns) for tree in self.trees)


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> BoostedTrees:
    """Minimize logistic loss with one Newton step per tree. Each tree samples half the features."""
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, NUM_BINS - 1)
    edges = np.array(
        [np.quantile(np.unique(row), quantiles, method="lower") for row in columns]
    )
    binned = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, columns)]
    )
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        weights = np.abs(residuals) + np.abs(residuals).mean() + 1e-12
        sample_probs = np.minimum(ROWS_PER_TREE * weights / weights.sum(), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        features = rng.permutation(len(columns))[: (len(columns) + 1) // 2]
        residuals, hessians = (
            (x / sample_probs)[rows] for x in (residuals, probs * (1 - probs))
        )
        indices, bins, leaves = _grow_tree(
            binned[features][:, rows], residuals, hessians, depth
        )
        trees.append(
            Tree(
                features[indices],
                edges[features[indices], bins],
                learning_rate * leaves,
            )
        )
        log_odds += trees[-1].predict(columns)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the split features, split bins (last bin of each left child) and leaf values."""
    nodes, rows = np.zeros(len(residuals), np.int64), np.arange(len(residuals))
    features, bins = [], []

    def sum_splits(values: np.ndarray, n_nodes: int) -> np.ndarray:
        sums = [
            np.bincount(nodes * NUM_BINS + row, values, n_nodes * NUM_BINS)
            for row in binned
        ]
        left = (
            np.reshape(sums, (len(binned), n_nodes, NUM_BINS))
            .cumsum(axis=2)
            .swapaxes(0, 1)
        )
        return np.array([left, left[:, :, -1:] - left])[..., :-1]

    for level in range(depth):
        gains = (
            sum_splits(residuals, 2**level) ** 2 / (sum_splits(hessians, 2**level) + 1)
        ).sum(axis=0)
        feature, split_bin = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), NUM_BINS - 1
        )
        nodes = 2 * nodes + (binned[feature[nodes], rows] > split_bin[nodes])
        features.append(feature)
        bins.append(split_bin)
    leaves = np.bincount(nodes, residuals, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + 1
    )
    return np.concatenate(features), np.concatenate(bins), leaves
