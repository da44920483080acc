"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its feature value exceeds the node's threshold. Nodes with no useful
    split have an infinite threshold, so every sample reaches the same depth in every tree.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing level by level for all samples and trees at once."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class Boosting:
    """Newton boosting of the logistic loss, with splits chosen from histograms over quantile bins."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a model to 0/1 labels. It predicts 0.5 if fit on no data, or the smoothed prior if fit on one class."""
        n_positive = int(labels.sum())
        n_trees = self.trees if 0 < n_positive < len(labels) else 0
        n_internal = 2**self.depth - 1
        forest = Forest(
            np.zeros((n_trees, n_internal), np.intp),
            np.full((n_trees, n_internal), np.inf),
            np.zeros((n_trees, n_internal + 1)),
            float(np.log((n_positive + 1) / (len(labels) - n_positive + 1))),
        )
        if not n_trees:
            return forest

        bin_edges = np.stack([self._edges(column) for column in samples.T])
        binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        margins = np.full(len(labels), forest.bias)
        rng = np.random.default_rng(self.seed)
        for tree in range(n_trees):
            sampled_features = rng.permutation(len(bin_edges))[
                : max(2, round(self.feature_share * len(bin_edges)))
            ]
            predictions = sigmoid(margins)
            gradients, hessians = labels - predictions, predictions * (1 - predictions)
            split_features, split_bins, leaf_ids = self._grow(
                binned[sampled_features], gradients, hessians
            )
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, values, n_internal + 1)
                for values in (gradients, hessians)
            )
            forest.features[tree] = sampled_features[split_features]
            forest.thresholds[tree] = bin_edges[
                sampled_features[split_features], split_bins
            ]
            forest.leaves[tree] = self.learning_rate * grad_sum / (hess_sum + self.l2)
            margins += forest.leaves[tree, leaf_ids]
        return forest

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges, midway between each quantile and the next distinct value. The last is infinite."""
        distinct_values = np.append(np.unique(column), np.inf)
        quantiles = np.quantile(
            column, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (
            quantiles
            + distinct_values[np.searchsorted(distinct_values, quantiles, "right")]
        ) / 2

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree. Return each node's split feature and last left-hand bin, and each sample's leaf index."""
        split_features, split_bins = [], []
        node_ids = np.zeros(len(gradients), np.intp)
        sample_indices = np.arange(len(gradients))
        for level in range(self.depth):
            hist_indices = node_ids * self.bins + binned
            grad_sum, hess_sum = (
                self._left_sums(hist_indices, values, 2**level)
                for values in (gradients, hessians)
            )
            scores = grad_sum**2 / (hess_sum + self.l2) + (
                grad_sum[..., -1:] - grad_sum
            ) ** 2 / (hess_sum[..., -1:] - hess_sum + self.l2)
            gains = (scores - scores[..., -1:]).reshape(2**level, -1)
            best_feature, best_bin = np.divmod(gains.argmax(axis=1), self.bins)
            best_bin[gains.max(axis=1) < 1e-6] = self.bins - 1
            node_ids = 2 * node_ids + (
                binned[best_feature[node_ids], sample_indices] > best_bin[node_ids]
            )
            split_features.append(best_feature)
            split_bins.append(best_bin)
        return np.concatenate(split_features), np.concatenate(split_bins), node_ids

    def _left_sums(
        self, hist_indices: np.ndarray, values: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Return cumulative histograms of the values, indexed by node, feature and bin."""
        histograms = [
            np.bincount(idx, values, n_nodes * self.bins).reshape(n_nodes, self.bins)
            for idx in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)
