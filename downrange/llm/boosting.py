"""Gradient-boosted trees for binary classification, stored as arrays for batch scoring in tasks."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order, with one row per tree in each array.

    At an internal node, a sample goes to the right child if its feature exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        *,
        trees: int,
        depth: int,
        rate: float = 0.4
    ) -> "BoostedTrees":
        """Minimise logistic loss using Newton boosting and histogram-based splits."""
        quantiles = np.arange(1, _BINS) / _BINS
        edges = np.array(
            [_compute_bin_edges(column, quantiles) for column in samples.T]
        )
        bins = np.array(
            [
                np.searchsorted(bounds, column)
                for bounds, column in zip(edges, samples.T)
            ]
        )
        log_odds = np.zeros(len(samples))
        fitted_trees = []
        for _ in range(trees):
            probability = 1 / (1 + np.exp(-log_odds))
            neg_grad, hess = labels - probability, probability * (1 - probability)
            feature, split_bin, leaf = _grow_tree(bins, neg_grad, hess, depth)
            grad_sum, hess_sum = (
                np.bincount(leaf, stat, 1 << depth) for stat in (neg_grad, hess)
            )
            leaf_values = rate * grad_sum / (hess_sum + _RIDGE)
            log_odds += leaf_values[leaf]
            fitted_trees.append((feature, edges[feature, split_bin], leaf_values))
        return cls(*map(np.array, zip(*fitted_trees)))

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each sample."""
        scores = np.zeros(len(samples))
        n_internal = self.features.shape[1]
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.int64)
            for _ in range(n_internal.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            scores += leaves[node - n_internal]
        return scores


def _compute_bin_edges(column: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges. The last is infinite and represents no split."""
    return np.append(np.quantile(np.unique(column), quantiles), np.inf)


def _grow_tree(
    bins: np.ndarray, neg_grad: np.ndarray, hess: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level-wise. Return each split's feature and bin, and each sample's leaf."""
    node = np.zeros(len(neg_grad), np.int64)
    features = []
    split_bins = []
    for level in range(depth):
        histogram_indices = node * _BINS + bins
        left_grad, left_hess = (
            np.array(
                [
                    np.bincount(indices, stat, _BINS << level)
                    for indices in histogram_indices
                ]
            )
            .reshape(len(bins), 1 << level, _BINS)
            .cumsum(axis=2)
            for stat in (neg_grad, hess)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + _RIDGE) + right_grad**2 / (
            right_hess + _RIDGE
        )
        best_split = gain.swapaxes(0, 1).reshape(1 << level, -1).argmax(axis=1)
        feature, split_bin = np.divmod(best_split, _BINS)
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node
