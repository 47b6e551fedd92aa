"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEAF_REGULARIZATION = 2.0
# Per-tree subsampling: approximate row count (sampled in proportion to error) and fraction of features.
_ROWS_PER_TREE, _FEATURE_SHARE = 8_000, 0.6


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in 1-based heap order. A sample goes right if its feature exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        node = np.ones(len(samples), np.int64)
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        for _ in range(len(self.leaves).bit_length() - 1):
            node += node + (
                samples.take(row_offsets + self.features.take(node))
                > self.thresholds.take(node)
            )
        return self.leaves.take(node - len(self.leaves))


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return each split's feature index and threshold bin (the last to go left), and each leaf's Newton step."""
    n_samples, n_features = bins.shape
    bin_offsets = bins + np.arange(n_features) * _NUM_BINS
    node = np.zeros(n_samples, np.int64)
    splits = [np.zeros(1, np.int64)]
    for level in range(depth):
        shape, hist_idx = (1 << level, n_features, _NUM_BINS), (
            bin_offsets + node[:, None] * n_features * _NUM_BINS
        ).ravel()
        left_grad, left_hess = (
            np.bincount(hist_idx, np.repeat(values, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (gradient, hessian)
        )
        right_grad = left_grad[:, :, -1:] - left_grad
        right_hess = left_hess[:, :, -1:] - left_hess
        gain = left_grad**2 / (left_hess + _LEAF_REGULARIZATION) + right_grad**2 / (
            right_hess + _LEAF_REGULARIZATION
        )
        splits.append(gain.reshape(1 << level, -1).argmax(axis=1))
        split_feature, split_bin = np.divmod(splits[-1][node], _NUM_BINS)
        node = 2 * node + (bins[np.arange(n_samples), split_feature] > split_bin)
    leaf_values = np.bincount(node, gradient, 1 << depth) / (
        np.bincount(node, hessian, 1 << depth) + _LEAF_REGULARIZATION
    )
    return *np.divmod(np.concatenate(splits), _NUM_BINS), leaf_values


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose predictions sum to the log-odds of the positive class."""

    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ):
        """Fit the ensemble by minimizing logistic loss. The feature matrix must have at least one row."""
        edges = np.quantile(
            samples,
            np.linspace(0, 1, _NUM_BINS, endpoint=False),
            axis=0,
            method="lower",
        ).T
        edges[:, -1] = np.inf
        bins = np.column_stack(
            [
                np.searchsorted(col_edges, col)
                for col_edges, col in zip(edges, samples.T, strict=True)
            ]
        )
        rng = np.random.default_rng(0)
        log_odds = np.zeros(len(samples))
        trees = []
        for _ in range(n_trees):
            prob = np.exp(-np.logaddexp(0, -log_odds))
            error = np.abs(labels - prob) + 1e-9
            sample_prob = np.minimum(_ROWS_PER_TREE * error / error.sum(), 1)
            sample_idx = np.flatnonzero(rng.random(len(samples)) < sample_prob)
            feature_idx = rng.permutation(samples.shape[1])[
                : int(_FEATURE_SHARE * samples.shape[1]) + 1
            ]
            gradient, hessian = (
                (values / sample_prob)[sample_idx]
                for values in (labels - prob, prob * (1 - prob))
            )
            split_features, split_bins, leaf_values = _grow_tree(
                bins[np.ix_(sample_idx, feature_idx)], gradient, hessian, depth
            )
            trees.append(
                Tree(
                    feature_idx[split_features],
                    edges[feature_idx[split_features], split_bins],
                    learning_rate * leaf_values,
                )
            )
            log_odds += trees[-1].predict(samples)
        return cls(tuple(trees))

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        return sum(tree.predict(samples) for tree in self.trees)
