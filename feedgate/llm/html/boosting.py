"""Gradient-boosted oblivious trees for binary classification.

All nodes at the same depth of a tree share one split condition, so prediction takes only a few
vectorized comparisons and one leaf lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_TREE_DEPTH = 6
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 3.0
_ROWS_PER_TREE = 3000
_FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class ObliviousTree:
    """A tree where each (feature, threshold) split in `questions` sets one bit of the leaf index."""

    questions: list[tuple[int, float]]
    leaves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        leaf_idx = np.zeros(features.shape[1], np.uint8)
        for feature, threshold in self.questions:
            leaf_idx += leaf_idx + (features[feature] > threshold)
        return self.leaves.take(leaf_idx)


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted tree ensemble. Feature matrices have shape (n_features, n_samples)."""

    trees: list[ObliviousTree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int, seed: int = 0
    ) -> BoostedTrees:
        """Fit by Newton boosting on logistic loss, sampling rows by gradient magnitude per tree."""
        rng = np.random.default_rng(seed)
        quantiles = np.linspace(0, 1, _NUM_BINS - 1, endpoint=False)
        thresholds = np.quantile(features, quantiles, axis=1, method="lower").T
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(thresholds, features)], np.uint8
        )
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            gradient, hessian = probs - labels, probs * (1 - probs)
            importance = np.abs(gradient) + 1e-9
            sample_probs = np.minimum(1, importance * _ROWS_PER_TREE / importance.sum())
            sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            weighted_stats = [
                values[sample_idx] / sample_probs[sample_idx]
                for values in (gradient, hessian)
            ]
            trees.append(
                _fit_tree(bins[:, sample_idx], thresholds, *weighted_stats, rng)
            )
            log_odds += trees[-1].scores(features)
        return cls(trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.scores(features) for tree in self.trees)


def _fit_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    rng: np.random.Generator,
) -> ObliviousTree:
    splits, leaf_idx = [], np.zeros(len(gradient), np.intp)
    n_candidates = max(1, round(len(bins) * _FEATURE_FRACTION))
    tiled_stats = [np.tile(values, n_candidates) for values in (gradient, hessian)]
    for depth in range(_TREE_DEPTH):
        features = rng.choice(len(bins), n_candidates, replace=False)
        shape = (n_candidates, 2**depth, _NUM_BINS)
        histogram_idx = (
            (np.arange(n_candidates)[:, None] * 2**depth + leaf_idx) * _NUM_BINS
            + bins[features]
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(histogram_idx, values, np.prod(shape)).reshape(shape).cumsum(2)
            for values in tiled_stats
        )
        right_grad_sum = grad_sum[..., -1:] - grad_sum
        right_hess_sum = hess_sum[..., -1:] - hess_sum
        gains = (
            grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
            + right_grad_sum**2 / (right_hess_sum + _L2_REGULARIZATION)
        ).sum(1)
        best_idx, split_bin = np.unravel_index(
            gains[:, :-1].argmax(), (n_candidates, _NUM_BINS - 1)
        )
        splits.append(
            (int(features[best_idx]), float(thresholds[features[best_idx], split_bin]))
        )
        leaf_idx = 2 * leaf_idx + (bins[features[best_idx]] > split_bin)
    grad_sum, hess_sum = (
        np.bincount(leaf_idx, values, 2**_TREE_DEPTH) for values in (gradient, hessian)
    )
    return ObliviousTree(
        splits, -_LEARNING_RATE * grad_sum / (hess_sum + _L2_REGULARIZATION)
    )
