"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Forest:
    """Tree ensemble for binary classification.

    Node ``i`` routes a row to ``child[i]``, or to ``child[i] + 1`` if its ``feature[i]`` exceeds ``threshold[i]``.
    Leaves point to themselves and have an infinite threshold, so traversal can be vectorized over rows and trees.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit a classifier on 0/1 labels using Newton boosting with logistic loss. With no training rows, it predicts 0.5.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in those with -1.
    """
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    roots = []
    nodes = []
    for _ in range(num_trees):
        predictions = _sigmoid(margins)
        residuals = labels - predictions
        hessians = predictions * (1 - predictions)
        roots.append(len(nodes))
        # Grow breadth-first so that siblings are adjacent. ``low`` and ``high`` bound each node's value.
        node_queue = [(np.arange(len(labels)), 0, -np.inf, np.inf)]
        for rows, depth, low, high in node_queue:
            split = depth < max_depth and _find_best_split(
                bins[rows],
                residuals[rows],
                hessians[rows],
                monotone_constraints,
                low,
                high,
            )
            if not split:
                leaf_value = (
                    learning_rate
                    * _newton_step(
                        residuals[rows].sum(), hessians[rows].sum(), low, high
                    )[0]
                )
                margins[rows] += leaf_value
                nodes.append((0, np.inf, len(nodes), leaf_value))
                continue
            feature, split_bin, midpoint = split
            nodes.append(
                (
                    feature,
                    bin_edges[feature][split_bin],
                    roots[-1] + len(node_queue),
                    0.0,
                )
            )
            direction = monotone_constraints[feature]
            child_bounds = (
                [(low, midpoint), (midpoint, high)][::direction]
                if direction
                else [(low, high)] * 2
            )
            right_mask = bins[rows, feature] > split_bin
            node_queue += [
                (rows[~right_mask], depth + 1, *child_bounds[0]),
                (rows[right_mask], depth + 1, *child_bounds[1]),
            ]
    return Forest(bias, max_depth, np.array(roots), *map(np.array, zip(*nodes)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at quantiles and in the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, _BINS - 9), method="lower")
    )
    lower_indices = np.union1d(
        quantile_indices.clip(max=len(distinct) - 2),
        np.argsort(np.diff(distinct), kind="stable")[-8:],
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _find_best_split(
    bins, residuals, hessians, monotone_constraints, low, high
) -> tuple[int, int, float] | None:
    """Return the best valid split as (feature, last left bin, midpoint of child values), or None if gain is too low."""
    num_features = bins.shape[1]
    flat_bins = (bins + np.arange(num_features) * _BINS).ravel()
    histograms = [
        np.bincount(flat_bins, np.repeat(weights, num_features), num_features * _BINS)
        for weights in (residuals, hessians)
    ]
    left = (
        np.stack([*histograms, np.bincount(flat_bins, minlength=num_features * _BINS)])
        .reshape(3, num_features, _BINS)
        .cumsum(axis=2)
    )
    right = left[:, :, -1:] - left
    left_value, left_gain = _newton_step(left[0], left[1], low, high)
    right_value, right_gain = _newton_step(right[0], right[1], low, high)
    is_valid = np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
    is_valid &= monotone_constraints[:, None] * (right_value - left_value) >= 0
    gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > _MIN_GAIN
        else None
    )


def _newton_step(residual_sum, hessian_sum, low, high):
    """Return the optimal leaf value, clipped to the bounds, and the resulting loss reduction."""
    value = np.clip(residual_sum / (hessian_sum + _L2_REGULARIZATION), low, high)
    return (
        value,
        residual_sum * value - (hessian_sum + _L2_REGULARIZATION) * value**2 / 2,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
