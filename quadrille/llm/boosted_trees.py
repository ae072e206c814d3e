"""Gradient-boosted decision trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. Each feature is split only at the edges of its ``bins`` quantile bins."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    bins: int = 64


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as flat node arrays. A row goes to ``children[node, 1]`` if its feature exceeds the threshold.

    Both children of a leaf point back to the leaf, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    prior: float
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, goes_right.view(np.uint8)]
        return logistic(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit an ensemble to boolean labels using Newton boosting on the logistic loss.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in those with -1.
    With no training rows, the model always predicts 0.5.
    """
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), settings)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, roots = np.full(len(labels), prior), []
    for _ in range(settings.trees):
        predicted = logistic(margins)
        grad_stats = np.stack(
            [predicted - labels, predicted * (1 - predicted), np.ones(len(labels))]
        )
        roots.append(
            builder.grow(
                np.arange(len(labels)),
                grad_stats,
                margins,
                settings.depth,
                -np.inf,
                np.inf,
            )
        )
    return Forest(
        np.array(roots), *map(np.array, zip(*builder.nodes)), prior, settings.depth
    )


class _TreeBuilder:
    """Builds trees from histograms of ``grad_stats``: each row's gradient, hessian and a count of 1."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        settings: BoostingConfig,
    ):
        self.nodes: list[tuple[int, float, tuple[int, int], float]] = []
        self._features = features
        self._directions = monotone_constraints
        self._settings = settings
        ranks = [np.searchsorted(np.sort(values), values) for values in features.T]
        self._bins = np.array(ranks) * settings.bins // max(len(features), 1)

    def grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        margins: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ):
        """Add a subtree with leaf weights in ``[low, high]``, update its rows' margins in place and return its root."""
        node = len(self.nodes)
        value = (
            self._settings.learning_rate
            * self._step(grad_stats[:, rows].sum(axis=1), low, high)[0]
        )
        self.nodes.append((0, np.inf, (node, node), value))
        split = self._best_split(rows, grad_stats, low, high) if depth else None
        if split is None:
            margins[rows] += value
            return node
        feature, split_bin, midpoint = split
        goes_left = self._bins[feature, rows] <= split_bin
        left, right = rows[goes_left], rows[~goes_left]
        threshold = (
            self._features[left, feature].max() + self._features[right, feature].min()
        ) / 2

        # Bound both children's weights at their midpoint so that deeper splits cannot violate the monotonic constraint.
        constraint = self._directions[feature]
        child_bounds = (
            [(low, midpoint), (midpoint, high)][::constraint]
            if constraint
            else [(low, high)] * 2
        )
        children = (
            self.grow(child_rows, grad_stats, margins, depth - 1, *bounds)
            for child_rows, bounds in zip((left, right), child_bounds)
        )
        self.nodes[node] = (feature, threshold, tuple(children), 0.0)
        return node

    def _step(
        self, grad_sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf weight (Newton step) clipped to ``[low, high]``, and the resulting loss reduction."""
        gradient = grad_sums[0]
        hessian = grad_sums[1] + self._settings.l2
        weight = np.clip(-gradient / hessian, low, high)
        return weight, -weight * (gradient + hessian * weight / 2)

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, low: float, high: float
    ) -> tuple | None:
        """Return the best split as (feature, last left bin, midpoint of child weights), or None if none has a gain."""
        bins = self._bins[:, rows]
        num_bins = self._settings.bins
        left = np.cumsum(
            [
                [np.bincount(feature_bins, stat, num_bins) for feature_bins in bins]
                for stat in grad_stats[:, rows]
            ],
            axis=2,
        )
        total = left[:, :, -1:]
        right = total - left
        (left_weight, left_gain), (right_weight, right_gain) = self._step(
            left, low, high
        ), self._step(right, low, high)
        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._directions[:, None] * (right_weight - left_weight) >= 0
        gains = np.where(
            is_valid, left_gain + right_gain - self._step(total, low, high)[1], 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_weight[best] + right_weight[best]) / 2)
            if gains[best] > 1e-6
            else None
        )
