"""Gradient-boosted trees as flat numpy arrays, with monotonic constraints.

Training works on histograms of a bounded set of rows held in memory. A tree of
depth ``d`` is stored as a complete binary tree: ``2**d - 1`` split nodes
(feature, threshold) and ``2**d`` leaf values, so scoring a batch is ``d``
vectorised steps per tree with no branching.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    base: float
    features: np.ndarray  # (trees, 2**depth - 1)
    thresholds: np.ndarray  # (trees, 2**depth - 1); rows above the threshold go right
    leaves: np.ndarray  # (trees, 2**depth)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for every row of ``x``."""
        out = np.full(len(x), self.base)
        splits, rows = self.features.shape[1], np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < splits:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - splits]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def train(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    ridge: float = 1.0,
    least_rows: int = 5,
) -> Forest:
    """Fit boosted trees for the logistic loss of 0/1 labels ``y``.

    ``monotone`` holds +1, -1 or 0 per feature: the score may only rise, only
    fall, or move freely with that feature. A split that breaks the order is
    not taken, and both children are bounded by the midpoint of their values,
    so the order also holds across the subtrees below.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], 1)
    splits = 2**depth - 1
    share = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    features = np.zeros((trees, splits), np.int64)
    thresholds = np.full((trees, splits), np.inf)
    leaves = np.zeros((trees, splits + 1))
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * splits + 1, -np.inf), np.full(2 * splits + 1, np.inf)
        for parent in range(splits):
            rows = np.flatnonzero(node == parent)
            left, right = 2 * parent + 1, 2 * parent + 2
            low[[left, right]], high[[left, right]] = low[parent], high[parent]
            best = _best_split(
                binned[rows], gradient[rows], curvature[rows], edges, monotone, low[parent], high[parent], ridge, least_rows
            )
            if best is None:
                node[rows] = left
                continue
            feature, cut, values = best
            features[t, parent], thresholds[t, parent] = feature, edges[feature][cut]
            node[rows] = np.where(binned[rows, feature] > cut, right, left)
            if monotone[feature]:
                middle = sum(values) / 2
                upper, lower = (right, left) if monotone[feature] > 0 else (left, right)
                low[upper], high[lower] = max(low[upper], middle), min(high[lower], middle)
        sums = np.bincount(node - splits, gradient, splits + 1)
        weights = np.bincount(node - splits, curvature, splits + 1)
        value = np.clip(sums / (weights + ridge), low[splits:], high[splits:])
        leaves[t] = rate * value
        margin += leaves[t][node - splits]
    return Forest(base, features, thresholds, leaves)


def _best_split(binned, gradient, curvature, edges, monotone, low, high, ridge, least_rows):
    """The (feature, bin, child values) of highest gain that respects the constraints, or None."""
    if len(binned) < 2 * least_rows:
        return None
    best, found = 1e-6, None
    total, weight = gradient.sum(), curvature.sum()
    for feature, edge in enumerate(edges):
        if not len(edge):
            continue
        size = len(edge) + 1
        g = np.cumsum(np.bincount(binned[:, feature], gradient, size))[:-1]
        h = np.cumsum(np.bincount(binned[:, feature], curvature, size))[:-1]
        n = np.cumsum(np.bincount(binned[:, feature], minlength=size))[:-1]
        left, right = np.clip(g / (h + ridge), low, high), np.clip((total - g) / (weight - h + ridge), low, high)
        gain = g**2 / (h + ridge) + (total - g) ** 2 / (weight - h + ridge) - total**2 / (weight + ridge)
        allowed = (n >= least_rows) & (n <= len(binned) - least_rows) & (monotone[feature] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (feature, cut, (left[cut], right[cut]))
    return found
