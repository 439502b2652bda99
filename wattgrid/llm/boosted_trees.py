"""Small gradient-boosted trees for a yes-or-no label, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees: feature and threshold of each inner node, value of each leaf."""

    base: float
    features: np.ndarray     # trees x (2^depth - 1)
    thresholds: np.ndarray
    leaves: np.ndarray       # trees x 2^depth

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 4, rate: float = 0.3,
              n_bins: int = 16, penalty: float = 1.0) -> BoostedTrees:
    """Fit by Newton boosting of the logistic loss over binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    n_features, inner = x.shape[1], 2 ** depth - 1
    slots = binned + np.arange(n_features) * n_bins
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    margin = np.full(len(y), np.log(share / (1 - share)))
    model = BoostedTrees(margin[0], np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf),
                         np.zeros((n_trees, inner + 1)))
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            gains = np.zeros(n_features * n_bins)
            if len(rows) > 1:
                where = slots[rows].ravel()
                g, h = (np.bincount(where, np.repeat(v[rows], n_features), n_features * n_bins)
                        .reshape(n_features, n_bins).cumsum(axis=1) for v in (slope, weight))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gains = (g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
                         - all_g ** 2 / (all_h + penalty)).ravel()
            feature, cut = divmod(int(np.argmax(gains)), n_bins)
            if gains.max() > 1e-6 and cut < len(edges[feature]):
                model.features[tree, at], model.thresholds[tree, at] = feature, edges[feature][cut]
            right = x[rows, model.features[tree, at]] > model.thresholds[tree, at]
            node[rows] = 2 * at + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        model.leaves[tree] = rate * g / (h + penalty)
        margin += model.leaves[tree][leaf]
    return model
