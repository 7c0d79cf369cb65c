"""Small gradient-boosted trees for two classes, over binned numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; node i has the children 2i+1 and 2i+2."""

    start: float
    features: np.ndarray        # (trees, inner nodes)
    limits: np.ndarray          # (trees, inner nodes); greater values go right
    leaves: np.ndarray          # (trees, leaves)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the second class for each row."""
        inner, at = self.features.shape[1], np.arange(len(rows))
        total = np.full(len(rows), self.start)
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, features[node]] > limits[node])
            total += leaves[node - inner]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3,
        bins: int = 32, penalty: float = 1.0) -> BoostedTrees:
    """Fit to 0/1 labels by second-order boosting of the logistic loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, rows.T)], axis=1)
    inner = (1 << depth) - 1
    start = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margin, made = np.full(len(rows), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = labels - p, p * (1 - p)
        features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, many = (1 << level) - 1, 1 << level
            best = np.full(many, 1e-6)
            for f, edge in enumerate(edges):
                cell = (node - first) * bins + binned[:, f]
                s, c = (np.bincount(cell, w, many * bins).reshape(many, bins).cumsum(axis=1)
                        for w in (slope, curve))
                value = lambda s, c: s * s / (c + penalty)
                gain = (value(s, c) + value(s[:, -1:] - s, c[:, -1:] - c)
                        - value(s[:, -1:], c[:, -1:]))[:, :len(edge)]
                if not len(edge):
                    continue
                cut = gain.argmax(axis=1)
                better = gain[np.arange(many), cut] > best
                best[better] = gain[np.arange(many), cut][better]
                features[first:first + many][better] = f
                limits[first:first + many][better] = edge[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > limits[node])
        s, c = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
        leaves = rate * s / (c + penalty)
        margin += leaves[node - inner]
        made.append((features, limits, leaves))
    return BoostedTrees(float(start), *(np.stack(part) for part in zip(*made)))
