"""Gradient-boosted trees on a small dense feature matrix, and isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from songtrail.llm.common import sigmoid


@dataclass
class Trees:
    """Complete binary trees of one depth: a feature and threshold per inner node, a value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(threshold)]
        return total


def fit_trees(
    x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 32, ridge: float = 2.0
) -> Trees:
    """Newton boosting of the logistic loss with histogram splits."""
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, j], x[:, j], side="left") for j in range(width)], axis=1)
    base = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    margin = np.full(n, base)
    inner, leaves = 2**depth - 1, 2**depth
    features, thresholds, values = [], [], []
    for _ in range(rounds):
        p = sigmoid(margin)
        gradient, curvature = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = node - first
            best = np.full(count, 1e-6)
            for j in range(width):
                cell = at * bins + binned[:, j]
                g = np.bincount(cell, gradient, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(cell, curvature, count * bins).reshape(count, bins).cumsum(axis=1)
                whole_g, whole_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (whole_g - g) ** 2 / (whole_h - h + ridge) - whole_g**2 / (whole_h + ridge)
                cut = gain[:, :-1].argmax(axis=1)
                won = gain[np.arange(count), cut]
                for k in np.flatnonzero(won > best):
                    best[k], feature[first + k], threshold[first + k] = won[k], j, cuts[cut[k], j]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaf_of = node - inner
        step = rate * np.bincount(leaf_of, gradient, leaves) / (np.bincount(leaf_of, curvature, leaves) + ridge)
        margin += step[leaf_of]
        features.append(feature)
        thresholds.append(threshold)
        values.append(step)
    return Trees(np.array(features), np.array(thresholds), np.array(values), base)


@dataclass
class Isotonic:
    """A rising step curve from margins to probabilities, interpolated between its steps."""

    at: np.ndarray
    value: np.ndarray

    def __call__(self, margin: np.ndarray) -> np.ndarray:
        return np.interp(margin, self.at, self.value)


def fit_isotonic(margin: np.ndarray, y: np.ndarray) -> Isotonic:
    """Pool adjacent violators over the rows in order of their margin."""
    order = np.argsort(margin, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of margins
    for m, label in zip(margin[order], y[order], strict=True):
        blocks.append([float(label), 1.0, float(m)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    if not blocks:
        return Isotonic(np.array([0.0]), np.array([0.0]))
    labels, rows, margins = np.array(blocks).T
    return Isotonic(margins / rows, labels / rows)
