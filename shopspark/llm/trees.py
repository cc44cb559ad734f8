"""Gradient-boosted trees for two classes, kept as flat numpy node arrays.

Training takes a bounded sample that fits in memory; scoring is vectorised over any number of rows.
A feature may be constrained: with +1 the score never falls as the feature grows, with -1 it never rises.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node i has the children 2i+1 (value <= threshold) and 2i+2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; infinite where a node does not split
    value: np.ndarray  # trees x leaves
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        index = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            while inner and node.size and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def fit(
    rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray | None = None, n_trees: int = 60, depth: int = 4,
    rate: float = 0.2, bins: int = 64, l2: float = 1.0, least: float = 3.0,
) -> Trees:
    """Boost trees on the logistic loss. With no rows, or labels of one class, the score is constant."""
    n, width = rows.shape
    sign = np.zeros(width, dtype=np.int64) if monotone is None else np.asarray(monotone)
    inner, leaves = 2**depth - 1, 2**depth
    rate_of_ones = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    if n == 0 or labels.min() == labels.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)], axis=1)
    flat = binned + np.arange(width) * bins
    score = np.full(n, base)
    features, thresholds, values = [], [], []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        value, node = np.zeros(inner + leaves), np.zeros(n, np.int64)
        for level in range(depth + 1):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * bins) + flat).ravel()
            shape = (count, width, bins)
            g = np.bincount(cell, np.repeat(slope, width), count * width * bins).reshape(shape)
            h = np.bincount(cell, np.repeat(curve, width), count * width * bins).reshape(shape)
            g_all, h_all = g[:, 0].sum(1), h[:, 0].sum(1)
            here = slice(first, first + count)
            value[here] = np.clip(g_all / (h_all + l2), low[here], high[here])
            if level == depth:
                break
            gl, hl = g.cumsum(2), h.cumsum(2)
            gr, hr = g_all[:, None, None] - gl, h_all[:, None, None] - hl
            bound_low, bound_high = low[here, None, None], high[here, None, None]
            left, right = np.clip(gl / (hl + l2), bound_low, bound_high), np.clip(gr / (hr + l2), bound_low, bound_high)
            gain = gl * left - 0.5 * (hl + l2) * left**2 + gr * right - 0.5 * (hr + l2) * right**2
            gain -= (g_all * value[here] - 0.5 * (h_all + l2) * value[here] ** 2)[:, None, None]
            gain[(hl < least) | (hr < least) | (sign[None, :, None] * (right - left) < 0)] = 0
            for f in range(width):
                gain[:, f, len(cuts[f]) :] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in range(count):
                f, cut = divmod(int(best[k]), bins)
                at, kids = first + k, (2 * (first + k) + 1, 2 * (first + k) + 2)
                for kid in kids:
                    low[kid], high[kid] = low[at], high[at]
                if gain[k, f, cut] <= 1e-9:
                    continue
                feature[at], threshold[at] = f, cuts[f][cut]
                if sign[f]:
                    middle = (left[k, f, cut] + right[k, f, cut]) / 2
                    upper, lower = (kids[1], kids[0]) if sign[f] > 0 else kids
                    low[upper], high[lower] = max(low[upper], middle), min(high[lower], middle)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        leaf = value[inner:] * rate
        score += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        values.append(leaf)
    return Trees(np.stack(features), np.stack(thresholds), np.stack(values), base)
