"""Gradient-boosted trees over binned values, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
#: Keeps leaves with little evidence near zero.
PENALTY = 1.0


@dataclass(frozen=True)
class Trees:
    """All trees' nodes in one row of arrays.

    From a node, a value above ``threshold`` leads to the node after ``below``,
    others to ``below``. A leaf leads to itself.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    value: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The sum of all trees' values for each row, whatever the number of rows."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = self.below[at] + (rows[each, self.feature[at]] > self.threshold[at])
        return self.base + self.value[at].sum(axis=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1) -> Trees:
    """Boost trees towards labels of 0 and 1.

    Each level of a tree is grown from histograms of gradients over the bins of
    every feature. Without rows all probabilities are one half, and with labels of
    one kind they are near it.
    """
    n, width = rows.shape
    positive = (labels.sum() + 1) / (n + 2)
    base = float(np.log(positive / (1 - positive)))
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0) for f in range(width)]
    cells = np.stack([np.searchsorted(e, rows[:, f]) + f * BINS for f, e in enumerate(edges)], axis=1) if n else np.zeros((0, width), np.int64)
    feature, threshold, below, value, roots = [], [], [], [], []

    def node() -> int:
        feature.append(0), threshold.append(np.inf), below.append(len(below)), value.append(0.0)
        return len(below) - 1

    margin = np.full(n, base)
    for _ in range(trees if 0 < labels.sum() < n else 0):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - labels, p * (1 - p)
        roots.append(node())
        at = np.full(n, roots[-1])
        open_nodes = [roots[-1]]
        for level in range(depth + 1):
            number = np.full(len(below), -1)
            number[open_nodes] = np.arange(len(open_nodes))
            inside = np.flatnonzero(number[at] >= 0)
            own = number[at[inside]]
            where = (own[:, None] * (width * BINS) + cells[inside]).ravel()
            sums = [np.bincount(where, np.repeat(x[inside], width), len(open_nodes) * width * BINS).reshape(-1, width, BINS) for x in (slope, curve)]
            g, h = sums[0][:, 0].sum(axis=1), sums[1][:, 0].sum(axis=1)
            for k, i in enumerate(open_nodes):
                value[i] = -rate * g[k] / (h[k] + PENALTY)
            if level == depth:
                break
            left_g, left_h = (s.cumsum(axis=2)[:, :, :-1] for s in sums)
            right_g, right_h = g[:, None, None] - left_g, h[:, None, None] - left_h
            gain = left_g**2 / (left_h + PENALTY) + right_g**2 / (right_h + PENALTY) - (g**2 / (h + PENALTY))[:, None, None]
            gain[(left_h < PENALTY) | (right_h < PENALTY)] = 0
            best = gain.reshape(len(open_nodes), -1).argmax(axis=1)
            opened = []
            for k, i in enumerate(open_nodes):
                f, b = divmod(int(best[k]), BINS - 1)
                if gain[k, f, b] > 1e-6:
                    feature[i], threshold[i], below[i] = f, edges[f][b], node()
                    opened += [below[i], node()]
            if not opened:
                break
            step = np.array(below)[at[inside]]
            above = rows[inside, np.array(feature)[at[inside]]] > np.array(threshold)[at[inside]]
            at[inside] = step + above
            open_nodes = opened
        margin += np.array(value)[at]
    return Trees(base, depth, np.array(roots, np.int64), *(np.array(x, t) for x, t in ((feature, np.int64), (threshold, np.float64), (below, np.int64), (value, np.float64))))
