"""Gradient-boosted trees for a yes/no label, kept as flat node arrays for vectorised scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Node ``i`` of tree ``t`` sends a row to ``2i + 1`` if its value is at most the threshold, else to ``2i + 2``."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    value: np.ndarray  # (trees, leaves)
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label for each row of features."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        row = np.arange(len(rows))[:, None]
        inner = self.feature.shape[1]
        while inner and len(rows) and node[0, 0] < inner:
            right = rows[row, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.base + self.value[trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic: Mapping[int, int] | None = None,
    rounds: int = 80,
    depth: int = 3,
    rate: float = 0.15,
    ridge: float = 5.0,
) -> Trees:
    """Fit log-loss trees of full ``depth``.

    ``monotonic`` maps a feature to 1 or -1: the score may only rise, or fall, with it.  A split
    that breaks this is refused, and the values on its two sides stay on their side of the middle.
    Without rows the probability is one half; with one label only, near that label.
    """
    monotonic = monotonic or {}
    inner, n = 2**depth - 1, len(rows)
    share = np.clip((labels.sum() + 1) / (n + 2), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    width = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) if n else np.zeros(1) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], 1) if n else np.zeros((0, width), int)
    feature, threshold, value = (np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1)))
    margin = np.full(n, base)
    for tree in range(rounds if n else 0):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            low, high = bounds[at]
            mine = np.flatnonzero(node == at)
            best = (1e-6, None)
            g_all, h_all = grad[mine].sum(), hess[mine].sum()
            for f in range(width):
                if not len(mine) or not len(edges[f]):
                    continue
                bins = len(edges[f]) + 1
                g = np.bincount(binned[mine, f], grad[mine], bins).cumsum()[:-1]
                h = np.bincount(binned[mine, f], hess[mine], bins).cumsum()[:-1]
                gain = _gain(g, h, ridge) + _gain(g_all - g, h_all - h, ridge) - _gain(g_all, h_all, ridge)
                gain[(h < 1) | (h_all - h < 1)] = 0
                if f in monotonic:
                    gain[((g_all - g) / (h_all - h + ridge) - g / (h + ridge)) * monotonic[f] < 0] = 0
                cut = int(gain.argmax())
                if gain[cut] > best[0]:
                    best = (gain[cut], f, cut, g[cut] / (h[cut] + ridge), (g_all - g[cut]) / (h_all - h[cut] + ridge))
            left, right = 2 * at + 1, 2 * at + 2
            bounds[left] = bounds[right] = (low, high)
            if best[1] is None:  # everything goes left
                node[mine] = left
                continue
            _, f, cut, a, b = best
            feature[tree, at], threshold[tree, at] = f, edges[f][cut]
            node[mine] = np.where(binned[mine, f] <= cut, left, right)
            if f in monotonic:
                middle = (np.clip(a, low, high) + np.clip(b, low, high)) / 2
                order = [(low, middle), (middle, high)][:: monotonic[f]]
                bounds[left], bounds[right] = order
        leaf = node - inner
        g, h = np.bincount(leaf, grad, inner + 1), np.bincount(leaf, hess, inner + 1)
        low, high = np.array([bounds[inner + i] for i in range(inner + 1)]).T
        value[tree] = rate * np.clip(g / (h + ridge), low, high)
        margin += value[tree][leaf]
    return Trees(feature, threshold, value, base)
