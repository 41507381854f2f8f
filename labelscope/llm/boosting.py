"""Histogram gradient-boosted trees for 0/1 labels, kept as flat arrays for numpy traversal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth.  Node i of a tree has the children 2i + 1 and 2i + 2.

    ``feature`` and ``threshold`` are (trees, inner nodes), ``value`` is (trees, leaves).
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows step down a tree together."""
        total = np.full(len(rows), self.base)
        index = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 150, depth: int = 4, bins: int = 64, rate: float = 0.1, smooth: float = 5.0
) -> BoostedTrees:
    """Fit on ``rows`` (n, features) by logistic loss; splits are sought between quantile bins.

    Without rows every score is 0.5; with one class only, scores follow its smoothed share.
    """
    n, width = rows.shape
    prior = (labels.sum() + 1) / (n + 2)
    total = np.full(n, np.log(prior / (1 - prior)))
    base = float(total[0]) if n else 0.0
    inner, leaves = 2**depth - 1, 2**depth
    if n == 0 or labels.min() == labels.max():
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    cells = codes + np.arange(width) * bins
    made = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, here = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * bins + cells).ravel()
            size = here * width * bins
            g, h = (
                np.bincount(at, np.repeat(x, width), size).reshape(here, width, bins).cumsum(axis=2) for x in (slope, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain = gain[:, :, :-1].reshape(here, -1)
            best = gain.argmax(axis=1)
            use = gain[np.arange(here), best] > 1e-6
            f, b = np.divmod(best, bins - 1)
            feature[first:first + here] = f
            threshold[first:first + here] = np.where(use, edges[b, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + smooth)
        total += value[leaf]
        made.append((feature, threshold, value))
    return BoostedTrees(*(np.stack(x) for x in zip(*made)), base)
