"""Gradient-boosted decision trees over yes/no tests, small enough to train in a second or two."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of one depth: the column tested at every inner node, and the leaves' values."""

    columns: np.ndarray
    values: np.ndarray
    start: float

    def chances(self, tests: np.ndarray) -> np.ndarray:
        """Chance that each row of yes/no `tests` is positive."""
        used, columns = np.unique(self.columns, return_inverse=True)
        tests = tests[:, used]
        rows, score = np.arange(len(tests)), np.full(len(tests), self.start)
        for columns, values in zip(columns.reshape(self.columns.shape), self.values, strict=True):
            node = np.zeros(len(tests), np.int64)
            while node.size and node[0] < len(columns):
                node = 2 * node + 1 + tests[rows, columns[node]]
            score += values[node - len(columns)]
        return 1 / (1 + np.exp(-score))


def boost(tests: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, calm: float = 3.0) -> Trees:
    """Fit trees to 0/1 `labels` by their logistic loss; `calm` pulls the values of small leaves to 0."""
    start = float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    wide, score = tests.astype(np.float32), np.full(len(labels), start)
    inner = 2**depth - 1
    columns, values = np.zeros((trees, inner), np.int64), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        pulls = np.stack([labels - chance, chance * (1 - chance)], 1).astype(np.float32)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            spread = np.zeros((len(labels), width, 2), np.float32)
            spread[np.arange(len(labels)), node - first] = pulls
            total = spread.sum(0)
            yes = (wide.T @ spread.reshape(len(labels), -1)).reshape(-1, width, 2)
            gain = sum(side[..., 0] ** 2 / (side[..., 1] + calm) for side in (yes, total - yes))
            columns[tree, first : first + width] = gain.argmax(0)
            node = 2 * node + 1 + tests[np.arange(len(labels)), columns[tree][node]]
        leaf = node - inner
        sums = [np.bincount(leaf, pulls[:, i], inner + 1) for i in (0, 1)]
        values[tree] = rate * sums[0] / (sums[1] + calm)
        score += values[tree][leaf]
    return Trees(columns, values, start)
