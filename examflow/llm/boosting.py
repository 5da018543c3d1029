"""Gradient-boosted decision trees for yes-or-no questions on small feature tables, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH = 3


@dataclass
class BoostedTrees:
    """Complete trees of `DEPTH` levels. `feature` and `cut` list a tree's inner nodes level by level."""

    base: float
    feature: list[np.ndarray] = field(default_factory=list)
    cut: list[np.ndarray] = field(default_factory=list)
    leaf: list[np.ndarray] = field(default_factory=list)
    scale: tuple[float, float] = (1.0, 0.0)

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), dtype=int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            out += leaf[node - (2 ** DEPTH - 1)]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated chance of yes for each row."""
        return 1 / (1 + np.exp(-(self.scale[0] * self.margin(x) + self.scale[1])))


def _best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    best = (1e-9, 0, np.inf)
    whole = gradient.sum() ** 2 / (weight.sum() + 1)
    for f in range(x.shape[1]):
        values, at = np.unique(x[:, f], return_inverse=True)
        g, w = (np.cumsum(np.bincount(at, v))[:-1] for v in (gradient, weight))
        if len(g):
            gain = g ** 2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1) - whole
            if gain.max() > best[0]:
                i = int(gain.argmax())
                best = (gain[i], f, (values[i] + values[i + 1]) / 2)
    return best[1], best[2]


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3, seed: int = 0) -> BoostedTrees:
    """Boost on four fifths of the rows under logistic loss; calibrate the probabilities on the rest."""
    held = np.random.default_rng(seed).random(len(x)) < 0.2
    fit_x, fit_y = x[~held], y[~held]
    model = BoostedTrees(float(np.log((fit_y.mean() + 1e-6) / (1 - fit_y.mean() + 1e-6))))
    margin = np.full(len(fit_x), model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = fit_y - p, p * (1 - p)
        feature, cut, node = np.zeros(2 ** DEPTH - 1, int), np.full(2 ** DEPTH - 1, np.inf), np.zeros(len(fit_x), int)
        for n in range(2 ** DEPTH - 1):
            rows = np.flatnonzero(node == n)
            if len(rows):
                feature[n], cut[n] = _best_split(fit_x[rows], gradient[rows], weight[rows])
                node[rows] = 2 * n + 1 + (fit_x[rows, feature[n]] > cut[n])
        node -= 2 ** DEPTH - 1
        leaf = rate * np.bincount(node, gradient, 2 ** DEPTH) / (np.bincount(node, weight, 2 ** DEPTH) + 1)
        model.feature.append(feature)
        model.cut.append(cut)
        model.leaf.append(leaf)
        margin += leaf[node]
    a, b, m, t = 1.0, 0.0, model.margin(x[held]), y[held]
    for _ in range(200):  # logistic calibration of the margins by gradient steps
        error = t - 1 / (1 + np.exp(-(a * m + b)))
        a, b = a + 0.1 * (error * m).mean(), b + 0.1 * error.mean()
    model.scale = (a, b)
    return model
