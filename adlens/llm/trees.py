"""Gradient-boosted trees for a yes-or-no label, in numpy, with monotonic constraints.

Trees are complete and of equal depth, so a fitted model is three arrays of nodes, and scoring walks all rows
through a tree with one vector operation for each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node k of a tree has the children 2k + 1 and 2k + 2; rows with a value above the threshold go to the second."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row of features."""
        total = np.full(len(rows), self.start)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotonic: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64, smooth: float = 5.0) -> Trees:
    """Fit trees to 0/1 labels by Newton steps on the log-likelihood.

    `monotonic` has 1 for a feature that may only raise the score, -1 for one that may only lower it, else 0.
    Without rows of both labels the score is the share of yes, or 0.5 without rows.
    """
    n, n_features = rows.shape
    inner = (1 << depth) - 1
    share = np.clip((labels.sum() + 0.5) / (n + 1), 1e-6, 1 - 1e-6)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if n == 0 or labels.min() == labels.max():
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)])
    total, grown = np.full(n, model.start), []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        lows, highs = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(n, np.int64)
        for k in range(inner):
            at = np.flatnonzero(node == k)
            best = _best_split(bins[:, at], slope[at], bend[at], n_bins, monotonic, lows[k], highs[k], smooth) if len(at) else None
            lows[[2 * k + 1, 2 * k + 2]], highs[[2 * k + 1, 2 * k + 2]] = lows[k], highs[k]
            if best:
                f, cut, middle = best
                feature[k], threshold[k] = f, cuts[f][cut]
                if monotonic[f]:
                    first, second = (2 * k + 1, 2 * k + 2)[:: int(monotonic[f])]
                    highs[first] = lows[second] = middle
            node[at] = 2 * k + 1 + (rows[at, feature[k]] > threshold[k])
        leaf = node - inner
        steps = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smooth)
        value = rate * np.clip(steps, lows[inner:], highs[inner:])
        total += value[leaf]
        grown.append((feature, threshold, value))
    return Trees(model.start, *map(np.stack, zip(*grown, strict=True)))


def _best_split(bins: np.ndarray, slope: np.ndarray, bend: np.ndarray, n_bins: int, monotonic: np.ndarray, low: float, high: float, smooth: float) -> tuple[int, int, float] | None:
    """Feature, cut and the value midway between both sides, for the split that gains most."""
    flat = (bins + np.arange(len(bins))[:, None] * n_bins).ravel()
    slopes = np.cumsum(np.bincount(flat, np.tile(slope, len(bins)), len(bins) * n_bins).reshape(len(bins), n_bins), axis=1)
    bends = np.cumsum(np.bincount(flat, np.tile(bend, len(bins)), len(bins) * n_bins).reshape(len(bins), n_bins), axis=1)
    g, h = slope.sum(), bend.sum()
    left = np.clip(slopes / (bends + smooth), low, high)
    right = np.clip((g - slopes) / (h - bends + smooth), low, high)
    gain = left * (2 * slopes - left * (bends + smooth)) + right * (2 * (g - slopes) - right * (h - bends + smooth))
    gain[(monotonic[:, None] * (right - left) < 0) | (bends < 1) | (h - bends < 1)] = -np.inf
    f, cut = divmod(int(gain.argmax()), n_bins)
    return (f, cut, (left[f, cut] + right[f, cut]) / 2) if gain[f, cut] > g * g / (h + smooth) + 1e-3 else None
