"""Small gradient-boosted trees for numeric features, with monotonic constraints.

Trees are complete binary trees of one depth, so a whole model is three
arrays: the feature and threshold of every inner node and the value of every
leaf. Scoring walks all rows down a tree at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 32
SHRINK = 1.0


@dataclass
class Trees:
    """``feature`` and ``threshold`` have a row per tree and a column per inner node, ``value`` one per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log odds of each row of ``x``."""
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def _best_split(bins, node, n_nodes, gradient, weight, bounds, monotone):
    """Per node the split with the highest gain: feature, bin, and the values left and right."""
    gain, chosen = np.zeros(n_nodes), np.zeros((n_nodes, 2), np.int64)
    chosen[:, 1] = BINS
    low, high = bounds

    def value(g, w):
        return np.clip(g / (w + SHRINK), low[:, None], high[:, None])

    def fit(g, w, v):
        return g * v - 0.5 * (w + SHRINK) * v * v

    values = np.tile(value(*(np.bincount(node, s, n_nodes)[:, None] for s in (gradient, weight))), 2)
    for f, direction in enumerate(monotone):
        place = node * BINS + bins[:, f]
        g = np.bincount(place, gradient, n_nodes * BINS).reshape(-1, BINS)
        w = np.bincount(place, weight, n_nodes * BINS).reshape(-1, BINS)
        left_g, left_w = g.cumsum(1), w.cumsum(1)
        all_g, all_w = left_g[:, -1:], left_w[:, -1:]
        left, right, whole = value(left_g, left_w), value(all_g - left_g, all_w - left_w), value(all_g, all_w)
        gains = fit(left_g, left_w, left) + fit(all_g - left_g, all_w - left_w, right) - fit(all_g, all_w, whole)
        gains[(right - left) * direction < 0] = 0
        gains[np.minimum(left_w, all_w - left_w) < 1] = 0
        best = gains.argmax(1)
        at = np.arange(n_nodes), best
        better = gains[at] > gain + 1e-9
        gain[better], chosen[better] = gains[at][better], np.stack([np.full(n_nodes, f), best], 1)[better]
        values[better] = np.stack([left[at], right[at]], 1)[better]
    return chosen, values


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: Sequence[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.2) -> Trees:
    """Trees for the log odds of ``y`` (0 or 1) given ``x``.

    ``monotone`` has one entry per feature: 1 if the score must not fall when
    the feature rises, -1 if it must not rise, 0 if it is free. With no rows,
    or rows of one class, the score is constant.
    """
    inner, n = 2 ** depth - 1, len(y)
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    if not n or y.min() == y.max():
        n_trees = 0
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T] if n else []
    bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1) if n else np.zeros((0, x.shape[1]), np.int64)
    trees = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1)), base)
    score = np.full(n, base)
    for t in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        node, bounds = np.zeros(n, np.int64), (np.full(1, -np.inf), np.full(1, np.inf))
        for level in range(depth):
            width = 2 ** level
            chosen, values = _best_split(bins, node, width, y - chance, chance * (1 - chance), bounds, monotone)
            at = slice(width - 1, 2 * width - 1)
            trees.feature[t, at] = chosen[:, 0]
            trees.threshold[t, at] = [cuts[f][b] if b < len(cuts[f]) else np.inf for f, b in chosen]
            node = 2 * node + (bins[np.arange(n), chosen[node, 0]] > chosen[node, 1])
            # Below a split on a constrained feature, each side keeps to its half of the value range.
            middle = values.mean(1)
            turn = np.array(monotone)[chosen[:, 0]] * (chosen[:, 1] < BINS)
            low, high = (np.repeat(b, 2) for b in bounds)
            low[1::2] = np.where(turn > 0, middle, low[1::2])
            high[::2] = np.where(turn > 0, middle, high[::2])
            high[1::2] = np.where(turn < 0, middle, high[1::2])
            low[::2] = np.where(turn < 0, middle, low[::2])
            bounds = low, high
        trees.value[t] = rate * values.ravel()
        score += trees.value[t][node]
    return trees
