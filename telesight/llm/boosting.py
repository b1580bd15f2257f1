"""Shallow regression trees over binned features, for boosting with log loss."""

from __future__ import annotations

import numpy as np

MAX_BINS = 32
SHRINK = 5.0  # added to the weight of a leaf, which draws small leaves to 0
Tree = float | tuple  # a leaf's value, or (feature, last bin to the left, left, right)


def bin_edges(values: np.ndarray) -> list[np.ndarray]:
    """For each column, the inner edges of at most MAX_BINS bins with about equally many rows."""
    steps = np.linspace(0, 1, MAX_BINS + 1)[1:-1]
    return [np.unique(np.quantile(column, steps)) for column in values.T]


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges, values.T)], axis=1)


def grow(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, features, depth: int, least: int = 5) -> Tree:
    """A tree of ``depth`` over ``features`` that fits slope / weight."""
    if depth and len(slope) >= 2 * least:
        best = (1e-6, 0, 0)
        for j in features:
            n = np.bincount(bins[:, j], minlength=MAX_BINS)[:-1].cumsum()
            s = np.bincount(bins[:, j], slope, MAX_BINS)[:-1].cumsum()
            w = np.bincount(bins[:, j], weight, MAX_BINS)[:-1].cumsum()
            gain = s**2 / (w + SHRINK) + (slope.sum() - s) ** 2 / (weight.sum() - w + SHRINK)
            gain = np.where((n >= least) & (len(slope) - n >= least), gain - slope.sum() ** 2 / (weight.sum() + SHRINK), 0)
            cut = int(gain.argmax())
            best = max(best, (float(gain[cut]), j, cut))
        if best[0] > 1e-6:
            _, j, cut = best
            left = bins[:, j] <= cut
            below = [grow(bins[side], slope[side], weight[side], features, depth - 1, least) for side in (left, ~left)]
            return (j, cut, *below)
    return float(slope.sum() / (weight.sum() + SHRINK))


def value(tree: Tree, bins: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(bins), tree)
    j, cut, left, right = tree
    return np.where(bins[:, j] <= cut, value(left, bins), value(right, bins))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def log_odds(labels: np.ndarray) -> float:
    """Of the mean label, drawn a little to one half."""
    p = (labels.sum() + 0.5) / (len(labels) + 1)
    return float(np.log(p / (1 - p)))
