"""Gradient boosted trees for yes-or-no questions over a few numeric features.

Trees only need to know in which bin each feature of a row lies, and equal
rows can be counted. What they learn from are sums over all rows, which are
the same however the rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

DEPTH = 3
ROUNDS = 40
RATE = 0.3
BINS = 32
SMOOTHING = 1.0
INNER, OUTER = 2 ** DEPTH - 1, 2 ** DEPTH
# What rows add to sums is a whole multiple of this, so that the sums are exact in any order.
GRAIN = 2.0 ** -20


class Trees(NamedTuple):
    bias: float
    features: np.ndarray  # rounds x inner nodes
    limits: np.ndarray  # a row goes right where its feature is above the limit
    leaves: np.ndarray  # rounds x leaves


def _node(rows: np.ndarray, features: np.ndarray, limits: np.ndarray, levels: int = DEPTH) -> np.ndarray:
    """The node that each row has reached after so many levels of a tree."""
    node = np.zeros(len(rows), np.int64)
    for _ in range(levels):
        node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > limits[node])
    return node


def cut_points(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Limits between the bins of a feature, which has each value so many times; about as many rows are in each bin."""
    if not len(values):
        return np.zeros(0)
    order = np.argsort(values, kind="stable")
    values, ends = values[order], counts[order].cumsum()
    at = np.linspace(0, 1, BINS + 1)[1:-1] * (ends[-1] - 1)
    low, high = (values[np.searchsorted(ends, place, "right")] for place in (np.floor(at), np.ceil(at)))
    return np.unique(low + (high - low) * (at % 1))


def binned(rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of each feature of each row."""
    return np.stack([np.searchsorted(cut, rows[:, f], "left") for f, cut in enumerate(cuts)], 1).astype(np.uint8)


class Binned:
    """Binned rows, each standing for ``counts`` equal ones, and what the trees make of them so far."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, counts: np.ndarray):
        self.bins, self.labels, self.counts = bins, labels, counts
        self.margin, self.rounds = np.zeros(len(bins)), 0

    def margins(self, trees: Trees, rounds: int) -> np.ndarray:
        """The log odds of a yes after so many rounds."""
        for k in range(self.rounds, rounds):
            self.margin += trees.leaves[k][_node(self.bins, trees.features[k], trees.limits[k]) - INNER]
        self.rounds = rounds
        return trees.bias + self.margin

    def sums(self, trees: Trees, rounds: int, level: int) -> np.ndarray:
        """Slopes and curves, summed for each node of a level of the tree that is growing, each feature and each bin."""
        chance = 1 / (1 + np.exp(-self.margins(trees, rounds)))
        parts = [np.round(x / GRAIN) * GRAIN * self.counts for x in (self.labels - chance, chance * (1 - chance))]
        node, width = _node(self.bins, trees.features[rounds], trees.limits[rounds], level) - (2 ** level - 1), 2 ** level
        total = np.empty((2, width, self.bins.shape[1], BINS))
        for f in range(self.bins.shape[1]):
            at = node * BINS + self.bins[:, f]
            for k, part in enumerate(parts):
                total[k, :, f] = np.bincount(at, part, width * BINS).reshape(width, BINS)
        return total


def fit_trees(sums: Callable[[Trees, int, int], np.ndarray], cuts: list[np.ndarray], yes: int, rows: int) -> Trees:
    """Trees over binned rows that each correct what those before them still get wrong.

    ``sums`` are those of :meth:`Binned.sums` over all rows, wherever these are; ``yes`` of them have label 1.
    """
    share = (yes + 1) / (rows + 2)
    trees = Trees(float(np.log(share / (1 - share))), np.zeros((ROUNDS, INNER), np.int64), np.full((ROUNDS, INNER), BINS), np.zeros((ROUNDS, OUTER)))
    usable = np.arange(BINS) < np.array([len(cut) for cut in cuts])[:, None]
    worth = lambda s, c: s * s / (c + SMOOTHING)
    for k in range(ROUNDS):
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, np.arange(2 ** level)
            left = sums(trees, k, level).cumsum(-1)
            whole = left[..., -1:]
            gain = np.where(usable, worth(*left) + worth(*(whole - left)) - worth(*whole), 0).reshape(len(nodes), -1)
            best = gain.argmax(1)
            better = gain[nodes, best] > 1e-9
            feature, cut = np.where(better, best // BINS, 0), np.where(better, best % BINS, BINS)
            trees.features[k, first + nodes], trees.limits[k, first + nodes] = feature, cut
        # Where nothing is gained all rows go left.
        low = left[:, nodes, feature, np.minimum(cut, BINS - 1)]
        for side, (slope, curve) in enumerate((low, whole[:, :, 0, 0] - low)):
            trees.leaves[k, side::2] = RATE * slope / (curve + SMOOTHING)
    return trees


def unbinned(trees: Trees, cuts: list[np.ndarray]) -> Trees:
    """The same trees for rows of plain features."""
    limits = np.full((len(cuts), BINS + 1), np.inf)
    for f, cut in enumerate(cuts):
        limits[f, :len(cut)] = cut
    return trees._replace(limits=limits[trees.features, trees.limits])


def chances(rows: np.ndarray, trees: Trees) -> np.ndarray:
    """How likely the answer is yes for each row of plain features."""
    margin = np.full(len(rows), trees.bias)
    for features, limits, leaves in zip(trees.features, trees.limits, trees.leaves):
        margin += leaves[_node(rows, features, limits) - INNER]
    return 1 / (1 + np.exp(-margin))
