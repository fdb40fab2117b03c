"""Decision trees over binned rows that fit in one task, grown until their leaves are pure.

All nodes of a level are split at once. A node tries some of the features that still vary in it and takes the
split with the least Gini impurity. The tree is the same in whatever order the rows come.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# More than any bin's number.
BINS = 1 << 8


class Tree(NamedTuple):
    """Nodes level by level; a row goes to ``left`` if its bin is at most ``threshold``, else to the node after it."""

    # -1 in leaves.
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    # Share of every class among a node's rows.
    shares: np.ndarray


def bins_in(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.column_stack([table[c].to_numpy().astype(np.uint8) for c in columns])


def _best_splits(x, counts, node, total, varies, tried, rng):
    """Feature and threshold of every node; rows come ordered by node."""
    k = len(total)
    choice = np.argsort(np.where(varies, rng.random(varies.shape), np.inf), axis=1)[:, :tried]
    before = np.cumsum(total, axis=0) - total
    feature, threshold, purest = np.zeros(k, np.int64), np.zeros(k, np.int64), np.full(k, -1.0)
    for asked in choice.T:
        place = node * BINS + x[np.arange(len(x)), asked[node]]
        order = np.argsort(place)
        place = place[order]
        last = np.flatnonzero(np.append(place[1:] != place[:-1], True))
        of, value = place[last] // BINS, place[last] % BINS
        left = np.cumsum(counts[order], axis=0)[last] - before[of]
        right = total[of] - left
        n_left, n_right = left.sum(axis=1), right.sum(axis=1)
        purity = np.where(n_right > 0, (left ** 2).sum(axis=1) / n_left + (right ** 2).sum(axis=1) / np.maximum(n_right, 1), -1)
        best = np.maximum.reduceat(purity, np.searchsorted(of, np.arange(k)))
        at = np.flatnonzero(purity == best[of])
        at = at[np.searchsorted(of[at], np.arange(k))]
        middle = (value[at] + value[np.minimum(at + 1, len(value) - 1)]) // 2
        better = best > purest
        feature[better], threshold[better], purest[better] = asked[better], middle[better], best[better]
    return feature, threshold


def grow(x: np.ndarray, labels: np.ndarray, weights: np.ndarray, classes: int, tried: int, seed: list[int]) -> Tree:
    """The tree over the bins ``x`` of weighted rows; ``tried`` features are looked at per split."""
    rng = np.random.default_rng(seed)
    counts = np.zeros((len(x), classes))
    counts[np.arange(len(x)), labels] = weights
    starts, n_nodes, levels = np.zeros(1, np.int64), 1, []
    while len(starts):
        total = np.add.reduceat(counts, starts)
        varies = np.minimum.reduceat(x, starts) < np.maximum.reduceat(x, starts)
        inner = (np.count_nonzero(total, axis=1) > 1) & varies.any(axis=1)
        feature, threshold, left = np.full(len(starts), -1), np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        levels.append((feature, threshold, left, total / total.sum(axis=1, keepdims=True)))
        if not inner.any():
            break
        sizes = np.diff(np.append(starts, len(x)))
        kept, k = np.repeat(inner, sizes), np.count_nonzero(inner)
        x, counts, node = x[kept], counts[kept], np.repeat(np.arange(k), sizes[inner])
        feature[inner], threshold[inner] = _best_splits(x, counts, node, total[inner], varies[inner], tried, rng)
        left[inner] = n_nodes + 2 * np.arange(k)
        n_nodes += 2 * k
        side = 2 * node + (x[np.arange(len(x)), feature[inner][node]] > threshold[inner][node])
        order = np.argsort(side)
        x, counts = x[order], counts[order]
        starts = np.searchsorted(side[order], np.arange(2 * k))
    return Tree(*[np.concatenate(parts) for parts in zip(*levels)])


def shares_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The class shares of the leaf that every row of ``x`` falls into."""
    node, moving = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(moving := moving[tree.feature[node[moving]] >= 0]):
        at = node[moving]
        node[moving] = tree.left[at] + (x[moving, tree.feature[at]] > tree.threshold[at])
    return tree.shares[node]
