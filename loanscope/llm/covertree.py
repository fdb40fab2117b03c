"""Cover trees over small blocks of integer vectors, for assigning whole subtrees at once.

A node stands for a run of points in tree order; its first point is its centre
and all others lie within its radius. Its children cover it with half that
radius. Points that no other point is near share one last child without a
radius, which is always compared point by point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loanscope.llm.vectors import member_sums, squared_distances

LEAF = 8


class Tree(NamedTuple):
    """``order`` lists the points' rows; ``nodes`` has start, end, first child and number of children."""
    order: np.ndarray
    nodes: np.ndarray
    radius: np.ndarray


def build_tree(points: np.ndarray) -> Tree:
    """The cover tree of a block; equal points end up in one node of radius zero."""
    away = np.sqrt(squared_distances(points, points).astype(np.float64))
    order = np.arange(len(points))
    nodes, radius = [[0, len(points), 0, 0]], [away[0].max()]
    at = 0
    while at < len(nodes):
        start, end, _, _ = nodes[at]
        if end - start > LEAF and 0 < radius[at] < np.inf:
            left, close, alone = order[start:end].copy(), [], []
            while len(left):
                near = away[left[0], left] <= radius[at] / 2
                (close if near.sum() > 1 else alone).append(left[near])
                left = left[~near]
            order[start:end] = np.concatenate(close + alone)
            nodes[at][2:] = len(nodes), len(close) + bool(alone)
            for group in close:
                nodes.append([start, start + len(group), 0, 0])
                radius.append(away[group[0], group].max())
                start += len(group)
            if alone:
                nodes.append([start, end, 0, 0])
                radius.append(np.inf)
        at += 1
    return Tree(order.astype(np.int32), np.array(nodes, np.int32), np.array(radius))


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its size, end to end."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def assign(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point (ties: the lower one), and all entries' member sums.

    A node goes to one entry as a whole if its centre is nearer to it than to any
    other by more than twice the radius; its sum is then a difference of two
    cumulative sums. Otherwise its children are looked at, and points in the end.
    """
    own = points[tree.order]
    before = np.concatenate([np.zeros((1, own.shape[1]), np.int64), np.cumsum(own, axis=0)])
    labels, sums = np.zeros(len(own), np.int64), np.zeros((len(entries), own.shape[1] + 1), np.int64)
    front, single = np.array([0]), []
    while len(front):
        start, end, child, children = tree.nodes[front].T.astype(np.int64)
        away = np.sqrt(squared_distances(own[start], entries).astype(np.float64))
        nearest = away.argmin(axis=1)
        least = away[np.arange(len(front)), nearest]
        away[np.arange(len(front)), nearest] = np.inf
        sure = away.min(axis=1) - least > 2 * tree.radius[front] * (1 + 1e-9) + 1e-6 * (1 + least)
        size = (end - start)[sure]
        labels[_runs(start[sure], size)] = np.repeat(nearest[sure], size)
        np.add.at(sums, nearest[sure], np.column_stack([before[end[sure]] - before[start[sure]], size]))
        last = ~sure & (children == 0)
        single.append(_runs(start[last], (end - start)[last]))
        front = _runs(child[~sure & ~last], children[~sure & ~last])
    rest = np.concatenate(single)
    labels[rest] = squared_distances(own[rest], entries).argmin(axis=1) if len(rest) else 0
    sums += member_sums(own[rest], labels[rest], len(entries))
    out = np.empty_like(labels)
    out[tree.order] = labels
    return out, sums
