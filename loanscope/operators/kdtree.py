"""K-d trees in two levels, used to find near rows without comparing all pairs.

The upper tree cuts feature space into cells from a bounded sample.

The tree is built on the driver from at most ``MAX_SAMPLE`` points (as a
range partitioner samples its bounds): each node splits its points at the
median of its widest dimension until a node holds ``leaf_size`` points or
cannot be split. Rows are then routed to leaves inside tasks with numpy,
level by level, and cell bounding boxes come from the routed rows, so the
boxes are exact for the data even though the tree came from a sample.

Inside a task, a cell's own rows are halved again and again (:class:`Cell`) until
a leaf holds about a hundred, however many rows the cell has.
"""

from __future__ import annotations

import numpy as np

MAX_SAMPLE = 200_000


class KDTree:
    def __init__(self, points: np.ndarray, leaf_size: int):
        self.dim: list[int] = []
        self.val: list[float] = []
        self.left: list[int] = []
        self.right: list[int] = []
        self.leaf: list[int] = []
        self.n_leaves = 0
        self._build(points, leaf_size)
        self.dim_a = np.array(self.dim, dtype=np.int64)
        self.val_a = np.array(self.val, dtype=np.float64)
        self.left_a = np.array(self.left, dtype=np.int64)
        self.right_a = np.array(self.right, dtype=np.int64)
        self.leaf_a = np.array(self.leaf, dtype=np.int64)
        self.lo: np.ndarray | None = None
        self.hi: np.ndarray | None = None

    def _new(self) -> int:
        for arr, v in ((self.dim, -1), (self.val, 0.0), (self.left, -1), (self.right, -1),
                       (self.leaf, -1)):
            arr.append(v)
        return len(self.dim) - 1

    def _build(self, points: np.ndarray, leaf_size: int) -> None:
        root = self._new()
        stack = [(root, points)]
        while stack:
            node, pts = stack.pop()
            split = self._split(pts) if len(pts) > leaf_size else None
            if split is None:
                self.leaf[node] = self.n_leaves
                self.n_leaves += 1
                continue
            d, t = split
            mask = pts[:, d] <= t
            left, right = self._new(), self._new()
            self.dim[node], self.val[node] = d, t
            self.left[node], self.right[node] = left, right
            stack.append((right, pts[~mask]))
            stack.append((left, pts[mask]))

    @staticmethod
    def _split(pts: np.ndarray):
        spread = pts.max(axis=0) - pts.min(axis=0)
        for d in np.argsort(-spread, kind="stable"):
            if spread[d] <= 0:
                return None
            col = pts[:, d]
            t = float(np.median(col))
            if not (col > t).any():
                below = col[col < t]
                if len(below) == 0:
                    continue
                t = float(below.max())
            return int(d), t
        return None

    def route(self, x: np.ndarray) -> np.ndarray:
        """Leaf number of every row of ``x``."""
        node = np.zeros(len(x), dtype=np.int64)
        active = self.leaf_a[node] < 0
        while active.any():
            idx = np.nonzero(active)[0]
            n = node[idx]
            go_left = x[idx, self.dim_a[n]] <= self.val_a[n]
            node[idx] = np.where(go_left, self.left_a[n], self.right_a[n])
            active[idx] = self.leaf_a[node[idx]] < 0
        return self.leaf_a[node]

    def set_leaf_boxes(self, lo: np.ndarray, hi: np.ndarray) -> None:
        """Bounding boxes of routed rows per leaf (empty leaves: lo=+inf, hi=-inf)."""
        n_nodes = len(self.dim_a)
        dims = lo.shape[1]
        node_lo = np.full((n_nodes, dims), np.inf)
        node_hi = np.full((n_nodes, dims), -np.inf)
        leaves = np.nonzero(self.leaf_a >= 0)[0]
        node_lo[leaves] = lo[self.leaf_a[leaves]]
        node_hi[leaves] = hi[self.leaf_a[leaves]]
        for node in range(n_nodes - 1, -1, -1):
            if self.leaf_a[node] < 0:
                a, b = self.left_a[node], self.right_a[node]
                node_lo[node] = np.minimum(node_lo[a], node_lo[b])
                node_hi[node] = np.maximum(node_hi[a], node_hi[b])
        self.lo, self.hi = node_lo, node_hi

    def ball_leaves(self, x: np.ndarray, radius: np.ndarray):
        """(row, leaf) pairs whose leaf box lies within ``radius`` of the row."""
        rows = np.arange(len(x))
        nodes = np.zeros(len(x), dtype=np.int64)
        out_rows, out_leaves = [], []
        slack = 1e-9 * np.maximum(1.0, np.abs(radius))
        while len(rows):
            gap = np.maximum(0.0, np.maximum(self.lo[nodes] - x[rows], x[rows] - self.hi[nodes]))
            keep = np.sqrt((gap ** 2).sum(axis=1)) <= radius[rows] + slack[rows]
            rows, nodes = rows[keep], nodes[keep]
            is_leaf = self.leaf_a[nodes] >= 0
            out_rows.append(rows[is_leaf])
            out_leaves.append(self.leaf_a[nodes[is_leaf]])
            inner = ~is_leaf
            rows = np.concatenate([rows[inner], rows[inner]])
            nodes = np.concatenate([self.left_a[nodes[inner]], self.right_a[nodes[inner]]])
        return np.concatenate(out_rows), np.concatenate(out_leaves)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances, summed column by column so that every task gets the same bits."""
    total = np.zeros(np.broadcast_shapes(a.shape, b.shape)[:-1])
    for c in range(a.shape[-1]):
        total += (a[..., c] - b[..., c]) ** 2
    return np.sqrt(total)


def runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its size, end to end."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Cell:
    """The distinct points of one cell in leaves of ``leaf_rows`` to twice as many, with nested bounding boxes."""

    # Rows asked about at a time; bounds the pairs in memory.
    QUERIES = 512

    def __init__(self, points: np.ndarray, leaf_rows: int):
        n = len(points)
        depth = max(0, int(np.log2(max(1, n / leaf_rows))))
        self.order = np.arange(n)
        for level in range(depth):
            for i in range(1 << level):
                first, middle, last = n * i >> level, n * (2 * i + 1) >> level + 1, n * (i + 1) >> level
                own = self.order[first:last]
                widest = np.ptp(points[own], axis=0).argmax()
                self.order[first:last] = own[np.argpartition(points[own, widest], middle - first)]
        self.points = points[self.order]
        self.edges = np.array([n * i >> depth for i in range((1 << depth) + 1)])
        boxes = [(np.minimum.reduceat(self.points, self.edges[:-1]), np.maximum.reduceat(self.points, self.edges[:-1]))]
        while len(boxes[-1][0]) > 1:
            lo, hi = boxes[-1]
            boxes.append((np.minimum(lo[::2], lo[1::2]), np.maximum(hi[::2], hi[1::2])))
        self.boxes = boxes[::-1]

    def bounds(self, count: int) -> np.ndarray:
        """For each point in leaf order, the distance of the ``count``-th nearest in its leaf, itself included."""
        found = np.full(len(self.points), np.inf)
        for first, last in zip(self.edges, self.edges[1:]):
            own = self.points[first:last]
            if last - first >= count:
                found[first:last] = np.partition(distances(own[:, None], own[None]), count - 1, axis=1)[:, count - 1]
        return found

    def within(self, queries: np.ndarray, radius: np.ndarray, reach: float = 1.0):
        """Chunks of (query, point, distance) up to each query's radius, from leaves within ``reach`` times it."""
        for start in range(0, len(queries), self.QUERIES):
            asked, far = queries[start:start + self.QUERIES], radius[start:start + self.QUERIES]
            rows, nodes = np.arange(len(asked)), np.zeros(len(asked), np.int64)
            for level, (lo, hi) in enumerate(self.boxes):
                if level:
                    rows, nodes = np.concatenate([rows, rows]), np.concatenate([2 * nodes, 2 * nodes + 1])
                gap = np.maximum(0, np.maximum(lo[nodes] - asked[rows], asked[rows] - hi[nodes]))
                near = distances(gap, np.zeros(gap.shape[1])) <= reach * far[rows] * (1 + 1e-9)
                rows, nodes = rows[near], nodes[near]
            sizes = self.edges[nodes + 1] - self.edges[nodes]
            who, which = np.repeat(rows, sizes), runs(self.edges[nodes], sizes)
            away = distances(asked[who], self.points[which])
            near = away <= far[who]
            yield start + who[near], self.order[which[near]], away[near]


def nearest_keys(cell: Cell, keys: list, queries: np.ndarray, radius: np.ndarray, count: int, reach: float):
    """Each query's ``count`` nearest rows of the cell as (query, distance, key), by distance, then key.

    ``keys`` lists, for every point of the cell, the smallest keys of the rows there.
    """
    sizes, flat = np.array([len(k) for k in keys]), np.concatenate(keys)
    first = np.cumsum(sizes) - sizes
    parts = []
    for who, which, away in cell.within(queries, radius, reach):
        key = flat[runs(first[which], sizes[which])]
        who, away = np.repeat(who, sizes[which]), np.repeat(away, sizes[which])
        order = np.lexsort((key, away, who))
        who, away, key = who[order], away[order], key[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        parts.append((who[place < count], away[place < count], key[place < count]))
    return [np.concatenate(p) for p in zip(*parts)]
