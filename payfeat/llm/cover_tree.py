"""Cover trees over vectors, and an exact top-k inner-product search that walks two of them together."""

from __future__ import annotations

import numpy as np

LEAF_ROWS = 96
CHILDREN = 8


class Node:
    """A ball around one of its own points: ``rows`` lie within ``radius`` of ``centre``."""

    __slots__ = ("centre", "norm", "radius", "rows", "children")

    def __init__(self, x: np.ndarray, rows: np.ndarray, centre: int):
        self.centre, self.rows = x[centre], rows
        away = np.linalg.norm(x[rows] - self.centre, axis=1)
        self.norm, self.radius = float(np.linalg.norm(self.centre)), float(away.max())
        self.children: list[Node] = []
        if len(rows) <= LEAF_ROWS or self.radius == 0:
            return
        # Centres at least half a radius apart, farthest first; every row goes to its nearest one.
        chosen, home = [centre], np.zeros(len(rows), int)
        while len(chosen) < CHILDREN and away.max() > self.radius / 2:
            chosen.append(rows[int(np.argmax(away))])
            new = np.linalg.norm(x[rows] - x[chosen[-1]], axis=1)
            home[new < away] = len(chosen) - 1
            away = np.minimum(away, new)
        self.children = [Node(x, rows[home == k], c) for k, c in enumerate(chosen) if (home == k).any()]


def build(x: np.ndarray) -> Node:
    return Node(x, np.arange(len(x)), 0)


class Search:
    """Highest inner products of every query with the data; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray):
        self.q, self.query_ids, self.d, self.ids, self.k = queries, query_ids, data, ids, k
        self.score = np.full((len(queries), k), -np.inf)
        self.id = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.floor = floor
        self.worst = floor.copy()
        if len(queries) and len(data):
            self._walk(build(queries), build(data))

    @staticmethod
    def bound(a: Node, b: Node) -> float:
        """No point of ``a`` has a higher inner product with one of ``b``."""
        most = float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
        return most + 1e-9 * (a.norm + a.radius) * (b.norm + b.radius)

    def _walk(self, a: Node, b: Node) -> None:
        if self.bound(a, b) < self.worst[a.rows].min():
            return
        if not a.children and not b.children:
            self._compare(a.rows, b.rows)
        elif a.children and (not b.children or a.radius > b.radius):
            for child in a.children:
                self._walk(child, b)
        else:
            for child in sorted(b.children, key=lambda c: -self.bound(a, c)):
                self._walk(a, child)

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        for b in np.array_split(b, -(-len(b) // 4096)):
            score = self.q[a] @ self.d[b].T
            score[self.query_ids[a][:, None] == self.ids[b][None, :]] = -np.inf
            some = np.flatnonzero((score >= self.worst[a][:, None]).any(axis=1))
            if not len(some):
                continue
            rows = a[some]
            scores = np.hstack([self.score[rows], score[some]])
            ids = np.hstack([self.id[rows], np.broadcast_to(self.ids[b], (len(rows), len(b)))])
            best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
            self.score[rows], self.id[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
            self.worst[rows] = np.maximum(self.floor[rows], self.score[rows, -1])
