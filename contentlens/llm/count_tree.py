"""An R-tree over count vectors that finds pairs of sets which may overlap enough."""

from __future__ import annotations

import numpy as np

#: Points in a leaf.
LEAF = 32


def needed_overlap(size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap, times (100 + percent), at which two sets of these sizes reach a Jaccard similarity."""
    return percent * (size + other)


class CountTree:
    """Sets as points: coordinate g counts the elements that hash to group g.

    Two sets share at most the sum of their coordinates' minima.  A node keeps the largest
    count of each group and the smallest set size below it, which bound the overlap with
    every set in it at once.
    """

    def __init__(self, points: np.ndarray, percent: int):
        self._points, self._sizes, self._percent = points, points.sum(axis=1), percent
        self._nodes: list[tuple] = []
        if len(points):
            self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> int:
        at, points = len(self._nodes), self._points[rows]
        self._nodes.append(())
        children = ()
        if len(rows) > LEAF:
            widest = int(np.argmax(points.std(axis=0)))
            rows = rows[np.argsort(points[:, widest], kind="stable")]
            middle = len(rows) // 2
            children = (self._build(rows[:middle]), self._build(rows[middle:]))
        self._nodes[at] = (points.max(axis=0), int(self._sizes[rows].min()), children, rows)
        return at

    def pairs(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``queries`` and of the tree whose overlap may suffice."""
        sizes, left, right = queries.sum(axis=1), [], []
        stack = [(0, np.arange(len(queries)))] if self._nodes and len(queries) else []
        while stack:
            node, asked = stack.pop()
            most, smallest, children, rows = self._nodes[node]
            bound = np.minimum(queries[asked], most).sum(axis=1) * (100 + self._percent)
            asked = asked[bound >= needed_overlap(sizes[asked], smallest, self._percent)]
            if len(asked) and children:
                stack += [(child, asked) for child in children]
            elif len(asked):
                bound = np.minimum(queries[asked, None, :], self._points[None, rows, :]).sum(axis=2) * (100 + self._percent)
                hit = np.nonzero(bound >= needed_overlap(sizes[asked, None], self._sizes[None, rows], self._percent))
                left.append(asked[hit[0]])
                right.append(rows[hit[1]])
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *left]), np.concatenate([empty, *right])
