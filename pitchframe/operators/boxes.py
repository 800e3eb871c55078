"""A bounding box tree for pruning distant points during a spatial search within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np


def euclidean_distances(
    points_a: Iterable[np.ndarray], points_b: Iterable[np.ndarray], scales: np.ndarray
) -> np.ndarray:
    """Return Euclidean distances in units of ``scales``. Points are given as one array per axis."""
    with np.errstate(over="ignore"):
        deltas = ((a - b) / scale for a, b, scale in zip(points_a, points_b, scales))
        return np.sqrt(sum(delta * delta for delta in deltas))


@dataclass(frozen=True)
class BoundingBoxTree:
    """A binary tree of bounding boxes, where node ``n`` encloses ``2 * n`` and ``2 * n + 1``.

    Empty boxes have NaN corners. Corner and point arrays have one row per axis.
    """

    lows: np.ndarray
    highs: np.ndarray
    scales: np.ndarray

    @classmethod
    def around(
        cls, lows: np.ndarray, highs: np.ndarray, scales: np.ndarray
    ) -> BoundingBoxTree:
        """Build a tree from leaf bounds. The number of leaves must be a power of two."""

        def build_levels(level: np.ndarray, combine: np.ufunc) -> np.ndarray:
            if level.shape[1] == 1:
                return level.repeat(2, axis=1)
            return np.hstack(
                [build_levels(combine(level[:, ::2], level[:, 1::2]), combine), level]
            )

        return cls(build_levels(lows, np.fmin), build_levels(highs, np.fmax), scales)

    @property
    def first_leaf(self) -> int:
        """The index of the first leaf node."""
        return self.lows.shape[1] // 2

    def walk(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        predicate: Callable[
            [np.ndarray, np.ndarray], np.ndarray | bool
        ] = lambda rows, nodes: True,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search depth-first for the leaves within each point's radius, nearer child first.

        Each step yields distinct point indices, a leaf for each point and the distance to it.
        The caller may shrink ``radii`` between steps. Nodes that fail ``predicate`` are pruned.
        """
        rows = np.arange(len(radii))
        height = self.first_leaf.bit_length()
        node_stack = np.ones(len(rows) * height, int)
        distance_stack = np.empty(len(rows) * height)
        stack_tops = rows * height
        distance_stack[stack_tops] = self._gaps(points, node_stack[stack_tops])
        while len(rows := rows[stack_tops[rows] >= rows * height]):
            nodes = node_stack[stack_tops[rows]]
            distances = distance_stack[stack_tops[rows]]
            stack_tops[rows] -= 1
            should_visit = (distances <= radii[rows]) & predicate(rows, nodes)
            if (at_leaf := should_visit & (nodes >= self.first_leaf)).any():
                yield rows[at_leaf], nodes[at_leaf], distances[at_leaf]
            rows_to_expand = rows[should_visit & ~at_leaf]
            left = 2 * nodes[should_visit & ~at_leaf]
            query_points = points.take(rows_to_expand, axis=1)
            left_dist = self._gaps(query_points, left)
            right_dist = self._gaps(query_points, left + 1)
            for is_right in (~(right_dist < left_dist), right_dist < left_dist):
                distances = np.where(is_right, right_dist, left_dist)
                next_slots = stack_tops[rows_to_expand] + 1
                node_stack[next_slots], distance_stack[next_slots] = (
                    left + is_right,
                    distances,
                )
                stack_tops[rows_to_expand] += distances <= radii[rows_to_expand]

    def _gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        axes = zip(points, self.lows, self.highs)
        closest = (
            np.minimum(np.maximum(coords, low[nodes]), high[nodes])
            for coords, low, high in axes
        )
        return euclidean_distances(points, closest, self.scales)
