"""A balanced, array-backed kd-tree for low-dimensional data."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A kd-tree with median splits on the highest-variance axis. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Attributes:
        lows, highs: The lower and upper bounds of each leaf's region. The regions cover the entire space.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_leaves: float) -> KdTree:
        """Build a tree with at least ``n_leaves`` leaves that partitions ``points`` evenly, except for ties."""
        n_splits = 2 ** math.ceil(math.log2(max(n_leaves, 1))) - 1
        axes = np.zeros(n_splits, int)
        cuts = np.zeros(n_splits)
        highs = np.full((2 * n_splits + 1, points.shape[1]), np.inf)
        lows, points_by_node = -highs, {0: points}
        for node in range(n_splits):
            node_points = points_by_node.pop(node)
            left = 2 * node + 1
            right = 2 * node + 2
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            right_mask = node_points[:, axes[node]] > cuts[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~right_mask],
                node_points[right_mask],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axes[node]] = lows[right, axes[node]] = cuts[node]
        return cls(axes, cuts, lows[n_splits:], highs[n_splits:])

    @property
    def n_leaves(self) -> int:
        return len(self.lows)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point (rows) to each leaf's region (columns)."""
        squared_distances = np.zeros((len(points), self.n_leaves))
        for axis, coords in enumerate(points.T[:, :, None]):
            squared_distances += (
                coords - np.clip(coords, self.lows[:, axis], self.highs[:, axis])
            ) ** 2
        return squared_distances
