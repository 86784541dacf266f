"""Spatial partitioning for scoring, so that each region needs only a small part of every tree."""

from typing import NamedTuple

import numpy as np

from cardiflow.models.forest.trees import LEAF, Trees


class Regions(NamedTuple):
    """The leaves of a k-d tree, each bounded by `low` (exclusive) and `high` (inclusive)."""

    tree: Trees
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, max_points: int) -> "Regions":
        """Bisect the columns of `x`, cycling through the axes, until no region exceeds `max_points`."""
        unbounded = np.full(len(x), np.inf, np.float32)
        # Treat NaN as the lowest value, since trees route it to the left.
        queue = [(np.where(np.isnan(x), -np.inf, x), -unbounded, unbounded, 0)]
        nodes, bounds = [], []
        for points, low, high, depth in queue:
            split = (
                _find_balanced_split(points, depth)
                if points.shape[1] > max_points
                else None
            )
            if split is None:
                nodes.append((LEAF, np.float32(0), 0, depth, 0.0, 0.0))
                bounds.append((low, high))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(queue), depth, 0.0, 0.0))
            is_right = points[axis] > threshold
            is_split_axis = np.arange(len(x)) == axis
            queue.append(
                (
                    points[:, ~is_right],
                    low,
                    np.where(is_split_axis, threshold, high),
                    depth + 1,
                )
            )
            queue.append(
                (
                    points[:, is_right],
                    np.where(is_split_axis, threshold, low),
                    high,
                    depth + 1,
                )
            )
        return cls(Trees(*map(np.array, zip(*nodes))), *map(np.array, zip(*bounds)))

    def locate(self, x: np.ndarray) -> np.ndarray:
        """Return the index of the region that contains each column of `x`."""
        [leaves] = self.tree.descend(x, np.zeros((1, 1), int))
        return (np.cumsum(self.tree.feature == LEAF) - 1).take(leaves)


def _find_balanced_split(x: np.ndarray, depth: int) -> tuple[int, np.float32] | None:
    """Return the most balanced split on the next non-constant axis, or None if all are constant."""
    for axis in np.roll(np.arange(len(x)), -depth):
        values, counts = np.unique(x[axis], return_counts=True)
        if len(values) > 1:
            return (
                axis,
                values[np.abs(np.cumsum(counts[:-1]) - x.shape[1] / 2).argmin()],
            )
    return None
