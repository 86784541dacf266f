"""Flat array representation of decision trees, used for storage and for shipping to tasks."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

LEAF = -1

# Storage dtypes of the `Trees` fields, in field order.
_STORED_TYPES = ("<i2", "<f4", "<i4", "<i2", "<f4", "<f4")

_TRAVERSALS_PER_BATCH = 16_384
_STEPS_PER_PASS = 5


class Trees(NamedTuple):
    """The nodes of several trees. Roots come first, and a right child follows its left sibling.

    A point goes left if its `feature` is at most `threshold`. `weight` counts the training
    records that reached a node and `probability` is the fraction that are positive for disease.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    weight: np.ndarray
    probability: np.ndarray

    @classmethod
    def leaves(cls, n_nodes: int) -> "Trees":
        """Allocate leaf nodes with the storage dtypes and a default probability of 0.5."""
        trees = cls(*(np.zeros(n_nodes, dtype) for dtype in _STORED_TYPES))
        trees.feature[:], trees.probability[:] = LEAF, 0.5
        return trees

    @classmethod
    def from_bytes(cls, buffers: list[bytes]) -> "Trees":
        """Deserialise the buffers produced by `to_bytes`."""
        return cls(*map(np.frombuffer, buffers, _STORED_TYPES))

    def to_bytes(self) -> list[bytes]:
        """Serialise to one little-endian buffer per field."""
        return [
            column.astype(dtype).tobytes() for column, dtype in zip(self, _STORED_TYPES)
        ]

    @property
    def n_trees(self) -> int:
        """The number of roots: the node count minus two children per split."""
        return len(self.feature) - 2 * int(np.count_nonzero(self.feature != LEAF))

    def grafted(self, subtrees: Iterable[tuple[int, "Trees"]]) -> "Trees":
        """Return a copy with the leaf at each given index replaced by its single-root subtree."""
        base = Trees(*map(np.copy, self))
        parts, n_nodes = [base], len(self.feature)
        for leaf, subtree in subtrees:
            reindexed = subtree._replace(left=subtree.left + n_nodes - 1)
            for column, subtree_column in zip(base, reindexed):
                column[leaf] = subtree_column[0]
            parts.append([column[1:] for column in reindexed])
            n_nodes += len(subtree.feature) - 1
        return Trees(*map(np.concatenate, zip(*parts)))

    def pruned(self, max_depth: float, min_split: int) -> "Trees":
        """Return the trees as if they had been grown with stricter limits."""
        should_prune = (self.depth >= max_depth) | (self.weight < min_split)
        return self._replace(feature=np.where(should_prune, LEAF, self.feature))

    def within(self, low: np.ndarray, high: np.ndarray, roots: np.ndarray) -> "Trees":
        """Return the nodes reachable from `roots` by points in the range (`low`, `high`].

        An unreachable child is kept as a leaf, because siblings must be stored adjacently.
        """
        nodes, is_reachable, levels, split_masks = (
            roots,
            np.ones(len(roots), bool),
            [],
            [],
        )
        while len(nodes):
            levels.append(nodes)
            split_masks.append(is_reachable & (self.feature.take(nodes) != LEAF))
            parents = nodes[split_masks[-1]]
            feature, threshold, left = (column.take(parents) for column in self[:3])
            nodes = np.column_stack([left, left + 1]).ravel()
            side_masks = low.take(feature) < threshold, high.take(feature) > threshold
            is_reachable = np.column_stack(side_masks).ravel()
        nodes, is_split = np.concatenate(levels), np.concatenate(split_masks)
        subset = Trees(*(column.take(nodes) for column in self))
        left = np.where(is_split, len(levels[0]) + 2 * np.cumsum(is_split) - 2, 0)
        return subset._replace(
            feature=np.where(is_split, subset.feature, LEAF), left=left
        )

    def descend(self, x: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
        """Return the leaves that the columns of `x` reach from `start_nodes` (one row per tree)."""
        n_points = x.shape[1]
        leaves = (
            np.broadcast_to(start_nodes, (len(start_nodes), n_points))
            .astype(np.intp, order="C")
            .ravel()
        )
        active = np.flatnonzero(self.feature.take(leaves) != LEAF)
        node = leaves.take(active)
        point = active % max(n_points, 1)
        while active.size:
            values = x.take(self.feature.take(node).astype(np.intp) * n_points + point)
            node = self.left.take(node).astype(np.intp) + (
                values > self.threshold.take(node)
            )
            internal = np.flatnonzero(self.feature.take(node) != LEAF)
            if len(internal) < len(node):
                leaves[active] = node
                active = active.take(internal)
                node = node.take(internal)
                point = point.take(internal)
        return leaves.reshape(len(start_nodes), n_points)

    def descend_many(self, x: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
        """Like `descend`, but faster when there are enough points to amortise a pass over the nodes.

        Leaves point to themselves, so finished traversals only need filtering out periodically.
        """
        is_leaf = self.feature == LEAF
        feature = self.feature.clip(0).astype(np.intp)
        left = np.where(is_leaf, np.arange(len(is_leaf)), self.left)
        threshold = np.where(is_leaf, np.inf, self.threshold)
        x_flat = x.T.ravel()
        n_features, n_points = x.shape
        leaves = (
            np.broadcast_to(start_nodes, (len(start_nodes), n_points))
            .astype(np.intp, order="C")
            .ravel()
        )
        traversals = np.flatnonzero(~is_leaf.take(leaves))
        for active in np.array_split(
            traversals, len(traversals) // _TRAVERSALS_PER_BATCH + 1
        ):
            node = leaves.take(active)
            row_offset = active % max(n_points, 1) * n_features
            while active.size:
                for _ in range(_STEPS_PER_PASS):
                    values = x_flat.take(
                        row_offset + feature.take(node, mode="wrap"), mode="wrap"
                    )
                    is_right = values > threshold.take(node, mode="wrap")
                    node = left.take(node, mode="wrap") + is_right
                leaves[active] = node
                internal = np.flatnonzero(~is_leaf.take(node))
                active = active.take(internal)
                node = node.take(internal)
                row_offset = row_offset.take(internal)
        return leaves.reshape(len(start_nodes), n_points)

    def impurity_decrease(self, n_features: int) -> np.ndarray:
        """Return the decrease in weighted Gini impurity per feature, summed over all trees."""
        impurity = (
            2 * self.weight.astype(float) * self.probability * (1 - self.probability)
        )
        splits = np.flatnonzero(self.feature != LEAF)
        gains = (
            impurity[splits]
            - impurity[self.left[splits]]
            - impurity[self.left[splits] + 1]
        )
        return np.bincount(
            self.feature[splits], np.maximum(gains, 0), n_features
        ).astype(float)
