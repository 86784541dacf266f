"""NumPy tree training on the bounded set of points in a single cell."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cardiflow.models.forest.chance import candidate_features, child_keys
from cardiflow.models.forest.trees import LEAF, Trees

# Total and positive counts are packed into one integer so that a single pass sums both.
_HALF_BITS = 32
MAX_SUMMED_RECORDS = 2_000_000_000

# Above this many bins per sample, building a histogram costs more than sorting the samples.
_BINS_PER_DRAW = 6


class GrowthLimits(NamedTuple):
    """Forest hyperparameters that act only as stopping criteria."""

    n_trees: int
    max_depth: float
    min_split: int

    def allow_split(
        self,
        n_points: np.ndarray,
        weight: np.ndarray,
        positives: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of nodes to split, given their distinct point, record and positive counts."""
        is_impure = (n_points > 1) & (positives > 0) & (positives < weight)
        return is_impure & (weight >= self.min_split) & (depth < self.max_depth)


class CellPoints(NamedTuple):
    """Rank-encoded distinct points, one per column.

    Attributes:
        values: the distinct values of each feature, in ascending order.
        ranks: one row per feature, holding each point's index into that feature's values.
    """

    values: Sequence[np.ndarray]
    ranks: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "CellPoints":
        """Rank-encode the feature values of distinct points."""
        require_finite(x)
        values, ranks = zip(*(np.unique(row, return_inverse=True) for row in x))
        return cls(values, np.array(ranks, np.min_scalar_type(max(map(len, values)))))


class _Draws(NamedTuple):
    """Bootstrap samples grouped by node, each with a row of ranks and its packed counts.

    Rows are reordered along with the samples so that every pass reads memory sequentially.
    """

    ranks: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, ranks: np.ndarray, packed_counts: np.ndarray) -> "_Draws":
        """Pad the rows to a power-of-two width, which NumPy copies fastest."""
        rows = np.zeros(
            (len(packed_counts), 1 << (len(ranks) - 1).bit_length()), ranks.dtype
        )
        rows[:, : len(ranks)] = ranks.T
        return cls(rows, packed_counts)

    @property
    def row_bits(self) -> int:
        """The bit shift that converts a sample index to its row offset."""
        return self.ranks.shape[1].bit_length() - 1

    def places(
        self, start: np.ndarray, size: np.ndarray, feature: np.ndarray
    ) -> np.ndarray:
        """Return the flat indices of the `feature` ranks for runs of `size` samples from `start`."""
        indices = (((start + size - size.cumsum()) << self.row_bits) + feature).repeat(
            size
        )
        indices += np.arange(0, len(indices) << self.row_bits, self.ranks.shape[1])
        return indices


class _Level(NamedTuple):
    """The nodes currently being grown, each with its key, sample count and packed counts.

    `span` holds inclusive lower and upper bounds on the sample ranks, per node and feature.
    """

    node: np.ndarray
    key: np.ndarray
    size: np.ndarray
    sums: np.ndarray
    span: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """The index of each node's first sample."""
        return self.size.cumsum() - self.size


class _Splits(NamedTuple):
    """Each node's split feature (or `LEAF`), the ranks on either side, and left packed counts."""

    feature: np.ndarray
    below: np.ndarray
    above: np.ndarray
    left_sums: np.ndarray


def pack_counts(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Pack total and positive counts into one integer, for up to `MAX_SUMMED_RECORDS` records."""
    negatives = negatives.astype(np.int64, copy=False)
    positives = positives.astype(np.int64, copy=False)
    return (negatives + positives) << _HALF_BITS | positives


def unpack_counts(packed_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and positive counts packed by `pack_counts`."""
    return packed_counts >> _HALF_BITS, packed_counts & (2**_HALF_BITS - 1)


def require_finite(values: np.ndarray) -> None:
    """Raise `ValueError` if any value is NaN or infinite."""
    if not np.isfinite(values).all():
        raise ValueError("The inputs of a forest must be finite")


def gini_gain(
    left_weight: np.ndarray,
    left_positives: np.ndarray,
    weight: np.ndarray,
    positive_rate: np.ndarray,
) -> np.ndarray:
    """Return a score proportional to the Gini gain of a split."""
    return np.square(left_positives - left_weight * positive_rate) / (
        left_weight * (weight - left_weight)
    )


def threshold_between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of two adjacent values, or `lower` if no float lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def grow_trees(
    points: CellPoints,
    bootstrap_counts: np.ndarray,
    keys: np.ndarray,
    limits: GrowthLimits,
    root_depth: int = 0,
) -> Trees:
    """Grow trees breadth-first, vectorised over the open nodes of all trees.

    `bootstrap_counts` holds record counts by tree, class and point. `keys` holds the root keys.
    """
    n_trees = len(keys)
    packed_counts = pack_counts(bootstrap_counts[:, 0], bootstrap_counts[:, 1])
    is_sampled = packed_counts > 0
    sampled_idx = np.flatnonzero(is_sampled)
    samples = _Draws.of(
        points.ranks.take(sampled_idx % packed_counts.shape[1], axis=1),
        packed_counts.take(sampled_idx),
    )
    trees, n_nodes = Trees.leaves(n_trees + 2 * len(sampled_idx)), n_trees
    trees.depth[:n_trees] = root_depth
    values = np.concatenate(points.values)
    value_offsets = np.cumsum([0, *map(len, points.values)])

    span = np.array(
        [[(0, len(feature_values) - 1) for feature_values in points.values]] * n_trees,
        np.int32,
    )
    level = _Level(
        np.arange(n_trees),
        keys,
        is_sampled.sum(axis=1),
        packed_counts.sum(axis=1),
        span,
    )
    side_masks = np.ones((1, len(sampled_idx)), bool)
    while True:
        is_open = _update_node_stats(trees, level, limits)
        if not is_open.any():
            return Trees(*(column[:n_nodes] for column in trees))
        level, samples = _filter_open_nodes(level, samples, side_masks, is_open)
        splits = _find_best_splits(level, samples)

        # If all candidate features were constant, the node acts as its own left child and resamples them.
        is_split = splits.feature != LEAF
        left = np.where(is_split, n_nodes + 2 * np.cumsum(is_split) - 2, level.node)
        parents, feature, *split_ranks = (
            column.compress(is_split) for column in (level.node, *splits[:3])
        )
        lower, upper = (
            values.take(value_offsets.take(feature) + rank) for rank in split_ranks
        )
        trees.feature[parents], trees.threshold[parents] = feature, threshold_between(
            lower, upper
        )
        trees.left[parents] = left.compress(is_split)
        trees.depth[n_nodes : n_nodes + 2 * len(parents)] = np.repeat(
            trees.depth[parents] + 1, 2
        )
        n_nodes += 2 * len(parents)
        level, side_masks = _build_children(level, samples, splits, left)


def _update_node_stats(trees: Trees, level: _Level, limits: GrowthLimits) -> np.ndarray:
    """Set the weight and probability of non-empty nodes, and return a mask of nodes to split."""
    (weight, positives), nonempty = unpack_counts(level.sums), np.flatnonzero(
        level.size
    )
    node = level.node.take(nonempty)
    trees.weight[node], trees.probability[node] = (
        weight[nonempty],
        positives[nonempty] / weight[nonempty],
    )
    return limits.allow_split(
        level.size, weight, positives, trees.depth.take(level.node)
    )


def _build_children(
    level: _Level, samples: _Draws, splits: _Splits, left: np.ndarray
) -> tuple[_Level, np.ndarray]:
    """Return the next level (all left children, then all right) and a sample mask per side."""
    start = level.first
    feature = np.maximum(splits.feature, 0)
    rank = samples.ranks.take(samples.places(start, level.size, feature), mode="wrap")
    is_right = rank > splits.below.astype(rank.dtype).repeat(level.size)
    n_right = np.add.reduceat(is_right, start, dtype=np.int32)
    span = np.concatenate([level.span, level.span])
    low_idx = np.arange(0, level.span.size, span[0].size) + 2 * feature
    span.ravel()[low_idx + 1], span.ravel()[low_idx + level.span.size] = (
        splits.below,
        splits.above,
    )
    children = _Level(
        np.concatenate([left, left + 1]),
        child_keys(level.key).T.ravel(),
        np.concatenate([level.size - n_right, n_right]),
        np.concatenate([splits.left_sums, level.sums - splits.left_sums]),
        span,
    )
    return children, np.array([~is_right, is_right])


def _filter_open_nodes(
    level: _Level, samples: _Draws, side_masks: np.ndarray, is_open: np.ndarray
) -> tuple[_Level, _Draws]:
    """Keep the open nodes and reorder their samples from parent order into node order."""
    parent_size = level.size.reshape(len(side_masks), -1).sum(axis=0)
    mask_pairs = zip(side_masks, is_open.reshape(len(side_masks), -1))
    sample_idx = np.concatenate(
        [
            np.flatnonzero(side_mask & open_mask.repeat(parent_size))
            for side_mask, open_mask in mask_pairs
        ]
    )
    node_idx = np.flatnonzero(is_open)
    level = _Level(*(column.take(node_idx, axis=0, mode="wrap") for column in level))
    return level, _Draws(
        *(column.take(sample_idx, axis=0, mode="wrap") for column in samples)
    )


def _find_best_splits(level: _Level, samples: _Draws) -> _Splits:
    """Find each node's best split among its candidate features; if none, all samples go left.

    Each candidate has one bin per rank in its span, which is narrowed in place to the observed
    ranks. Histograms therefore shrink with the nodes, and constant features are not rescanned.
    """
    (n_nodes, n_features, _), span, max_rank = (
        level.span.shape,
        level.span.ravel(),
        level.span[:, 0, 1],
    )
    best = _Splits(
        np.full(n_nodes, LEAF), max_rank.copy(), max_rank.copy(), level.sums.copy()
    )
    candidates = (
        candidate_features(level.key, n_features) + np.arange(n_nodes) * n_features
    )
    lows = span[::2]
    highs = span[1::2]
    candidate_idx = candidates.T.ravel()
    candidate_idx = candidate_idx.compress(lows[candidate_idx] < highs[candidate_idx])
    if not len(candidate_idx):
        return best
    node = candidate_idx // n_features
    high = highs[candidate_idx]
    feature = candidate_idx - node * n_features
    size = level.size.take(node)
    sums = level.sums.take(node)
    bin_ends = (high - lows[candidate_idx] + 1).cumsum(dtype=np.intp)
    bin_offset = bin_ends - high - 1
    indices = samples.places(level.first.take(node), size, feature)
    bins = bin_offset.repeat(size)
    bins += samples.ranks.take(indices, mode="wrap")
    indices >>= samples.row_bits
    nonempty_bins, left_sums = _cumulative_bin_sums(
        bins, samples.sums.take(indices, mode="wrap"), bin_ends[-1]
    )
    end = nonempty_bins.searchsorted(bin_ends)
    start = np.concatenate([[0], end[:-1]])
    lows[candidate_idx], highs[candidate_idx] = (
        nonempty_bins.take(start) - bin_offset,
        nonempty_bins.take(end - 1) - bin_offset,
    )

    n_nonempty, (weight, positives) = end - start, unpack_counts(sums)
    left_sums -= (sums.cumsum() - sums).repeat(n_nonempty)
    parent_stats = (
        column.repeat(n_nonempty)
        for column in (weight.astype(float), positives / weight)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = gini_gain(
            *(counts.astype(float) for counts in unpack_counts(left_sums)),
            *parent_stats,
        )
    gain[end - 1] = -np.inf

    last_candidate = np.flatnonzero(np.concatenate([node[:-1] != node[1:], [True]]))
    node_offsets = np.concatenate([[0], end.take(last_candidate)])
    max_gain = np.maximum.reduceat(gain, node_offsets[:-1])
    max_gain_idx = np.flatnonzero(
        gain == max_gain.repeat(node_offsets[1:] - node_offsets[:-1])
    )
    split_idx = max_gain_idx.take(
        max_gain_idx.searchsorted(node_offsets[1:].compress(max_gain >= 0)) - 1
    )
    best_candidate = end.searchsorted(split_idx, "right")
    node = node.take(best_candidate)
    bin_offset = bin_offset.take(best_candidate)
    best.feature[node], best.left_sums[node] = feature.take(
        best_candidate
    ), left_sums.take(split_idx)
    best.below[node], best.above[node] = (
        nonempty_bins.take(split_idx) - bin_offset,
        nonempty_bins.take(split_idx + 1) - bin_offset,
    )
    return best


def _cumulative_bin_sums(
    bins: np.ndarray, sums: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-empty bins and the inclusive running total of `sums` at each."""
    if n_bins > _BINS_PER_DRAW * len(bins):
        # Sorting the bins with their indices packed into the low bits is faster than `argsort`.
        index_bits = len(bins).bit_length()
        sorted_keys = np.sort(bins << index_bits | np.arange(len(bins)))
        bins = sorted_keys >> index_bits
        order = sorted_keys & (2**index_bits - 1)
        last_in_bin = np.flatnonzero(np.concatenate([bins[:-1] != bins[1:], [True]]))
        return bins.take(last_in_bin), sums.take(order).cumsum().take(last_in_bin)
    histogram = np.zeros(n_bins, np.int64)
    np.add.at(histogram, bins, sums)
    nonempty_bins = np.flatnonzero(histogram != 0)
    return nonempty_bins, histogram.take(nonempty_bins, mode="wrap").cumsum()
