"""Learn a partitioning of a vector space from a sample.

Based on Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (ICLR 2020): split the
sample's k-NN graph into balanced partitions with a small edge cut, then train a classifier to
assign any vector to those partitions.
"""

from typing import NamedTuple

import numpy as np

_GRAPH_DEGREE = 10
_GRAPH_BLOCK_ROWS = 512
_MIN_PARTITION_SIZE = 32
_SMOOTHING_STEPS = 60
_REFINING_STEPS = 10
_TRAINING_STEPS = 100
_MOMENTUM = 0.9


class Router(NamedTuple):
    """A softmax classifier that predicts which partition holds a normalized vector's neighbours."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def n_dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.weights)

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        logits = normalize_vectors(vectors) @ self.weights + self.bias
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_router(sample: np.ndarray, max_partitions: int, seed: int) -> Router:
    """Fit a router on a sample of vectors.

    The partition count is a power of two, limited by `max_partitions` and by the number of
    distinct normalized vectors in the sample.
    """
    points = np.unique(normalize_vectors(sample), axis=0) if len(sample) else sample
    depth = min(max_partitions, len(points) // _MIN_PARTITION_SIZE).bit_length() - 1
    if depth < 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    neighbours = build_knn_graph(points)
    labels = partition_graph(points, neighbours, depth, seed)
    # Build soft targets from the neighbours' partitions, since those are what a query must probe.
    targets = np.zeros((len(points), 2**depth))
    for target_labels in (labels, *labels[neighbours].T):
        targets[np.arange(len(points)), target_labels] += 1 / (_GRAPH_DEGREE + 1)
    return _fit_softmax(points, targets)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, excluding itself."""
    points_f32 = points.astype(np.float32)
    blocks = []
    for start in range(0, len(points), _GRAPH_BLOCK_ROWS):
        cosines = points_f32[start : start + _GRAPH_BLOCK_ROWS] @ points_f32.T
        np.fill_diagonal(cosines[:, start:], -np.inf)
        blocks.append(
            np.argpartition(cosines, -_GRAPH_DEGREE, axis=1)[:, -_GRAPH_DEGREE:].copy()
        )
    return np.concatenate(blocks)


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, depth: int, seed: int
) -> np.ndarray:
    """Apply `depth` rounds of spectral bisection at the median, refined by neighbour voting."""
    rng = np.random.default_rng(seed)
    out_edges = np.stack(
        [np.repeat(np.arange(len(points)), neighbours.shape[1]), neighbours.ravel()]
    )
    edges = np.hstack([out_edges, out_edges[::-1]])
    labels = np.zeros(len(points), int)
    for _ in range(depth):
        edges = edges[:, labels[edges[0]] == labels[edges[1]]]
        scores = points @ rng.standard_normal(points.shape[1])
        for _ in range(_SMOOTHING_STEPS):
            scores -= (np.bincount(labels, scores) / np.bincount(labels))[labels]
            scores /= np.sqrt(np.bincount(labels, scores**2))[labels] + 1e-30
            scores += _neighbour_mean(scores, edges)
        side = _split_at_median(scores, labels)
        for _ in range(_REFINING_STEPS):
            side = _split_at_median(
                _neighbour_mean(side, edges) + (side + scores) / _GRAPH_DEGREE, labels
            )
        labels = 2 * labels + side
    return labels


def _neighbour_mean(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    degrees = np.bincount(edges[0], minlength=len(values))
    return np.bincount(edges[0], values[edges[1]], len(values)) / np.maximum(degrees, 1)


def _split_at_median(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return 1 for values in the upper half of their partition and 0 otherwise."""
    sizes = np.bincount(labels)
    ranks = np.argsort(np.lexsort((values, labels)))
    return (ranks >= (np.cumsum(sizes) - sizes // 2)[labels]).astype(int)


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> Router:
    """Fit softmax regression on centred and scaled inputs using gradient descent with momentum."""
    mean = points.mean(axis=0)
    scale = np.linalg.norm(points - mean, 2) / np.sqrt(len(points))
    inputs = np.column_stack([(points - mean) / scale, np.ones(len(points))])
    weights = np.zeros((inputs.shape[1], targets.shape[1]))
    velocity = np.zeros_like(weights)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        velocity = _MOMENTUM * velocity + 2 * inputs.T @ (targets - probs) / len(points)
        weights += velocity
    coefficients = weights[:-1] / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)
