"""Test learned partitioning, and compare nearest-neighbour search with brute force."""

import math

import numpy as np
import pytest

from cardiflow.llm.neighbours import BLOCK_VECTORS, PartitionIndex, nearest_neighbours
from cardiflow.llm.router import partition_graph, normalize_vectors, build_knn_graph
from cardiflow.session import configured, create_local_dataframe
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_points(n: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(16, 12))[np.arange(n) % 16] + spread * rng.normal(
        size=(n, 12)
    )


def exact_neighbours(
    points: np.ndarray, query_id: int, k: int
) -> list[tuple[int, float]]:
    norms = np.linalg.norm(points, axis=1)
    similarities = (points * points[query_id]).sum(axis=1) / (norms * norms[query_id])
    ranked_ids = [
        n for n in np.argsort(-similarities, kind="stable")[: k + 1] if n != query_id
    ]
    return [(int(n), similarities[n]) for n in ranked_ids[:k]]


def test_partitions_are_balanced_and_colocate_neighbours():
    points = normalize_vectors(make_clustered_points(1000, 0.6))
    neighbours = build_knn_graph(points)
    partition_ids = partition_graph(points, neighbours, depth=3, seed=0)
    assert set(np.bincount(partition_ids)) == {125}
    assert np.mean(partition_ids[neighbours] == partition_ids[:, None]) > 0.8


@pytest.mark.parametrize(("spread", "most_probes"), [(0.4, 8), (20.0, 32)])
def test_recall_is_high_beyond_calibration_sample(spark, spread, most_probes):
    points = make_clustered_points(6000, spread)
    vectors = create_local_dataframe(spark, enumerate(points.tolist()), SCHEMA)
    queries = vectors.filter("vec_id % 7 = 0")
    index = PartitionIndex.build(vectors, max_sample=2048)
    n_probes, _ = index.calibrate(queries, 5, max_queries=100)
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries, 5, n_probes).collect()
    }
    expected = {
        (q, n) for q in range(0, 6000, 7) for n, _ in exact_neighbours(points, q, 5)
    }
    assert index.vectors.count() == 6000
    assert n_probes <= most_probes
    assert len(actual & expected) >= 0.9 * len(expected)


def test_exhaustive_search_is_exact_with_small_blocks_and_many_duplicates(spark):
    points = make_clustered_points(300, 1.0)
    points[::3] = points[0]
    vectors = create_local_dataframe(spark, enumerate(points.tolist()), SCHEMA)
    with configured(spark, {BLOCK_VECTORS.setting: "20"}):
        result_df = PartitionIndex.build(vectors).search(
            vectors.filter("vec_id % 5 = 0"), 5, 64
        )
        rows = sorted(result_df.collect())
    assert rows == [
        (query_id, rank, n, pytest.approx(score, abs=1e-15))
        for query_id in range(0, 300, 5)
        for rank, (n, score) in enumerate(exact_neighbours(points, query_id, 5), 1)
    ]


def test_search_probes_extra_partitions_to_reach_k_candidates(spark):
    vectors = create_local_dataframe(
        spark, enumerate(make_clustered_points(256, 0.1).tolist()), SCHEMA
    )
    result_df = PartitionIndex.build(vectors).search(
        vectors.filter("vec_id < 4"), k=100, n_probes=1
    )
    assert result_df.count() == 400


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (1, [1e200, 1e200]),
        (2, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    vectors = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    result_df = nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (1, 2)"))
    assert sorted(
        result_df.select("query_id", "rank", "vec_id", "score").collect()
    ) == [
        (0, 1, 1, pytest.approx(math.sqrt(0.5))),
        (0, 2, 2, -1.0),
    ]
    assert nearest_neighbours(vectors.limit(0), vectors).isEmpty()
    assert nearest_neighbours(vectors, vectors.limit(0)).isEmpty()
