"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Vectors are rows of (vec_id, embedding). A vector is excluded if it is null or zero, has a null or
non-finite component, has a null id, or does not have the most common dimension. Rows are
deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiflow.llm.router import Router, normalize_vectors, fit_router
from cardiflow.llm.rows import bounded_sample
from cardiflow.llm.texts import to_list_array, run_starts
from cardiflow.session import Limit, materialize, materialize_and_count
from cardiflow.spec import SEED

BLOCK_VECTORS = Limit("spark.cardiflow.llm.blockVectors", 16_384)

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_CELLS_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-12


class Calibration(NamedTuple):
    """The number of partitions to probe and the recall measured against brute-force search."""

    n_probes: int
    recall: float


@dataclass(frozen=True)
class PartitionIndex:
    """All valid vectors as (vec_id, embedding, partition), with the partition classifier."""

    vectors: DataFrame
    router: Router

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_partitions: int = 64,
        max_sample: int = 8_192,
        seed: int = SEED,
    ) -> "PartitionIndex":
        """Fit the router on at most `max_sample` vectors, then assign every vector a partition."""
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        n_dimensions, n_vectors = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        sample = bounded_sample(
            _filter_valid_vectors(vectors, n_dimensions), n_vectors, max_sample
        ).toArrow()
        router = fit_router(
            _to_scaled_matrix(sample["embedding"], n_dimensions), max_partitions, seed
        )
        indexed_df = _deduplicate_by_id(vectors, n_dimensions).withColumn(
            "partition", _partitions_to_probe(router, 1)[0]
        )
        return cls(materialize(indexed_df), router)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float = 0.96,
        max_queries: int = 256,
    ) -> Calibration:
        """Find the minimum number of probes that reaches `min_recall`.

        Ground truth comes from a brute-force search for at most `max_queries` sampled queries.
        """
        queries = materialize_and_count(
            _deduplicate_by_id(queries, self.router.n_dimensions)
        )
        sample = materialize(bounded_sample(*queries, max_queries))
        query_table = sample.toArrow()

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_block(query_table, pa.table(batch), k).to_batches()

        routed_queries = sample.select(
            "vec_id", _partitions_to_probe(self.router)
        ).toDF("query_id", "route")
        ground_truth = _rank_top_k(
            self.vectors.mapInArrow(brute_force_search, _MATCHES_SCHEMA), k
        ).join(routed_queries, "query_id")
        true_neighbours = self.vectors.join(F.broadcast(ground_truth), "vec_id")
        probe_rank = F.array_position("route", F.col("partition"))
        required_probes = np.sort(
            [rank for (rank,) in true_neighbours.select(probe_rank).collect()]
        )
        if not len(required_probes):
            return Calibration(1, 1.0)
        n_probes = int(
            required_probes[max(math.ceil(min_recall * len(required_probes)), 1) - 1]
        )
        return Calibration(n_probes, float(np.mean(required_probes <= n_probes)))

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return the exact top `k` within each query's `n_probes` most probable partitions.

        A query with too few candidates probes additional partitions. Each partition's vectors and
        queries are split into blocks, and each task compares a pair of blocks, so a partition
        skewed in either vectors or queries is spread across tasks.
        """
        block_size = BLOCK_VECTORS.of(queries.sparkSession)
        sizes = np.zeros(len(self.router.bias), int)
        for partition, size in self.vectors.groupBy("partition").count().collect():
            sizes[partition] = size
        route = _partitions_to_probe(self.router, n_probes, sizes / (k + 1))
        routed_queries = materialize(
            _deduplicate_by_id(queries, self.router.n_dimensions).select("*", route)
        )
        probes = routed_queries.select(
            "vec_id", "embedding", F.explode("route").alias("partition")
        )
        n_index_blocks = F.ceil(
            F.get(F.lit(sizes.tolist()), F.col("partition")) / block_size
        )
        block_counts = materialize(
            probes.filter(n_index_blocks > 0)
            .groupBy("partition", n_index_blocks.alias("n_stored"))
            .agg(F.ceil(F.count("*") / block_size).alias("n_asking"))
        )

        def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
            return (
                df.join(F.broadcast(block_counts), "partition")
                .withColumn(
                    block_col, F.pmod(F.xxhash64("vec_id"), F.col(f"n_{block_col}"))
                )
                .withColumn(
                    other_block_col,
                    F.explode(F.sequence(F.lit(0), F.col(f"n_{other_block_col}") - 1)),
                )
                .select("partition", "asking", "stored", "vec_id", "embedding")
                .groupBy("partition", "asking", "stored")
            )

        tiles = group_by_tile(probes, "asking", "stored").cogroup(
            group_by_tile(self.vectors, "stored", "asking")
        )
        return _rank_top_k(
            tiles.applyInArrow(
                lambda left, right: _search_block(left, right, k), _MATCHES_SCHEMA
            ),
            k,
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, min_recall: float = 0.96
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns (query_id, rank, vec_id, score, n_probes, sample_recall). The score is the exact cosine
    similarity in double precision, ties go to the smaller `vec_id`, and a query never matches its
    own id. Too few candidates give fewer rows, and no candidates give an empty result. The probe
    count is calibrated from the data: clustered vectors need few probes, uniform ones need many.
    """
    index = PartitionIndex.build(vectors)
    n_probes, recall = index.calibrate(queries, k, min_recall)
    matches = index.search(queries, k, n_probes)
    return matches.withColumns(
        {"n_probes": F.lit(n_probes), "sample_recall": F.lit(recall)}
    )


def _filter_valid_vectors(
    vectors: DataFrame, n_dimensions: int | None = None
) -> DataFrame:
    # NaN sorts above infinity, so the min and max are enough to detect non-finite components.
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    has_no_nulls = F.get(F.sort_array("embedding"), 0).isNotNull()
    valid_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").dropna()
    valid_df = valid_df.filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))
    return (
        valid_df
        if n_dimensions is None
        else valid_df.filter(F.size("embedding") == n_dimensions)
    )


def _deduplicate_by_id(vectors: DataFrame, n_dimensions: int) -> DataFrame:
    by_id = _filter_valid_vectors(vectors, n_dimensions).groupBy("vec_id")
    return by_id.agg(F.min("embedding").alias("embedding"))


def _partitions_to_probe(
    router: Router,
    n_probes: float = math.inf,
    quota_fractions: np.ndarray | None = None,
) -> Column:
    """Select the `n_probes` most probable partitions, plus more until the candidate quota is met.

    `quota_fractions` holds each partition's size as a fraction of the required candidate count.
    """

    @F.arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        ranked = router.rank(_to_scaled_matrix(embeddings, router.n_dimensions))
        ranked_fractions = (
            np.ones(ranked.shape)
            if quota_fractions is None
            else quota_fractions[ranked]
        )
        is_below_quota = ranked_fractions.cumsum(axis=1) - ranked_fractions < 1
        is_probed = is_below_quota | (np.arange(ranked.shape[1]) < n_probes)
        return to_list_array(ranked[is_probed], is_probed.sum(axis=1))

    return route("embedding").alias("route")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, n_dimensions: int
) -> np.ndarray:
    """Stack vectors as rows, scaling each by a power of two to avoid overflow without rounding."""
    chunked = (
        pa.chunked_array([embeddings])
        if isinstance(embeddings, pa.Array)
        else embeddings
    )
    matrix = (
        chunked.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, n_dimensions)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _search_block(query_block: pa.Table, index_block: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbours within one block."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(index_block):
        n_dimensions = len(index_block["embedding"][0])
        query_ids = query_block["vec_id"].to_numpy()
        queries = _to_scaled_matrix(query_block["embedding"], n_dimensions)
        ids = index_block["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(index_block["embedding"], n_dimensions)
        # Keep k + 1 copies of identical vectors: only k can rank, and one may be the query itself.
        duplicate_groups = np.unique(
            vectors.view(f"V{8 * n_dimensions}").ravel(), return_inverse=True
        )[1]
        keep_indices = _top_n_per_group(duplicate_groups, (ids,), k + 1)
        ids = ids[keep_indices]
        vectors = vectors[keep_indices]
        unit_vectors = normalize_vectors(vectors)
        batch_size = max(_CELLS_PER_BATCH // len(ids), 1)
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size]
            rows, columns = _select_top_k_candidates(
                normalize_vectors(batch) @ unit_vectors.T, batch_ids[:, None] != ids, k
            )
            scores = _cosine_similarities(batch[rows], vectors[columns])
            top_k = _top_n_per_group(rows, (ids[columns], -scores), k)
            matches.append((batch_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]))
    columns = [np.concatenate(column) for column in zip(*matches, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _select_top_k_candidates(
    similarities: np.ndarray, is_allowed: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of each row's top-`k` candidates, allowing for matmul rounding error."""
    similarities[~is_allowed] = -np.inf
    kth_index = max(similarities.shape[1] - k, 0)
    cutoff = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
    return np.nonzero(is_allowed & (similarities >= cutoff - _ROUNDING_TOLERANCE))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return (left * right).sum(axis=1) / norm_products


def _top_n_per_group(
    groups: np.ndarray, sort_keys: tuple[np.ndarray, ...], n: int
) -> np.ndarray:
    """Return the indices of each group's first `n` members. The last sort key is primary."""
    order = np.lexsort((*sort_keys, groups))
    starts = run_starts(groups[order])
    return order[
        np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        < n
    ]
