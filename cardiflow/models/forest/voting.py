"""Scoring rows with trees that are distributed across the cluster."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.models.forest.growing import GrowthLimits
from cardiflow.models.forest.points import as_matrix, with_axes
from cardiflow.models.forest.regions import Regions
from cardiflow.models.forest.trees import Trees
from cardiflow.operators.joins import lookup_join
from cardiflow.session import CELL_POINT_LIMIT, materialize_and_count

TREES_SCHEMA = "first_tree bigint, nodes array<binary>"

# Number of points sampled per block to estimate the block boundaries.
_PROBES_PER_BLOCK = 256


def read_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Trees]]:
    """Deserialise batches of trees, yielding one `(first_tree, trees)` pair per row."""
    for batch in batches:
        for first_tree, nodes in zip(batch["first_tree"], batch["nodes"]):
            yield first_tree.as_py(), Trees.from_bytes(nodes.as_py())


def predict_probabilities(
    df: DataFrame,
    inputs: Sequence[str],
    trees_df: DataFrame,
    limits: Sequence[GrowthLimits],
) -> DataFrame:
    """Add a `probabilities` column with the mean tree prediction for each entry in `limits`.

    Each distinct point is scored once. If the points fit in one task, they are broadcast to
    avoid shuffling the forest. Otherwise they are partitioned by region, and each partition
    streams only the nodes that its points can reach. `df` is read twice.
    """
    spark = df.sparkSession
    quantised_df, feature_cols = with_axes(df, inputs)
    points_df, n_points = materialize_and_count(
        quantised_df.select(*feature_cols).distinct()
    )
    vote_cols = [f"_votes{i}" for i in range(len(limits))]
    schema = ", ".join(
        [
            *(f"{name} float" for name in feature_cols),
            *(f"{name} double" for name in vote_cols),
        ]
    )

    def score_points(
        x: np.ndarray, voters: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [*x, *_sum_votes(x, read_trees(voters), limits)],
            [*feature_cols, *vote_cols],
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from score_points(*_split_points_and_trees(batches, feature_cols))

    if n_points <= CELL_POINT_LIMIT.of(spark):
        broadcast_points = spark.sparkContext.broadcast(
            as_matrix(points_df.toArrow(), feature_cols)
        )
        votes_df = trees_df.mapInArrow(
            lambda voters: score_points(broadcast_points.value, voters), schema
        )
    else:
        votes_df = _copartition_points_and_trees(
            points_df, n_points, trees_df
        ).mapInArrow(score_partition, schema)
    mean_votes = F.array(
        *(F.sum(name) / limit.n_trees for name, limit in zip(vote_cols, limits))
    )
    scored_df = votes_df.groupBy(*feature_cols).agg(mean_votes.alias("probabilities"))
    return lookup_join(quantised_df, scored_df, feature_cols).drop(*feature_cols)


def _copartition_points_and_trees(
    points_df: DataFrame, n_points: int, trees_df: DataFrame
) -> DataFrame:
    """Build one partition per region, holding its points followed by every tree clipped to it."""
    spark = points_df.sparkSession
    feature_cols = points_df.columns
    n_blocks = max(
        n_points / CELL_POINT_LIMIT.of(spark), spark.sparkContext.defaultParallelism / 2
    )
    sample = points_df.sample(
        min(n_blocks * _PROBES_PER_BLOCK / n_points, 1.0), seed=0
    ).toArrow()
    regions = Regions.of(
        as_matrix(sample, feature_cols), math.ceil(len(sample) / n_blocks)
    )

    @F.arrow_udf("bigint")
    def assign_region(*columns: pa.Array) -> pa.Array:
        return pa.array(
            regions.locate(np.stack([column.to_numpy() for column in columns]))
        )

    def clip_to_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_tree, trees in read_trees(batches):
            roots = np.arange(trees.n_trees)
            for block_id, (low, high) in enumerate(zip(regions.low, regions.high)):
                nodes = trees.within(low, high, roots).to_bytes()
                row = {"first_tree": first_tree, "nodes": nodes, "block": block_id}
                yield pa.RecordBatch.from_pylist([row])

    clipped_df = trees_df.mapInArrow(clip_to_regions, f"{TREES_SCHEMA}, block bigint")
    # Use empty arrays: Spark takes quadratic time to write consecutive null arrays to an Arrow batch.
    return (
        points_df.withColumns(
            {
                "block": assign_region(*feature_cols),
                "nodes": F.array().cast("array<binary>"),
            }
        )
        .unionByName(clipped_df, allowMissingColumns=True)
        .repartitionById(len(regions.low), F.col("block").cast("int"))
        .sortWithinPartitions(F.col("first_tree").asc_nulls_first())
    )


def _split_points_and_trees(
    batches: Iterator[pa.RecordBatch], feature_cols: Sequence[str]
) -> tuple[np.ndarray, Iterator[pa.RecordBatch]]:
    """Return a partition's leading points and a lazy iterator over the tree batches that follow."""
    points = []
    for batch in batches:
        n_points = batch["first_tree"].null_count
        points.append(as_matrix(batch.slice(0, n_points), feature_cols))
        if n_points < len(batch):
            return np.hstack(points), chain([batch.slice(n_points)], batches)
    raise ValueError("The forest has no trees")


def _sum_votes(
    x: np.ndarray, voters: Iterable[tuple[int, Trees]], limits: Sequence[GrowthLimits]
) -> np.ndarray:
    """Sum the leaf probabilities across trees, for each entry in `limits` and each point.

    Traversal under looser limits resumes from the nodes reached under stricter ones.
    """
    sums = np.zeros((len(limits), x.shape[1]))
    stopping_criteria = {(limit.max_depth, limit.min_split) for limit in limits}
    strictest_first = sorted(
        stopping_criteria, key=lambda criteria: (criteria[0], -criteria[1])
    )
    for first_tree, trees in voters:
        nodes_by_criteria = {(0, math.inf): np.arange(trees.n_trees)[:, None]}
        for max_depth, min_split in strictest_first:
            start_nodes = [
                nodes
                for criteria, nodes in nodes_by_criteria.items()
                if criteria[1] >= min_split
            ][-1]
            pruned = trees.pruned(max_depth, min_split)
            nodes_by_criteria[max_depth, min_split] = pruned.descend_many(
                x, start_nodes
            )
        for total, (n_trees, max_depth, min_split) in zip(sums, limits):
            leaves = nodes_by_criteria[max_depth, min_split][
                : max(n_trees - first_tree, 0)
            ]
            total += trees.probability.take(leaves).sum(axis=0, dtype=float)
    return sums
