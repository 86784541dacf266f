"""Distributed random forest training, and the fitted model backed by a DataFrame of trees."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.functions.draws import uniform
from cardiflow.models.base import Classifier, Learner, predict_from_probability
from cardiflow.models.forest.blocks import (
    Blocks,
    deal,
    full_waves,
    pack,
    read_blocks,
    unpack,
)
from cardiflow.models.forest.chance import Bootstrap, root_keys
from cardiflow.models.forest.growing import (
    MAX_SUMMED_RECORDS,
    CellPoints,
    GrowthLimits,
    grow_trees,
)
from cardiflow.models.forest.points import as_arrays, training_points
from cardiflow.models.forest.tops import Tops, grow_tops
from cardiflow.models.forest.trees import Trees
from cardiflow.models.forest.voting import (
    TREES_SCHEMA,
    predict_probabilities,
    read_trees,
)
from cardiflow.session import (
    CELL_POINT_LIMIT,
    create_local_dataframe,
    materialize,
    materialize_and_count,
)
from cardiflow.spec import SEED

_DRAWS_PER_BATCH = 200_000
_CELLS_PER_TASK = 32


class _TaskOutput(NamedTuple):
    """The output of a training task: a function from trees to column values, and their schema.

    If `by_tree` is set, all cells of a tree are processed consecutively in the same partition.
    """

    of: Callable[[Trees], dict[str, Any]]
    schema: str
    by_tree: bool = False


@dataclass(frozen=True)
class RandomForest(Learner):
    """Bootstrapped Gini trees that consider sqrt(n_features) candidate features at each split.

    Attributes:
        n_trees: the number of trees.
        max_depth: the maximum tree depth, or None for no limit.
        min_split: the minimum number of bootstrap records required to split a node.
        seed: the same seed and rows produce the same forest, regardless of partitioning.
        max_records: larger training sets are deterministically downsampled to about this many
            records. This bounds the model size, since an unpruned tree grows with its training
            set. Use `math.inf` to train on all records.
    """

    n_trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    seed: int = SEED
    max_records: float = 4_000_000

    @property
    def limits(self) -> GrowthLimits:
        """The stopping criteria for training."""
        max_depth = math.inf if self.max_depth is None else self.max_depth
        return GrowthLimits(self.n_trees, max_depth, self.min_split)

    @property
    def sampling(self) -> tuple[int, int]:
        """The sampling settings that forests must share to be trained together."""
        return self.seed, self.max_records

    def fit(self, train_df: DataFrame, inputs: Sequence[str]) -> "PartitionedForest":
        return PartitionedForest(materialize(self._grow(train_df, inputs)), self.limits)

    def importances(self, train_df: DataFrame, inputs: Sequence[str]) -> list[float]:
        """Return each input's share of the total impurity decrease; uniform if there are no splits."""
        n_inputs = len(inputs)

        def compute_decrease(trees: Trees) -> dict[str, Any]:
            return {"decrease": trees.impurity_decrease(n_inputs)}

        tops, cells_df = self._grow_cells(
            train_df, inputs, _TaskOutput(compute_decrease, "decrease array<double>")
        )
        partial_sums = [
            row["decrease"]
            for row in (*map(compute_decrease, tops.trees), *cells_df.collect())
        ]
        decrease = np.array([*map(math.fsum, zip(*partial_sums))])
        return (
            (decrease / decrease.sum()).tolist()
            if decrease.any()
            else [1 / n_inputs] * n_inputs
        )

    def _grow(self, train_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Build the DataFrame of trees, which are the same whether or not the roots fit in a task."""
        output = _TaskOutput(
            lambda trees: {"nodes": trees.to_bytes()},
            "nodes array<binary>",
            by_tree=True,
        )
        tops, cells_df = self._grow_cells(train_df, inputs, output)
        return _assemble_trees(tops, cells_df) if tops.trees else cells_df

    def _grow_cells(
        self, train_df: DataFrame, inputs: Sequence[str], output: _TaskOutput
    ) -> tuple[Tops, DataFrame]:
        """Return the top tree levels (empty if the roots fit in a task) and each cell's `output`."""
        n_records = train_df.count()
        if min(n_records, self.max_records) > MAX_SUMMED_RECORDS:
            raise ValueError(
                f"A forest cannot learn from more than {MAX_SUMMED_RECORDS} records"
            )
        if n_records > self.max_records:
            random_value = uniform(self.seed, "forest", "record_id")
            train_df = train_df.filter(random_value <= self.max_records / n_records)
        points_df, feature_cols = training_points(train_df, inputs)
        points_df, n_points = materialize_and_count(points_df)
        keys = root_keys(self.seed, self.n_trees)
        max_points = CELL_POINT_LIMIT.of(points_df.sparkSession)
        if n_points <= max_points:
            return Tops([], keys, []), _grow_from_roots(
                points_df, feature_cols, keys, self.limits, output
            )
        blocks = Blocks.of(
            points_df,
            feature_cols,
            full_waves(points_df.sparkSession, n_points / max_points),
        )
        tops = grow_tops(blocks, keys, self.limits, max_points)
        return tops, _grow_subtrees(blocks, tops, self.limits, output)


@dataclass(frozen=True)
class PartitionedForest(Classifier):
    """A fitted forest as a DataFrame; each row holds consecutive trees starting at `first_tree`."""

    trees: DataFrame
    limits: GrowthLimits

    family = "partitioned_forest"

    def predict(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        scored_df = predict_probabilities(df, inputs, self.trees, [self.limits])
        return predict_from_probability(scored_df, F.col("probabilities")[0]).drop(
            "probabilities"
        )

    def to_record(self, spark: SparkSession, parts_dir: str) -> dict[str, Any]:
        limit_cols = {
            name: F.lit(value) for name, value in self.limits._asdict().items()
        }
        self.trees.withColumns(limit_cols).write.parquet(f"{parts_dir}/trees")
        return {}

    @classmethod
    def from_record(
        cls, spark: SparkSession, record: Mapping[str, Any], parts_dir: str
    ) -> "PartitionedForest":
        stored_df = spark.read.parquet(f"{parts_dir}/trees")
        return cls(
            stored_df.drop(*GrowthLimits._fields),
            GrowthLimits(*stored_df.select(*GrowthLimits._fields).first()),
        )


def validate_forests(
    forests: Sequence[RandomForest],
    train_df: DataFrame,
    validation_df: DataFrame,
    inputs: Sequence[str],
) -> DataFrame:
    """Add `probabilities` to `validation_df`, one per forest, while training only a single forest.

    A smaller forest is a prefix of a larger one, and stricter limits only stop a tree earlier,
    so the forest with the least restrictive settings contains all the others.
    """
    if len({forest.sampling for forest in forests}) != 1:
        raise ValueError("The forests must agree in seed and max_records")
    limits = [forest.limits for forest in forests]
    tree_counts, depths, min_splits = zip(*limits)
    max_depth = None if math.inf in depths else max(depths)
    superset_forest = replace(
        forests[0],
        n_trees=max(tree_counts),
        max_depth=max_depth,
        min_split=min(min_splits),
    )
    return predict_probabilities(
        validation_df, inputs, superset_forest._grow(train_df, inputs), limits
    )


def _grow_from_roots(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    keys: np.ndarray,
    limits: GrowthLimits,
    output: _TaskOutput,
) -> DataFrame:
    """Grow whole trees, replicating the points once per task since all roots share them."""
    n_tasks = min(len(keys), points_df.sparkSession.sparkContext.defaultParallelism)

    def grow_task_trees(table: pa.Table) -> pa.Table:
        x, point_keys, counts = as_arrays(table, feature_cols)
        cell = CellPoints.of(x)
        bootstrap = Bootstrap(point_keys, counts)
        output_rows = []
        tree_ids = np.array_split(np.arange(len(keys)), n_tasks)[
            table["task"][0].as_py()
        ]
        for batch_ids in np.array_split(
            tree_ids,
            min(len(tree_ids) * len(table) // _DRAWS_PER_BATCH + 1, len(tree_ids)),
        ):
            trees = grow_trees(
                cell, bootstrap.draw(keys[batch_ids]), keys[batch_ids], limits
            )
            output_rows.append({"first_tree": batch_ids[0], **output.of(trees)})
        return pa.Table.from_pylist(output_rows)

    replicated_df = points_df.withColumn("task", F.explode(F.lit(list(range(n_tasks)))))
    return deal(replicated_df, "task", n_tasks).applyInArrow(
        grow_task_trees, f"first_tree bigint, {output.schema}"
    )


def _grow_subtrees(
    blocks: Blocks, tops: Tops, limits: GrowthLimits, output: _TaskOutput
) -> DataFrame:
    """Shuffle each tree's bootstrap samples to their cells, and grow one subtree per cell."""
    blocks_df, values = blocks
    n_tasks = full_waves(blocks_df.sparkSession, len(tops.buds) / _CELLS_PER_TASK)
    cell_ids = range(len(tops.buds))
    if output.by_tree:
        # A cell's partition is its ID modulo the number of tasks.
        n_tasks = min(n_tasks, len(tops.trees))
        cell_ids = [
            i * n_tasks + root.tree % n_tasks for i, root in enumerate(tops.buds)
        ]
    roots_by_cell = dict(zip(cell_ids, tops.buds))

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranks, bootstrap in read_blocks(batches):
            for samples_by_root in tops.route(values, ranks, bootstrap):
                cells = pa.array(
                    [cell_ids[root_idx] for root_idx in samples_by_root], pa.int32()
                )
                columns = [
                    pack(
                        [
                            *bootstrap_counts,
                            *(
                                feature_ranks.take(indices, mode="wrap")
                                for feature_ranks in ranks
                            ),
                        ]
                    )
                    for indices, bootstrap_counts in samples_by_root.values()
                ]
                yield pa.record_batch({"cell": cells, "columns": columns})

    def grow_subtree(table: pa.Table) -> pa.Table:
        root = roots_by_cell[table["cell"][0].as_py()]
        negatives, positives, *ranks = map(
            np.concatenate, zip(*map(unpack, table["columns"]))
        )
        cell = CellPoints(values, np.stack(ranks))
        bootstrap_counts = np.array([[negatives, positives]])
        subtree = grow_trees(
            cell, bootstrap_counts, np.array([root.key]), limits, root.depth
        )
        return pa.Table.from_pylist(
            [{"tree": root.tree, "node": root.node, **output.of(subtree)}]
        )

    by_cell = deal(
        blocks_df.mapInArrow(route_to_cells, "cell int, columns array<binary>"),
        "cell",
        n_tasks,
    )
    return by_cell.applyInArrow(
        grow_subtree, f"tree bigint, node bigint, {output.schema}"
    )


def _assemble_trees(tops: Tops, subtrees_df: DataFrame) -> DataFrame:
    """Assemble each tree in the partition that holds its subtrees to avoid shuffling their nodes."""
    trees = tops.trees
    subtree_counts = Counter(root.tree for root in tops.buds)

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for tree_id, tree_rows in groupby(rows, itemgetter("tree")):
            subtrees = [
                (row["node"], Trees.from_bytes(row["nodes"])) for row in tree_rows
            ]
            if len(subtrees) != subtree_counts[tree_id]:
                raise RuntimeError(
                    f"The branches of tree {tree_id} did not arrive together"
                )
            nodes = trees[tree_id].grafted(subtrees).to_bytes()
            yield pa.record_batch({"first_tree": [tree_id], "nodes": [nodes]})

    assembled_df = subtrees_df.mapInArrow(assemble_partition, TREES_SCHEMA)
    top_only_trees = [
        (tree_id, top.to_bytes())
        for tree_id, top in enumerate(trees)
        if tree_id not in subtree_counts
    ]
    return (
        assembled_df.union(
            create_local_dataframe(
                assembled_df.sparkSession, top_only_trees, TREES_SCHEMA
            )
        )
        if top_only_trees
        else assembled_df
    )
