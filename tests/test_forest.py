"""Tests for decision trees and the distributed random forest against reference implementations."""

import math

import numpy as np
import pytest
from cardiflow.models.forest import RandomForest, learner, validate_forests, voting
from cardiflow.models.forest.trees import LEAF, Trees
from cardiflow.session import CELL_POINT_LIMIT, configured
from tests.support import column, make_labelled_points

INPUTS = ["x0", "x1", "x2", "x3"]
N_TRAINING = 3000
SMALL_CELLS = {CELL_POINT_LIMIT.setting: "400"}
FOREST = RandomForest(n_trees=15)


@pytest.fixture(scope="module")
def points() -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels with the positive class inside a circle in x0 and x1.

    x2 is noise, x3 is constant, and one point is heavily duplicated to create data skew.
    """
    rng = np.random.default_rng(0)
    x = rng.normal(size=(N_TRAINING + 300, 4)).astype(np.float16).astype(np.float32)
    x[:, 3], x[:1000] = 1.0, (0.0, 0.0, 0.0, 1.0)
    return x, (np.hypot(x[:, 0], x[:, 1]) < 1.2) ^ (rng.random(len(x)) < 0.02)


@pytest.fixture(scope="module")
def sides(spark, points):
    """Return the training and held-out DataFrames."""
    df = make_labelled_points(spark, *points)
    return df.filter(df.record_id < N_TRAINING), df.filter(df.record_id >= N_TRAINING)


@pytest.fixture(scope="module")
def fitted(sides):
    return FOREST.fit(sides[0], INPUTS)


@pytest.fixture(scope="module")
def probabilities(fitted, sides) -> np.ndarray:
    return column(fitted.predict(sides[1], INPUTS), "probability_disease")


def find_leaf(
    trees: Trees, node: int, point: np.ndarray, max_depth=np.inf, min_split=0
) -> int:
    while trees.feature[node] != LEAF:
        if trees.depth[node] >= max_depth or trees.weight[node] < min_split:
            break
        node = trees.left[node] + (point[trees.feature[node]] > trees.threshold[node])
    return node


def get_tree_roots(fitted) -> list[tuple[Trees, int]]:
    tree_batches = (
        Trees.from_bytes(row.nodes) for row in sorted(fitted.trees.collect())
    )
    return [(trees, root) for trees in tree_batches for root in range(trees.n_trees)]


def to_nested_tuple(trees: Trees, node: int) -> tuple:
    """Convert a tree to nested tuples that are independent of node numbering."""
    node_stats = trees.depth[node], trees.weight[node], trees.probability[node]
    if trees.feature[node] == LEAF:
        return (node_stats,)
    children = (to_nested_tuple(trees, trees.left[node] + offset) for offset in (0, 1))
    return (*node_stats, trees.feature[node], trees.threshold[node]), *children


def reference_probabilities(fitted, x: np.ndarray, forest: RandomForest) -> list[float]:
    """Compute each point's mean probability by traversing each tree within `forest.limits`."""
    n_trees, *stop_criteria = forest.limits
    roots = get_tree_roots(fitted)[:n_trees]
    return [
        np.mean(
            [
                float(trees.probability[find_leaf(trees, root, point, *stop_criteria)])
                for trees, root in roots
            ]
        )
        for point in x
    ]


@pytest.mark.parametrize("max_depth", [None, 10, 1])
def test_small_cell_limit_produces_same_distinct_trees(spark, sides, max_depth):
    forest = RandomForest(max_depth=max_depth)
    expected = [
        to_nested_tuple(*root) for root in get_tree_roots(forest.fit(sides[0], INPUTS))
    ]
    with configured(spark, SMALL_CELLS):
        model = forest.fit(sides[0].repartition(3), INPUTS)
    assert [to_nested_tuple(*root) for root in get_tree_roots(model)] == expected
    assert len({root for root, *_ in expected}) == 100


def test_shuffle_size_per_sampled_point_is_bounded(spark, sides, monkeypatch):
    shuffled_dfs, original_deal = {}, learner.deal

    def spy_deal(df, key, n_tasks):
        shuffled_dfs[key] = df
        return original_deal(df, key, n_tasks)

    monkeypatch.setattr(learner, "deal", spy_deal)
    with configured(spark, {CELL_POINT_LIMIT.setting: "1500"}):
        FOREST.fit(sides[0], INPUTS)
    n_points = sides[0].select(INPUTS).distinct().count()
    payload_sizes = [
        len(payload)
        for row in shuffled_dfs["cell"].collect()
        for payload in row["columns"]
    ]
    assert 0 < sum(payload_sizes) < 8 * n_points * FOREST.n_trees


def test_trees_are_assembled_without_shuffling_nodes(spark, sides, fitted, monkeypatch):
    shuffled_cols, original_deal = [], learner.deal

    def spy_deal(df, key, n_tasks):
        shuffled_cols.extend(df.columns)
        return original_deal(df, key, n_tasks)

    monkeypatch.setattr(learner, "deal", spy_deal)
    with configured(spark, SMALL_CELLS):
        model = FOREST.fit(sides[0], INPUTS)
    assert [to_nested_tuple(*root) for root in get_tree_roots(model)] == [
        to_nested_tuple(*root) for root in get_tree_roots(fitted)
    ]
    assert shuffled_cols and "nodes" not in shuffled_cols


def test_max_records_limits_sample_size_per_tree(sides):
    model = RandomForest(n_trees=5, max_records=300).fit(sides[0], INPUTS)
    assert all(200 < trees.weight[root] < 400 for trees, root in get_tree_roots(model))
    assert model.predict(sides[0], INPUTS).count() == N_TRAINING


def test_held_out_accuracy(points, probabilities):
    assert np.mean((probabilities > 0.5) == points[1][N_TRAINING:]) > 0.92


def test_probabilities_match_reference_tree_traversal(points, fitted, probabilities):
    assert probabilities == pytest.approx(
        reference_probabilities(fitted, points[0][N_TRAINING:], FOREST)
    )


def test_small_input_is_scored_without_shuffling_forest(
    fitted, sides, monkeypatch, capsys
):
    monkeypatch.setattr(voting, "lookup_join", lambda df, scored_df, on: scored_df)
    voting.predict_probabilities(
        sides[1], INPUTS, fitted.trees, [FOREST.limits]
    ).explain()
    upstream_plan = capsys.readouterr().out.partition("MapInArrow")[2]
    assert "first_tree" in upstream_plan
    assert "Exchange" not in upstream_plan


def test_blockwise_scoring_gives_same_probabilities(
    spark, fitted, sides, probabilities
):
    with configured(spark, {CELL_POINT_LIMIT.setting: "40"}):
        predictions_df = fitted.predict(sides[1].union(sides[1]), INPUTS)
        assert column(predictions_df, "probability_disease") == pytest.approx(
            probabilities.repeat(2)
        )


def test_blocks_receive_only_reachable_nodes(spark, fitted, sides, monkeypatch):
    nodes_received = spark.sparkContext.accumulator(0)
    sum_votes = voting._sum_votes

    def spy_sum_votes(x, tree_batches, limits):
        tree_batches = list(tree_batches)
        nodes_received.add(sum(len(trees.feature) for _, trees in tree_batches))
        return sum_votes(x, tree_batches, limits)

    expected = column(fitted.predict(sides[0], INPUTS), "probability_disease")
    monkeypatch.setattr(voting, "_sum_votes", spy_sum_votes)
    with configured(spark, {CELL_POINT_LIMIT.setting: "100"}):
        actual = column(fitted.predict(sides[0], INPUTS), "probability_disease")
    n_nodes = sum(
        len(Trees.from_bytes(row.nodes).feature) for row in fitted.trees.collect()
    )
    assert actual == pytest.approx(expected)
    assert n_nodes < nodes_received.value < 10 * n_nodes


def test_copartitioned_points_have_no_null_arrays(spark, fitted, sides):
    features_df = sides[1].select(INPUTS)
    with configured(spark, {CELL_POINT_LIMIT.setting: "100"}):
        actual = voting._copartition_points_and_trees(
            features_df, 300, fitted.trees
        ).toArrow()
    assert (actual["first_tree"].null_count, actual["nodes"].null_count) == (300, 0)


def test_grid_validation_matches_pruned_forest_regardless_of_partitioning(
    points, fitted, sides
):
    grid = [
        FOREST,
        RandomForest(12, 1),
        RandomForest(7, 9, 5),
        RandomForest(15, None, 30),
    ]
    grid_predictions_df = validate_forests(
        grid, sides[0].repartition(7), sides[1], INPUTS
    )
    for actual, forest in zip(
        np.stack(column(grid_predictions_df, "probabilities")).T, grid
    ):
        assert actual == pytest.approx(
            reference_probabilities(fitted, points[0][N_TRAINING:], forest)
        )
        standalone_df = forest.validate(*sides, INPUTS)
        assert actual == pytest.approx(column(standalone_df, "probability_disease"))


def test_informative_features_have_highest_importance(sides):
    x0, x1, noise, constant = FOREST.importances(sides[0], INPUTS)
    assert x0 + x1 + noise == pytest.approx(1)
    assert min(x0, x1) > 3 * noise > constant == 0


def test_importances_are_computed_per_cell_without_shuffling_trees(
    spark, sides, monkeypatch
):
    expected = FOREST.importances(sides[0], INPUTS)
    shuffled_cols = []
    original_deal = learner.deal

    def spy_deal(df, key, n_tasks):
        shuffled_cols.extend(df.columns)
        return original_deal(df, key, n_tasks)

    monkeypatch.setattr(learner, "deal", spy_deal)
    with configured(spark, {CELL_POINT_LIMIT.setting: "1000"}):
        assert FOREST.importances(sides[0], INPUTS) == pytest.approx(
            expected, abs=1e-12
        )
    assert shuffled_cols and "nodes" not in shuffled_cols
