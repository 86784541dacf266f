"""Tests for classification metrics, experiment tracking, prediction audits and outcome merges."""

from datetime import datetime

import pytest

from cardiflow.functions.scores import METRIC_COLUMNS
from cardiflow.jobs.labels import merge_outcomes
from cardiflow.operators import evaluation, predictions, tracking
from cardiflow.session import create_local_dataframe
from tests.support import NAN, collect_by_key, table

MATRIX_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint"


@pytest.mark.parametrize(
    ("matrix", "expected"),
    [
        ((60, 22, 14, 88), (0.7972, 0.8000, 0.8627, 0.8302)),
        ((59, 23, 13, 89), (0.7960, 0.7946, 0.8725, 0.8318)),
        ((62, 20, 19, 83), (0.7849, 0.8058, 0.8137, 0.8098)),
        ((60, 22, 18, 84), (0.7776, 0.7925, 0.8235, 0.8077)),
        ((3, 1, 0, 0), (0.75, 0, 0, 0)),
        ((5, 0, 5, 0), (0.5, 0, 0, 0)),
        ((0, 0, 1, 1), (0.5, 1, 0.5, 0.6667)),
    ],
)
def test_metrics_for_known_confusion_matrices(spark, matrix, expected):
    metrics_df = evaluation.with_scores(
        create_local_dataframe(spark, [matrix], MATRIX_SCHEMA)
    ).select(*METRIC_COLUMNS)
    assert metrics_df.first() == pytest.approx(expected, abs=5e-5)


def test_classification_report_has_per_class_and_average_metrics(spark):
    report_df = evaluation.build_classification_report(
        create_local_dataframe(spark, [(6, 2, 0, 2)], MATRIX_SCHEMA), []
    )
    assert {row[0]: row[1:] for row in report_df.collect()} == {
        "No Disease": pytest.approx((1, 0.75, 6 / 7, 8)),
        "Disease": pytest.approx((0.5, 1, 2 / 3, 2)),
        "accuracy": (None, None, 0.8, 10),
        "macro avg": pytest.approx((0.75, 0.875, 16 / 21, 10)),
        "weighted avg": pytest.approx((0.9, 0.8, 86 / 105, 10)),
    }


def test_tied_grid_points_share_rank_and_first_is_marked_best(spark):
    true_positives = {0: (1, 1, 1), 1: (3, 2, 1), 2: (1, 2, 3)}
    folds = [
        (1, point, 5, 5, 10 - tp, tp)
        for point, per_fold in true_positives.items()
        for tp in per_fold
    ]
    matrices_df = create_local_dataframe(
        spark, folds, f"search int, grid_point int, {MATRIX_SCHEMA}"
    )
    ranked_df = evaluation.rank_grid_points(
        evaluation.with_scores(matrices_df), ["search"]
    )
    actual = sorted(ranked_df.select("grid_point", "recall_rank", "is_best").collect())
    assert actual == [(0, 3, False), (1, 1, True), (2, 1, False)]


def test_best_run_uses_latest_metric_even_if_null_and_breaks_ties_by_earliest_run(
    spark,
):
    entries = [
        ("slow", "tag", "model_family", None),
        ("quick", "metric", "recall", 0.8),
        ("withdrawn", "metric", "recall", 0.99),
        ("slow", "metric", "recall", 0.1),
        ("withdrawn", "metric", "recall", NAN),
        ("slow", "metric", "recall", 0.8),
    ]
    columns = ("entry_id", "round_id", "run_name", "kind", "item", "value_num")
    rows = (
        dict(zip(columns, (entry_id, 1, *entry)))
        for entry_id, entry in enumerate(entries)
    )
    [best_run] = tracking.get_best_runs(table(spark, "run_records", rows)).collect()
    assert (best_run.run_name, best_run.recall, best_run.n_candidates) == (
        "slow",
        0.8,
        2,
    )


def test_prediction_audit_counts_each_violation_type_separately(spark):
    outputs = [
        (1, 0.3, 0.7001),
        (1, 0.6, 0.4),
        (-1, 0.5, 0.5),
        (1, 0.0, 1.2),
        (0, 0.5, NAN),
    ]
    columns = ("prediction", "probability_no_disease", "probability_disease")
    rows = [
        {"prediction_id": i, "model_version": "ab"[i > 1], **dict(zip(columns, output))}
        for i, output in enumerate(outputs)
    ]
    audit_df = predictions.audit_predictions(table(spark, "predictions", rows * 2))
    assert sorted(audit_df.collect()) == [
        ("a", 2, 0, 0, 0, 1, True),
        ("b", 3, 1, 2, 2, 0, False),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_merge_outcomes_is_order_independent_and_idempotent(spark, tmp_path, order):
    def make_outcome(outcome_id, request_id, day, target):
        columns = ("outcome_id", "request_id", "confirmed_at", "target")
        return dict(
            zip(columns, (outcome_id, request_id, datetime(2025, 2, day), target))
        )

    batches = [
        [
            make_outcome(1, 10, 1, 0),
            make_outcome(2, 20, 1, 3),
            make_outcome(3, 30, 5, 0),
            make_outcome(4, 99, 1, 1),
        ],
        [
            make_outcome(5, 10, 1, 2),
            make_outcome(6, 20, 2, None),
            make_outcome(7, 30, 4, 1),
        ],
    ]
    prediction_rows = [
        {"prediction_id": i, "request_id": 10 * i, "true_label": label}
        for i, label in enumerate([0, 0, None, None], 1)
    ]
    for batch_index in order:
        batch_df = table(spark, "outcomes", batches[batch_index])
        merged_df = merge_outcomes(
            table(spark, "predictions", prediction_rows * 2), batch_df, tmp_path
        )
    actual = collect_by_key(merged_df, "prediction_id")
    assert {key: (row.true_label, row.label_origin) for key, row in actual.items()} == {
        1: (1, "outcome"),
        2: (0, "log"),
        3: (0, "outcome"),
        4: (None, "none"),
    }


def test_incremental_merge_overwrites_only_affected_partitions(spark, tmp_path):
    def merge(n_predictions, *outcome_ids):
        prediction_rows = (
            {"prediction_id": n, "request_id": n << 20} for n in range(n_predictions)
        )
        outcome_rows = (
            {"outcome_id": n, "request_id": n % 3 << 20, "target": n % 2}
            for n in outcome_ids
        )
        dfs = table(spark, "predictions", prediction_rows), table(
            spark, "outcomes", outcome_rows
        )
        rows = merge_outcomes(*dfs, tmp_path).orderBy("prediction_id").collect()
        return [row.true_label for row in rows], set(
            tmp_path.glob("*.parquet/*/*.parquet")
        )

    labels, files_before = merge(3, 0, 1)
    assert labels == [0, 1, None]
    labels, files_after = merge(4, 4)
    assert labels == [0, 0, None, None]
    assert {path.parent.name for path in files_before ^ files_after} == {
        "request_range=1",
        "request_range=3",
    }
    assert merge(4, 0, 1, 4)[0] == merge(4)[0] == labels
    assert spark.read.parquet(f"{tmp_path}/delivered_outcomes.parquet").count() == 3
