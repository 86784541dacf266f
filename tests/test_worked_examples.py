"""Tests for queries on small synthetic tables, with hand-calculated expected results."""

from datetime import datetime

import pytest

from cardiflow.models.logistic import LinearClassifier
from cardiflow.models.screening import ScreeningModel
from cardiflow.models.store import save_model
from cardiflow.plans import exploration
from cardiflow.sources.sinks import latest_version_path
from tests.support import NAN, append_table_file, make_exam, table

DAY_1 = datetime(2025, 2, 1)
DAY_2 = datetime(2025, 2, 2)
BASELINE = "baseline_validation"
SHIFTED = "drift_validation"

TABLES = {
    "exams": (
        "record_id chol target",
        [
            (1, 200, 0),
            (2, 230, 0),
            (3, 240, 2),
            (4, 260, 1),
            (5, 500, None),
            (6, 200, 0),
        ],
    ),
    "requests": (
        "request_id batch_id source requested_at cp",
        [
            *[(1, 1, "north", DAY_1, 9)] * 2,
            (2, 1, "north", DAY_1, 9),
            (3, 2, None, DAY_2, 9),
            (4, 2, "north", DAY_2, NAN),
        ],
    ),
    "outcomes": (
        "outcome_id request_id confirmed_at target",
        [(1, 1, DAY_2, 3), (2, 1, DAY_1, 0), (3, 2, DAY_1, 1), (4, 3, DAY_1, 0)],
    ),
    "predictions": (
        "prediction_id request_id context prediction probability_disease true_label",
        [
            *[(30, 1, None, 1, 0.75, None)] * 2,
            (10, 2, None, 0, 0.25, None),
            (20, 3, None, 0, NAN, None),
            (40, 4, None, -1, 0.5, None),
            (51, 1, BASELINE, 1, 1.0, 1),
            (52, 2, BASELINE, 0, 0.0, 1),
            (53, 3, BASELINE, 0, 0.0, 0),
            (61, 1, SHIFTED, 1, 1.0, 1),
            (62, 3, SHIFTED, 1, 1.0, 0),
        ],
    ),
    "eval_predictions": (
        "eval_id fold label prediction",
        [
            (1, None, 1, 1),
            (2, None, 1, 0),
            (3, None, 0, 0),
            (4, None, 0, None),
            (5, 0, 0, 1),
        ],
    ),
    "run_records": (
        "entry_id kind item value_num",
        [
            (1, "metric", "recall", 0.9),
            (2, "metric", "auc", 0.6),
            (3, "metric", "auc", 0.7),
        ],
    ),
}
DEFAULT_FIELDS = make_exam(
    batch_id=1, scored_at=DAY_1, model_version="0.9", round_id=1, run_name="SVC"
)


@pytest.fixture(scope="module")
def folder(spark, chol_model, tmp_path_factory):
    """Create a data directory with TABLES, the cholesterol model and an always-positive model."""
    base_dir = tmp_path_factory.mktemp("worked")
    for table_name, (columns, rows) in TABLES.items():
        records = (DEFAULT_FIELDS | dict(zip(columns.split(), row)) for row in rows)
        append_table_file(base_dir, table_name, table(spark, table_name, records))
    always_positive_model = ScreeningModel(
        chol_model.preprocessor, LinearClassifier((0.0,), 1.0), "2.0"
    )
    for model in (chol_model, always_positive_model):
        save_model(spark, model, base_dir / "store")
        saved_model_df = spark.read.parquet(
            latest_version_path(spark, base_dir / "store" / "model")
        )
        append_table_file(base_dir, "saved_models", saved_model_df)
    return base_dir


def assert_rows(actual_df, expected):
    assert sorted(map(list, actual_df.collect()), key=repr) == [
        [pytest.approx(value) if isinstance(value, float) else value for value in row]
        for row in sorted(expected, key=repr)
    ]


def test_boxplot_stats(spark, folder):
    expected = [
        ("chol", "All", 5, 230.0, 240.0, 260.0, 200.0, 260.0, 1),
        ("chol", "Disease", 2, 245.0, 250.0, 255.0, 240.0, 260.0, 0),
        ("chol", "No Disease", 3, 215.0, 230.0, 365.0, 200.0, 500.0, 0),
    ]
    assert_rows(
        exploration.boxplot_stats(spark, folder).filter("feature = 'chol'"), expected
    )
