"""Shared fixtures for the Spark session, sample data and size limits."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from cardiflow.models.logistic import LinearClassifier
from cardiflow.models.preprocessing import FeatureEncoding, PreprocessorModel
from cardiflow.models.screening import ScreeningModel
from cardiflow.session import (
    BROADCAST_ROW_LIMIT,
    CELL_POINT_LIMIT,
    CHECKPOINT_DIR,
    GROUP_ROW_LIMIT,
    LOG_LINE_LIMIT,
    build_session,
    configured,
)

pytest.register_assert_rewrite("tests.support")

TIGHT_LIMITS = {
    GROUP_ROW_LIMIT.setting: "20",
    LOG_LINE_LIMIT.setting: "20",
    CELL_POINT_LIMIT.setting: "600",
    BROADCAST_ROW_LIMIT.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone far from UTC to catch time-zone-dependent results."""
    session = build_session(
        "cardiflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables' sf0.001", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def chol_model() -> ScreeningModel:
    """Return a model that predicts disease for cholesterol above 250, imputing nulls as 200."""
    preprocessor = PreprocessorModel(
        [FeatureEncoding("chol", fill=200.0, center=250.0, spread=50.0)]
    )
    return ScreeningModel(preprocessor, LinearClassifier(weights=(1.0,), intercept=0.0))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the limits so a few dozen rows exercise the code paths for large groups and lookups."""
    with configured(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["usual_limits", "tight_limits"])
def any_limits(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test against both the small-data and large-data code paths."""
    with configured(spark, TIGHT_LIMITS if request.param == "tight_limits" else {}):
        yield
