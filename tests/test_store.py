"""Tests for saving and loading models of every family."""

import numpy as np
import pytest
from cardiflow.models.store import load_model, load_models, save_model
from tests.support import column

NODE_FIELDS = (
    "tree",
    "node",
    "input_no",
    "threshold",
    "left_node",
    "right_node",
    "probability",
)
STUMP = [
    (0, 7, None, None, None, None, 0.9),
    (0, 0, 0, 0.0, 3, 7, None),
    (0, 3, None, None, None, None, 0.2),
]


def test_load_raises_on_missing_directory_version_or_family(
    spark, chol_model, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path)
    save_model(spark, chol_model, tmp_path)
    with pytest.raises(FileNotFoundError, match="9.9"):
        load_model(spark, tmp_path, "9.9")
    with pytest.raises(FileNotFoundError, match="svc"):
        load_models(spark, tmp_path, family="svc")
