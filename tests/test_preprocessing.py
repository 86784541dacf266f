"""Tests for imputation, scaling and categorical encoding."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from cardiflow import TableSpec
from cardiflow.models.preprocessing import Preprocessor
from cardiflow.models.store import load_preprocessor, save_preprocessor
from cardiflow.operators.encoding import Codebook
from cardiflow.session import create_local_dataframe
from cardiflow.sources.tables import double_schema
from tests.support import INF, NAN, column

SPEC = TableSpec(
    fields=("level", "constant", "absent", "code", "target"),
    continuous=("level", "constant", "absent"),
    categorical=("code",),
)
SCHEMA = f"record_id bigint, fold int, {double_schema(SPEC.features)}"
IMPUTED_LEVELS = np.array([190.0, 260.0, 245.0, 230.0, 900.0, 245.0])


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1, 0, 190.0, 0.1, None, 10.0),
        (2, 0, 260.0, 0.1, NAN, 10.0),
        (3, 0, None, 0.1, None, -9.0),
        (4, 1, 230.0, None, None, 2.0),
        (5, 1, 900.0, 0.1, None, 2.0),
        (6, 1, INF, 0.1, None, None),
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(
    scope="module", params=[256, 2], ids=["codes_inline", "codes_in_a_table"]
)
def fitted(request, training):
    return Preprocessor(SPEC, max_inline_categories=request.param).fit(training)


def test_continuous_features_are_median_imputed_then_standardized(fitted, training):
    transformed_df = fitted.transform(training)
    expected = (IMPUTED_LEVELS - IMPUTED_LEVELS.mean()) / IMPUTED_LEVELS.std()
    assert column(transformed_df, "level") == pytest.approx(expected)
    assert (column(transformed_df, "constant") == 0).all()
    assert np.isnan(column(transformed_df, "absent")).all()


def test_categories_are_indexed_in_numeric_order_and_imputed_with_smallest_mode(
    fitted, training
):
    assert column(fitted.transform(training), "code").tolist() == [2, 2, 0, 1, 1, 1]


def test_loaded_preprocessor_applies_training_statistics_to_new_rows(
    spark, fitted, tmp_path
):
    save_preprocessor(spark, fitted, tmp_path)
    loaded = load_preprocessor(spark, tmp_path)
    new_df = create_local_dataframe(spark, [(9, 0, NAN, 1.1, 5.0, 3.0)], SCHEMA)
    expected_level = (245 - IMPUTED_LEVELS.mean()) / IMPUTED_LEVELS.std()
    assert loaded.transform(new_df).first()[2:] == pytest.approx(
        (expected_level, 1.0, None, -1)
    )
    assert loaded.impute(new_df).first()[2:] == (245.0, 1.1, 5.0, 3.0, 1)


def test_fit_per_fold_excludes_held_out_rows(training):
    first, second = Preprocessor(SPEC).fit_per_fold(training, n_folds=2)
    assert (first.inputs[0].fill, first.inputs[-1].categories) == (565, (2,))
    assert (second.inputs[0].fill, second.inputs[-1].categories) == (225, (-9, 10))


def test_preprocessor_works_as_mllib_pipeline_stage(training):
    transformed_df = (
        Pipeline(stages=[Preprocessor(SPEC)]).fit(training).transform(training)
    )
    assert column(transformed_df, "level").std() == pytest.approx(1)


def test_string_categories_are_ordered_by_code_point(spark):
    def make_words_df(*values):
        return create_local_dataframe(spark, zip(values), "word string")

    codebook = Codebook.fit(
        make_words_df("b", "B", " b", "é", "é", "b", None), F.col("word")
    )
    encoded_df = codebook.encode(
        make_words_df(" b", "B", "é", None, "b "), F.col("word"), "code"
    )
    assert dict(encoded_df.collect()) == {" b": 0, "B": 1, "é": 3, None: 2, "b ": -1}
