"""Tests for column expressions: parsing, formatting, numeric cleaning, sampling and statistics."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiflow.functions import draws, scores, structs, text, values
from cardiflow.session import create_local_dataframe
from tests.support import INF, NAN


def evaluate_column_function(spark, function, inputs, dtype="string"):
    """Load `inputs` into a column named x, apply `function` and collect the results."""
    df = create_local_dataframe(spark, ([value] for value in inputs), f"x {dtype}")
    return [row[0] for row in df.select(function(df.x)).collect()]


def assert_maps(spark, function, expected, dtype="string"):
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, expected, dtype)))
        == expected
    )


def test_struct_preserves_literal_values(spark):
    special_chars = "it's a \\ '' -- \n 100% ${env:HOME}"
    struct = structs.record(
        text=special_chars, number=0.1 + 0.2, nothing=values.double_literal(None)
    )
    assert spark.range(1).select(structs.explode_structs([struct])).first() == (
        special_chars,
        0.1 + 0.2,
        None,
    )


def test_non_finite_values_become_null_and_negative_zero_is_normalised(spark):
    numbers = [NAN, INF, -INF, None, 1.5, -0.0]
    cleaned = evaluate_column_function(
        spark, lambda _: values.finite_or_null("x"), numbers, "double"
    )
    assert cleaned == [None, None, None, None, 1.5, 0.0]
    assert math.copysign(1, cleaned[-1]) == 1


def test_percentages_round_half_to_even(spark):
    assert_maps(
        spark,
        lambda x: values.percent(x, F.lit(800)),
        {1: 0.12, 3: 0.38, 800: 100},
        "int",
    )
    assert_maps(spark, lambda x: values.percent(x, x), {0: None}, "int")


def test_integer_lists_are_parsed_strictly(spark):
    valid = {"[]": [], "[0, 1,1 ]": [0, 1, 1], "[-3, 999999999]": [-3, 999999999]}
    invalid = [
        "[01]",
        "[1,]",
        "[1, 0",
        "[1.0]",
        "[1234567890]",
        "(1, 0)",
        "[1]\n",
        "",
        "[+1]",
    ]
    assert_maps(spark, text.read_integer_list, valid | dict.fromkeys(invalid))


def test_long_list_is_parsed_without_truncation(spark):
    long_list = str([0, 1] * 200_000)
    assert evaluate_column_function(
        spark, lambda x: F.size(text.read_integer_list(x)), [long_list]
    ) == [400_000]


def test_pair_lists_are_parsed_strictly(spark):
    valid = {"[[0.25, 0.75],[1.0,0.0]]": [[0.25, 0.75], [1.0, 0.0]], "[]": []}
    invalid = [
        "[[1, 0]]",
        "[[.5, .5]]",
        "[[0.5]]",
        "[[0.1, 0.2, 0.7]]",
        "[[1e-05, 1.0]]",
    ]
    assert_maps(spark, text.read_pair_list, valid | dict.fromkeys(invalid))


def test_timestamps_require_valid_date_and_exact_format(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025-02-29 10:00:00",
        "2025-1-6 10:00:00",
        "2025-01-06T10:00:00",
        "2025-01-06",
    ]
    assert_maps(spark, text.read_time, valid | dict.fromkeys(invalid))


def test_probabilities_are_formatted_without_exponent_or_trailing_zeros(spark):
    expected = {
        1.0: "1.0",
        0.0001: "0.0001",
        0.00004: "0.0",
        0.25: "0.25",
        10.0: "10.0",
    }
    assert_maps(spark, text.write_probability, expected, "double")


def test_array_balanced_accuracy_averages_over_true_classes(spark):
    def compute_accuracy(pair):
        return scores.array_balanced_accuracy(pair[0], pair[1])

    label_pairs = [[[0, 0, 1, 3], [0, 1, 1, 0]], [[1, 1], [1, 0]], [[2], [2]]]
    assert evaluate_column_function(
        spark, compute_accuracy, label_pairs, "array<array<int>>"
    ) == [0.5, 0.5, 1.0]


def test_samples_are_standard_normal_and_depend_only_on_key_and_seed(spark):
    def sample_normal(n_partitions, seed):
        ids_df = spark.range(20_000, numPartitions=n_partitions)
        return ids_df.select(draws.normal(seed, "id")).toArrow().column(0).to_numpy()

    samples = sample_normal(1, 42)
    assert (samples.mean(), samples.std()) == pytest.approx((0, 1), abs=0.03)
    assert np.mean(np.abs(samples) < 1.96) == pytest.approx(0.95, abs=0.01)
    assert (sample_normal(7, 42) == samples).all()
    assert abs(np.corrcoef(sample_normal(1, 43), samples)[0, 1]) < 0.03
