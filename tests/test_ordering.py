"""Tests for running totals, row numbering and splitting skewed groups across partitions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiflow.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    bucket_large_groups,
)
from cardiflow.session import GROUP_ROW_LIMIT, configured, create_local_dataframe


@pytest.mark.usefixtures("any_limits")
def test_running_totals_match_python_reference(spark):
    rng = np.random.default_rng(0)
    keys = rng.choice(np.array(["hot", "hot", "hot", "cold", None]), 300).tolist()
    order_values = [None, *np.sort(rng.normal(size=299)).tolist()]
    weights = rng.integers(-5, 9, 300).tolist()
    df = create_local_dataframe(
        spark, zip(keys, order_values, weights), "key string, at double, weight int"
    )

    group_totals, running_totals = Counter(), {}
    for key, order_value, weight in zip(keys, order_values, weights):
        group_totals[key] += weight
        running_totals[order_value] = group_totals[key]
    actual = with_running_totals(df, ["key"], "at", {"sum": df.weight}).collect()
    assert {row.at: row.sum_upto for row in actual} == running_totals
    assert [row.sum_total for row in actual] == [
        group_totals[row.key] for row in actual
    ]
    assert len(actual) == 300


@pytest.mark.usefixtures("any_limits")
def test_row_numbers_order_strings_by_code_point(spark):
    words = [
        f"{prefix}{number}"
        for prefix in ("a", "B", " ", "é", '"')
        for number in range(12)
    ]
    df = create_local_dataframe(spark, ([word] for word in words), "word string")
    numbered_df = with_row_numbers(df, [], "word", "place")
    assert dict(numbered_df.collect()) == {
        word: row_number for row_number, word in enumerate(sorted(words), 1)
    }


def test_only_groups_over_limit_are_bucketed(spark):
    df = spark.range(1000).selectExpr("id", "id % 100 AS key")
    assert bucket_large_groups(df, ["key"], "id", limit=10) is None
    assert bucket_large_groups(df, ["key"], "id", limit=9) is not None
    assert bucket_large_groups(df.filter("false"), [], "id", limit=10) is None


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    settings = {
        GROUP_ROW_LIMIT.setting: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        numbered_df = with_row_numbers(df, ["key"], "id", "place")
        hot_key_rows = (
            numbered_df.withColumn("task", F.spark_partition_id())
            .filter("key = -1")
            .collect()
        )
    assert all(row.place == row.id // 3 + 1 for row in hot_key_rows)
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 4
    )
