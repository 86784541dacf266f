"""Exact quantiles, moments and outliers of numeric features.

Quantiles are computed from running totals over value counts, so neither skewed values nor
high-cardinality columns concentrate the data in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.values import class_name, percent
from cardiflow.operators.counts import ValueCounts, unpivot_features
from cardiflow.operators.joins import join_feature_stats
from cardiflow.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Prevents floating-point error from pushing a value across a computed IQR bound or bin edge.
TOLERANCE = 1e-9


def summarize(counts: ValueCounts, *extra_aggs: Column) -> DataFrame:
    """Compute exact statistics per distribution; Spark prunes any that are not selected.

    Returns n_records, missing_count, zero_count, n_values, mean, squares (the sum of squared
    deviations), std (sample), min_value, q1, median, q3 and max_value. `extra_aggs` may
    reference `value`, `n` and `distinct_total`, the number of distinct values.
    """
    value, n = F.col("value"), F.col("n")
    is_not_null = value.isNotNull().cast("int")
    weights = {"known": n * is_not_null, "mass": n * value, "distinct": is_not_null}
    cumulative_df = with_running_totals(
        counts.table, counts.keys, "value", weights, counts.max_rows
    )

    n_values = F.max("known_total")
    min_value = F.min(value)
    max_value = F.max(value)
    mean = F.try_divide("mass_total", "known_total")
    deviation = value - mean
    sum_of_squares = F.when(min_value == max_value, 0.0).otherwise(
        F.sum(n * deviation * deviation)
    )
    return cumulative_df.groupBy(*counts.keys).agg(
        F.sum(n).alias("n_records"),
        (F.sum(n) - n_values).alias("missing_count"),
        F.sum(F.when(value == 0, n).otherwise(0)).alias("zero_count"),
        n_values.alias("n_values"),
        F.when(min_value == max_value, min_value).otherwise(F.max(mean)).alias("mean"),
        sum_of_squares.alias("squares"),
        F.sqrt(F.try_divide(sum_of_squares, n_values - 1)).alias("std"),
        min_value.alias("min_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        max_value.alias("max_value"),
        *extra_aggs,
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that interpolates the sorted values at position probability * (n - 1)."""
    value = F.col("value")
    cumulative_count = F.col("known_upto")
    position = probability * (F.col("known_total") - 1)
    lower = F.min(F.when(cumulative_count > F.floor(position), value))
    upper = F.min(F.when(cumulative_count > F.ceil(position), value))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe(counts: ValueCounts) -> DataFrame:
    """Return count, mean, sample standard deviation, min, quartiles and max per distribution."""
    return summarize(counts).select(
        *counts.keys, "n_values", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def with_iqr_bounds(quartiles_df: DataFrame) -> DataFrame:
    """Add `lower_bound` (q1 - 1.5 * IQR) and `upper_bound` (q3 + 1.5 * IQR), Tukey's fences."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = 1.5 * (q3 - q1)
    return quartiles_df.withColumns(
        {"lower_bound": q1 - margin, "upper_bound": q3 + margin}
    )


def is_outlier() -> Column:
    """Return whether `value` is outside the IQR bounds, or null if it is missing."""
    return ~F.col("value").between(
        F.col("lower_bound") - TOLERANCE, F.col("upper_bound") + TOLERANCE
    )


def compute_iqr_stats(
    counts: ValueCounts, summary_df: DataFrame | None = None
) -> DataFrame:
    """Apply the 1.5 * IQR rule per distribution; pass `summary_df` to reuse its quartiles.

    Returns n_values, the quartiles, iqr, both bounds, outlier_count, outlier_ratio_pct (of all
    records, including missing values) and the whiskers, the min and max values within the bounds.
    """
    summary_df = summarize(counts) if summary_df is None else summary_df
    bounds_df = with_iqr_bounds(summary_df.select(*counts.keys, "n_values", *QUARTILES))
    outlier_condition = is_outlier()
    outlier_count = F.sum(F.when(outlier_condition, F.col("n")).otherwise(0))
    inlier_value = F.when(~outlier_condition, F.col("value"))
    return (
        counts.beside(bounds_df)
        .groupBy(*bounds_df.columns)
        .agg(
            outlier_count.alias("outlier_count"),
            percent(outlier_count, F.sum("n")).alias("outlier_ratio_pct"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
        )
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    )


def summarize_outliers(
    counts: ValueCounts, summary_df: DataFrame | None = None
) -> DataFrame:
    """Return the quartiles, IQR bounds, and outlier count and percentage per distribution."""
    iqr_cols = ["q1", "q3", "iqr", "lower_bound", "upper_bound"]
    outlier_cols = ["outlier_count", "outlier_ratio_pct"]
    return compute_iqr_stats(counts, summary_df).select(
        *counts.keys, *iqr_cols, *outlier_cols
    )


def find_outliers(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return values outside their feature's IQR bounds, marked low or high. Scans `df` twice."""
    quartiles_df = summarize(ValueCounts.of(df, features)).select("feature", "q1", "q3")
    side = F.when(F.col("value") < F.col("lower_bound"), "low").otherwise("high")
    return (
        join_feature_stats(
            unpivot_features(df, features, id_cols), with_iqr_bounds(quartiles_df)
        )
        .filter(is_outlier())
        .select(
            *id_cols, "feature", F.col("value").alias("observed"), side.alias("side")
        )
    )


def compute_boxplot_stats(
    counts_by_label: ValueCounts, summary_df: DataFrame | None = None
) -> DataFrame:
    """Compute box plot statistics per feature for each class and for the 'All' cohort.

    If given, `summary_df` must be the summary of `counts_by_label.with_pooled()`.
    """
    cohort = (
        F.when(F.isnull("label"), "All")
        .otherwise(class_name(F.col("label")))
        .alias("cohort")
    )
    stats_df = compute_iqr_stats(counts_by_label.with_pooled(), summary_df).filter(
        "n_values > 0"
    )
    return stats_df.withColumnRenamed("outlier_count", "n_fliers").select(
        "feature",
        cohort,
        "n_values",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_fliers",
    )
