"""Approximate distributions from mergeable quantile sketches, for tables too large to sort.

The sketches (Greenwald and Khanna, 2001) are built on the map side and have a guaranteed rank
error: an estimate of quantile p has a rank within `rank_error * n` of `p * n`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.structs import explode_structs, record
from cardiflow.operators.cleaning import nullify_non_finite
from cardiflow.operators.counts import unpivot_features
from cardiflow.operators.distributions import QUARTILES, is_outlier, with_iqr_bounds
from cardiflow.operators.drift import largest_gaps, tag_samples
from cardiflow.operators.joins import join_feature_stats
from cardiflow.session import materialize


def _sketch_quantiles(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return exact count, min, max and approximate `quantiles` per group and non-empty feature."""
    probabilities_literal = F.lit(list(probabilities))
    accuracy = math.ceil(1 / rank_error)
    feature_stats = (
        record(
            feature=name,
            n_values=F.count(name),
            min_value=F.min(name),
            quantiles=F.percentile_approx(name, probabilities_literal, accuracy),
            max_value=F.max(name),
        )
        for name in features
    )
    sketches_df = (
        nullify_non_finite(df, features)
        .groupBy(*group_cols)
        .agg(explode_structs(feature_stats))
    )
    return sketches_df.filter("n_values > 0")


def approx_quartiles(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    rank_error: float = 0.005,
) -> DataFrame:
    """Return exact count, min, max and approximate quartiles per group and non-empty feature."""
    quartiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    sketches_df = _sketch_quantiles(
        df, features, group_cols, list(QUARTILES.values()), rank_error
    )
    return sketches_df.select(
        *group_cols, "feature", "n_values", "min_value", *quartiles, "max_value"
    )


def approx_outliers(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute IQR bounds from approximate quartiles, and the exact count of values outside them.

    Scans `df` twice. The bounds are materialized between scans because sketches are
    non-deterministic and could change if recomputed on a task retry.
    """
    quartiles_df = approx_quartiles(df, features, rank_error=rank_error)
    bounds_df = materialize(
        with_iqr_bounds(quartiles_df.select("feature", "n_values", "q1", "q3"))
    )
    return (
        join_feature_stats(unpivot_features(df, features), bounds_df)
        .groupBy(*bounds_df.columns)
        .agg(F.count_if(is_outlier()).alias("outlier_count"))
    )


def approx_ks_distances(
    reference_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    max_error: float = 0.004,
) -> DataFrame:
    """Estimate Kolmogorov-Smirnov distances to within `max_error` in one pass over each sample.

    Each sample is approximated by k evenly spaced quantiles. Their empirical CDF is at most e
    above and 1/k + e below the sample's, where e is the rank error, so the distance between two
    such CDFs has an error of at most 1/k + 2e.
    """
    n_quantiles = math.ceil(2 / max_error)
    probabilities = [step / n_quantiles for step in range(1, n_quantiles + 1)]
    samples_df = tag_samples(reference_df, current_df, features)
    sketches_df = materialize(
        _sketch_quantiles(
            samples_df, features, ["is_current"], probabilities, max_error / 4
        )
    )
    distances_df = largest_gaps(sketches_df.withColumn("value", F.explode("quantiles")))
    is_current = F.col("is_current")
    n_values = F.col("n_values")
    sample_sizes_df = sketches_df.groupBy("feature").agg(
        F.sum(F.when(~is_current, n_values)).alias("n_reference"),
        F.sum(F.when(is_current, n_values)).alias("n_current"),
    )
    estimates_df = distances_df.select(
        "feature", "stat", F.lit(max_error).alias("error_bound")
    )
    return join_feature_stats(sample_sizes_df, estimates_df)
