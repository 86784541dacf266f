"""Feature preparation for trees: inputs are quantised and deduplicated into distinct points."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASS_COUNTS = ("n_healthy", "n_ill")

# Inputs are rounded to this many significant bits, about four digits. That is finer than any
# measurement, and it bounds each feature's cardinality regardless of the record count.
_SIGNIFICANT_BITS = 13


def with_axes(df: DataFrame, inputs: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a quantised column for each input, and return the DataFrame and the new column names."""
    feature_cols = {
        f"_axis{i}": _round_significand(F.col(name)) for i, name in enumerate(inputs)
    }
    return df.withColumns(feature_cols), list(feature_cols)


def training_points(
    df: DataFrame, inputs: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the distinct points with class counts and `point_key`, and the feature column names."""
    quantised_df, feature_cols = with_axes(df, inputs)
    count_exprs = (
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(CLASS_COUNTS)
    )
    return (
        quantised_df.groupBy(*feature_cols)
        .agg(*count_exprs)
        .withColumn("point_key", F.xxhash64(*feature_cols)),
        feature_cols,
    )


def as_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns of an Arrow table as the rows of a matrix."""
    return np.stack([table[name].to_numpy() for name in columns])


def as_arrays(
    points: pa.Table | pa.RecordBatch, feature_cols: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return the feature matrix, keys and class counts for a batch of `training_points` rows."""
    keys = points["point_key"].to_numpy().view(np.uint64)
    return as_matrix(points, feature_cols), keys, as_matrix(points, CLASS_COUNTS)


def _round_significand(value: Column) -> Column:
    """Round a double to `_SIGNIFICANT_BITS` bits by taking the high part of its Veltkamp split."""
    scaled = value * (2.0 ** (53 - _SIGNIFICANT_BITS) + 1)
    return (scaled - (scaled - value)).cast("float")
