"""Histograms and kernel density estimates, on a per-feature grid shared by all groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.operators.counts import ValueCounts
from cardiflow.operators.distributions import TOLERANCE, summarize
from cardiflow.operators.joins import join_feature_stats

_BINS_PER_BANDWIDTH = 256
# The number of bandwidths beyond which a Gaussian kernel underflows to zero.
_KERNEL_CUTOFF = 39


def compute_histograms(counts: ValueCounts, n_bins: int = 50) -> DataFrame:
    """Compute density histograms, including empty bins, normalised to unit area per group."""
    origin = F.col("origin")
    step = F.col("step")
    height = F.col("height")
    bin_index = F.least(
        F.floor((F.col("value") - origin) / step + TOLERANCE), F.lit(n_bins - 1)
    )
    binned_df = (
        join_feature_stats(counts.table, _compute_feature_grids(counts, n_bins))
        .filter("value IS NOT NULL")
        .withColumns({"place": bin_index.cast("int"), "height": F.col("n")})
    )
    return _sum_on_grid(binned_df, [*counts.keys, "origin", "step"], n_bins).select(
        "feature",
        *counts.by,
        F.col("place").alias("bin"),
        (origin + F.col("place") * step).alias("bin_left"),
        height.alias("n_values"),
        (height / (F.col("curve_total") * step)).alias("density"),
    )


def estimate_kernel_densities(
    counts: ValueCounts, n_points: int = 200, summary: DataFrame | None = None
) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth, reusing `summary` if provided.

    Values are grouped into bins 1/256 of a bandwidth wide, each represented by its mean, and each
    bin's kernel is evaluated only at grid points within the cutoff. Every density is then within
    0.3% of the exact value, and the cost no longer grows with the number of distinct values.
    """
    n, value, center, bandwidth = map(F.col, ("n", "value", "center", "bandwidth"))
    origin, step, n_values = map(F.col, ("origin", "step", "n_values"))
    group_cols = [*counts.keys, "n_values", "bandwidth"]
    summary = summarize(counts) if summary is None else summary
    bandwidths_df = summary.withColumn("bandwidth", F.col("std") * n_values**-0.2)
    binned_df = (
        counts.beside(bandwidths_df.filter(bandwidth > 0).select(*group_cols))
        .filter(value.isNotNull())
        .groupBy(
            *group_cols, F.rint(value / bandwidth * _BINS_PER_BANDWIDTH).alias("bin")
        )
        .agg(F.sum(n).alias("weight"), (F.sum(n * value) / F.sum(n)).alias("center"))
    )

    def to_grid_index(position: Column) -> Column:
        index = F.rint((position - origin) / step)
        return F.least(F.greatest(index, F.lit(0)), F.lit(n_points - 1)).cast("int")

    radius = _KERNEL_CUTOFF * bandwidth
    x = origin + F.col("place") * step
    grid_indices = F.sequence(
        to_grid_index(center - radius), to_grid_index(center + radius)
    )
    distance = (x - center) / bandwidth
    kernels_df = (
        join_feature_stats(binned_df, _compute_feature_grids(counts, n_points - 1))
        .withColumn("place", F.explode(grid_indices))
        .withColumn("height", F.col("weight") * F.exp(-distance * distance / 2))
    )
    return _sum_on_grid(kernels_df, [*group_cols, "origin", "step"], n_points).select(
        "feature",
        *counts.by,
        F.col("place").alias("point_no"),
        x.alias("x"),
        (F.col("height") / (n_values * bandwidth * math.sqrt(math.tau))).alias(
            "density"
        ),
    )


def _compute_feature_grids(counts: ValueCounts, n_steps: int) -> DataFrame:
    """Compute the grid origin (minimum over all groups) and step of each non-constant feature."""
    min_value = F.min("value")
    max_value = F.max("value")
    return (
        counts.table.groupBy("feature")
        .agg(
            min_value.alias("origin"), ((max_value - min_value) / n_steps).alias("step")
        )
        .filter("step > 0")
    )


def _sum_on_grid(
    points_df: DataFrame, group_cols: Sequence[str], grid_size: int
) -> DataFrame:
    """Sum `height` per group and grid index (`place`), filling missing indices with 0.

    `collect_list` runs after the sum, when each group has at most `grid_size` rows.
    """
    height_by_index = F.map_from_entries(F.collect_list(F.struct("place", "height")))
    return (
        points_df.groupBy(*group_cols, "place")
        .agg(F.sum("height").alias("height"))
        .groupBy(*group_cols)
        .agg(height_by_index.alias("heights"), F.sum("height").alias("curve_total"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))))
        .withColumn("height", F.expr("coalesce(heights[place], 0)"))
    )
