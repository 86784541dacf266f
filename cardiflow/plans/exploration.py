"""Exploratory data analysis queries: profiles, class balance, distributions and outliers."""

from pyspark.sql import DataFrame, SparkSession

from cardiflow.jobs.explore import run_exploration
from cardiflow.operators import densities, distributions, profiling, sketches
from cardiflow.operators.cleaning import with_label
from cardiflow.operators.counts import ValueCounts
from cardiflow.operators.distributions import QUARTILES
from cardiflow.plans.inputs import LINE_ITEM_AMOUNTS, load_requests, load_records
from cardiflow.session import materialize, new_scratch_path
from cardiflow.sources.tables import read_table
from cardiflow.spec import HEART_EXAMS

CONTINUOUS = HEART_EXAMS.continuous


def _continuous_counts(spark: SparkSession, data_dir: str, *by: str) -> ValueCounts:
    return ValueCounts.of(load_records(spark, data_dir), CONTINUOUS, by)


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables and return an overview with one row per feature."""
    return run_exploration(
        spark, data_dir, output_dir or new_scratch_path(spark, "exploration")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each raw exam column."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "exams").drop("record_id")
    )


def source_target_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw exam count and the proportions of healthy and ill patients per source."""
    return profiling.compute_class_distribution_by_source(
        with_label(read_table(spark, data_dir, "exams"))
    )


def target_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw diagnosis grade, including missing values."""
    return profiling.sorted_value_counts(
        read_table(spark, data_dir, "exams"), HEART_EXAMS.target
    )


def class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the cleaned records as percentages."""
    return profiling.compute_class_distribution(load_records(spark, data_dir))


def describe_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each continuous feature."""
    return distributions.describe(_continuous_counts(spark, data_dir))


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each continuous feature's fences and outliers using the 1.5 * IQR rule."""
    return distributions.summarize_outliers(_continuous_counts(spark, data_dir))


def outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every outlier with its record ID and source for review."""
    id_columns = ["record_id", "source"]
    records = materialize(
        load_records(spark, data_dir).select(*id_columns, *CONTINUOUS)
    )
    outliers = distributions.find_outliers(records, CONTINUOUS, id_columns)
    return outliers.select("record_id", "feature", "source", "observed", "side")


def category_counts_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned records by category code and label for each categorical feature."""
    return profiling.count_categories(
        load_records(spark, data_dir), HEART_EXAMS.categorical
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the continuous features and the label."""
    return profiling.compute_correlations(
        load_records(spark, data_dir), [*CONTINUOUS, "label"]
    )


def site_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile continuous features by source to find nulls, sentinel zeros and unusual values."""
    return distributions.summarize(
        _continuous_counts(spark, data_dir, "source")
    ).select(
        "source",
        "feature",
        "n_records",
        "missing_count",
        "zero_count",
        "mean",
        *QUARTILES
    )


def histogram_density_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin density histogram of each continuous feature per label."""
    return densities.compute_histograms(_continuous_counts(spark, data_dir, "label"))


def kde_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each continuous feature per label."""
    return densities.estimate_kernel_densities(
        _continuous_counts(spark, data_dir, "label")
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each continuous feature, per class and overall."""
    return distributions.compute_boxplot_stats(
        _continuous_counts(spark, data_dir, "label")
    )


def iqr_outliers_dense_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and outlier counts for high-cardinality amount columns."""
    amount_counts = ValueCounts.of(
        read_table(spark, data_dir, "lineitem"), LINE_ITEM_AMOUNTS
    )
    event_counts = ValueCounts.of(read_table(spark, data_dir, "events"), ["value"])
    return distributions.compute_iqr_stats(
        amount_counts.union(event_counts)
    ).selectExpr("feature AS column_name", "n_values", *QUARTILES, "outlier_count")


def approx_site_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each continuous feature's quartiles per source in one pass over the raw exams."""
    return sketches.approx_quartiles(
        read_table(spark, data_dir, "exams"), CONTINUOUS, ["source"]
    )


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in incoming requests using IQR fences from approximate quartiles."""
    return sketches.approx_outliers(
        materialize(load_requests(spark, data_dir, CONTINUOUS)), CONTINUOUS
    )
