"""Queries that prepare data for models: fitted preprocessing and stratified splits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.jobs.features import build_features, write_split
from cardiflow.models.preprocessing import (
    Preprocessor,
    count_values_outside_folds,
    compute_preprocessor_state,
)
from cardiflow.operators import splits
from cardiflow.operators.counts import ValueCounts
from cardiflow.operators.encoding import Codebook
from cardiflow.operators.profiling import find_unseen_categories
from cardiflow.plans.inputs import load_requests, load_records, load_training_records
from cardiflow.session import run_concurrently, materialize, new_scratch_path
from cardiflow.sources.tables import read_table
from cardiflow.spec import HEART_EXAMS


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_records(spark, data_dir).select("record_id", "label"))


def fit_preprocessor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation values, scaling parameters and category lists on the cleaned records."""
    state = compute_preprocessor_state(
        ValueCounts.of(load_records(spark, data_dir), HEART_EXAMS.features)
    )
    return state.select("feature", "kind", "fill", "center", "spread", "categories")


def fold_preprocessor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor state for each fold on the records in the other folds."""
    records_with_folds = splits.folds_in_turn(load_training_records(spark, data_dir))
    state = compute_preprocessor_state(count_values_outside_folds(records_with_folds))
    return state.select(
        "fold", "feature", "n_train", "fill", "center", "spread", "n_categories"
    )


def fit_transform_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model-ready feature table, validating and saving the fitted state."""
    state_path = f"{output_dir or new_scratch_path(spark, 'features')}/preprocessor"
    return build_features(load_training_records(spark, data_dir), state_path)


def impute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in incoming requests using statistics from the training records."""
    return (
        Preprocessor()
        .fit(load_records(spark, data_dir))
        .impute(load_requests(spark, data_dir))
    )


def transform_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and encode requests with a preprocessor fitted on the training records."""
    return (
        Preprocessor()
        .fit(load_records(spark, data_dir))
        .transform(load_requests(spark, data_dir))
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category codes in incoming requests that are absent from the training data."""
    exams = read_table(spark, data_dir, "exams")
    requests = read_table(spark, data_dir, "requests")
    return find_unseen_categories(exams, requests, HEART_EXAMS.categorical)


def encode_many_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode a string column and a high-cardinality column, fitting on pre-1997 orders."""
    orders = read_table(spark, data_dir, "orders").selectExpr(
        "*", "coalesce(o_orderdate < '1997-01-01', false) AS is_train"
    )
    column_map = {"o_custkey": "custkey_code", "o_orderpriority": "priority_code"}
    fit_actions = (
        partial(Codebook.fit, orders.filter("is_train"), F.col(input_col))
        for input_col in column_map
    )
    for (input_col, output_col), codebook in zip(
        column_map.items(), run_concurrently(spark, fit_actions)
    ):
        orders = codebook.encode(orders, F.col(input_col), output_col)
    return orders.select("o_orderkey", "is_train", *column_map.values())


def stratified_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a reproducible, stratified 80/20 split and save it for training and monitoring."""
    split = splits.holdout(_load_labels(spark, data_dir))
    return write_split(split, output_dir or new_scratch_path(spark, "split"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to five reproducible, shuffled, stratified folds of equal size."""
    return splits.folds(_load_labels(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and class balance of each subset of the 80/20 split."""
    return splits.summarize_split(splits.holdout(_load_labels(spark, data_dir)))
