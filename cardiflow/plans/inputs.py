"""Loaders for the cleaned inputs shared across queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cardiflow.operators.cleaning import clean_records, deduplicate_requests
from cardiflow.session import materialize
from cardiflow.sources.tables import read_table, table_path
from cardiflow.spec import HEART_EXAMS

LINE_ITEM_AMOUNTS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated, labelled exams: record_id, source, the features and label."""
    return clean_records(read_table(spark, data_dir, "exams"))


def load_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned records without `source`, materialized for repeated passes in training."""
    return materialize(load_records(spark, data_dir).drop("source"))


def load_requests(
    spark: SparkSession,
    data_dir: str,
    features: Iterable[str] = HEART_EXAMS.features,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Load the deduplicated requests: request_id, the `keep` columns and the given features."""
    return deduplicate_requests(read_table(spark, data_dir, "requests"), features, keep)


def saved_models_path(data_dir: str) -> str:
    """Return the path of the `saved_models` table."""
    return table_path(data_dir, "saved_models")
