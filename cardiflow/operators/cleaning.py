"""Clean, deduplicate and label raw records and feeds for use in models and reports."""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.values import binary_label, finite_or_null
from cardiflow.spec import HEART_EXAMS, TableSpec


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinities in `columns` with null, so missing values are always null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def deduplicate_records(df: DataFrame, spec: TableSpec = HEART_EXAMS) -> DataFrame:
    """Deduplicate records, keeping the lowest `record_id` and the row count as `n_copies`.

    Duplicates match on source and every raw field, including missing values. Fields that no model
    uses are still part of the deduplication key, so drop them only after this step.
    """
    return (
        nullify_non_finite(df, spec.fields)
        .groupBy("source", *spec.fields)
        .agg(F.min("record_id").alias("record_id"), F.count("*").alias("n_copies"))
    )


def with_label(
    df: DataFrame,
    spec: TableSpec = HEART_EXAMS,
    undiagnosed: Literal["healthy", "drop"] = "healthy",
) -> DataFrame:
    """Add the binary `label`. Records without a diagnosis count as healthy or are dropped."""
    if undiagnosed not in ("healthy", "drop"):
        raise ValueError(
            f"undiagnosed must be 'healthy' or 'drop', not {undiagnosed!r}"
        )
    diagnosis = finite_or_null(spec.target)
    if undiagnosed == "drop":
        df = df.filter(diagnosis.isNotNull())
    return df.withColumn("label", binary_label(diagnosis))


def clean_records(
    df: DataFrame,
    spec: TableSpec = HEART_EXAMS,
    undiagnosed: Literal["healthy", "drop"] = "healthy",
) -> DataFrame:
    """Return deduplicated, labelled records with record_id, source, the features and label."""
    labelled_df = with_label(deduplicate_records(df, spec), spec, undiagnosed)
    return labelled_df.select("record_id", "source", *spec.features, "label")


def count_duplicates_by_source(deduplicated_df: DataFrame) -> DataFrame:
    """Summarise `deduplicate_records` output per source: rows before and after, and max copies."""
    return deduplicated_df.groupBy("source").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.sum(F.col("n_copies") - 1).alias("n_dropped"),
        F.max("n_copies").alias("max_copies"),
    )


def deduplicate_feed(
    feed_df: DataFrame, key: str, columns: Iterable[Column | str]
) -> DataFrame:
    """Select `key` and `columns` and deduplicate, assuming rows with the same key are identical.

    Comparing whole rows, rather than picking one per key, keeps the aggregation hash-based even
    when there are string columns.
    """
    return feed_df.select(key, *columns).distinct()


def deduplicate_requests(
    requests_df: DataFrame,
    features: Iterable[str] = HEART_EXAMS.features,
    extra_cols: Iterable[Column | str] = (),
) -> DataFrame:
    """Return deduplicated requests with request_id, `extra_cols` and the cleaned `features`."""
    cleaned_cols = [finite_or_null(name).alias(name) for name in features]
    return deduplicate_feed(requests_df, "request_id", [*extra_cols, *cleaned_cols])


def require_features(df: DataFrame, spec: TableSpec = HEART_EXAMS) -> None:
    """Fail fast with a `ValueError` listing every feature column missing from `df`."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in spec.features if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"The input lacks these features: {', '.join(missing_cols)}")
