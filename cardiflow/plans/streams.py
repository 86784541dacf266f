"""Streaming queries that process all available input and return the output table.

When rerun with the same `output_dir`, a query resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from cardiflow.models.store import load_model
from cardiflow.plans.inputs import load_records, saved_models_path
from cardiflow.session import new_scratch_path
from cardiflow.sources.tables import read_table, stream_table
from cardiflow.streaming import daily
from cardiflow.streaming.ingest import ingest_site_lines
from cardiflow.streaming.log_series import start_log_series
from cardiflow.streaming.outcomes import match_outcomes
from cardiflow.streaming.scoring import score_requests


def stream_ingest_site_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated records from the site files and quarantine malformed lines."""
    lines = stream_table(spark, data_dir, "site_lines")
    sites = read_table(spark, data_dir, "sites")
    return ingest_site_lines(
        lines, sites, output_dir or new_scratch_path(spark, "stream")
    ).result()


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming request once with the deployed model, flagging out-of-range values."""
    model = load_model(spark, saved_models_path(data_dir))
    requests = stream_table(spark, data_dir, "requests")
    return score_requests(
        requests, model, output_dir or new_scratch_path(spark, "stream")
    ).result()


def stream_range_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing and out-of-range values in the request stream per day and feature."""
    requests = stream_table(spark, data_dir, "requests")
    return daily.start_range_alerts(
        requests, output_dir or new_scratch_path(spark, "stream")
    ).result()


def stream_daily_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily balanced accuracy per model version and context from labelled predictions."""
    predictions = stream_table(spark, data_dir, "predictions")
    return daily.start_daily_performance(
        predictions, output_dir or new_scratch_path(spark, "stream")
    ).result()


def stream_daily_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each day of the request stream for drift against the training records."""
    requests = stream_table(spark, data_dir, "requests")
    training_records = load_records(spark, data_dir)
    return daily.start_daily_drift(
        requests, training_records, output_dir or new_scratch_path(spark, "stream")
    ).result()


def stream_log_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit the balanced accuracy of each labelled log entry as soon as the entry is complete."""
    # Files written together may hold a log's lines in any order, so read them in one micro-batch.
    lines = stream_table(spark, data_dir, "log_lines", files_per_batch=None)
    return start_log_series(
        lines, output_dir or new_scratch_path(spark, "stream")
    ).result()


def stream_match_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join live predictions to diagnoses confirmed within 30 days of the prediction."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("predictions", "outcomes")
    )
    return match_outcomes(
        *streams, output_dir or new_scratch_path(spark, "stream")
    ).result()
