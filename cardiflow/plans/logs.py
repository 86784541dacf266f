"""Queries that write and parse the plain-text prediction logs."""

from pyspark.sql import DataFrame, SparkSession

from cardiflow.functions.values import finite_or_null
from cardiflow.jobs.monitor import write_series
from cardiflow.session import materialize, new_scratch_path
from cardiflow.sources import log_writer, prediction_log
from cardiflow.sources.sinks import write_table
from cardiflow.sources.tables import read_table, table_path


def _log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_log.read_logs(spark, [table_path(data_dir, "log_lines")])


def write_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each scoring call to the text log, skipping rows without finite probabilities."""
    valid_df = read_table(spark, data_dir, "predictions").filter(
        finite_or_null("probability_no_disease").isNotNull()
        & finite_or_null("probability_disease").isNotNull()
    )
    log_fragments = materialize(
        log_writer.format_pieces(valid_df, ["batch_id"], "prediction_id")
    )
    log_writer.append_calls(
        log_fragments, f"{output_dir or new_scratch_path(spark, 'log')}/log"
    )
    return log_writer.join_pieces(log_fragments).selectExpr(
        "first_id AS first_prediction_id", "block"
    )


def parse_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log entries into typed rows, flagging those that cannot be evaluated with a reason."""
    return prediction_log.parse_log(_log_lines(spark, data_dir)).drop("probabilities")


def log_prediction_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the logs into a table with one row per prediction."""
    predictions = prediction_log.prediction_rows(
        prediction_log.parse_log(_log_lines(spark, data_dir))
    )
    return write_table(
        predictions, output_dir or new_scratch_path(spark, "log"), "logged_predictions"
    )


def performance_series_from_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a time series of balanced accuracy per labelled log entry."""
    series = write_series(
        _log_lines(spark, data_dir), output_dir or new_scratch_path(spark, "series")
    )
    return series.drop("n_predictions")
