"""Daily streaming reports. Rows are aggregated by event date, however late they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.scores import CONFUSION_COLUMNS
from cardiflow.operators import drift
from cardiflow.operators.counts import ValueCounts, count_values, sum_counts
from cardiflow.operators.evaluation import filter_evaluable, evaluate
from cardiflow.operators.predictions import scoring_context
from cardiflow.operators.ranges import count_range_violations
from cardiflow.session import materialize_and_count
from cardiflow.sources.sinks import overwrite_partitions
from cardiflow.sources.tables import read_if_present, table_path
from cardiflow.spec import HEART_EXAMS, TableSpec
from cardiflow.streaming.arrivals import deduplicate_stream
from cardiflow.streaming.runner import BatchTable, RunningStream, start

_COUNTS_SCHEMA = "request_day date, feature string, value double, n bigint"
_DRIFT_REPORT_SCHEMA = """request_day date, feature string, n_reference bigint, n_current bigint,
    stat double, p_value double, drift boolean"""


def _distinct_requests_with_day(
    requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    requests_with_day = requests.selectExpr(
        "request_id", "date(requested_at) AS request_day", *features
    )
    return deduplicate_stream(requests_with_day, ["request_id"])


def _start_report_stream(
    aggregates: DataFrame, output_dir: str, interval: str | None
) -> RunningStream:
    """Write a small daily streaming aggregate to `report`, partitioned by its first (day) column."""
    spark = aggregates.sparkSession
    path = table_path(output_dir, "report")

    def write_report(report: DataFrame, batch_id: int) -> None:
        overwrite_partitions(report, output_dir, "report", aggregates.columns[0])

    def read_report() -> DataFrame:
        return read_if_present(spark, path, aggregates.schema.toDDL()).select(
            *aggregates.columns
        )

    writer = aggregates.writeStream.outputMode("complete").foreachBatch(write_report)
    return RunningStream(
        [start(spark, writer, f"{output_dir}/checkpoint", interval)], read_report
    )


def start_range_alerts(
    requests: DataFrame,
    output_dir: str,
    interval: str | None = None,
    spec: TableSpec = HEART_EXAMS,
) -> RunningStream:
    """Maintain daily counts of each feature's missing and out-of-range values in `report`."""
    distinct_requests = _distinct_requests_with_day(requests, spec.features)
    alerts = count_range_violations(
        distinct_requests, ["request_day"], spec
    ).selectExpr(
        "request_day",
        "feature",
        "n_rows AS n_requests",
        "n_missing",
        "n_violations",
        "n_violations > 0 AS alert",
    )
    return _start_report_stream(alerts, output_dir, interval)


def start_daily_performance(
    predictions: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Maintain the daily balanced accuracy per model version and context in `report`."""
    labelled = filter_evaluable(predictions, "true_label").select(
        "prediction_id",
        F.col("scored_at").cast("date").alias("scored_day"),
        "model_version",
        scoring_context().alias("context"),
        "prediction",
        "true_label",
    )
    group_cols = ["scored_day", "model_version", "context"]
    metrics = evaluate(
        deduplicate_stream(labelled, ["prediction_id"]), group_cols, "true_label"
    )
    report = metrics.select(*group_cols, *CONFUSION_COLUMNS, "balanced_accuracy")
    return _start_report_stream(report, output_dir, interval)


def start_daily_drift(
    requests: DataFrame,
    training_records: DataFrame,
    output_dir: str,
    interval: str | None = None,
    spec: TableSpec = HEART_EXAMS,
) -> RunningStream:
    """Maintain daily drift tests of `requests` against the static `training_records` in `report`.

    Each micro-batch appends its value counts to a table. Drift is then recomputed from those
    counts for the affected days, and only their report partitions are overwritten. Counts for
    earlier days are skipped by predicate pushdown.
    """
    spark = requests.sparkSession
    path = table_path(output_dir, "report")
    counts = BatchTable(spark, table_path(output_dir, "counts"), _COUNTS_SCHEMA)
    reference = ValueCounts.of(training_records, spec.continuous)

    def update_report(batch: DataFrame, batch_id: int) -> None:
        counts.write(count_values(batch, spec.continuous, ["request_day"]), batch_id)
        affected_days = counts.read_batch(batch_id).select("request_day").distinct()
        [first_day] = affected_days.agg(F.min("request_day")).first()
        recent_counts = counts.read().filter(F.col("request_day") >= F.lit(first_day))
        affected_counts = recent_counts.join(affected_days, "request_day", "left_semi")
        daily_counts, n_rows = materialize_and_count(
            sum_counts(affected_counts, ["request_day"])
        )
        current = ValueCounts(daily_counts, spec.continuous, ("request_day",), n_rows)
        drift_results = drift.judge_drift(
            drift.compare_groups_to_reference(reference, current)
        )
        overwrite_partitions(
            drift.round_for_report(drift_results), output_dir, "report", "request_day"
        )

    def read_report() -> DataFrame:
        report = read_if_present(spark, path, _DRIFT_REPORT_SCHEMA)
        return report.selectExpr("request_day", "* EXCEPT (request_day)")

    writer = _distinct_requests_with_day(
        requests, spec.continuous
    ).writeStream.foreachBatch(update_report)
    return RunningStream(
        [start(spark, writer, f"{output_dir}/checkpoint", interval)], read_report
    )
