"""Weekly monitoring report: feature drift in live requests and accuracy on confirmed diagnoses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.scores import confusion_counts
from cardiflow.models.screening import ScreeningModel
from cardiflow.operators import drift
from cardiflow.operators.cleaning import deduplicate_requests
from cardiflow.operators.counts import ValueCounts
from cardiflow.operators.evaluation import with_scores
from cardiflow.operators.predictions import get_confirmed_labels
from cardiflow.session import run_concurrently, materialize
from cardiflow.sources.sinks import overwrite_partitions
from cardiflow.spec import HEART_EXAMS, TableSpec


def build_weekly_report(
    records: DataFrame,
    requests: DataFrame,
    outcomes: DataFrame,
    model: ScreeningModel,
    report_dir: str,
    spec: TableSpec = HEART_EXAMS,
) -> DataFrame:
    """Compute weekly drift from the training records and accuracy on confirmed diagnoses.

    Overwrites only the partitions of the `weekly` table for the weeks present in `requests`.
    """
    week_start = F.date_sub(
        F.col("requested_at").cast("date"), F.weekday("requested_at")
    )
    weekly_requests = deduplicate_requests(
        requests, spec.features, [week_start.alias("week_start")]
    )

    def count_values_by_week() -> tuple[DataFrame, ValueCounts]:
        unique_requests = materialize(weekly_requests)
        return unique_requests, ValueCounts.of(
            unique_requests, spec.continuous, ["week_start"]
        )

    reference, (unique_requests, current) = run_concurrently(
        records.sparkSession,
        [partial(ValueCounts.of, records, spec.continuous), count_values_by_week],
    )
    weekly_metrics = _weekly_accuracy(model.transform(unique_requests), outcomes)
    report = materialize(
        weekly_metrics.join(
            _weekly_drift(reference, current), "week_start", "left"
        ).select(
            "week_start",
            "n_requests",
            "max_stat",
            F.coalesce("drifted", F.array()).alias("drifted_features"),
            F.col("n_records").alias("n_labelled"),
            "balanced_accuracy",
        )
    )
    overwrite_partitions(report, report_dir, "weekly", "week_start")
    return report


def _weekly_drift(reference: ValueCounts, current: ValueCounts) -> DataFrame:
    """Return each week's maximum drift statistic and its `drifted` features in feature order."""
    drifted_features = F.collect_list(F.when(F.col("drift"), F.col("feature")))
    ordered_features = F.array_intersect(
        F.lit(list(current.features)), drifted_features
    )
    return (
        drift.judge_drift(drift.compare_groups_to_reference(reference, current))
        .groupBy("week_start")
        .agg(F.max("stat").alias("max_stat"), ordered_features.alias("drifted"))
    )


def _weekly_accuracy(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each week's total request count and metrics on requests with a confirmed diagnosis."""
    counts = confusion_counts(F.col("confirmed_label"), F.col("prediction"))
    return with_scores(
        predictions.join(get_confirmed_labels(outcomes), "request_id", "left")
        .groupBy("week_start")
        .agg(F.count("*").alias("n_requests"), *counts)
    )
