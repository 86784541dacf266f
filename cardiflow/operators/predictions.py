"""Reports on the prediction table, and joins to diagnoses that are confirmed later.

The prediction and outcome feeds may redeliver rows; duplicates are counted only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.values import any_of, binary_label, finite_or_null
from cardiflow.operators.cleaning import deduplicate_feed
from cardiflow.operators.evaluation import filter_evaluable, evaluate
from cardiflow.operators.joins import lookup_join
from cardiflow.operators.ordering import with_row_numbers
from cardiflow.session import materialize
from cardiflow.spec import LIVE_CONTEXT

SCORING_CALL_KEY = ("batch_id", "scored_at", "model_version", "context")
REQUEST_RANGE = "request_range"

# These two values define the partition layout, so they must not change for existing tables.
_RANGE_BITS = 20
_N_RANGES = 4096

# Allowed deviation from 1 for the sum of two probabilities, each rounded to 4 decimals.
_SUM_TOLERANCE = 1.5e-4


def scoring_context() -> Column:
    """Return the prediction's context, defaulting to the live context when null."""
    return F.coalesce("context", F.lit(LIVE_CONTEXT))


def filter_live_predictions(predictions_df: DataFrame) -> DataFrame:
    """Keep predictions for real patients, excluding those made for model validation."""
    return predictions_df.filter(scoring_context() == LIVE_CONTEXT)


def with_request_range(df: DataFrame) -> DataFrame:
    """Add the `request_range` partition column, grouping about a million consecutive request IDs.

    IDs increase over time, so a day's rows touch few partitions. The partition ID wraps around
    at `_N_RANGES`, which bounds the partition count regardless of how IDs are distributed.
    """
    partition_id = F.pmod(F.shiftright("request_id", _RANGE_BITS), _N_RANGES)
    return df.withColumn(REQUEST_RANGE, partition_id)


def collect_request_ranges(df: DataFrame) -> list[int]:
    """Collect the distinct `request_range` partition values to the driver."""
    return [
        partition_id
        for (partition_id,) in df.select(REQUEST_RANGE).distinct().collect()
    ]


def class_count_aggregates() -> list[Column]:
    """Return aggregates for the total and per-class prediction counts."""
    return [
        F.count("*").alias("n_patients"),
        F.count_if(F.col("prediction") == 0).alias("n_no_disease"),
        F.count_if(F.col("prediction") == 1).alias("n_disease"),
    ]


def build_patient_report(predictions_df: DataFrame) -> DataFrame:
    """Build the clinician report: patient number within the call, finding and disease risk (%)."""
    columns = [*SCORING_CALL_KEY, "prediction", "probability_disease"]
    patients_df = materialize(
        deduplicate_feed(predictions_df, "prediction_id", columns)
    )
    finding = F.when(F.col("prediction") == 1, "Heart Disease").otherwise(
        "No Heart Disease"
    )
    return with_row_numbers(
        patients_df, SCORING_CALL_KEY, "prediction_id", "patient_no"
    ).select(
        "prediction_id",
        "batch_id",
        "patient_no",
        finding.alias("finding"),
        (100 * finite_or_null("probability_disease")).alias("disease_pct"),
    )


def count_predictions_by_call(predictions_df: DataFrame) -> DataFrame:
    """Count the patients in each scoring call, in total and per predicted class."""
    return (
        deduplicate_feed(
            predictions_df, "prediction_id", [*SCORING_CALL_KEY, "prediction"]
        )
        .groupBy(*SCORING_CALL_KEY)
        .agg(
            F.min("prediction_id").alias("first_prediction_id"),
            *class_count_aggregates(),
        )
        .select(
            "first_prediction_id",
            *SCORING_CALL_KEY,
            "n_patients",
            "n_no_disease",
            "n_disease",
        )
    )


def compute_accuracy_by_call(predictions_df: DataFrame) -> DataFrame:
    """Compute the balanced accuracy of each scoring call over its labelled predictions."""
    columns = [*SCORING_CALL_KEY, "prediction", "true_label"]
    labelled_df = deduplicate_feed(
        filter_evaluable(predictions_df, "true_label"), "prediction_id", columns
    )
    scores_df = evaluate(labelled_df, SCORING_CALL_KEY, "true_label")
    return scores_df.select(
        *SCORING_CALL_KEY, F.col("n_records").alias("n_labelled"), "balanced_accuracy"
    )


def audit_predictions(predictions_df: DataFrame) -> DataFrame:
    """Count invalid predictions per model version; `passed` is true if there are none.

    Spark orders NaN above every number, so NaN fails both the range and sum checks. A predicted
    class that disagrees with its probability is counted but does not fail the audit, because a
    support vector classifier predicts from its margin.
    """
    prediction = F.col("prediction")
    p_no_disease = F.col("probability_no_disease")
    p_disease = F.col("probability_disease")
    failure_conditions = {
        "bad_class": ~prediction.isin(0, 1),
        "out_of_range": ~p_no_disease.between(0, 1) | ~p_disease.between(0, 1),
        "bad_sum": F.abs(p_no_disease + p_disease - 1) > _SUM_TOLERANCE,
    }
    is_mismatch = ((prediction == 1) & (p_disease < 0.5)) | (
        (prediction == 0) & (p_disease > 0.5)
    )
    checks = failure_conditions | {"disagree": is_mismatch & ~F.isnan(p_disease)}
    flags = [condition.alias(name) for name, condition in checks.items()]
    return (
        deduplicate_feed(predictions_df, "prediction_id", ["model_version", *flags])
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n_predictions"),
            *(F.count_if(name).alias(f"n_{name}") for name in checks),
            (F.count_if(any_of(map(F.col, failure_conditions))) == 0).alias("passed"),
        )
    )


def get_latest_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the latest confirmed outcome per request, breaking ties by highest `outcome_id`.

    Aggregating with max makes the result independent of duplicates and delivery order.
    """
    latest = F.max(F.struct("confirmed_at", "outcome_id", "target")).alias("latest")
    return (
        outcomes_df.groupBy("request_id").agg(latest).select("request_id", "latest.*")
    )


def get_confirmed_labels(outcomes_df: DataFrame) -> DataFrame:
    """Return `confirmed_label` for each request whose latest outcome has a non-null target."""
    return (
        get_latest_outcomes(outcomes_df)
        .filter("target IS NOT NULL")
        .select("request_id", binary_label(F.col("target")).alias("confirmed_label"))
    )


def label_predictions(predictions_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Deduplicate predictions and override logged labels with any confirmed diagnoses.

    `label_origin` records the source of `true_label`: 'outcome', 'log' or 'none'.
    """
    confirmed_label = F.col("confirmed_label")
    logged_label = F.col("true_label")
    origin = F.when(confirmed_label.isNotNull(), "outcome").when(
        logged_label.isNotNull(), "log"
    )
    joined_df = lookup_join(
        predictions_df.distinct(),
        get_confirmed_labels(outcomes_df),
        ["request_id"],
        "left",
    )
    return joined_df.withColumns(
        {
            "true_label": F.coalesce(confirmed_label, logged_label),
            "label_origin": origin.otherwise("none"),
        }
    ).select(*predictions_df.columns, "label_origin")


def evaluate_sites(
    predictions_df: DataFrame, requests_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Evaluate live predictions against confirmed diagnoses per source and model version.

    The two tables with one row per request are joined first, so the predictions, which may be
    skewed on `request_id`, go through only one join.
    """
    sources_df = deduplicate_feed(requests_df, "request_id", ["source"])
    labels_df = get_confirmed_labels(outcomes_df).join(sources_df, "request_id", "left")
    columns = ["request_id", "model_version", "prediction"]
    live_df = deduplicate_feed(
        filter_live_predictions(predictions_df), "prediction_id", columns
    )
    labelled_df = lookup_join(live_df, labels_df, ["request_id"])
    return evaluate(labelled_df, ["source", "model_version"], "confirmed_label")
