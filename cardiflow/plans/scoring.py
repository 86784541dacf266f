"""Queries that score data with the saved models and report on the predictions."""

from pyspark.sql import DataFrame, SparkSession

from cardiflow.functions.scores import CONFUSION_COLUMNS, METRIC_COLUMNS
from cardiflow.jobs.labels import merge_outcomes
from cardiflow.jobs.score import intake_report, run_scoring, score_lines
from cardiflow.models.screening import (
    RESULT_COLUMNS,
    predict_with_models,
    with_result_columns,
)
from cardiflow.models.store import load_model, load_models
from cardiflow.operators import evaluation, predictions
from cardiflow.plans.inputs import load_requests, load_records, saved_models_path
from cardiflow.session import new_scratch_path
from cardiflow.sources.tables import read_table, table_path
from cardiflow.sources.uploads import read_uploads


def _score_requests(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    models = load_models(spark, saved_models_path(data_dir), family=family)
    required_features = sorted(
        {feature for model in models for feature in model.features}
    )
    scored_df = with_result_columns(
        predict_with_models(load_requests(spark, data_dir, required_features), models)
    )
    return scored_df.select("model_version", "request_id", *RESULT_COLUMNS)


def score_requests_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming request with each saved logistic regression model."""
    return _score_requests(spark, data_dir, "logistic")


def score_requests_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming request with each saved support vector classifier."""
    return _score_requests(spark, data_dir, "svc")


def score_requests_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming request with each saved random forest."""
    return _score_requests(spark, data_dir, "forest")


def score_uploaded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and score uploads with the deployed model, log each call and write the results."""
    target_dir = output_dir or new_scratch_path(spark, "scores")
    uploads_path = table_path(data_dir, "uploads")
    return run_scoring(
        spark,
        uploads_path,
        saved_models_path(data_dir),
        f"{target_dir}/log",
        target_dir,
    ).results


def upload_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's rejection reason or, if accepted, its range warning and class counts."""
    uploads = read_uploads(spark, table_path(data_dir, "uploads"))
    model = load_model(spark, saved_models_path(data_dir))
    return intake_report(uploads.headers, score_lines(uploads.lines, model))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the cleaned records and flag the best by recall."""
    models = load_models(spark, saved_models_path(data_dir))
    model_key = ["model_version", "family"]
    scores = evaluation.evaluate(
        predict_with_models(load_records(spark, data_dir), models), model_key
    )
    return evaluation.mark_best_recall(
        scores.select(*model_key, *CONFUSION_COLUMNS, *METRIC_COLUMNS), "model_version"
    )


def patient_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged predictions as clinician report lines, numbered within each scoring call."""
    return predictions.build_patient_report(read_table(spark, data_dir, "predictions"))


def prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients in each scoring call by predicted class."""
    return predictions.count_predictions_by_call(
        read_table(spark, data_dir, "predictions")
    )


def prediction_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit logged predictions for invalid classes or probabilities, per model version."""
    return predictions.audit_predictions(read_table(spark, data_dir, "predictions"))


def merge_outcome_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the predictions merged with confirmed diagnoses; return each label and its origin."""
    labelled_df = merge_outcomes(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "outcomes"),
        output_dir or new_scratch_path(spark, "labels"),
    )
    return labelled_df.select(
        "prediction_id", "request_id", "true_label", "label_origin"
    )
