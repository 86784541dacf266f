"""Queries that evaluate past training runs from validation predictions and experiment tracking."""

from pyspark.sql import DataFrame, SparkSession

from cardiflow.functions.scores import METRIC_COLUMNS
from cardiflow.operators import evaluation, tracking
from cardiflow.operators.tracking import RUN_KEY
from cardiflow.session import materialize, new_scratch_path
from cardiflow.sources.run_log import write_confusion_matrices
from cardiflow.sources.sinks import write_table
from cardiflow.sources.tables import read_table


def _holdout_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "eval_predictions")
    return evaluation.compute_confusion_matrix(
        predictions.filter("fold IS NULL AND grid_point IS NULL"), RUN_KEY
    )


def _fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "eval_predictions")
    return evaluation.evaluate(
        predictions.filter("fold IS NOT NULL"), [*RUN_KEY, "grid_point", "fold"]
    )


def confusion_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's hold-out confusion matrix and write it as JSON."""
    matrices = materialize(_holdout_matrices(spark, data_dir))
    write_confusion_matrices(
        matrices, RUN_KEY, output_dir or new_scratch_path(spark, "matrices")
    )
    return evaluation.with_matrix_json(matrices)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's balanced accuracy, precision, recall and F1 on its hold-out set."""
    scores = evaluation.with_scores(_holdout_matrices(spark, data_dir))
    return scores.select(*RUN_KEY, "n_records", *METRIC_COLUMNS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class hold-out metrics, accuracy, and macro and weighted averages."""
    return evaluation.build_classification_report(
        _holdout_matrices(spark, data_dir), RUN_KEY
    )


def cv_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each untuned run's scores over its cross-validation folds."""
    return evaluation.average_fold_scores(
        _fold_scores(spark, data_dir).filter("grid_point IS NULL"), RUN_KEY
    )


def grid_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tuning run's grid points by mean cross-validated recall."""
    grid_scores = _fold_scores(spark, data_dir).filter("grid_point IS NOT NULL")
    return evaluation.rank_grid_points(grid_scores, RUN_KEY)


def record_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert recomputed hold-out metrics into the tracked metrics and write the merged table."""
    run_records = read_table(spark, data_dir, "run_records")
    merged_df = tracking.upsert_metrics(run_records, holdout_metrics(spark, data_dir))
    return write_table(
        merged_df, output_dir or new_scratch_path(spark, "metrics"), "run_metrics"
    )


def run_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tracked run with its model family, params and scores."""
    return tracking.compare_runs(read_table(spark, data_dir, "run_records"))


def best_run_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest hold-out recall in each training round."""
    return tracking.get_best_runs(read_table(spark, data_dir, "run_records"))
