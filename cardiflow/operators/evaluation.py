"""Binary classification metrics, computed in one pass for any number of runs, folds or sites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiflow.functions.scores import (
    CONFUSION_COLUMNS,
    METRIC_COLUMNS,
    balanced_accuracy,
    class_metrics,
    confusion_counts,
)
from cardiflow.functions.structs import explode_structs, record
from cardiflow.functions.values import double_literal
from cardiflow.spec import BASELINE_CONTEXT, CLASS_NAMES, SHIFTED_CONTEXT


def filter_evaluable(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Keep rows whose label and prediction are each 0 or 1."""
    return df.filter(F.col(label_col).isin(0, 1) & F.col("prediction").isin(0, 1))


def compute_confusion_matrix(
    df: DataFrame, group_cols: Sequence[str] = (), label_col: str = "label"
) -> DataFrame:
    """Count tn, fp, fn and tp per group of evaluable rows. Supports streaming DataFrames."""
    count_aggs = confusion_counts(F.col(label_col), F.col("prediction"))
    return filter_evaluable(df, label_col).groupBy(*group_cols).agg(*count_aggs)


def with_scores(confusion_df: DataFrame) -> DataFrame:
    """Add n_records, balanced_accuracy, precision, recall and f1_score to confusion counts."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    return confusion_df.withColumns(
        {
            "n_records": tn + fp + fn + tp,
            "balanced_accuracy": balanced_accuracy(tn, fp, fn, tp),
            **class_metrics(tp, fp, fn),
        }
    )


def with_matrix_json(confusion_df: DataFrame) -> DataFrame:
    """Add `matrix_json`, the confusion matrix as the JSON string `[[tn, fp], [fn, tp]]`."""
    return confusion_df.withColumn(
        "matrix_json", F.format_string("[[%d, %d], [%d, %d]]", *CONFUSION_COLUMNS)
    )


def evaluate(
    df: DataFrame, group_cols: Sequence[str] = (), label_col: str = "label"
) -> DataFrame:
    """Compute the confusion matrix and classification metrics per group."""
    return with_scores(compute_confusion_matrix(df, group_cols, label_col))


def build_classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return five rows per matrix: both classes, accuracy, macro average and weighted average."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    neg_metrics = class_metrics(tn, fn, fp)
    pos_metrics = class_metrics(tp, fp, fn)
    n_negative, n_positive = tn + fp, fn + tp
    n_records = n_negative + n_positive

    def average_metrics(
        neg_weight: Column | int, pos_weight: Column | int
    ) -> dict[str, Column]:
        total = neg_weight + pos_weight
        return {
            name: (neg_metrics[name] * neg_weight + pos_metrics[name] * pos_weight)
            / total
            for name in pos_metrics
        }

    accuracy = dict.fromkeys(pos_metrics, double_literal(None)) | {
        "f1_score": (tn + tp) / n_records
    }
    report_rows = [
        record(row_name=CLASS_NAMES[0], **neg_metrics, support=n_negative),
        record(row_name=CLASS_NAMES[1], **pos_metrics, support=n_positive),
        record(row_name="accuracy", **accuracy, support=n_records),
        record(row_name="macro avg", **average_metrics(1, 1), support=n_records),
        record(
            row_name="weighted avg",
            **average_metrics(n_negative, n_positive),
            support=n_records,
        ),
    ]
    return confusion_df.select(*group_cols, explode_structs(report_rows))


def average_fold_scores(
    fold_scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `cv_<metric>_mean`, the unweighted mean of each metric over a group's folds."""
    mean_aggs = (F.avg(name).alias(f"cv_{name}_mean") for name in METRIC_COLUMNS)
    return fold_scores_df.groupBy(*group_cols).agg(
        F.count("*").cast("int").alias("n_folds"), *mean_aggs
    )


def rank_grid_points(
    fold_scores_df: DataFrame, search_cols: Sequence[str]
) -> DataFrame:
    """Rank each search's grid points by mean recall and flag the best, taking the first on ties.

    Means are rounded to 10 decimals for comparison so that summation order cannot break a tie.
    Each window partition holds only one row per grid point of a single search.
    """
    search_window = Window.partitionBy(*search_cols)
    recall_desc = F.round("cv_recall_mean", 10).desc()
    return average_fold_scores(fold_scores_df, [*search_cols, "grid_point"]).select(
        *search_cols,
        "grid_point",
        "n_folds",
        F.col("cv_recall_mean").alias("mean_recall"),
        F.rank().over(search_window.orderBy(recall_desc)).alias("recall_rank"),
        (
            F.row_number().over(search_window.orderBy(recall_desc, "grid_point")) == 1
        ).alias("is_best"),
    )


def mark_best_recall(scores_df: DataFrame, tiebreak_col: str) -> DataFrame:
    """Add `is_best` to a small DataFrame of scores with one row per model.

    The best model has the highest recall, with ties broken by the lowest `tiebreak_col`. Recall
    is used because a false negative (missed disease) costs more than a false positive.
    """
    row_number = F.row_number().over(Window.orderBy(F.desc("recall"), tiebreak_col))
    return scores_df.withColumn("is_best", row_number == 1)


def compute_accuracy_degradation(
    df: DataFrame, group_cols: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Compare balanced accuracy between the baseline and the shifted `context` of each group.

    Groups missing either context are dropped. A `degradation` within floating-point error of
    zero is reported as 0.
    """

    def get_context_metric(context: str, metric: str) -> Column:
        return F.max(F.when(F.col("context") == context, F.col(metric)))

    degradation = F.col("acc_original") - F.col("acc_drift")
    return (
        evaluate(df, [*group_cols, "context"], label_col)
        .groupBy(*group_cols)
        .agg(
            get_context_metric(BASELINE_CONTEXT, "n_records").alias("n_original"),
            get_context_metric(SHIFTED_CONTEXT, "n_records").alias("n_drift"),
            get_context_metric(BASELINE_CONTEXT, "balanced_accuracy").alias(
                "acc_original"
            ),
            get_context_metric(SHIFTED_CONTEXT, "balanced_accuracy").alias("acc_drift"),
        )
        .filter("n_original > 0 AND n_drift > 0")
        .withColumn(
            "degradation",
            F.when(F.abs(degradation) < 1e-12, 0.0).otherwise(degradation),
        )
    )
