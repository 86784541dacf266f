"""Views of the experiment tracker, an append-only table of tags, params, metrics and artifacts.

A run is identified by `run_name` and `round_id`, where a round is one training execution. Logging
an item again overwrites its previous value, even if the new value is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.scores import METRIC_COLUMNS
from cardiflow.functions.values import finite_or_null

RUN_KEY = ("round_id", "run_name")


def get_latest_items(entries_df: DataFrame) -> DataFrame:
    """Return the latest value and first entry ID for each item of each run."""
    return entries_df.groupBy(*RUN_KEY, "kind", "item").agg(
        F.max_by("value_text", "entry_id").alias("value_text"),
        F.max_by(finite_or_null("value_num"), "entry_id").alias("value_num"),
        F.min("entry_id").alias("first_entry_id"),
    )


def _item_aggregate(kind: str, item: str) -> Column:
    """Build an aggregate that pivots one of a run's latest items into a column named after it."""
    value = F.col("value_num" if kind == "metric" else "value_text")
    return F.max(
        F.when((F.col("kind") == kind) & (F.col("item") == item), value)
    ).alias(item)


def compare_runs(entries_df: DataFrame) -> DataFrame:
    """Return one row per run with its model family, params, metrics and confusion matrix."""
    is_param = (F.col("kind") == "param") & F.col("value_text").isNotNull()
    params = F.sort_array(
        F.collect_list(F.when(is_param, F.struct("item", "value_text")))
    )
    formatted_params = F.transform(
        params, lambda param: F.concat_ws("=", param.item, param.value_text)
    )
    return (
        get_latest_items(entries_df)
        .groupBy(*RUN_KEY)
        .agg(
            _item_aggregate("tag", "model_family"),
            _item_aggregate("tag", "tuned").eqNullSafe("True").alias("tuned"),
            formatted_params.alias("params"),
            *(
                _item_aggregate("metric", name)
                for name in (*METRIC_COLUMNS, "cv_recall_mean")
            ),
            _item_aggregate("artifact", "confusion_matrix"),
        )
    )


def get_best_runs(entries_df: DataFrame) -> DataFrame:
    """Return the run with the highest recall per `round_id`, breaking ties by earliest start."""
    metric_aggs = (_item_aggregate("metric", name) for name in METRIC_COLUMNS)
    best_run = F.min_by(
        F.struct("run_name", *METRIC_COLUMNS), F.struct(-F.col("recall"), "start")
    )
    return (
        get_latest_items(entries_df)
        .groupBy(*RUN_KEY)
        .agg(F.min("first_entry_id").alias("start"), *metric_aggs)
        .filter("recall IS NOT NULL")
        .groupBy("round_id")
        .agg(F.count("*").cast("int").alias("n_candidates"), best_run.alias("best"))
        .select("round_id", "n_candidates", "best.*")
    )


def upsert_metrics(entries_df: DataFrame, run_scores_df: DataFrame) -> DataFrame:
    """Return the tracker's latest metrics with `run_scores_df` upserted into them.

    `change_kind` records whether a metric was 'inserted', 'updated' or 'kept'.
    """
    updates_df = run_scores_df.unpivot(
        list(RUN_KEY), list(METRIC_COLUMNS), "item", "fresh_value"
    )
    value = F.coalesce(
        F.max("fresh_value"), F.max_by(finite_or_null("value_num"), "entry_id")
    )
    change_kind = (
        F.when(F.count("entry_id") == 0, "inserted")
        .when(F.count("fresh_value") == 0, "kept")
        .otherwise("updated")
    )
    return (
        entries_df.filter("kind = 'metric'")
        .unionByName(updates_df, allowMissingColumns=True)
        .groupBy(*RUN_KEY, "item")
        .agg(value.alias("metric_value"), change_kind.alias("change_kind"))
    )
