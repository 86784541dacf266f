"""Merge late-arriving confirmed diagnoses and their corrections into the prediction table.

Store layout, partitioned by `request_range`:

    delivered_outcomes.parquet    history of outcomes that were their request's latest on arrival
    labelled_predictions.parquet  predictions joined with their latest outcomes
    merged_ranges/                prediction count per range as of its last write
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.operators.predictions import (
    REQUEST_RANGE,
    label_predictions,
    get_latest_outcomes,
    collect_request_ranges,
    with_request_range,
)
from cardiflow.session import materialize
from cardiflow.sources.sinks import (
    latest_version_path,
    overwrite_partitions,
    write_version,
)
from cardiflow.sources.tables import read_if_present, read_partitions, table_path

_LABELLED_TABLE = "labelled_predictions"


def merge_outcomes(
    predictions: DataFrame, outcome_batch: DataFrame, store_dir: str
) -> DataFrame:
    """Merge a batch of outcomes into the store and return the updated labelled predictions.

    Only partitions with incoming outcomes or new predictions are joined and overwritten; for the
    rest, only the request ids are counted. Batches can arrive in any order, and the merge is
    idempotent, even when retried after an interruption.
    """
    spark = predictions.sparkSession
    ranges_path = f"{store_dir}/merged_ranges"
    predictions = with_request_range(predictions)
    incoming = materialize(with_request_range(get_latest_outcomes(outcome_batch)))
    range_stats = materialize(
        predictions.groupBy(REQUEST_RANGE).agg(
            F.count("*").alias("n_rows"),
            F.min("request_id").alias("first_id"),
            F.max("request_id").alias("last_id"),
        )
    )
    snapshot_path = latest_version_path(spark, ranges_path)
    changed = (
        range_stats.subtract(spark.read.parquet(snapshot_path))
        if snapshot_path
        else range_stats
    )
    affected_ranges = {
        *collect_request_ranges(incoming),
        *collect_request_ranges(changed),
    }

    outcomes = _append_newer_outcomes(
        incoming, table_path(store_dir, "delivered_outcomes"), affected_ranges
    )
    is_affected = F.col(REQUEST_RANGE).isin(affected_ranges)
    min_id, max_id = (
        range_stats.filter(is_affected).agg(F.min("first_id"), F.max("last_id")).first()
    )
    affected_predictions = predictions.filter(
        is_affected & F.col("request_id").between(min_id, max_id)
    )
    labelled = label_predictions(affected_predictions, outcomes)
    overwrite_partitions(labelled, store_dir, _LABELLED_TABLE, REQUEST_RANGE)
    write_version(range_stats, ranges_path)
    stored = read_if_present(
        spark, table_path(store_dir, _LABELLED_TABLE), labelled.schema.toDDL()
    )
    return stored.drop(REQUEST_RANGE)


def _append_newer_outcomes(
    incoming: DataFrame, path: str, ranges: Collection[int]
) -> DataFrame:
    """Append outcomes newer than the stored ones and return the latest per request in `ranges`."""
    spark = incoming.sparkSession
    schema = incoming.schema.toDDL()
    existing = read_partitions(spark, path, schema, REQUEST_RANGE, ranges)
    latest = materialize(
        with_request_range(get_latest_outcomes(existing.unionByName(incoming)))
    )
    new_outcomes = latest.join(existing, ["request_id", "outcome_id"], "anti")
    new_outcomes.hint("rebalance", REQUEST_RANGE).write.parquet(
        path, "append", REQUEST_RANGE
    )
    return latest
