"""Streaming join of live predictions with confirmed diagnoses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.values import binary_label
from cardiflow.operators.predictions import (
    REQUEST_RANGE,
    filter_live_predictions,
    collect_request_ranges,
    with_request_range,
)
from cardiflow.session import materialize
from cardiflow.sources.sinks import overwrite_partitions
from cardiflow.sources.tables import read_partitions, table_path
from cardiflow.streaming.arrivals import deduplicate_stream
from cardiflow.streaming.runner import BatchTable, RunningStream, start

MATCH_WINDOW_DAYS = 30


def match_outcomes(
    predictions: DataFrame,
    outcomes: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Join live predictions to diagnoses confirmed up to 30 days later and append them to `pairs`.

    Either side may arrive first, with any delay. A stream-stream join without a watermark would
    have unbounded state and send all rows of a hot `request_id` to one task. Instead, deduplicated
    events are stored in the `arrivals` table, partitioned by request range. Each micro-batch is
    joined with the events in the affected partitions that fall within the match window. As a
    batch join, this benefits from predicate pushdown and adaptive skew handling.
    """
    spark = predictions.sparkSession
    prediction_events = filter_live_predictions(predictions).selectExpr(
        "false AS is_outcome",
        "prediction_id AS id",
        "request_id",
        "scored_at AS happened_at",
        "model_version",
        "prediction",
    )
    outcome_events = outcomes.filter("target IS NOT NULL").selectExpr(
        "true AS is_outcome",
        "outcome_id AS id",
        "request_id",
        "confirmed_at AS happened_at",
        "target",
    )
    events = prediction_events.unionByName(outcome_events, allowMissingColumns=True)
    arrivals_schema = (
        f"{events.schema.toDDL()}, {REQUEST_RANGE} bigint, micro_batch bigint"
    )
    pairs = BatchTable(
        spark,
        table_path(output_dir, "pairs"),
        _join_predictions_to_outcomes(events, events).schema.toDDL(),
    )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(
            with_request_range(batch).withColumn("micro_batch", F.lit(batch_id))
        )
        min_time, max_time = new_events.selectExpr(
            "string(min(happened_at))", "string(max(happened_at))"
        ).first()
        if min_time is None:
            return
        start_ts, end_ts = (
            F.lit(time).cast("timestamp_ntz") for time in (min_time, max_time)
        )
        in_window = F.col("happened_at").between(
            start_ts - _match_window(), end_ts + _match_window()
        )
        arrivals_path = table_path(output_dir, "arrivals")
        prior_events = read_partitions(
            spark,
            arrivals_path,
            arrivals_schema,
            REQUEST_RANGE,
            collect_request_ranges(new_events),
        )
        prior_events = prior_events.filter(
            in_window & (F.col("micro_batch") < batch_id)
        )
        pairs.write(
            _join_predictions_to_outcomes(
                new_events, new_events.unionByName(prior_events)
            ).union(_join_predictions_to_outcomes(prior_events, new_events)),
            batch_id,
        )
        overwrite_partitions(
            new_events, output_dir, "arrivals", REQUEST_RANGE, "micro_batch"
        )

    writer = deduplicate_stream(events, ["is_outcome", "id"]).writeStream.foreachBatch(
        match_batch
    )
    return RunningStream(
        [start(spark, writer, f"{output_dir}/checkpoint", interval)], pairs.read
    )


def _match_window() -> Column:
    return F.make_dt_interval(days=F.lit(MATCH_WINDOW_DAYS))


def _join_predictions_to_outcomes(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join predictions in `left_events` to outcomes in `right_events` within the match window."""
    predictions = left_events.filter("NOT is_outcome").selectExpr(
        "id AS prediction_id",
        "request_id",
        "happened_at AS scored_at",
        "model_version",
        "prediction",
    )
    outcomes = right_events.filter("is_outcome").selectExpr(
        "id AS outcome_id", "request_id", "happened_at AS confirmed_at", "target"
    )
    scored_at = F.col("scored_at")
    return (
        predictions.join(outcomes, "request_id")
        .filter(F.col("confirmed_at").between(scored_at, scored_at + _match_window()))
        .withColumn("true_label", binary_label(F.col("target")))
        .selectExpr(
            "prediction_id",
            "outcome_id",
            "request_id",
            "model_version",
            "prediction",
            "confirmed_at",
            "true_label",
            "prediction = true_label AS correct",
        )
    )
