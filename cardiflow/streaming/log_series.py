"""Streaming extraction of an accuracy time series from text logs."""

from pyspark.sql import DataFrame

from cardiflow.session import materialize
from cardiflow.sources.prediction_log import (
    accuracy_series,
    gather_entries,
    keyed_lines,
    type_entries,
)
from cardiflow.sources.tables import table_path
from cardiflow.streaming.runner import BatchTable, RunningStream, start


def start_log_series(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Append the balanced accuracy of each labelled entry to `series` once a blank line closes it.

    Each log's lines must arrive in order across micro-batches. Entries still open at the end of a
    micro-batch are carried over in the `open_entries` table, one row per log. Streaming state
    keyed by log would also work, but would shuffle all lines of a high-volume log to one task.
    """
    spark = lines.sparkSession
    keyed_stream = keyed_lines(lines)
    series_schema = accuracy_series(type_entries(keyed_stream)).schema.toDDL()
    series = BatchTable(spark, table_path(output_dir, "series"), series_schema)
    open_entries = BatchTable(
        spark, table_path(output_dir, "open_entries"), keyed_stream.schema.toDDL()
    )

    def update_series(batch: DataFrame, batch_id: int) -> None:
        combined_lines = open_entries.read_batch(batch_id - 1).unionByName(batch)
        entries = materialize(gather_entries(combined_lines))
        series.write(accuracy_series(type_entries(entries.filter("closed"))), batch_id)
        open_entries.write(entries.filter("NOT closed"), batch_id)

    writer = keyed_stream.writeStream.foreachBatch(update_series)
    return RunningStream(
        [start(spark, writer, f"{output_dir}/checkpoint", interval)], series.read
    )
