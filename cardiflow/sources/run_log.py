"""Writers for the `run_records` experiment tracking table and training run artifacts."""

import threading
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardiflow.session import create_local_dataframe
from cardiflow.sources.sinks import write_json
from cardiflow.sources.tables import SCHEMAS, table_path

# Appends to the same Parquet path share a staging directory, so they must not run concurrently.
_append_lock = threading.Lock()


class RunRecord(NamedTuple):
    """Tracking data for one run. Metrics are stored as numbers and all other values as strings."""

    run_name: str
    tags: Mapping[str, object]
    params: Mapping[str, object]
    metrics: Mapping[str, float]
    artifacts: Mapping[str, str]


def generate_timestamp_id() -> int:
    """Generate an ID from the current time in microseconds, so appends need not read the table."""
    return time.time_ns() // 1000


def append_runs(
    spark: SparkSession, model_dir: str, round_id: int, runs: Iterable[RunRecord]
) -> None:
    """Append the runs of one training round to `run_records` in the given order."""
    entries = []
    for run in runs:
        items_by_kind = {
            "tag": run.tags,
            "param": run.params,
            "artifact": run.artifacts,
        }
        for kind, items in items_by_kind.items():
            entries += [
                (run.run_name, kind, key, str(value), None)
                for key, value in items.items()
            ]
        entries += [
            (run.run_name, "metric", key, None, value)
            for key, value in run.metrics.items()
        ]
    with _append_lock:
        now = datetime.now(UTC).replace(tzinfo=None)
        rows = [
            (entry_id, round_id, *entry, now)
            for entry_id, entry in enumerate(entries, generate_timestamp_id())
        ]
        df = create_local_dataframe(spark, rows, SCHEMAS["run_records"]).coalesce(1)
        df.write.parquet(table_path(model_dir, "run_records"), mode="append")


def write_confusion_matrices(
    matrices: DataFrame, by: Sequence[str], folder: str
) -> None:
    """Write `confusion_matrix.json`: per matrix a line with the columns `by`, truth by row."""
    nested_df = matrices.selectExpr(
        *by, "array(array(tn, fp), array(fn, tp)) AS confusion_matrix"
    )
    write_json(nested_df, folder, "confusion_matrix")
