"""Streaming inference on patient scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardiflow.jobs.score import require_probabilities, score_patients
from cardiflow.models.screening import ScreeningModel
from cardiflow.sources.tables import table_path
from cardiflow.spec import HEART_EXAMS, TableSpec
from cardiflow.streaming.arrivals import deduplicate_stream
from cardiflow.streaming.runner import BatchTable, RunningStream, start

_RESULTS_SCHEMA = """request_id bigint, batch_id bigint, requested_at timestamp_ntz, prediction int,
    probability_no_disease double, probability_disease double, label string,
    violations array<string>"""


def score_requests(
    requests: DataFrame,
    model: ScreeningModel,
    output_dir: str,
    interval: str | None = None,
    spec: TableSpec = HEART_EXAMS,
) -> RunningStream:
    """Append one prediction per `request_id` to `results`, listing any out-of-range features.

    Scoring runs in `foreachBatch`, so models that require a shuffle are also supported.
    """
    require_probabilities(model)
    spark = requests.sparkSession
    results = BatchTable(spark, table_path(output_dir, "results"), _RESULTS_SCHEMA)
    columns = StructType.fromDDL(_RESULTS_SCHEMA).names

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        patients = batch.persist()
        try:
            predictions = score_patients(patients, model, spec)
            results.write(predictions.select(*columns), batch_id)
        finally:
            patients.unpersist()

    writer = deduplicate_stream(requests, ["request_id"]).writeStream.foreachBatch(
        score_batch
    )
    return RunningStream(
        [start(spark, writer, f"{output_dir}/checkpoint", interval)], results.read
    )
