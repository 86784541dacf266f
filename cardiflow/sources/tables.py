"""Schemas and batch and streaming readers for the service's Parquet tables."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from cardiflow.session import create_local_dataframe
from cardiflow.sources.files import exists, glob_paths
from cardiflow.spec import HEART_EXAMS


def double_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares each of the given columns as a double."""
    return ", ".join(f"{name} double" for name in columns)


SCHEMAS = {
    "sites": "source string, file_name string",
    "site_lines": "line_id bigint, file_name string, line string",
    "exams": f"record_id bigint, source string, {double_schema(HEART_EXAMS.fields)}",
    "uploads": "upload_id bigint, source string, uploaded_at timestamp_ntz, content string",
    "requests": f"""request_id bigint, batch_id bigint, source string, requested_at timestamp_ntz,
        {double_schema(HEART_EXAMS.features)}""",
    "predictions": """prediction_id bigint, request_id bigint, batch_id bigint,
        scored_at timestamp_ntz, model_version string, context string, prediction int,
        probability_no_disease double, probability_disease double, true_label int""",
    "outcomes": "outcome_id bigint, request_id bigint, confirmed_at timestamp_ntz, target int",
    "log_lines": "line_id bigint, log_name string, line string",
    "eval_predictions": """eval_id bigint, round_id bigint, run_name string, grid_point int,
        fold int, label int, prediction int, margin double""",
    "run_records": """entry_id bigint, round_id bigint, run_name string, kind string, item string,
        value_text string, value_num double, logged_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`. The table may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from `SCHEMAS`, falling back to schema inference."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if the path does not exist yet."""
    if not exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_col: str,
    values: Collection[int],
) -> DataFrame:
    """Read the requested partitions that exist, without listing files in other partitions."""
    dir_names = {f"{partition_col}={value}" for value in values}
    partition_paths = [
        p
        for p in glob_paths(spark, f"{path}/{partition_col}=*")
        if p.rpartition("/")[2] in dir_names
    ]
    if not partition_paths:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 1_000
) -> DataFrame:
    """Read one of the service's tables as a file stream, oldest file first.

    Micro-batches are capped at `files_per_batch` files, so little work is lost if the query stops
    while processing a backlog.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs, so use a glob for single-file tables too.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
