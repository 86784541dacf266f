"""Streaming ingestion of the clinics' files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.sources.site_files import IS_READABLE, IS_REJECTED, parse_lines
from cardiflow.sources.tables import read_if_present, table_path
from cardiflow.spec import HEART_EXAMS, TableSpec
from cardiflow.streaming.arrivals import deduplicate_stream
from cardiflow.streaming.runner import RunningStream, start


def ingest_site_lines(
    lines: DataFrame,
    sites: DataFrame,
    output_dir: str,
    interval: str | None = None,
    spec: TableSpec = HEART_EXAMS,
) -> RunningStream:
    """Append deduplicated records to `records` and malformed lines to `quarantine`."""
    spark = lines.sparkSession
    parsed_lines = parse_lines(lines, sites, spec)
    # The state store compares keys as bytes, so add zero to normalise -0.0 to 0.0.
    normalised_cols = ((F.col(name) + 0.0).alias(name) for name in spec.fields)
    valid_records = parsed_lines.filter(IS_READABLE).select("source", *normalised_cols)
    records = deduplicate_stream(valid_records, valid_records.columns)
    rejected_lines = parsed_lines.filter(IS_REJECTED).select(
        "line_id", "source", "file_name", "status", "line"
    )
    queries = [
        start(
            spark,
            df.writeStream.format("parquet").option(
                "path", table_path(output_dir, name)
            ),
            f"{output_dir}/checkpoint/{name}",
            interval,
        )
        for name, df in (("records", records), ("quarantine", rejected_lines))
    ]
    path = table_path(output_dir, "records")
    schema = records.schema.toDDL()
    return RunningStream(queries, lambda: read_if_present(spark, path, schema))
