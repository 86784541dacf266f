"""Readers for CSV files uploaded for scoring. Columns are resolved from each file's own header."""

import uuid
from collections.abc import Sequence
from pathlib import PurePath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.functions.text import NUMBER_PATTERN, is_blank, is_full_match, strip
from cardiflow.operators.joins import lookup_join
from cardiflow.operators.ordering import with_row_numbers
from cardiflow.session import create_local_dataframe, materialize, get_shared_dir
from cardiflow.sources.files import (
    ListedFile,
    copy_file,
    is_parquet_path,
    list_files,
    qualify_path,
    read_lines,
    require_path,
)
from cardiflow.sources.tables import SCHEMAS
from cardiflow.spec import HEART_EXAMS, TableSpec

_LINES_PER_CHUNK = 2000


class Uploads(NamedTuple):
    """The headers and data lines of a set of CSV files, excluding blank lines.

    Attributes:
        headers: one row per file: upload_id, header (its column names) and n_rows.
        lines: one row per data line: upload_id, header, row_no (1-based) and line.
    """

    headers: DataFrame
    lines: DataFrame


def read_uploads(spark: SparkSession, path: str) -> Uploads:
    """Read an `uploads` table or raw CSV files. For CSV files, `upload_id` is the file path.

    Every file at or under `path` is an upload, including empty files but excluding marker files.
    """
    require_path(spark, path, "input")
    if is_parquet_path(path):
        return split_contents(spark.read.schema(SCHEMAS["uploads"]).parquet(str(path)))
    files = list_files(spark, path)
    upload_ids = create_local_dataframe(
        spark, ([file.path] for file in files), "upload_id string"
    )
    return _split_files(_read_all_lines(spark, path, files), upload_ids)


def _read_all_lines(
    spark: SparkSession, path: str, files: Sequence[ListedFile]
) -> DataFrame:
    """Read the lines of all files, staging copies of hidden files, which Spark cannot read."""
    lines = create_local_dataframe(
        spark, [], "line_id bigint, file_path string, line string"
    )
    if not all(file.is_hidden for file in files):
        lines = read_lines(spark, path)
    if hidden_paths := [file.path for file in files if file.is_hidden]:
        staging_dir = qualify_path(
            spark, f"{get_shared_dir(spark)}/uploads-{uuid.uuid4().hex}"
        )
        staged_to_original = {
            f"{staging_dir}/{i}{PurePath(src).suffix}": src
            for i, src in enumerate(hidden_paths)
        }
        for staged_path, original_path in staged_to_original.items():
            copy_file(spark, original_path, staged_path)
        path_lookup = create_local_dataframe(
            spark, staged_to_original.items(), "copy string, file_path string"
        )
        staged_lines = read_lines(spark, staging_dir).withColumnRenamed(
            "file_path", "copy"
        )
        lines = lines.unionByName(staged_lines.join(path_lookup, "copy").drop("copy"))
    return lines


def split_contents(uploads: DataFrame) -> Uploads:
    """Split files stored as (upload_id, content) rows into headers and data lines."""
    text = F.regexp_replace("content", "^\N{BYTE ORDER MARK}", "")
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: ~is_blank(line))
    files = uploads.withColumn("lines", lines).withColumn(
        "header", _parse_header(F.get("lines", 0))
    )
    headers = files.selectExpr(
        "upload_id", "header", "greatest(size(lines) - 1L, 0) AS n_rows"
    )
    return Uploads(headers, _explode_data_lines(files))


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode each file's data lines, repartitioning by chunk to spread large files over tasks."""
    first_row = F.col("first_row")
    last_row = F.greatest(F.size("lines") - 1, F.lit(1))
    chunk_starts = F.sequence(F.lit(1), last_row, F.lit(_LINES_PER_CHUNK))
    return (
        files.withColumn("first_row", F.explode(chunk_starts))
        .withColumn("lines", F.slice("lines", first_row + 1, _LINES_PER_CHUNK))
        .repartition("upload_id", first_row)
        .select("*", F.posexplode("lines").alias("place", "line"))
        .select(
            "upload_id", "header", (first_row + F.col("place")).alias("row_no"), "line"
        )
    )


def _split_files(lines: DataFrame, upload_ids: DataFrame) -> Uploads:
    """Split raw files, which may each be too large for one task, into headers and numbered lines."""
    upload_lines = materialize(lines.withColumnRenamed("file_path", "upload_id"))
    is_non_blank = ~is_blank(F.col("line"))
    first_line = F.min_by("line", F.when(is_non_blank, F.col("line_id")))
    headers = materialize(
        upload_lines.unionByName(upload_ids, allowMissingColumns=True)
        .groupBy("upload_id")
        .agg(
            _parse_header(F.regexp_replace(first_line, r"\r\z", "")).alias("header"),
            F.greatest(F.count_if(is_non_blank) - 1, F.lit(0)).alias("n_rows"),
        )
    )
    numbered_lines = with_row_numbers(
        upload_lines.filter(is_non_blank), ["upload_id"], "line_id", "line_no"
    )
    data_lines = numbered_lines.filter("line_no > 1").selectExpr(
        "upload_id", "line_no - 1 AS row_no", "line"
    )
    return Uploads(
        headers, lookup_join(data_lines, headers.drop("n_rows"), ["upload_id"])
    )


def _parse_header(header_line: Column) -> Column:
    return F.coalesce(F.split(header_line, ","), F.array())


def check_headers(headers: DataFrame, spec: TableSpec = HEART_EXAMS) -> DataFrame:
    """Report each file's missing features, extra columns and whether it has the target column."""
    return headers.select(
        "upload_id",
        F.array_except(F.lit(list(spec.features)), "header").alias("missing_columns"),
        F.array_except("header", F.lit([*spec.features, spec.target])).alias(
            "extra_columns"
        ),
        F.array_contains("header", spec.target).alias("has_target"),
        "n_rows",
    )


def parse_rows(lines: DataFrame, spec: TableSpec = HEART_EXAMS) -> DataFrame:
    """Parse each line's features as doubles, using the first occurrence of a duplicate column.

    `status` is 'field_count' if the line and its header have different field counts, 'bad_number'
    if a feature is neither empty nor numeric, and 'ok' otherwise.
    """
    field_indices = {
        name: F.array_position("header", name).cast("int") - 1 for name in spec.features
    }
    features_csv = F.concat_ws(",", *spec.features, F.lit(""))
    status = (
        F.when(F.size("fields") != F.size("header"), "field_count")
        .when(is_full_match(features_csv, f"(?:(?:{NUMBER_PATTERN})?,)*+"), "ok")
        .otherwise("bad_number")
    )
    feature_cols = (
        F.nullif(name, F.lit("")).try_cast("double").alias(name)
        for name in spec.features
    )
    return (
        lines.withColumn("fields", F.split("line", ","))
        .withColumns(
            {
                name: strip(F.get("fields", index))
                for name, index in field_indices.items()
            }
        )
        .select("upload_id", "row_no", status.alias("status"), *feature_cols)
    )
