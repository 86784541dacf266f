"""Readers for the clinics' headerless CSV files: one record per line, `?` or empty for null.

The transformations take lines as (line_id, file_name, line), read from either the `site_lines`
table or a directory, and a sites table as (source, file_name).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.functions.structs import evaluate_once
from cardiflow.functions.text import (
    NUMBER_PATTERN,
    PADDING_PATTERN,
    is_blank,
    is_full_match,
)
from cardiflow.session import create_local_dataframe
from cardiflow.sources.files import (
    file_metadata,
    is_parquet_path,
    list_files,
    qualify_path,
    require_path,
)
from cardiflow.sources.tables import SCHEMAS, double_schema
from cardiflow.spec import HEART_EXAMS, TableSpec

IS_READABLE = "status = 'ok'"
IS_REJECTED = "status IN ('field_count', 'bad_number')"

_CSV_OPTIONS = {
    "nullValue": "?",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}


def create_sites_table(spark: SparkSession, file_names: Mapping[str, str]) -> DataFrame:
    """Create the sites table from a mapping of source to expected file name."""
    return create_local_dataframe(spark, file_names.items(), SCHEMAS["sites"])


def read_site_folder(
    spark: SparkSession, input_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the files in a directory line by line, in batch or streaming mode.

    `line_id` is a hash of the file name and line text. It is independent of input splits and of
    other files in the directory, so record IDs are stable across loads.
    """
    require_path(spark, input_dir, "folder of site files")
    reader = spark.readStream if streaming else spark.read
    return (
        reader.text(str(input_dir), lineSep="\n")
        .select(file_metadata("file_name"), F.col("value").alias("line"))
        .select(F.xxhash64("file_name", "line").alias("line_id"), "file_name", "line")
    )


def read_lines_and_sites(
    spark: SparkSession, input_path: str, sites_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read lines from a directory or a `site_lines` table, and sites from Parquet or CSV."""
    require_path(spark, sites_path, "list of sites")
    require_path(spark, input_path, "input")
    reader = spark.read.schema(SCHEMAS["sites"])
    if is_parquet_path(sites_path):
        sites = reader.parquet(str(sites_path))
    else:
        sites = reader.csv(str(sites_path), header=True, enforceSchema=False)
    if is_parquet_path(input_path):
        lines = spark.read.schema(SCHEMAS["site_lines"]).parquet(str(input_path))
    else:
        lines = read_site_folder(spark, input_path)
    return lines, sites


def parse_lines(
    lines: DataFrame, sites: DataFrame, spec: TableSpec = HEART_EXAMS
) -> DataFrame:
    """Parse lines from the files listed in `sites` into typed fields, adding source and status.

    `status` is 'ok', 'blank', 'field_count' or 'bad_number'; fields are null unless it is 'ok'.
    Lines are validated before parsing because the CSV parser alone would also accept quotes,
    exponents and literals such as NaN. Supports streaming DataFrames.
    """
    line = F.col("line")
    field_pattern = rf"{PADDING_PATTERN}(?:{NUMBER_PATTERN}|\?)?{PADDING_PATTERN}"
    status = (
        F.when(
            is_full_match(
                line, f"{field_pattern}(?:,{field_pattern}){{{len(spec.fields) - 1}}}"
            ),
            "ok",
        )
        .when(is_blank(line), "blank")
        .when(F.size(F.split(line, ",")) != len(spec.fields), "field_count")
        .otherwise("bad_number")
    )
    fields = F.from_csv(line, double_schema(spec.fields), _CSV_OPTIONS)
    return (
        lines.join(sites, "file_name")
        .select("*", evaluate_once(status=status))
        .withColumn("fields", F.when(F.expr(IS_READABLE), fields))
        .select("line_id", "source", "file_name", "line", "status", "fields.*")
    )


def deduplicate_lines(
    parsed_lines: DataFrame, spec: TableSpec = HEART_EXAMS
) -> DataFrame:
    """Deduplicate lines by source and values, keeping the lowest `line_id` and adding `n_copies`.

    Rejected lines are also grouped by ID, and only their raw text is included in the shuffle.
    """
    rejected_id = F.when(F.expr(IS_REJECTED), F.col("line_id")).alias("rejected_id")
    rejected_text = F.when(F.expr(IS_REJECTED), F.col("line")).alias("line")
    return (
        parsed_lines.groupBy(
            "source", "status", rejected_id, rejected_text, *spec.fields
        )
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("n_copies"))
        .drop("rejected_id")
    )


def build_load_report(deduplicated_lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Count total lines, rejected lines, duplicates and loaded records per site."""
    is_valid = F.expr(IS_READABLE)
    n_copies = F.col("n_copies")
    counts = deduplicated_lines.groupBy("source").agg(
        F.sum(n_copies).alias("n_lines"),
        F.sum(F.when(F.expr(IS_REJECTED), n_copies)).alias("n_rejected"),
        F.sum(F.when(is_valid, n_copies - 1)).alias("n_duplicates"),
        F.count_if(is_valid).alias("n_records"),
    )
    return sites.join(counts, "source", "left").fillna(0)


def build_manifest(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per site with its file's presence, line count and size in bytes."""
    file_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line") + 1).alias("size_bytes"),
    )
    return sites.join(file_stats, "file_name", "left").selectExpr(
        "source",
        "file_name",
        "n_lines IS NOT NULL AS present",
        "coalesce(n_lines, 0) AS n_lines",
        "size_bytes",
    )


def build_folder_manifest(input_dir: str, sites: DataFrame) -> DataFrame:
    """Return one row per site with its file's presence and size, using only a directory listing."""
    spark = sites.sparkSession
    prefix = f"{qualify_path(spark, input_dir)}/"
    listing = (
        (path.removeprefix(prefix), size)
        for path, size, _ in list_files(spark, input_dir)
    )
    file_sizes = create_local_dataframe(
        spark, listing, "file_name string, length bigint"
    )
    return sites.join(file_sizes, "file_name", "left").selectExpr(
        "source", "file_name", "length IS NOT NULL AS present", "length AS size_bytes"
    )
