"""Ingestion and data quality queries: site files, upload headers, duplicates and range checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.jobs import ingest
from cardiflow.jobs.deliveries import merge_delivery
from cardiflow.operators import cleaning, ranges
from cardiflow.plans.inputs import load_requests, load_records
from cardiflow.session import new_scratch_path
from cardiflow.sources import site_files, uploads
from cardiflow.sources.tables import read_table, table_path
from cardiflow.spec import HEART_EXAMS


def _read_site_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "site_lines"), read_table(
        spark, data_dir, "sites"
    )


def site_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected site files arrived and their sizes."""
    return site_files.build_manifest(*_read_site_tables(spark, data_dir))


def parse_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line of the listed files, with its source, status and typed fields."""
    parsed_df = site_files.parse_lines(*_read_site_tables(spark, data_dir))
    return parsed_df.filter("status != 'blank'").drop("file_name", "line")


def load_clean_site_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the site files into the modelling table, excluding duplicates and malformed lines."""
    return ingest.run_ingest(
        spark,
        table_path(data_dir, "sites"),
        table_path(data_dir, "site_lines"),
        output_dir or new_scratch_path(spark, "ingest"),
    )


def site_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and count the rejected, duplicate and retained lines per site."""
    lines, sites = _read_site_tables(spark, data_dir)
    deduplicated_df = site_files.deduplicate_lines(site_files.parse_lines(lines, sites))
    return site_files.build_load_report(deduplicated_df, sites)


def merge_site_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the site files into a store seeded with the exams and count new records per site."""
    store_dir = output_dir or new_scratch_path(spark, "store")
    exams = read_table(spark, data_dir, "exams")
    return merge_delivery(*_read_site_tables(spark, data_dir), store_dir, earlier=exams)


def upload_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header against the required model features."""
    parsed_uploads = uploads.split_contents(read_table(spark, data_dir, "uploads"))
    return uploads.check_headers(parsed_uploads.headers)


def clean_labelled_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated exams that have a diagnosis, with a binary label."""
    exams = read_table(spark, data_dir, "exams")
    return cleaning.clean_records(exams, undiagnosed="drop").drop("source")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate exams that cleaning drops from each source."""
    exams = read_table(spark, data_dir, "exams")
    return cleaning.count_duplicates_by_source(cleaning.deduplicate_records(exams))


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find input columns with over 30% missing values and write the exams without them."""
    input_columns = [name for name in HEART_EXAMS.fields if name != HEART_EXAMS.target]
    target_dir = output_dir or new_scratch_path(spark, "dense")
    return ingest.write_without_sparse_columns(
        read_table(spark, data_dir, "exams"), input_columns, target_dir
    )


def range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's min and max in the training records with its valid range."""
    return ranges.check_ranges(load_records(spark, data_dir))


def range_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have out-of-range values, with the affected features."""
    out_of_range_df = ranges.filter_out_of_range(
        read_table(spark, data_dir, "requests")
    )
    return cleaning.deduplicate_feed(
        out_of_range_df, "request_id", ["batch_id", "violations"]
    )


def range_warnings_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-range requests in each scoring batch and report the affected features."""
    requests = load_requests(spark, data_dir, keep=["batch_id"])
    return requests.groupBy("batch_id").agg(
        F.count("*").alias("n_requests"), *ranges.violation_aggregates(requests)
    )
