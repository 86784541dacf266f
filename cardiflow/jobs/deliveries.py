"""Incrementally merge deliveries of clinic files into a deduplicated record store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.operators.cleaning import nullify_non_finite
from cardiflow.operators.joins import broadcast_if_small
from cardiflow.session import materialize, materialize_and_count
from cardiflow.sources.files import exists
from cardiflow.sources.site_files import IS_READABLE, parse_lines
from cardiflow.sources.tables import double_schema, table_path
from cardiflow.spec import HEART_EXAMS, TableSpec

STORE_TABLE = "records"


def merge_delivery(
    lines: DataFrame,
    sites: DataFrame,
    store_dir: str,
    earlier: DataFrame | None = None,
    spec: TableSpec = HEART_EXAMS,
) -> DataFrame:
    """Append delivered records not yet in the `records` table and return counts per source.

    `earlier` holds records loaded before the store existed: they are backfilled and counted as
    pre-existing. The store is append-only, and new records are found by an anti-join against it.
    The merge is therefore idempotent, and a retry after an interruption inserts only the remaining
    records. For a small delivery the store is scanned but not shuffled.
    """
    spark = lines.sparkSession
    path = table_path(store_dir, STORE_TABLE)
    columns = ["source", *spec.fields]
    reader = spark.read.schema(f"source string, {double_schema(spec.fields)}")
    delivered = parse_lines(lines, sites, spec).filter(IS_READABLE)
    incoming, n_incoming = materialize_and_count(
        _deduplicate_incoming(delivered, earlier, spec)
    )

    new_records = incoming
    if exists(spark, path):
        # A struct join key makes the comparison null-safe.
        join_key = F.struct(*columns).alias("record")
        incoming_keys = broadcast_if_small(incoming.select(join_key), n_incoming)
        existing = (
            reader.parquet(path)
            .select(join_key)
            .join(incoming_keys, "record", "left_semi")
        )
        new_records = materialize(
            incoming.select("*", join_key).join(existing, "record", "left_anti")
        )
    new_records.select(*columns).write.parquet(path, mode="append")
    return _summarize_merge(
        reader.parquet(path), incoming, new_records.filter("only_delivered")
    )


def _deduplicate_incoming(
    delivered: DataFrame, earlier: DataFrame | None, spec: TableSpec
) -> DataFrame:
    """Deduplicate, adding `n_delivered` (line count) and `only_delivered` (not in `earlier`)."""
    columns = ["source", *spec.fields]
    incoming = delivered.selectExpr(*columns, "true AS delivered")
    if earlier is not None:
        incoming = incoming.unionByName(
            earlier.selectExpr(*columns, "false AS delivered")
        )
    return (
        nullify_non_finite(incoming, spec.fields)
        .groupBy(*columns)
        .agg(
            F.count_if("delivered").alias("n_delivered"),
            F.bool_and("delivered").alias("only_delivered"),
        )
    )


def _summarize_merge(
    merged: DataFrame, incoming: DataFrame, inserted: DataFrame
) -> DataFrame:
    counts = (
        merged.selectExpr("source", "1 AS after", "0L AS delivered", "0 AS inserted")
        .union(incoming.selectExpr("source", "0", "n_delivered", "0"))
        .union(inserted.selectExpr("source", "0", "0L", "1"))
    )
    return counts.groupBy("source").agg(
        (F.sum("after") - F.sum("inserted")).alias("n_before"),
        F.sum("delivered").alias("n_delivered"),
        F.sum("inserted").alias("n_inserted"),
        F.sum("after").alias("n_after"),
    )
