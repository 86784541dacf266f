"""Deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

Only headers are shuffled to select the originals. Archives use Spark's built-in writer and reader,
so they are committed safely on any file system that Spark supports.
"""

import math
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardiflow.llm.warc_records import Record, parse, serialise
from cardiflow.operators.joins import materialize_lookup
from cardiflow.session import materialize

_RECORDS_SCHEMA = """page_id bigint, url string, record_id string, record_type string,
    payload_digest string, original_id string, payload binary, payload_bytes bigint"""
_HEADER_BYTES = 600
_BATCH_BYTES = 2**22
_GZIP_FORMAT = 31
_GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 2**25,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to .warc.gz files in a new `output_dir`.

    The payload is the UTF-8 html, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the largest `page_id` becomes the response and the rest become
    revisits. Null ids sort lowest, and duplicate rows produce only one response. Smaller payloads
    are always stored. URLs are percent-encoded where needed, and a null URL becomes about:blank.
    Other columns are ignored, and empty input produces a directory with no records.

    Args:
        archive_bytes: the approximate size of each archive before per-record compression.
        captured_at: the capture time written to the records; defaults to now.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages)
    payloads = materialize(
        captures.groupBy("payload_digest", "payload_bytes").agg(
            F.max(F.struct("page_id", "capture"))["capture"].alias("original"),
            F.count("*").alias("n_captures"),
        )
    )
    should_dedup = (F.col("n_captures") > 1) & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    n_stored = F.when(should_dedup, 1).otherwise(F.col("n_captures"))
    estimated_bytes = (
        n_stored * F.col("payload_bytes") + F.col("n_captures") * _HEADER_BYTES
    )
    n_archives = math.ceil(
        (payloads.agg(F.sum(estimated_bytes)).first()[0] or 1) / archive_bytes
    )
    originals = materialize_lookup(
        payloads.where(should_dedup).select("payload_digest", "original")
    )

    may_be_response = F.col("original").isNull() | (
        F.col("original") == F.col("capture")
    )
    is_response = F.col("original").isNull() | (
        may_be_response & (F.col("repeat") == 1)
    )
    records = (
        captures.join(originals, "payload_digest", "left")
        .withColumn("payload", F.when(may_be_response, F.col("payload")))
        .repartition(max(n_archives, spark.sparkContext.defaultParallelism), "capture")
        .withColumn(
            "repeat",
            F.row_number().over(Window.partitionBy("capture").orderBy("page_id")),
        )
        .select(
            "page_id",
            "url",
            _record_id(F.col("capture"), F.col("repeat")).alias("record_id"),
            F.when(is_response, "response").otherwise("revisit").alias("record_type"),
            "payload_digest",
            F.when(~is_response, _record_id(F.col("original"), F.lit(1))).alias(
                "original_id"
            ),
            F.when(is_response, F.col("payload")).alias("payload"),
            "payload_bytes",
        )
    )
    members = records.mapInArrow(
        lambda batches: _compress(batches, date), "member binary"
    )
    members.select(F.col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    _rename_archive_files(spark, output_dir)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from .warc and .warc.gz files, one at a time per task.

    Revisits have null `payload` and `payload_bytes` until `resolve_revisits` fills them in. If
    `payloads` is false, the `payload` column is dropped. A corrupt archive fails the job rather
    than silently losing records.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    row_type = to_arrow_type(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (content for batch in batches for content in batch["content"]):
            for *headers, payload in parse(archive.as_py()):
                size = None if payload is None else len(payload)
                rows.append((*headers, payload if payloads else None, size))
                buffered_bytes += _HEADER_BYTES + (size or 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    records = files.select("content").mapInArrow(parse_batches, schema)
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit with its original's payload, size and `page_id` (as `refers_to`).

    Revisits are joined to responses on the payload digest. If several responses match, the one with
    the largest `page_id` is the original. Unmatched revisits keep null values.
    """
    records = materialize(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    revisits = records.where(F.col("record_type") == "revisit").drop(*payload_cols)
    responses = records.where(F.col("record_type") == "response")
    revisit_digests = materialize_lookup(revisits.select("payload_digest").distinct())
    originals = (
        responses.join(revisit_digests, "payload_digest", "semi")
        .groupBy("payload_digest")
        .agg(
            F.max(F.struct(F.col("page_id").alias("refers_to"), *payload_cols)).alias(
                "original"
            )
        )
        .select("payload_digest", "original.*")
    )
    resolved = revisits.join(materialize(originals), "payload_digest", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return pages with their payload, size, digest and `capture`, a hash of id, URL and digest."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    return (
        pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
        .withColumn("payload_bytes", F.length("payload").cast("bigint"))
        .withColumn("payload_digest", F.sha1("payload"))
        .withColumn(
            "capture", F.md5(F.to_json(F.struct("page_id", "url", "payload_digest")))
        )
    )


def _record_id(capture_hash: Column, occurrence: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's id without a lookup."""
    hex_digest = F.md5(F.concat_ws("/", capture_hash, occurrence))
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _compress(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip the final zero byte, which the text writer's separator restores.

    A gzip member ends with the most significant byte of its uncompressed length. If a record is
    large enough for that byte to be non-zero, an empty member is appended.
    """
    empty_member = zlib.compress(b"", wbits=_GZIP_FORMAT)
    for batch in batches:
        members = []
        for row in zip(*batch.columns, strict=True):
            *fields, payload_bytes = (value.as_py() for value in row)
            record = serialise(Record(*fields), payload_bytes, date)
            member = zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT)
            members.append((member + empty_member if member[-1] else member)[:-1])
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the .txt output files to .warc.gz, the extension that other tools expect."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(output_dir)):
        stem, _, suffix = status.getPath().getName().rpartition(".")
        archive_path = hadoop_path(output_dir, f"{stem}.warc.gz")
        if suffix == "txt" and not fs.rename(status.getPath(), archive_path):
            raise OSError(f"Could not name the archive {archive_path.toString()}")
