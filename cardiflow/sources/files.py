"""Path utilities and a text reader for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_IDS_PER_BYTE = 8192
# `monotonically_increasing_id` stores a row's index within its partition in the lower 33 bits.
_ROW_IDS_PER_PARTITION = 2**33
# Marker, metadata and in-progress files and directories created by writers.
_MARKER_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|spark_metadata)|\..*\.crc|.*\._COPYING_"
)


class ListedFile(NamedTuple):
    """A file entry, hidden from Spark's readers if it or a parent directory starts with _ or ."""

    path: str
    size_bytes: int
    is_hidden: bool


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_uri_string(hadoop_path: JavaObject) -> str:
    return re.sub("^file:/+", "file:///", hadoop_path.toString())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return _to_uri_string(fs.makeQualified(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        _to_uri_string(status.getPath()) for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> list[ListedFile]:
    """Recursively list files at a path or glob, including empty and hidden ones but not markers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def walk(
        statuses: JavaObject, is_parent_hidden: bool | None
    ) -> Iterator[ListedFile]:
        for status in statuses or ():
            uri = _to_uri_string(status.getPath())
            name = uri.rpartition("/")[2]
            is_hidden = bool(is_parent_hidden) or name.startswith(("_", "."))
            if _MARKER_FILE_PATTERN.fullmatch(name):
                continue
            if status.isDirectory():
                yield from walk(
                    fs.listStatus(status.getPath()),
                    is_parent_hidden is not None and is_hidden,
                )
            else:
                yield ListedFile(uri, status.getLen(), is_hidden)

    # None marks the top level: an explicitly requested directory's name never hides its contents.
    return list(walk(fs.globStatus(hadoop_path), is_parent_hidden=None))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems; the target must not already exist."""
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def reads_from_path(df: DataFrame, path: str) -> bool:
    """Return whether any input file of `df` is at or under `path`."""
    target = re.sub(":/+", ":/", qualify_path(df.sparkSession, path))
    input_paths = (re.sub(":/+", ":/", unquote(uri)) for uri in df.inputFiles())
    return any(f"{input_path}/".startswith(f"{target}/") for input_path in input_paths)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError` unless `path` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {description} at {path}")


def is_parquet_path(path: str) -> bool:
    """Return whether `path` names a Parquet table rather than text files, based on its suffix."""
    return str(path).rstrip("/").endswith(".parquet")


def file_metadata(field: str) -> Column:
    """Return the URL-decoded `file_name` or `file_path` of each row's source file."""
    encoded = F.replace(F.col("_metadata")[field], F.lit("+"), F.lit("%2B"))
    return F.regexp_replace(F.url_decode(encoded), "^file:/+", "file:///").alias(field)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line_id, file_path, line), with `line_id` increasing within each file.

    Large files are split across tasks as usual. Each ID combines the split's byte offset with
    the row's index in its partition, so line order can be recovered without a shuffle.
    """
    split_base_id = F.col("_metadata.file_block_start") * _LINE_IDS_PER_BYTE
    index_in_partition = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION
    return spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).select(
        (split_base_id + index_in_partition).alias("line_id"),
        file_metadata("file_path"),
        F.col("value").alias("line"),
    )
