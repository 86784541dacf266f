"""Writers for Parquet, CSV and JSON output.

Each writer saves one named dataset in a directory, overwriting any dataset of the same name and
leaving the rest of the directory untouched. Writers refuse to overwrite their own input.
"""

import time

from pyspark.sql import DataFrame, SparkSession

from cardiflow.sources.files import exists, reads_from_path, glob_paths
from cardiflow.sources.tables import table_path


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `<name>.parquet` and return the written table."""
    path = _validate_overwrite_path(rows, table_path(folder, name))
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, folder: str, name: str, *partition_columns: str
) -> None:
    """Overwrite only the partitions of `<name>.parquet` that are present in `rows`.

    New partitions are staged and replace the existing ones only after the write completes.
    """
    writer = rows.hint("rebalance", *partition_columns).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        table_path(folder, name), mode="overwrite", partitionBy=list(partition_columns)
    )


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write `<name>.csv`, with a header in each part file."""
    rows.write.csv(
        _validate_overwrite_path(rows, f"{folder}/{name}.csv"),
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(rows: DataFrame, folder: str, name: str) -> None:
    """Write `<name>.json`, one object per line."""
    rows.write.json(
        _validate_overwrite_path(rows, f"{folder}/{name}.json"), mode="overwrite"
    )


def write_version(rows: DataFrame, path: str) -> None:
    """Write a new version of a small table, leaving earlier versions intact for active readers."""
    existing_paths = glob_paths(rows.sparkSession, f"{path}/version-*")
    version = max(
        [
            time.time_ns(),
            *(
                int(version_path.rpartition("-")[2]) + 1
                for version_path in existing_paths
            ),
        ]
    )
    rows.repartition(1).write.parquet(f"{path}/version-{version:020}")


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the single part file of the latest version completed by `write_version`, or None."""
    return max(glob_paths(spark, f"{path}/version-*/part-*"), default=None)


def _validate_overwrite_path(rows: DataFrame, path: str) -> str:
    if exists(rows.sparkSession, path) and reads_from_path(rows, path):
        raise ValueError(
            f"{path} cannot be replaced, because the result is computed from it"
        )
    return path
