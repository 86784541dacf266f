"""Spark session setup, size limits and the shared directory for intermediate results."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class Limit(NamedTuple):
    """A size threshold above which an operator switches strategy, configurable per session."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


GROUP_ROW_LIMIT = Limit("spark.cardiflow.maxGroupRows", 100_000)
BROADCAST_ROW_LIMIT = Limit("spark.cardiflow.maxBroadcastRows", 500_000)
CELL_POINT_LIMIT = Limit("spark.cardiflow.maxCellPoints", 262_144)
LOG_LINE_LIMIT = Limit("spark.cardiflow.maxLogLines", 5_000)


def build_session(
    app_name: str = "cardiflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation that Spark can plan and write without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="cardiflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory for a job with no output directory."""
    path = f"{get_shared_dir(spark)}/cardiflow/{prefix}-{uuid.uuid4().hex[:12]}"
    logger.info("No output folder was given, so the %s output goes to %s", prefix, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count.

    An `Observation` would avoid the second pass, but in Spark 4.1 it makes the session
    unserializable, along with every MLlib model that has a training summary.
    """
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]
