"""Helpers for running streaming queries and writing micro-batches exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardiflow.session import configured
from cardiflow.sources.tables import read_if_present

STATE_PARTITIONS = "spark.cardiflow.statePartitions"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """A handle to running streaming queries, with a function that reads their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for all queries to terminate, then read the output table."""
        try:
            while any(query.isActive for query in self.queries):
                for query in self.queries:
                    query.awaitTermination(timeout=5)
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query triggered every `interval`, or with `availableNow` if no interval is given.

    State store settings on the session override the defaults. The number of state partitions is
    fixed when a query first starts; set it with `spark.cardiflow.statePartitions`.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {
        **_STATE_DEFAULTS,
        _SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
    }
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    settings[_SHUFFLE_PARTITIONS] = spark.conf.get(
        STATE_PARTITIONS, settings[_SHUFFLE_PARTITIONS]
    )
    # A query copies the session config at startup, so the overrides can be reverted afterwards.
    with configured(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch.

    Writes are idempotent: a replayed micro-batch overwrites its own partition, so rows are neither
    lost nor duplicated.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, overwriting its partition."""
        df.write.parquet(f"{self.path}/micro_batch={batch_id}", mode="overwrite")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one micro-batch without listing the other partitions."""
        return read_if_present(
            self.spark, f"{self.path}/micro_batch={batch_id}", self.schema
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all micro-batches, or only those with an ID less than `before`."""
        df = read_if_present(
            self.spark, self.path, f"{self.schema}, micro_batch bigint"
        )
        if before is not None:
            df = df.filter(df.micro_batch < before)
        return df.drop("micro_batch")
