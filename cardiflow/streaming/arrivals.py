"""Streaming deduplication, regardless of how often or how late a row is delivered."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key_cols`, assuming that rows with the same key are identical.

    Unlike in batch mode, streaming `dropDuplicates` has no map-side combine, so all duplicates of
    a row would be shuffled to the same task. Deduplicating within each Arrow batch first reduces
    even the hottest key to one row in several thousand.
    """
    return stream.mapInArrow(_deduplicate_arrow_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from grouped.aggregate([]).cast(batch.schema).to_batches()
