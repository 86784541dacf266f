"""Count keys extracted from texts, such as words or byte n-grams, and sum their values per text.

The counts table grows with the corpus and stays distributed. Only a bounded number of the most
frequent keys are broadcast; these cover most of any text and include every hot key. The remaining
keys are looked up with a join, so the result does not depend on the broadcast limit.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.rows import KEY, KEY_FIELD, doc_key
from cardiflow.llm.texts import to_list_array, counts_to_offsets, slice_batches
from cardiflow.session import BROADCAST_ROW_LIMIT, materialize

# Returns a flat array of keys for a batch of texts and the key count per text (at least one).
KeyReader = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_SLICE_BYTES = 2**22
_CHUNK_BYTES = 2**18
_MAX_HELD_KEYS = 500_000
_MAX_BROADCAST_KEY_BYTES = 64


def count_keys(docs: DataFrame, key_reader: KeyReader, key_type: str) -> DataFrame:
    """Count keys across all documents and return a materialized (key, count) table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, _SLICE_BYTES):
            batch_counts = pc.value_counts(
                _extract_keys(batch, key_reader)[0]
            ).flatten()
            combined = pa.concat_batches(
                [*buffer, pa.record_batch(batch_counts, ["key", "count"])]
            )
            keys = combined["key"].dictionary_encode()
            counts = np.bincount(keys.indices.to_numpy(), combined["count"].to_numpy())
            buffer = [
                pa.record_batch(
                    {"key": keys.dictionary, "count": counts.astype(np.int64)}
                )
            ]
            if len(counts) >= _MAX_HELD_KEYS:
                yield buffer.pop()
        yield from buffer

    partial_counts = docs.select("text").mapInArrow(
        count_partition, f"key {key_type}, count bigint"
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def sum_values(
    docs: DataFrame,
    key_reader: KeyReader,
    counts: DataFrame,
    with_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each document's `doc_key`, `n_keys` and the sum of each value column over its keys.

    `with_values` adds the value columns, as doubles, to a DataFrame with a `key` column. It must
    also handle keys that are absent from `counts`.
    """
    frequent_table = with_values(_frequent_keys(counts)).toArrow().combine_chunks()
    value_cols = [name for name in frequent_table.column_names if name != "key"]
    broadcast_table = docs.sparkSession.sparkContext.broadcast(frequent_table)

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            lookup, (keys, sizes) = broadcast_table.value, _extract_keys(
                batch, key_reader
            )
            values = {
                name: np.append(lookup[name].to_numpy(), 0.0) for name in value_cols
            }
            matches = pc.index_in(keys, lookup["key"].combine_chunks())
            offset = 0
            results = []
            for chunk, n_keys in zip(keys.chunks, sizes, strict=True):
                indices = (
                    matches.slice(offset, len(chunk)).fill_null(len(lookup)).to_numpy()
                )
                starts, is_rare = counts_to_offsets(n_keys)[:-1], indices == len(lookup)
                sums = {
                    name: np.add.reduceat(values[name].take(indices), starts)
                    for name in value_cols
                }
                rare_keys = to_list_array(
                    chunk.filter(pa.array(is_rare)), np.add.reduceat(is_rare, starts)
                )
                results.append(
                    pa.record_batch({"n_keys": n_keys, "rare": rare_keys, **sums})
                )
                offset += len(chunk)
            yield pa.concat_batches(results).add_column(0, KEY, batch[KEY])

    key_type = counts.schema["key"].dataType.simpleString()
    fields = [KEY_FIELD, "n_keys bigint", f"rare array<{key_type}>"]
    schema = ", ".join(fields + [f"{name} double" for name in value_cols])
    partial_sums = docs.select(doc_key(), "text").mapInArrow(
        sum_frequent_values, schema
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_values = with_values(
        partial_sums.select("row", F.explode("rare").alias("key"))
    )
    # Sum as decimals so the result does not depend on row order.
    rare_values = rare_values.groupBy("row").agg(
        *(
            F.sum(F.col(name).cast("decimal(18, 14)")).alias(f"rare_{name}")
            for name in value_cols
        )
    )
    totals = (
        F.col(c) + F.coalesce(F.col(f"rare_{c}").cast("double"), F.lit(0.0))
        for c in value_cols
    )
    return (
        partial_sums.drop("rare")
        .join(rare_values, "row", "left")
        .groupBy(KEY, "n_keys")
        .agg(
            *(
                F.max(total).alias(name)
                for name, total in zip(value_cols, totals, strict=True)
            )
        )
    )


def _extract_keys(
    batch: pa.RecordBatch, key_reader: KeyReader
) -> tuple[pa.ChunkedArray, list[np.ndarray]]:
    """Return keys in chunks that fit the CPU cache, and each chunk's per-text key counts."""
    keys, counts = zip(
        *(key_reader(chunk["text"]) for chunk in slice_batches([batch], _CHUNK_BYTES))
    )
    return pa.chunked_array(keys), list(counts)


def _frequent_keys(counts: DataFrame) -> DataFrame:
    """Select the most frequent short keys within the broadcast limit, using a histogram cutoff."""
    short_keys = counts.filter(
        F.octet_length(F.col("key").cast("string")) <= _MAX_BROADCAST_KEY_BYTES
    )
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(short_keys.groupBy(bucket).count().collect(), reverse=True)
    limit = BROADCAST_ROW_LIMIT.of(counts.sparkSession)
    n_buckets = sum(
        total <= limit for total in accumulate(n_keys for _, n_keys in histogram)
    )
    is_frequent = bucket >= histogram[n_buckets - 1][0] if n_buckets else F.lit(False)
    return short_keys.filter(is_frequent).select("key")
