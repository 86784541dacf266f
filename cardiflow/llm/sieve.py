"""Find tokens that occur in more than one item.

Nearly all shingles and MinHash bands in a corpus occur once and cannot produce a match. One row per
posting would be many times larger than the corpus, so postings are shuffled as binary blobs packed
by token range, and only shared tokens are emitted as rows.

Hot tokens cannot skew a range. A token found in several items within a task's buffer is already
known to be shared: its postings are partitioned by item, and its range gets one sentinel instead.

A large corpus can need more ranges than one buffer has postings to fill. The shuffle then runs in
two stages, first to coarse ranges that are each salted into lanes, so that postings stay densely
packed in both stages.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.draws import mix_hash64
from cardiflow.llm.rows import KEY
from cardiflow.llm.texts import to_list_array, run_starts, slice_batches

PostingReader = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_SLICE_BYTES = 2**18
_WINDOW_POSTINGS = 450_000
_RANGE_POSTINGS = 400_000
_MIN_RANGES = 64
_MAX_FAN_OUT = 2**15
_MULTI_ITEM_SENTINEL = np.iinfo(np.int64).min
_PACKED_SCHEMA = "token_range int, is_shared boolean, postings binary"


class _Postings(NamedTuple):
    """Parallel arrays of tokens and the items that contain them."""

    tokens: np.ndarray
    items: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Postings":
        return _Postings(self.tokens[indexer], self.items[indexer])

    def packed(self) -> bytes:
        """Serialize the postings in byte-transposed order to improve shuffle compression."""
        pairs = np.stack([self.tokens, self.items.view(np.uint64)], axis=1)
        return pairs.view(np.uint8).T.copy().tobytes()


def find_shared_tokens(
    texts: DataFrame, posting_reader: PostingReader, n_tokens: int
) -> DataFrame:
    """Return (item, tokens) rows listing each item's shared tokens, omitting items with none.

    Args:
        texts: a DataFrame with `doc_key` and `text` columns.
        posting_reader: returns parallel arrays of tokens and items for a batch. Tokens are
            unsigned 64-bit hashes; low bytes that are always zero compress away. Items are
            bigints and may repeat.
        n_tokens: the estimated total token count, which determines the number of ranges.
    """
    n_ranges = max(math.ceil(n_tokens / _RANGE_POSTINGS), _MIN_RANGES)
    n_lanes = math.isqrt(n_ranges) if n_ranges > _MAX_FAN_OUT else 1
    fan_out = math.ceil(n_ranges / n_lanes)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = (
            _Postings(*posting_reader(batch))
            for batch in slice_batches(batches, _SLICE_BYTES)
        )
        for buffer in _buffer_postings(postings):
            shared, summary = _split_shared_postings(buffer)
            lane = int(summary.tokens.sum() >> 32) % n_lanes
            yield from _partition_postings(summary, fan_out, is_shared=False, lane=lane)
            yield from _partition_postings(shared, fan_out, is_shared=True, lane=lane)

    def repartition_postings(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for buffer in _read_postings(batches):
            yield from _partition_postings(buffer, n_ranges, is_shared=key[1].as_py())

    # Sort so that a retried task builds the same buffers and emits the same output for every range.
    packed = texts.sortWithinPartitions(KEY).mapInArrow(emit_postings, _PACKED_SCHEMA)
    if n_lanes > 1:
        packed = packed.groupBy("token_range", "is_shared").applyInArrow(
            repartition_postings, _PACKED_SCHEMA
        )
    return (
        packed.groupBy("token_range", "is_shared")
        .applyInArrow(_reduce_range, "item bigint, tokens array<bigint>")
        .groupBy("item")
        .agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("tokens"))
    )


def _reduce_range(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a range and emit its shared tokens, keeping at most one posting per token as state."""
    is_shared = key[1].as_py()
    seen: list[_Postings] = []
    for buffer in _read_postings(batches):
        if is_shared:
            yield _group_by_item(buffer)
        else:
            shared, summary = _split_shared_postings(_concat_postings([*seen, buffer]))
            seen = [summary]
            yield _group_by_item(shared)


def _split_shared_postings(postings: _Postings) -> tuple[_Postings, _Postings]:
    """Return the postings of shared tokens and a summary with one posting per token.

    The summary pairs each token with its only item, or with a sentinel if the token is shared.
    """
    ordered = postings.take(np.argsort(postings.tokens))
    starts = run_starts(ordered.tokens)
    item_ids = np.minimum.reduceat(ordered.items, starts)
    item_ids[item_ids != np.maximum.reduceat(ordered.items, starts)] = (
        _MULTI_ITEM_SENTINEL
    )
    is_shared = np.repeat(
        item_ids == _MULTI_ITEM_SENTINEL, np.diff(starts, append=len(ordered.items))
    )
    shared = ordered.take(is_shared & (ordered.items != _MULTI_ITEM_SENTINEL))
    return shared, _Postings(ordered.tokens[starts], item_ids)


def _partition_postings(
    postings: _Postings, n_ranges: int, is_shared: bool, lane: int = 0
) -> Iterator[pa.RecordBatch]:
    """Partition and pack postings into a lane's ranges: by item if `is_shared`, else by token."""
    hashes = (
        mix_hash64(postings.items.view(np.uint64)) if is_shared else postings.tokens
    )
    range_ids = ((hashes >> 32) * np.uint64(n_ranges) >> 32).astype(
        np.int32
    ) + lane * n_ranges
    order = np.argsort(range_ids, kind="stable")
    ordered = postings.take(order)
    starts = run_starts(range_ids[order])
    blobs = [
        ordered.take(slice(*span)).packed() for span in pairwise([*starts, len(order)])
    ]
    if blobs:
        yield pa.record_batch(
            {
                "token_range": range_ids[order[starts]],
                "is_shared": [is_shared] * len(blobs),
                "postings": blobs,
            }
        )


def _group_by_item(postings: _Postings) -> pa.RecordBatch:
    tokens, items = postings.take(np.argsort(postings.items))
    starts = run_starts(items)
    token_lists = to_list_array(
        tokens.view(np.int64), np.diff(starts, append=len(items))
    )
    return pa.record_batch({"item": items[starts], "tokens": token_lists})


def _read_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[_Postings]:
    return _buffer_postings(
        _unpack_postings(blob.as_py())
        for batch in batches
        for blob in batch["postings"]
    )


def _buffer_postings(chunks: Iterable[_Postings]) -> Iterator[_Postings]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk.tokens)
        if n_buffered >= _WINDOW_POSTINGS:
            yield _concat_postings(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _concat_postings(buffer)


def _concat_postings(chunks: list[_Postings]) -> _Postings:
    return _Postings(*map(np.concatenate, zip(*chunks, strict=True)))


def _unpack_postings(blob: bytes) -> _Postings:
    pairs = np.frombuffer(blob, np.uint8).reshape(16, -1).T.copy().view(np.uint64)
    return _Postings(pairs[:, 0], pairs[:, 1].view(np.int64))
