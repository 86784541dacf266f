"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

Splitting a text changes the tokens near the split, so adjacent chunks overlap and are spliced where
both encode the same unit at the same offset, far from either chunk's edge. This splice is safe. The
left chunk is correct up to that point, because it was correct at its previous splice and its edge
is beyond any look-ahead. The right chunk is correct from that point on, because the tokenizer
carries no state into a new unit. If a chunk boundary has no such unit, e.g. inside a very long
word, the document is re-encoded with a larger overlap, ultimately as a single chunk.

If the tokenizer encodes words independently, words far from both boundaries are only counted, with
each distinct word tokenized once per batch.
"""

import math
from collections.abc import Iterator
from itertools import batched, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiflow.functions.structs import record
from cardiflow.llm.encoders import Encoder, Encoding, load_encoder
from cardiflow.llm.rows import (
    KEY,
    KEY_FIELD,
    join_on_doc_key,
    doc_key,
    unused_column_name,
    with_results,
)
from cardiflow.llm.texts import WHITE_SPACE, slice_batches
from cardiflow.operators.joins import materialize_lookup
from cardiflow.session import materialize

# Characters at a chunk's edge that are excluded from splicing; longer than any special token.
_MARGIN = 48
_RETRY_GROWTH_FACTOR = 4
_CHUNKS_PER_BATCH = 64
_SLICE_BYTES = 2**21


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 16_384, overlap: int = 128
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `n_chunks`, the number of chunks that were spliced.

    The count matches encoding the whole text at once, without added special tokens, truncation or
    padding. A null or empty text has zero bytes and zero tokens. Texts that fit in one chunk are
    counted map-side; only the chunks of longer texts are shuffled. All rows are returned, including
    duplicates and rows without an id. Input columns are preserved unless a result overwrites them.

    Args:
        tokenizer_path: a `tokenizers` .json file or a SentencePiece .model file.
        chunk_chars: the distance between chunk boundaries, at least twice the overlap.
        overlap: the initial number of characters a chunk extends past each boundary.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("overlap must be positive and at most half of chunk_chars")
    encoder = load_encoder(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("bigint")
    def count_unchunked(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.counts(texts.fill_null("")), pa.int64())

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    is_long = n_bytes > chunk_chars
    long_texts = docs.filter(is_long).select(doc_key(), "text")
    counts = _count_long_text_tokens(long_texts, encoder, chunk_chars, overlap)
    whole_col = unused_column_name(docs, "whole")
    spliced_col = unused_column_name(docs, "spliced")
    counts = counts.select(KEY, F.struct("n_tokens", "n_chunks").alias(spliced_col))
    # Compute these before the join so the text column can be pruned unless the caller selects it.
    short_text_count = count_unchunked(F.when(~is_long, F.col("text")))
    with_sizes = docs.withColumn(
        whole_col, record(n_bytes=n_bytes, n_tokens=short_text_count)
    )
    results = {
        "n_bytes": F.col(whole_col)["n_bytes"],
        "n_tokens": F.coalesce(
            F.col(spliced_col)["n_tokens"], F.col(whole_col)["n_tokens"]
        ),
        "n_chunks": F.coalesce(F.col(spliced_col)["n_chunks"], F.lit(1)),
    }
    return with_results(
        join_on_doc_key(with_sizes, materialize_lookup(counts)), results
    ).drop(whole_col, spliced_col)


def _count_long_text_tokens(
    texts: DataFrame, encoder: Encoder, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return (doc_key, n_tokens, n_chunks), retrying unaligned texts with a larger overlap."""
    chunks = _split_into_chunks(texts, chunk_chars, overlap).hint(
        "rebalance", KEY, "chunk_no"
    )
    counts = materialize(
        _merge_chunk_counts(_encode_chunks(chunks, encoder, chunk_chars, overlap))
    )
    unaligned = counts.filter(F.col("n_tokens").isNull()).select(KEY)
    if not unaligned.count():
        return counts
    retry_overlap = overlap * _RETRY_GROWTH_FACTOR
    retry_texts = texts.join(materialize_lookup(unaligned), KEY, "semi")
    return counts.dropna().union(
        _count_long_text_tokens(
            retry_texts, encoder, max(chunk_chars, 2 * retry_overlap), retry_overlap
        )
    )


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, str]]:
        for row, scalar in enumerate(batch["text"]):
            text = scalar.as_py()
            for chunk_no in range(
                max(math.ceil((len(text) - overlap) / chunk_chars), 1)
            ):
                start = chunk_no * chunk_chars
                yield row, chunk_no, text[
                    max(start - overlap, 0) : start + chunk_chars + overlap
                ]

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_batch in batched(iter_chunks(batch), _CHUNKS_PER_BATCH):
                rows, chunk_nos, chunks = map(list, zip(*chunk_batch, strict=True))
                keys = batch[KEY].take(rows)
                yield pa.record_batch(
                    {KEY: keys, "chunk_no": chunk_nos, "text": chunks}
                )

    return texts.mapInArrow(split_texts, f"{KEY_FIELD}, chunk_no bigint, text string")


def _encode_chunks(
    chunks: DataFrame, encoder: Encoder, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the candidate splice points near its two boundaries."""
    splice_type = pa.map_(pa.int64(), pa.int64())
    summary_type = pa.struct(
        {"n_tokens": pa.int64(), "head": splice_type, "tail": splice_type}
    )
    reach = overlap - _MARGIN

    def split_interior(chunk_no: int, text: str) -> tuple[str, str]:
        """Split a chunk into its concatenated boundary regions and the words between them."""
        if not encoder.drops_white_space:
            return text, ""
        bounds = 2 * overlap, chunk_chars - overlap
        start = min(
            (pos for ch in WHITE_SPACE if (pos := text.find(ch, *bounds)) >= 0),
            default=0,
        )
        end = max(start, *(text.rfind(ch, *bounds) for ch in WHITE_SPACE))
        return text[:start] + text[end:], text[start:end]

    def summarize_chunk(
        chunk_no: int, edges: str, interior: str, n_interior: int
    ) -> tuple:
        tokens = encoder.encode(edges)
        left_boundary = overlap if chunk_no else 0
        head = _find_splice_points(tokens, left_boundary, reach) if chunk_no else {}
        tail = _find_splice_points(
            tokens, left_boundary + chunk_chars - len(interior), reach
        )
        return (
            len(tokens.ids) + n_interior,
            head,
            {key: n + n_interior for key, n in tail.items()},
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            chunk_nos = batch["chunk_no"].to_pylist()
            edges, interiors = zip(
                *map(split_interior, chunk_nos, batch["text"].to_pylist())
            )
            interior_counts = map(int, encoder.counts(pa.array(interiors, pa.string())))
            summaries = map(
                summarize_chunk, chunk_nos, edges, interiors, interior_counts
            )
            columns = [
                batch[KEY],
                batch["chunk_no"],
                *pa.array(summaries, summary_type).flatten(),
            ]
            yield pa.record_batch(columns, [KEY, "chunk_no", *summary_type.names])

    fields = "chunk_no bigint, n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"
    return chunks.mapInArrow(encode_batches, f"{KEY_FIELD}, {fields}").dropDuplicates(
        [KEY, "chunk_no"]
    )


def _find_splice_points(tokens: Encoding, boundary: int, reach: int) -> dict[int, int]:
    """Map the (span, ids) hash of each inner unit near a boundary to its first token's index."""
    splice_points = {}
    for first, stop in pairwise(tokens.unit_starts[1:-1]):
        start = tokens.offsets[first][0] - boundary
        end = tokens.offsets[stop - 1][1] - boundary
        if end > reach:
            break
        if start >= max(-reach, tokens.offsets[first - 1][1] - boundary):
            unit_key = repr((start, end, tokens.ids[first:stop]))
            splice_points[xxhash.xxh3_64_intdigest(unit_key.encode()) >> 1] = first
    return splice_points


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum the tokens between splice points; `n_tokens` is null if a boundary has no common unit."""
    window = Window.partitionBy(KEY).orderBy("chunk_no")
    with_next = encoded.withColumn("following", F.lead("head").over(window))
    splice_key = F.get(
        F.array_intersect(F.map_keys("tail"), F.map_keys("following")), 0
    )
    net_count = F.try_element_at("tail", splice_key) - F.try_element_at(
        "following", splice_key
    )
    chunk_tokens = F.when(F.col("following").isNull(), F.col("n_tokens")).otherwise(
        net_count
    )
    return with_next.groupBy(KEY).agg(
        F.when(F.count(chunk_tokens) == F.count("*"), F.sum(chunk_tokens)).alias(
            "n_tokens"
        ),
        F.count("*").alias("n_chunks"),
    )
