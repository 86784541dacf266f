"""Corpus-wide deduplication of exact and near-duplicate lines.

Computes a MinHash signature from each line's character shingles. Lines that share an LSH band are
verified by exact Jaccard similarity and grouped into connected components with union-find. Only
the first occurrence in each component is kept. Lines are identified by 64-bit fingerprints, so
only the text of candidate lines is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.components import connected_components
from cardiflow.llm.linking import find_verified_links
from cardiflow.llm.minhash import Banding
from cardiflow.llm.rows import (
    KEY,
    KEY_FIELD,
    join_on_doc_key,
    doc_key,
    unused_column_name,
    with_results,
)
from cardiflow.llm.shingles import character_shingles
from cardiflow.llm.sieve import find_shared_tokens
from cardiflow.llm.texts import (
    WHITE_SPACE,
    to_list_array,
    counts_to_offsets,
    slice_batches,
    use_small_batches,
    utf8_bytes,
)
from cardiflow.operators.joins import materialize_lookup, broadcast_if_small
from cardiflow.session import materialize, materialize_and_count

_LINE_NUMBERS_PER_ROW = 16
_UNUSED_BAND_BITS = 8
_SLICE_BYTES = 2**20
_LINES_PER_BATCH = 2048


@dataclass(frozen=True)
class LineMatchConfig:
    """Shingle width, similarity threshold and LSH parameters for line matching.

    The defaults detect a pair with 99.4% probability at 80% similarity, and 99.98% at 85%.
    """

    width: int = 5
    percent: int = 80
    n_bands: int = 22
    band_rows: int = 7


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from `text` and add the number removed as `n_dropped`.

    Lines are split on LF, then trimmed and lowercased for comparison. A line shorter than the
    shingle width is a single shingle, and long lines are not truncated. Each component keeps its
    earliest line in the document with the smallest `doc_id`. Blank lines are always kept.
    Every row is returned: null text stays null, and text with all lines removed becomes empty.
    Duplicate rows are not deduplicated against each other. Null ids sort last, ties on id are
    broken deterministically, and other columns pass through.
    """
    deduped_df, dropped_col = _rewrite_texts(docs, config)
    n_dropped = F.coalesce(F.array_size(F.col(dropped_col)["line_nos"]), F.lit(0))
    return with_results(deduped_df, {"n_dropped": n_dropped}).drop(dropped_col)


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Like `dedup_lines`, but omit `n_dropped` and drop rows that deduplication leaves blank."""
    deduped_df, dropped_col = _rewrite_texts(docs, config)
    return deduped_df.filter(~F.col(dropped_col)["is_all"].eqNullSafe(True)).drop(
        dropped_col
    )


def _rewrite_texts(docs: DataFrame, config: LineMatchConfig) -> tuple[DataFrame, str]:
    """Return the rows with deduplicated text and the name of the added dropped-lines column."""
    texts = docs.select(doc_key(), "text")
    dropped_col = unused_column_name(docs, "dropped")
    shingle_fn = partial(character_shingles, width=config.width)
    with use_small_batches(docs.sparkSession):
        occurrences = _explode_line_occurrences(texts)
        links = find_verified_links(
            _find_candidate_lines(texts, occurrences, config),
            shingle_fn,
            config.percent,
        )
        duplicates = _find_duplicate_occurrences(
            occurrences, connected_components(links)
        )
    all_dropped = F.size("line_nos") == F.col("n_lines")
    dropped_by_doc = _collect_line_numbers(duplicates, "n_lines").select(
        KEY, F.struct("line_nos", all_dropped.alias("is_all")).alias(dropped_col)
    )

    def remove_dropped_lines(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped_col)["line_nos"]
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    deduped_text = F.transform(F.array(F.split("text", "\n")), remove_dropped_lines)[0]
    text = F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(deduped_text)
    return join_on_doc_key(docs, dropped_by_doc).withColumn("text", text), dropped_col


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a flat array of trimmed lines, their fingerprints, and the line count per text."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    data, sizes = utf8_bytes(lines)
    view = data.data
    spans = pairwise(counts_to_offsets(sizes).tolist())
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans], np.uint64
    )
    return lines, hashes.view(np.int64), line_lists.value_lengths().to_numpy()


def _explode_line_occurrences(texts: DataFrame) -> DataFrame:
    """Return (doc_key, n_lines, line_no, item) per non-blank line; `item` is its fingerprint."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            lines, hashes, counts = _lines(batch["text"])
            masked_hashes = pa.array(hashes, mask=utf8_bytes(lines)[1] == 0)
            yield pa.record_batch(
                {KEY: batch[KEY], "items": to_list_array(masked_hashes, counts)}
            )

    hashed_df = texts.mapInArrow(hash_lines, f"{KEY_FIELD}, items array<bigint>")
    hashed_df = materialize(
        hashed_df.withColumn("n_lines", F.size(F.array_compact("items")))
    )
    return hashed_df.select(
        KEY, "n_lines", F.posexplode("items").alias("line_no", "item")
    ).dropna()


def _find_candidate_lines(
    texts: DataFrame, occurrences: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the distinct lines that share an LSH band with another line.

    Centrality favours likely originals, which have the most copies and shared bands.
    """
    banding = Banding.of(config.n_bands, config.band_rows)

    def compute_band_hashes(lines: pa.Array) -> np.ndarray:
        shingles, counts = character_shingles(lines, config.width, np.uint32)
        return (
            banding.bands((shingles, counts[counts > 0])).ravel() << _UNUSED_BAND_BITS
        )

    def build_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        lines, hashes, _ = _lines(batch["text"])
        chunks = (
            lines.slice(start, _LINES_PER_BATCH)
            for start in range(0, len(lines), _LINES_PER_BATCH)
        )
        line_ids = np.repeat(hashes[utf8_bytes(lines)[1] > 0], config.n_bands)
        return (
            np.concatenate([compute_band_hashes(chunk) for chunk in chunks]),
            line_ids,
        )

    band_matches = find_shared_tokens(
        texts, build_postings, occurrences.count() * config.n_bands
    )
    band_matches, n_matches = materialize_and_count(band_matches)
    candidates = occurrences.join(
        broadcast_if_small(band_matches.select("item"), n_matches), "item", "semi"
    )
    first_position = F.min(_line_position()).alias("at")
    n_copies = F.count("*").alias("n_copies")
    candidates = materialize(candidates.groupBy("item").agg(first_position, n_copies))
    line = F.btrim(F.get("lines", F.col("line_no")), F.lit(WHITE_SPACE))
    candidate_texts = (
        texts.join(_collect_line_numbers(candidates.select("at.*")), KEY)
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("line_no", F.explode("line_nos"))
        .select(_line_position().alias("at"), line.alias("text"))
    )
    centrality = F.col("n_copies") + F.size("tokens")
    return materialize(
        candidate_texts.dropDuplicates(["at"])
        .join(candidates.join(band_matches, "item"), "at")
        .select(
            "item",
            "text",
            F.col("tokens").alias("buckets"),
            centrality.alias("centrality"),
        )
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all but the first occurrence of each line or near-duplicate component."""
    exact_duplicates = occurrences.groupBy("item").count().filter(F.col("count") > 1)
    self_roots = exact_duplicates.select("item").union(components.select("root"))
    item_roots = components.union(self_roots.withColumn("root", F.col("item")))
    item_roots = materialize_lookup(
        item_roots.groupBy("item").agg(F.min("root").alias("root"))
    )
    clustered_df = occurrences.join(item_roots, "item")
    first_positions = materialize_lookup(
        clustered_df.groupBy("root").agg(F.min(_line_position()).alias("first"))
    )
    return clustered_df.join(first_positions, "root").filter(
        _line_position() != F.col("first")
    )


def _line_position() -> Column:
    return F.struct(KEY, "line_no")


def _collect_line_numbers(positions: DataFrame, *doc_cols: str) -> DataFrame:
    """Aggregate `line_nos` per document, with a broadcast hint if the total size is small."""
    line_nos_df = positions.groupBy(KEY, *doc_cols).agg(
        F.collect_set("line_no").alias("line_nos")
    )
    line_nos_df = materialize(line_nos_df)
    effective_rows = line_nos_df.agg(
        F.sum(1 + F.size("line_nos") / _LINE_NUMBERS_PER_ROW)
    ).first()[0]
    return broadcast_if_small(line_nos_df, effective_rows or 0)
