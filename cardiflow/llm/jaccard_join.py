"""An exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count shingle frequencies and prune sets with too many unique shingles to match another set.
3. Index the remaining prefixes: rare shingles individually, frequent ones in pairs or triples.
4. Verify sets that share a signature and pass the size filter, then group matches with union-find.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.components import connected_components
from cardiflow.llm.linking import sum_similar_weights, find_verified_links
from cardiflow.llm.prefixes import prefix_signatures
from cardiflow.llm.rows import (
    KEY,
    KEY_FIELD,
    join_on_doc_key,
    bounded_lookup,
    doc_key,
    deduplicate_docs,
    unused_column_name,
)
from cardiflow.llm.shingles import to_shingle_sets, word_shingles
from cardiflow.llm.sieve import find_shared_tokens
from cardiflow.llm.texts import run_starts, slice_batches, use_small_batches
from cardiflow.operators.joins import materialize_lookup, broadcast_if_small
from cardiflow.session import materialize, materialize_and_count

_RESULT_COLUMNS = ("n_shingles", "component_id", "component_size")
_SLICE_BYTES = 2**18
_SETS_PER_BATCH = 256
# A shingle is indexed by its token, the high 48 bits of its fingerprint. Token collisions only
# add candidates. This leaves the low bits free to store the token's frequency level.
_LEVEL_BITS = 16
_INDEX_SCHEMA = f"""{KEY_FIELD}, item bigint, n_shingles bigint,
    centrality bigint, reach map<bigint, bigint>"""


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    combine_from: tuple[int, ...] = (16, 1024),
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `component_size` to each row.

    Two documents are linked when their sets of `width`-word shingles have a Jaccard similarity of
    at least `percent` percent. `component_id` is the smallest `doc_id` in the connected component,
    or null if all its ids are null, and `component_size` is its row count. A text shorter than
    `width` words is one shingle; a null or blank text has none and is never linked. Texts are not
    truncated. All rows and columns are preserved, except columns overwritten by a result column.
    Duplicate rows share a component.

    Shingles that occur in at least `combine_from[0]` sets are indexed in pairs, those in at least
    `combine_from[1]` in triples, and so on. These thresholds are rounded down to powers of two and
    affect only performance.
    """
    with use_small_batches(docs.sparkSession):
        groups = _assign_components(docs, width, percent, combine_from)
    return join_on_doc_key(
        docs, materialize_lookup(groups.select(KEY, *_RESULT_COLUMNS))
    )


def count_links(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    combine_from: tuple[int, ...] = (16, 1024),
) -> DataFrame:
    """Like `find_near_duplicate_groups`, but also add `n_links`, the count of directly linked rows.

    The count is exact, excludes the row itself, and does not materialize pairs as rows. Identical
    sets are compared only once, but unlike finding a component, counting its links is quadratic in
    its number of distinct sets.
    """
    with use_small_batches(docs.sparkSession):
        groups = materialize(_assign_components(docs, width, percent, combine_from))
        distinct_sets = (
            groups.filter((F.col("component_size") > 1) & (F.col("n_shingles") > 0))
            .groupBy(F.col("root").alias("leader"), "item")
            .agg(F.min(KEY).alias(KEY), F.sum("n_rows").alias("weight"))
        )
        members = join_on_doc_key(
            docs.select("doc_id", "text"), materialize_lookup(distinct_sets), "inner"
        )
        members = materialize(members.drop("doc_id").dropDuplicates(["item"]))
        match_counts = sum_similar_weights(
            members, partial(word_shingles, width=width), percent
        )
        groups_with_counts = groups.join(
            materialize_lookup(match_counts), "item", "left"
        )
    n_links = F.coalesce(F.col("weight") - 1, F.lit(0)).alias("n_links")
    return join_on_doc_key(
        docs,
        materialize_lookup(groups_with_counts.select(KEY, *_RESULT_COLUMNS, n_links)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    combine_from: tuple[int, ...] = (16, 1024),
) -> DataFrame:
    """Keep one row per `find_near_duplicate_groups` group, choosing the smallest `doc_id`."""
    with use_small_batches(docs.sparkSession):
        groups = _assign_components(docs, width, percent, combine_from)
    # Unique documents need no keep/drop flag, so the lookup grows only with the duplicates.
    is_first_col = unused_column_name(docs, "is_first")
    duplicates = groups.filter((F.col(KEY) != F.col("first")) | (F.col("n_rows") > 1))
    keep_flags = duplicates.select(
        KEY, (F.col(KEY) == F.col("first")).alias(is_first_col)
    )
    retained_docs = join_on_doc_key(docs, materialize_lookup(keep_flags)).filter(
        ~F.col(is_first_col).eqNullSafe(False)
    )
    return deduplicate_docs(retained_docs, F.col(is_first_col).isNotNull()).drop(
        is_first_col
    )


def _assign_components(
    docs: DataFrame, width: int, percent: int, combine_from: tuple[int, ...]
) -> DataFrame:
    """Return one row per document, with its component's id, size and first document key."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    summaries = materialize(_summarize_shingle_sets(docs, width))
    distinct_sets, n_sets = materialize_and_count(
        summaries.groupBy("digest")
        .agg(F.min(F.struct("item", KEY, "n_shingles", "n_tokens")).alias("first"))
        .select("digest", "first.*")
    )
    candidates = _find_candidates(
        docs, distinct_sets, n_sets, width, percent, combine_from
    )
    links = find_verified_links(
        candidates, partial(word_shingles, width=width), percent
    )
    members = materialize(
        summaries.groupBy(KEY, "doc_id", "digest", "n_shingles")
        .agg(F.count("*").alias("n_rows"))
        .join(distinct_sets.select("digest", "item"), "digest")
        .join(materialize_lookup(connected_components(links)), "item", "left")
        .withColumn("root", F.coalesce("root", "item"))
        .drop("digest")
    )
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.sum("n_rows").alias("component_size"),
        F.min(KEY).alias("first"),
    )
    return members.join(materialize(components), "root")


def _summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Compute each row's shingle set size and digest, and assign a surrogate `item` id.

    The id is only stable once the result is materialized.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            shingle_sets = to_shingle_sets(word_shingles(batch["text"], width))
            yield pa.record_batch(
                {
                    KEY: batch[KEY],
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "n_tokens": [
                        len(run_starts(shingles >> _LEVEL_BITS))
                        for shingles in shingle_sets
                    ],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                }
            )

    schema = (
        f"{KEY_FIELD}, doc_id bigint, n_shingles bigint, n_tokens bigint, digest binary"
    )
    per_doc_digest = F.col(KEY).cast("string").cast("binary")
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(per_doc_digest)
    summaries = docs.select(doc_key(), "doc_id", "text").mapInArrow(
        summarize_batches, schema
    )
    return summaries.withColumns(
        {"digest": digest, "item": F.monotonically_increasing_id()}
    )


def _find_candidates(
    docs: DataFrame,
    distinct_sets: DataFrame,
    n_sets: int,
    width: int,
    percent: int,
    combine_from: tuple[int, ...],
) -> DataFrame:
    """Return the sets that may match another set, with their texts and signature buckets."""

    def extract_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, counts = word_shingles(batch["text"], width)
        return shingles >> _LEVEL_BITS << _LEVEL_BITS, np.repeat(
            batch["item"].to_numpy(), counts
        )

    items = broadcast_if_small(distinct_sets.select(KEY, "item"), n_sets)
    texts = docs.select(doc_key(), "text").join(items, KEY)
    n_tokens = distinct_sets.agg(F.sum("n_tokens")).first()[0] or 0
    eligible_sets = materialize(
        find_shared_tokens(texts, extract_postings, n_tokens)
        .join(broadcast_if_small(distinct_sets.drop("digest"), n_sets), "item")
        .withColumn("n_private", F.col("n_tokens") - F.size("tokens"))
        .filter(100 * F.col("n_private") <= (100 - percent) * F.col("n_shingles"))
    )
    index = materialize(_build_signature_index(eligible_sets, percent, combine_from))
    buckets, n_candidates = materialize_and_count(_find_candidate_buckets(index))
    candidate_keys = index.select(KEY, "item", "centrality").join(
        buckets, "item", "semi"
    )
    candidate_docs = join_on_doc_key(
        docs, bounded_lookup(candidate_keys, n_candidates), "inner"
    )
    return materialize(candidate_docs.dropDuplicates(["item"]).join(buckets, "item"))


def _build_signature_index(
    eligible_sets: DataFrame, percent: int, combine_from: tuple[int, ...]
) -> DataFrame:
    """Build the prefix signature index, with one row per set.

    `reach` maps each signature to the maximum size of a set that can match through it.
    `centrality` increases with token frequency, so an original scores higher than its variants.
    """
    level_thresholds = sorted(
        max(frequency, 2).bit_length() - 1 for frequency in combine_from
    )
    signature_type = pa.struct(
        {"centrality": pa.int64(), "reach": pa.map_(pa.int64(), pa.int64())}
    )
    passthrough_cols = [KEY, "item", "n_shingles"]

    def compute_signatures(
        tokens: np.ndarray, n_private: int, size: int
    ) -> tuple[int, dict[int, int]]:
        values = tokens >> _LEVEL_BITS
        levels = tokens & (2**_LEVEL_BITS - 1)
        order = np.lexsort((values, levels))
        arities = 1 + np.searchsorted(level_thresholds, levels[order], side="right")
        sorted_tokens = list(zip(values[order].tolist(), arities.tolist(), strict=True))
        return 1000 * (levels + 1).sum() // size, prefix_signatures(
            sorted_tokens, n_private, size, percent
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_SETS_PER_BATCH):
                tokens = (
                    token_list.values.to_numpy() for token_list in chunk["tokens"]
                )
                sizes = chunk["n_private"].to_pylist(), chunk["n_shingles"].to_pylist()
                signature_arrays = pa.array(
                    map(compute_signatures, tokens, *sizes), signature_type
                ).flatten()
                yield pa.record_batch(
                    chunk.select(passthrough_cols).columns + signature_arrays,
                    passthrough_cols + signature_type.names,
                )

    postings = eligible_sets.select(
        *passthrough_cols, "n_private", F.explode("tokens").alias("token")
    )
    frequent_tokens = (
        postings.groupBy("token")
        .agg((F.length(F.bin(F.count("*"))) - 1).alias("level"))
        .filter(F.col("level") >= min(level_thresholds, default=1))
    )
    return (
        postings.join(materialize_lookup(frequent_tokens), "token", "left")
        .groupBy(*passthrough_cols, "n_private")
        .agg(
            F.collect_list(F.col("token") + F.coalesce("level", F.lit(0))).alias(
                "tokens"
            )
        )
        .mapInArrow(index_batches, _INDEX_SCHEMA)
    )


def _find_candidate_buckets(index: DataFrame) -> DataFrame:
    """Return each set's signature buckets that contain another set and pass the size filter."""
    entries = index.select(
        "item", "n_shingles", F.explode("reach").alias("bucket", "largest")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest_member"),
        F.max("largest").alias("largest_wanted"),
        F.count("*").alias("n_members"),
    )
    return (
        entries.join(
            materialize_lookup(
                bucket_stats.filter(F.col("n_members") > 1).drop("n_members")
            ),
            "bucket",
        )
        .filter(F.col("largest") >= F.col("smallest_member"))
        .filter(F.col("n_shingles") <= F.col("largest_wanted"))
        .groupBy("item")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
