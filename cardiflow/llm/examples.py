"""Build labelled training examples, weighted so that duplicates do not add influence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.rows import (
    KEY,
    KEY_FIELD,
    join_on_doc_key,
    doc_key,
    draw,
    deduplicate_docs,
)
from cardiflow.llm.shingles import to_shingle_sets, word_shingles
from cardiflow.llm.texts import slice_batches
from cardiflow.operators.joins import lookup_join
from cardiflow.session import materialize

_SLICE_BYTES = 2**18
_SHINGLE_WIDTH = 4
_SKETCH_SIZE = 64
# A text is a near-duplicate unless this fraction of its shingles is unique to it.
_UNIQUE_SHINGLE_FRACTION = 0.3
# Weights are multiples of a power of two, so that their sums do not depend on row order.
_WEIGHT_STEPS = 2**20


def build_weighted_examples(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Return (text, toxic, weight) per distinct text and label, sampling at most `max_texts` rows.

    A unique text has weight 1. Near-duplicates with the same label have a total weight of about 1.
    """
    texts = materialize(
        _with_near_duplicate_counts(materialize(_deduplicate_texts(docs, labels)))
    )
    weight = (F.ceil(_WEIGHT_STEPS / F.col("n_copies")) / _WEIGHT_STEPS).alias("weight")
    sample = _sample_by_weight(texts, max_texts).select(KEY, "toxic", "n_rows", weight)
    docs_with_id = docs.select("doc_id", "text").dropna(subset="doc_id")
    examples = deduplicate_docs(
        join_on_doc_key(docs_with_id, F.broadcast(sample), "inner"), F.col("n_rows") > 1
    )
    return examples.select("text", "toxic", "weight")


def _deduplicate_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the first document for each text and label, with its `n_rows` and `sketch`."""
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
    # Compute sketches before the join, so full texts are never shuffled even with many labels.
    schema = f"{KEY_FIELD}, doc_id bigint, sketch array<bigint>"
    keyed_docs = docs.select(doc_key(), F.col("doc_id").cast("bigint"), "text")
    return (
        lookup_join(
            keyed_docs.mapInArrow(_compute_sketches, schema), doc_labels, ["doc_id"]
        )
        .groupBy(KEY, "toxic")
        .agg(F.count("*").alias("n_rows"), F.first("sketch").alias("sketch"))
        .groupBy(f"{KEY}.text_hash", "toxic")
        .agg(F.min(F.struct(KEY, "n_rows", "sketch")).alias("first"))
        .select("toxic", "first.*")
    )


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its bottom-k shingle hashes, most of which near-duplicates share."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        shingle_sets = to_shingle_sets(word_shingles(batch["text"], _SHINGLE_WIDTH))
        sketches = pa.array(
            [shingles[:_SKETCH_SIZE].view(np.int64) for shingles in shingle_sets],
            pa.list_(pa.int64()),
        )
        yield batch.drop_columns("text").append_column("sketch", sketches)


def _with_near_duplicate_counts(texts: DataFrame) -> DataFrame:
    """Add `n_copies`, the estimated number of same-label texts sharing most of a text's sketch.

    Uses shingle counts instead of pairwise comparisons, so the cost is linear in group size.
    """
    shingles = texts.select(
        KEY, "toxic", "n_rows", F.explode_outer("sketch").alias("shingle")
    )
    shared_counts = (
        shingles.groupBy("toxic", "shingle").count().filter(F.col("count") > 1)
    )
    n_copies = F.get(
        "counts", F.floor(F.size("counts") * _UNIQUE_SHINGLE_FRACTION).cast("int")
    )
    return (
        lookup_join(shingles, shared_counts, ["toxic", "shingle"], "left")
        .groupBy(KEY, "toxic", "n_rows")
        .agg(
            F.sort_array(F.collect_list(F.coalesce("count", F.lit(1)))).alias("counts")
        )
        .select(KEY, "toxic", "n_rows", n_copies.alias("n_copies"))
    )


def _sample_by_weight(texts: DataFrame, max_texts: int) -> DataFrame:
    """Sample at most `max_texts` texts by weight, so near-duplicates are not overrepresented.

    `n_copies` is capped at the expected number of a text's near-duplicates in the sample.
    """
    n_texts, n_groups = texts.agg(F.count("*"), F.sum(1 / F.col("n_copies"))).first()
    if n_texts <= max_texts:
        return texts
    sampling_key = draw(f"{KEY}.text_hash", "toxic") * F.col("n_copies")
    candidates = texts.filter(
        F.least(sampling_key, F.lit(1)) * n_groups < 2 * max_texts + 100
    )
    sample = materialize(candidates.orderBy(sampling_key).limit(max_texts))
    cutoff = sample.agg(F.greatest(F.max(sampling_key), F.lit(1))).first()[0]
    return sample.withColumn("n_copies", F.least("n_copies", F.lit(cutoff)))
