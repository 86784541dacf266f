"""Predefined corpus queries. Each takes `(spark, data_dir)` and runs over full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.llm.chat import format_chats
from cardiflow.llm.decontamination import find_leaks
from cardiflow.llm.jaccard_join import find_near_duplicate_groups
from cardiflow.llm.line_dedup import dedup_lines
from cardiflow.llm.lm_scoring import score_language
from cardiflow.llm.mixing import plan_mix
from cardiflow.llm.neighbours import nearest_neighbours
from cardiflow.llm.token_counts import count_tokens
from cardiflow.llm.toxicity import THRESHOLD, fit_lexicon, score_toxicity
from cardiflow.llm.warc import read_archives, resolve_revisits, write_archives
from cardiflow.session import new_scratch_path
from cardiflow.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the toxicity labels, holding out 20%."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability with a lexicon fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_lexicon(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").alias("n_terms"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_language(docs, docs.filter(~_in_fold(1))).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose `vec_id` is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and format it as ChatML."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights cycling 1, 2, 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "containment"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_dropped")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with payload deduplication, then read back the record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold out of five. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
