"""Detect benchmark contamination in documents using only built-in DataFrame functions.

A short item has near-zero Jaccard similarity to a long document that contains it, so matching uses
containment: the probability that one of an item's minimum hashes appears in a document equals the
fraction of the item that the document contains. Items are partitioned by size. Each partition has
its own signature length, derived from its upper size bound, and its own maximum signature hash. A
document probes a partition only with hashes up to that maximum, and only if it is long enough to
match the partition's items. Signatures are longer than the number of shingles a match may be
missing, so there are no false negatives. Candidates are then verified against the actual shingles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiflow.llm.rows import (
    KEY,
    join_on_doc_key,
    doc_key,
    unused_column_name,
    with_results,
)
from cardiflow.operators.joins import materialize_lookup
from cardiflow.session import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EXTRA_SIGNATURE_HASHES = 2
_COMMON_PHRASE_ITEMS = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    passage: int = 13,
) -> DataFrame:
    """Add `contaminated`, the sorted matching `item_ids` and their maximum `containment`.

    A document matches an item of `benchmark` (item_id, text) if it contains at least `percent`
    percent of the item's distinct `width`-word shingles or, regardless of item length, as many of
    them as there are in a passage of `passage` words. The shingles may occur anywhere in the full
    text. Words are lowercased runs of letters and digits. An item shorter than `width` words is a
    single shingle and matches wherever its words appear consecutively. Null texts and texts without
    words never match, and an empty benchmark flags no documents. Items with a duplicate id are
    matched separately and listed once; an item with a null id flags the document but is not listed.
    """
    leaks_col = unused_column_name(docs, "leaks")
    summary = F.struct(
        F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    matches = _find_benchmark_matches(docs, benchmark, width, percent, passage)
    leaks_by_doc = matches.groupBy(KEY).agg(summary.alias(leaks_col))
    result_columns = {
        "contaminated": F.col(leaks_col).isNotNull(),
        "item_ids": F.coalesce(F.col(leaks_col)["item_ids"], F.array()),
        "containment": F.coalesce(F.col(leaks_col)["containment"], F.lit(0.0)),
    }
    return with_results(
        join_on_doc_key(docs, materialize(leaks_by_doc)), result_columns
    ).drop(leaks_col)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    passage: int = 13,
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated and return the rest unchanged."""
    contaminated_keys = (
        _find_benchmark_matches(docs, benchmark, width, percent, passage)
        .select(KEY)
        .distinct()
    )
    return join_on_doc_key(docs, materialize_lookup(contaminated_keys), "anti")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, percent: int, passage: int
) -> DataFrame:
    """Return (doc_key, item, containment) for each matching document and benchmark item."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = docs.select(doc_key(), "text")
    n_passage_shingles = max(passage - width + 1, 1)
    item_shingles = _item_shingles(benchmark, width, percent, n_passage_shingles)
    signatures = materialize(
        _build_signatures(item_shingles, percent, n_passage_shingles)
    )
    distinct_widths = sorted(
        row.width for row in item_shingles.select("width").distinct().collect()
    )
    widths = F.lit(distinct_widths or [width])
    candidates = materialize(
        _find_candidate_pairs(_explode_shingles(texts, widths, width), signatures)
    )
    candidate_docs = texts.join(
        materialize_lookup(candidates.select(KEY).distinct()), KEY, "semi"
    )
    doc_shingles = (
        _explode_shingles(candidate_docs, widths, width)
        .join(
            materialize_lookup(item_shingles.select("hash").distinct()), "hash", "semi"
        )
        .select(KEY, "shingle")
    )
    return (
        candidates.join(item_shingles, "item")
        .join(doc_shingles, [KEY, "shingle"], "semi")
        .groupBy(KEY, "item", "size", "n_needed")
        .count()
        .filter(F.col("count") >= F.col("n_needed"))
        .select(KEY, "item", (F.col("count") / F.col("size")).alias("containment"))
    )


def _explode_shingles(texts: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Explode texts to one row per `width` and position, with `shingle`, `hash`, `n_positions`."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    width = F.col("width")
    n_positions = F.size("words") - width + 1
    is_valid_width = width.between(1, F.size("words"))
    positions = F.when(is_valid_width, F.sequence(F.lit(0), F.col("n_positions") - 1))
    shingle_words = [
        F.when(width > n, F.get("words", F.col("position") + n))
        for n in range(max_width)
    ]
    return (
        texts.withColumn("words", words)
        .withColumn("width", F.explode(widths))
        .withColumn("n_positions", n_positions)
        .withColumn("position", F.explode(positions))
        .withColumns(
            {
                "shingle": F.concat_ws(" ", *shingle_words),
                "hash": F.xxhash64(*shingle_words),
            }
        )
        .drop("text", "words", "position")
    )


def _item_shingles(
    benchmark: DataFrame, width: int, percent: int, n_passage_shingles: int
) -> DataFrame:
    """Return each item's distinct shingles, with its `size` and match threshold `n_needed`."""
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    texts = benchmark.select(item_key, "text")
    item_width = F.least(F.size("words"), F.lit(width))
    shingles = (
        _explode_shingles(texts, F.array(item_width), width)
        .drop("n_positions")
        .distinct()
    )
    with_size = shingles.withColumn(
        "size", F.count("*").over(Window.partitionBy("item"))
    )
    return materialize(
        with_size.withColumn(
            "n_needed",
            _min_matching_shingles(F.col("size"), percent, n_passage_shingles),
        )
    )


def _min_matching_shingles(
    size: Column, percent: int, n_passage_shingles: int
) -> Column:
    return F.least(
        size - F.floor(size * (100 - percent) / 100), F.lit(n_passage_shingles)
    )


def _build_signatures(
    item_shingles: DataFrame, percent: int, n_passage_shingles: int
) -> DataFrame:
    """Return each item's lowest hashes, with its size partition and the `min_hits` for a match.

    Each partition spans a factor of sqrt(2) in size. Phrases common to many items are used only
    when an item has too few other shingles, to avoid an explosion of candidate pairs.
    """
    common_hashes = (
        item_shingles.groupBy("hash")
        .count()
        .filter(F.col("count") > _COMMON_PHRASE_ITEMS)
    )
    rank_window = Window.partitionBy("item").orderBy(F.col("count").isNotNull(), "hash")
    max_size = F.ceil(F.pow(2, F.col("partition") / 2))
    signature_length = F.least(
        max_size
        - _min_matching_shingles(max_size, percent, n_passage_shingles)
        + _EXTRA_SIGNATURE_HASHES,
        "size",
    )
    min_hits = signature_length - (F.col("size") - F.col("n_needed"))
    return (
        item_shingles.join(materialize_lookup(common_hashes), "hash", "left")
        .withColumn("partition", F.ceil(2 * F.log2("size")))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= signature_length)
        .select(
            "hash", "item", "width", "partition", "n_needed", min_hits.alias("min_hits")
        )
    )


def _find_candidate_pairs(shingles: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return (doc_key, item) pairs with at least `min_hits` hits on the item's signature."""
    partition_bounds = signatures.groupBy("width", "partition").agg(
        F.min("n_needed"), F.max("hash")
    )
    hash_limits = [
        F.when(
            (F.col("width") == width) & (F.col("n_positions") >= min_positions),
            F.lit(max_hash),
        )
        for width, _, min_positions, max_hash in sorted(partition_bounds.collect())
    ]
    hash_limit = F.greatest(F.lit(None), F.lit(None), *hash_limits)
    return (
        shingles.filter(F.col("hash") <= hash_limit)
        .join(materialize_lookup(signatures.drop("width")), "hash")
        .filter(F.col("n_positions") >= F.col("n_needed"))
        .groupBy(KEY, "item", "min_hits")
        .count()
        .filter(F.col("count") >= F.col("min_hits"))
        .select(KEY, "item")
    )
