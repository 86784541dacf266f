"""Weighted source mixing with exact word budgets.

Documents in each source are randomly ordered by a hash key. A source's budget is filled with full
epochs, then with the lowest-keyed documents, the last of which is truncated. The running totals
that locate this cutoff are computed per key range, so a very large source does not cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiflow.llm.rows import (
    KEY,
    doc_key,
    draw,
    deduplicate_docs,
    unused_column_name,
    with_results,
)
from cardiflow.llm.texts import WHITE_SPACE, word_count
from cardiflow.operators.joins import materialize_lookup
from cardiflow.operators.ordering import (
    PRECEDING_FRAME,
    with_row_numbers,
    with_running_totals,
)
from cardiflow.session import GROUP_ROW_LIMIT, materialize
from cardiflow.spec import SEED

# Either a mapping from source to weight (0 for unlisted sources), or a sequence of weights
# cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_RANGES_PER_GROUP = 64


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, taken) per row, with sizes in words.

    The total budget, `fraction` times the corpus word count, is split across sources by weight.
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Per source, `taken` (including repeats) sums to the rounded target. Results are
    deterministic for a given `seed`.

    Null is treated as a separate source. Null or blank text has size 0 and contributes nothing.
    Duplicate rows each count. Other columns are ignored, and empty input gives an empty result.
    """
    allocations = _allocate_word_budgets(docs, weights, fraction, max_epochs, seed)
    exploded_df = allocations.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1))
    )
    size = F.col("size")
    sampled_words = F.col("epochs") * size + _clamp(
        F.col("extra") - F.col("copy") * size, size
    )
    return exploded_df.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Build the mix described by `plan_mix`: one row per document copy, with `copy` and `size`.

    `copy` is a zero-based index per document. At most one text per source is truncated to its
    first `size` words. Documents with no allocated words are dropped.
    """
    key_col, plan_col, copy_col = (
        unused_column_name(docs, name) for name in (KEY, "plan", "copy")
    )
    sampled_words = F.col("epochs") * F.col("size") * F.col("n_rows") + F.col("extra")
    allocations = _allocate_word_budgets(
        docs, weights, fraction, max_epochs, seed
    ).filter(sampled_words > 0)
    allocations = allocations.select(
        F.struct(KEY, "origin").alias(key_col),
        F.struct("size", "n_rows", sampled_words.alias("taken")).alias(plan_col),
    )
    size, n_rows, sampled_words = (
        F.col(plan_col)[name] for name in ("size", "n_rows", "taken")
    )
    sampled_df = docs.withColumn(key_col, F.struct(doc_key(), _source_join_key())).join(
        materialize_lookup(allocations), key_col
    )
    copies = deduplicate_docs(sampled_df, n_rows > 1, "source").withColumn(
        copy_col, F.explode(F.sequence(F.lit(0), F.ceil(sampled_words / size) - 1))
    )
    n_words = F.least(size, sampled_words - F.col(copy_col) * size)
    text = F.when(n_words == size, F.col("text")).otherwise(
        _first_words(F.col("text"), n_words)
    )
    mixed_df = with_results(
        copies.withColumn("text", text), {"copy": F.col(copy_col), "size": n_words}
    )
    return mixed_df.drop(key_col, plan_col, copy_col)


def _source_join_key() -> Column:
    """Return a null-safe join key for `source` that sorts nulls last."""
    return F.struct(F.col("source").isNull().alias("is_unknown"), "source").alias(
        "origin"
    )


def _allocate_word_budgets(
    docs: DataFrame, weights: Weights, fraction: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute `n_rows`, the source's full `epochs` and `extra` words per (document, source)."""
    doc_sizes = docs.select(
        doc_key(), "doc_id", _source_join_key(), word_count(F.col("text")).alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    n_words = F.col("size") * F.col("n_rows")
    n_ranges = F.ceil(
        F.count("*") * _RANGES_PER_GROUP / GROUP_ROW_LIMIT.of(docs.sparkSession)
    )
    sources = doc_sizes.groupBy("origin").agg(
        F.sum(n_words).alias("source_size"), n_ranges.alias("n_ranges")
    )
    sources = materialize_lookup(
        _with_targets(
            _with_weights(materialize(sources), weights), fraction, max_epochs
        )
    )
    keyed_df = doc_sizes.join(sources, "origin").withColumn(
        "key", draw(F.lit(seed), KEY)
    )
    keyed_df = keyed_df.withColumn("range", F.floor(F.col("key") * F.col("n_ranges")))

    ranges = materialize(
        keyed_df.groupBy("origin", "range").agg(F.sum(n_words).alias("in_range"))
    )
    ranges = with_running_totals(
        ranges, ["origin"], "range", {"words": F.col("in_range")}
    )
    offset = F.col("words_upto") - F.col("in_range")
    offsets = materialize_lookup(
        ranges.select("origin", "range", offset.alias("offset"))
    )
    preceding_window = (
        Window.partitionBy("origin", "range")
        .orderBy("key", KEY)
        .rowsBetween(*PRECEDING_FRAME)
    )
    preceding_words = F.col("offset") + F.coalesce(
        F.sum(n_words).over(preceding_window), F.lit(0)
    )

    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    return keyed_df.join(offsets, ["origin", "range"]).withColumns(
        {
            "epochs": F.floor(budget / epoch_size),
            "extra": _clamp(budget % epoch_size - preceding_words, n_words),
        }
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    if isinstance(weights, Mapping):
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        source_names = F.lit(list(named_weights)).cast("array<string>")
        weight_map = F.map_from_arrays(
            source_names, F.lit([float(weight) for weight in named_weights.values()])
        )
        weight = F.when(
            F.col("origin.is_unknown"), float(weights.get(None, 0))
        ).otherwise(F.try_element_at(weight_map, "origin.source"))
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    weight_cycle = F.lit([float(weight) for weight in values])
    weight = F.get(weight_cycle, ((F.col("number") - 1) % len(values)).cast("int"))
    numbered_df = with_row_numbers(sources, [], "origin", "number")
    return materialize(numbered_df.withColumn("weight", weight).drop("number"))


def _with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Add each source's target: its weight times a shared scale factor, capped at its limit.

    Uses water-filling: sources saturate in order of limit / weight. Assuming that all sources
    before a given one are saturated yields a lower bound on the scale, and the largest is exact.
    """
    limit = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.filter(weight > 0).withColumn(
        "order", F.struct(limit / weight, "origin")
    )
    active_sources = with_running_totals(
        active_sources, [], "order", {"limit": limit, "claim": weight}
    )
    remaining_budget = budget - (F.col("limit_upto") - limit)
    remaining_weight = F.col("claim_total") - F.col("claim_upto") + weight
    scale = (
        active_sources.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", F.least(limit, weight * scale)).drop("weight")


def _clamp(value: Column, upper_bound: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0)), upper_bound)


def _first_words(text: Column, n_words: Column) -> Column:
    """Truncate `text` to its first `n_words` words. It must have more than `n_words` words."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    suffix = F.element_at(
        F.split(trimmed, F.lit(r"\s+"), (n_words + 1).cast("int")), -1
    )
    return F.btrim(
        F.left(trimmed, F.length(trimmed) - F.length(suffix)), F.lit(WHITE_SPACE)
    )
