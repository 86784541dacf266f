"""Prediction by partial matching (PPM): a byte-level language model with its trie in a DataFrame.

Each byte is encoded in the longest context in which it occurred during training. Every longer
context incurs an escape probability, estimated by method D (Howard, 1993), and the bytes it
predicts are excluded from shorter contexts. A shorter context counts a byte once per longer
context in which it occurred, which is equivalent to update exclusion.

The DataFrame stores the deepest trie level, and the other levels are derived from it. Subtrees are
sharded across tasks by the last three context bytes, and the levels above them (the trunk) are
broadcast. Neither a subtree nor the trunk can exceed 256**3 entries, regardless of corpus size.

N-grams are packed into integers with the oldest byte least significant, so a right shift shortens
the context.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.rows import KEY
from cardiflow.llm.tallies import count_keys, sum_values
from cardiflow.llm.texts import (
    to_list_array,
    counts_to_offsets,
    sliding_uint64,
    split_words,
    utf8_bytes,
)
from cardiflow.operators.joins import materialize_lookup

Level = tuple[np.ndarray, np.ndarray]

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = 0xFF

_TRUNK_ORDER = 2
_MAX_ORDER = 5
_GRAMS_PER_SHARD = 100_000


@dataclass(frozen=True)
class PpmModel:
    """A PPM model of (key, count) rows, where each key is a byte plus `order` context bytes."""

    counts: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5) -> "PpmModel":
        """Count the n-grams in all rows. Empty input gives a uniform distribution over bytes."""
        if not _TRUNK_ORDER < order <= _MAX_ORDER:
            raise ValueError(f"order must be from {_TRUNK_ORDER + 1} to {_MAX_ORDER}")
        return cls(
            count_keys(docs, partial(_extract_ngrams, order=order), "bigint"), order
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return (doc_key, score, bits_per_byte) per document; `score` is its log10 probability."""
        order = self.order
        trunk = docs.sparkSession.sparkContext.broadcast(self._trunk())
        n_shards = self.counts.count() // _GRAMS_PER_SHARD + 1

        def group_by_shard(ngrams: DataFrame):
            subtree_key = F.shiftright("key", 8 * (order - _TRUNK_ORDER - 1)) % 256 ** (
                _TRUNK_ORDER + 1
            )
            return ngrams.withColumn(
                "shard", F.pmod(F.hash(subtree_key), n_shards)
            ).groupBy("shard")

        def score_shard(wanted: pa.Table, training_counts: pa.Table) -> pa.Table:
            subtree_levels = _build_context_levels(
                training_counts.sort_by("key"), order - _TRUNK_ORDER
            )
            score = _log10_probabilities(
                wanted["key"].to_numpy(), [*subtree_levels, *trunk.value]
            )
            return pa.table({"key": wanted["key"], "score": score})

        def with_scores(df: DataFrame) -> DataFrame:
            query_keys = df.select(F.col("key").alias("key")).distinct()
            cogrouped = group_by_shard(query_keys).cogroup(group_by_shard(self.counts))
            return df.join(
                materialize_lookup(
                    cogrouped.applyInArrow(score_shard, "key bigint, score double")
                ),
                "key",
            )

        doc_totals = sum_values(
            docs, partial(_extract_ngrams, order=order), self.counts, with_scores
        )
        bits = -F.col("score") * math.log2(10)
        return doc_totals.select(
            KEY, "score", (bits / F.col("n_keys")).alias("bits_per_byte")
        )

    def _trunk(self) -> list[Level]:
        child_key = F.shiftright("key", 8 * (self.order - _TRUNK_ORDER - 1)).alias(
            "key"
        )
        ngrams = (
            self.counts.select(child_key)
            .distinct()
            .groupBy(F.shiftright("key", 8).alias("key"))
        )
        return _build_context_levels(
            ngrams.count().toArrow().sort_by("key"), _TRUNK_ORDER + 1
        )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Extract one n-gram per byte and end-of-text marker, with words joined by single spaces."""
    words, n_words = split_words(texts)
    data, sizes = utf8_bytes(
        pc.binary_join(to_list_array(words, n_words), pa.scalar(" ", words.type))
    )
    padded = np.insert(data, np.repeat(counts_to_offsets(sizes), order), BOUNDARY)
    ngrams = sliding_uint64(padded)[:-order] & np.uint64(256 ** (order + 1) - 1)
    padding_indices = (np.cumsum(sizes + order)[:, None] - np.arange(1, order)).ravel()
    return pa.array(np.delete(ngrams, padding_indices).view(np.int64)), sizes + 1


def _build_context_levels(deepest_level: pa.Table, n_levels: int) -> list[Level]:
    """Return sorted n-grams and their counts for each level, from longest context to shortest."""
    levels = [(deepest_level["key"].to_numpy(), deepest_level["count"].to_numpy())]
    while len(levels) < n_levels:
        levels.append(np.unique(levels[-1][0] >> 8, return_counts=True))
    return levels


def _log10_probabilities(wanted: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Score each n-gram, backing off from its longest context until one predicts its byte."""
    score = np.zeros(len(wanted))
    is_unresolved = np.ones(len(wanted), bool)
    n_excluded = excluded_count = np.zeros(len(wanted))
    for depth, (ngrams, counts) in enumerate(levels):
        n_contexts = 256 ** (len(levels) - 1 - depth)
        sum_by_context = partial(_sum_by_key, ngrams % n_contexts, wanted % n_contexts)
        total = sum_by_context(counts) - excluded_count
        n_symbols = sum_by_context(np.ones(len(ngrams))) - n_excluded
        count = _look_up(ngrams, counts, wanted)
        adjusted_count = np.where(count > 0, count - 0.5, n_symbols / 2)
        should_score = is_unresolved & (n_symbols > 0)
        score[should_score] += np.log10(
            adjusted_count[should_score] / total[should_score]
        )
        is_unresolved &= count == 0
        n_excluded = n_excluded + n_symbols
        if depth + 1 < len(levels):
            excluded_count = sum_by_context(_look_up(*levels[depth + 1], ngrams >> 8))
        wanted = wanted >> 8
    score[is_unresolved] -= np.log10(256 - n_excluded[is_unresolved])
    return score


def _sum_by_key(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    unique_keys, group_indices = np.unique(keys, return_inverse=True)
    return _look_up(unique_keys, np.bincount(group_indices, values), wanted)


def _look_up(
    sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return the value for each key in `wanted`, or 0 if the key is missing."""
    indices = np.searchsorted(sorted_keys, wanted)
    return np.where(
        np.append(sorted_keys, -1)[indices] == wanted, np.append(values, 0)[indices], 0
    )
