"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled texts."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.examples import build_weighted_examples
from cardiflow.llm.lexicon import (
    STEM_MARK,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
    hit_rate,
)
from cardiflow.llm.rows import with_struct_fields
from cardiflow.llm.texts import slice_batches, use_small_batches
from cardiflow.session import materialize

# Common English insults, with exceptions for harmless phrases that contain them. This is a seed
# lexicon: use `fit_lexicon` to cover other words and languages.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "bastard*", "bitch*", "fuck*", "kill yourself"], 5.0
        ),
        **dict.fromkeys(
            ["cretin*", "dumbass*", "idiot*", "imbecile*", "moron*", "scum*"], 3.0
        ),
        **dict.fromkeys(["dumb", "jerk", "loser*", "shut up", "stupid*", "trash"], 2.0),
    },
    exceptions=(
        "bastard sword*",
        "dumb luck",
        "idiot proof",
        "jerk chicken",
        "losers bracket",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
    ),
)
THRESHOLD = 0.5

# The empty stem matches every word, so it provides the total word count.
_STEM_LENGTHS = (0, 4, 5, 6, 7, 8)
_ANY_WORD = STEM_MARK
_MAX_TERM_LENGTH = 40
_SLICE_BYTES = 2**23
_MIN_SIGNIFICANCE = 10.83  # The likelihood-ratio statistic at p = 0.001.
_MIN_RATE_RATIO = 4.0
_REGULARIZATION = 0.3
_DESCENT_ITERATIONS = 50


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Add `score` from 0 to 1, `n_words` and `hits`, a map from each matched term to its count.

    Each row is scored independently on its full text, without a shuffle. A null or empty text has
    no hits, so its score depends only on the lexicon's bias.
    """
    return with_struct_fields(docs, _match_lexicon(lexicon))


def drop_toxic(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Return the rows that `score_toxicity` scores below 0.5, unchanged."""
    return docs.where(_match_lexicon(lexicon)["score"] < THRESHOLD)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial: Lexicon = ENGLISH_INSULTS,
    max_labelled: int = 200_000,
) -> Lexicon:
    """Extend and reweight the `initial` lexicon to predict `labels` (doc_id, toxic).

    All words and stems that are significantly overrepresented in toxic texts become terms. Logistic
    regression then fits their weights, and its L1 penalty drops redundant terms. In both steps, a
    text's duplicates and near-duplicates count as one example. Labels without an id, a value or a
    matching document are ignored, and conflicting labels resolve to toxic. If either class has no
    words, `initial` is returned.

    Args:
        max_labelled: the maximum number of distinct labelled texts sampled for training. It
            limits the data that is broadcast and the data collected for the regression.
    """
    with use_small_batches(docs.sparkSession):
        examples = build_weighted_examples(docs, labels, max_labelled)
        term_counts = materialize(_count_terms_by_class(examples))
    totals = term_counts.where(F.col("term") == _ANY_WORD).first()
    if totals is None or not totals.clean:
        return initial
    terms = _find_overrepresented_terms(term_counts, totals.toxic, totals.clean)
    extended = replace(
        initial, weights=dict.fromkeys(terms, 0.0) | dict(initial.weights)
    )
    scored = score_toxicity(examples, extended).select(
        F.xxhash64("text").alias("text_hash"),
        "toxic",
        "weight",
        "n_words",
        F.map_keys("hits").alias("terms"),
        F.map_values("hits").alias("counts"),
    )
    with use_small_batches(docs.sparkSession):
        training = scored.toArrow().sort_by(
            [("text_hash", "ascending"), ("toxic", "ascending")]
        )
    return _fit_term_weights(extended, training)


def _match_lexicon(lexicon: Lexicon) -> Column:
    hits_type = pa.map_(pa.string(), pa.int32())
    fields = {"score": pa.float64(), "n_words": pa.int64(), "hits": hits_type}

    @F.arrow_udf("score double, n_words bigint, hits map<string, int>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.read(text.as_py()) for text in texts], pa.struct(fields)
            )

    return score_batches("text")


def _count_terms_by_class(examples: DataFrame) -> DataFrame:
    """Return weighted `toxic` and `clean` match counts for each word and stem in toxic texts."""
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    length = F.length("word")
    full_word = F.when(length <= _MAX_TERM_LENGTH, F.col("word"))
    stems = (
        F.when(length >= n, F.concat(F.substring("word", 1, n), F.lit(STEM_MARK)))
        for n in _STEM_LENGTHS
    )
    return (
        examples.mapInArrow(_count_words, "word string, toxic double, clean double")
        .groupBy("word")
        .agg(*sums)
        .withColumn("term", F.explode(F.array(full_word, *stems)))
        .dropna()
        .groupBy("term")
        .agg(*sums)
        .where(F.col("toxic") > 0)
    )


def _find_overrepresented_terms(
    term_counts: DataFrame, n_toxic: float, n_clean: float
) -> list[str]:
    """Return the terms significantly overrepresented in toxic texts, most significant first."""
    toxic, clean = F.col("toxic"), F.col("clean")
    significance = 2 * (
        _log_likelihood(toxic, n_toxic)
        + _log_likelihood(clean, n_clean)
        - _log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    is_overrepresented = toxic / n_toxic > _MIN_RATE_RATIO * clean / n_clean
    selected = term_counts.where(
        is_overrepresented & (significance >= _MIN_SIGNIFICANCE)
    )
    return [
        term for _, term in sorted(selected.select(-significance, "term").collect())
    ]


def _log_likelihood(n_hits: Column, total: float) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / total)).otherwise(0)
        for n in (n_hits, total - n_hits)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial weighted document frequencies for each normalized word, by class."""
    normalizer = TextNormalizer()
    for batch in slice_batches(batches, _SLICE_BYTES):
        counts_by_group = defaultdict(Counter)
        group_keys = zip(
            batch["toxic"].to_pylist(), batch["weight"].to_pylist(), strict=True
        )
        for text, group_key in zip(batch["text"], group_keys, strict=True):
            counts_by_group[group_key].update(set(normalizer.words(text.as_py())))
        for (is_toxic, weight), counts in counts_by_group.items():
            weighted_counts = weight * np.fromiter(counts.values(), np.float64)
            toxic = weighted_counts * is_toxic
            words = pa.array(list(counts), pa.string())
            yield pa.record_batch(
                {"word": words, "toxic": toxic, "clean": weighted_counts - toxic}
            )


def _build_term_features(
    lexicon: Lexicon, training: pa.Table
) -> dict[str, tuple[np.ndarray, ...]]:
    """Map terms to (row indices, hit rates), keeping the most specific of any with equal values."""
    terms = training["terms"].combine_chunks()
    counts = training["counts"].combine_chunks()
    rows = terms.value_parent_indices().to_numpy()
    hits = terms.flatten().to_pandas()
    rates = hit_rate(
        counts.flatten().to_numpy() * 1.0, training["n_words"].to_numpy()[rows]
    )
    indices = hits.groupby(hits).indices
    by_priority = sorted(
        indices, key=lambda t: (lexicon.weights[t], not t.endswith(STEM_MARK), t)
    )
    by_feature = {
        (rows[indices[t]].tobytes(), rates[indices[t]].tobytes()): t
        for t in by_priority
    }
    selected = set(by_feature.values())
    return {
        t: (rows[indices[t]], rates[indices[t]])
        for t in lexicon.weights
        if t in selected
    }


def _fit_term_weights(lexicon: Lexicon, training: pa.Table) -> Lexicon:
    """Fit non-negative weights by coordinate descent, L1-penalizing changes from `lexicon`."""
    labels = training["toxic"].to_numpy()
    features = _build_term_features(lexicon, training)
    weights = dict(lexicon.weights)
    bias = lexicon.bias
    log_odds, sample_weights = np.full(len(labels), bias), training["weight"].to_numpy()
    for term, (rows, rate) in features.items():
        log_odds[rows] += weights[term] * rate

    def compute_step(
        rows: np.ndarray, rate: np.ndarray, offset: float, penalty: float
    ) -> float:
        prob = (1 + np.tanh(log_odds[rows] / 2)) / 2
        hessian = (sample_weights[rows] * prob * (1 - prob)) @ rate**2 + 1e-6
        unpenalized = (
            offset + (sample_weights[rows] * (labels[rows] - prob)) @ rate / hessian
        )
        soft_thresholded = np.sign(unpenalized) * max(
            abs(unpenalized) - penalty / hessian, 0
        )
        return float(min(max(soft_thresholded - offset, -1), 1))

    for _ in range(_DESCENT_ITERATIONS):
        for term, (rows, rate) in features.items():
            offset = weights[term] - lexicon.weights[term]
            step = max(
                compute_step(rows, rate, offset, _REGULARIZATION), -weights[term]
            )
            weights[term] += step
            log_odds[rows] += step * rate
        step = compute_step(
            np.arange(len(labels)),
            np.ones(len(labels)),
            bias - lexicon.bias,
            _REGULARIZATION,
        )
        bias += step
        log_odds += step
    return replace(
        lexicon, weights={t: w for t, w in weights.items() if w > 0}, bias=bias
    )
