"""Document scoring by language model likelihood."""

from pyspark.sql import DataFrame

from cardiflow.llm.ppm import PpmModel
from cardiflow.llm.rows import KEY, join_on_doc_key
from cardiflow.llm.texts import use_small_batches
from cardiflow.llm.unigram import UnigramModel
from cardiflow.operators.joins import materialize_lookup
from cardiflow.session import run_concurrently


def score_language(
    docs: DataFrame, training_docs: DataFrame, order: int = 5
) -> DataFrame:
    """Fit `PpmModel` and `UnigramModel` on all of `training_docs` and add their scores to `docs`.

    Both models treat the full text as lowercased words followed by an end-of-text marker, so
    `score` and `base_score` are log10 probabilities of the same event. Null or blank text consists
    of the marker alone. Unseen bytes and words get a small probability, so scores are always
    finite, even with an empty training set. Duplicate training rows each count. Every row of
    `docs` is returned, including duplicates and rows with a null id. Input columns are preserved
    unless a result column replaces them.
    """
    scoring_jobs = [
        lambda: UnigramModel.fit(training_docs).scores(docs),
        lambda: PpmModel.fit(training_docs, order).scores(docs),
    ]
    with use_small_batches(docs.sparkSession):
        unigram_scores, ppm_scores = run_concurrently(docs.sparkSession, scoring_jobs)
    return join_on_doc_key(
        docs, materialize_lookup(unigram_scores.join(ppm_scores, KEY))
    )
