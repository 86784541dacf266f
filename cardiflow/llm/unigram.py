"""A unigram language model, used as the baseline for stronger language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.rows import KEY
from cardiflow.llm.tallies import count_keys, sum_values
from cardiflow.llm.texts import WHITE_SPACE

# Words are lower-cased, so they cannot collide with this token.
_END_TOKEN = "END"
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class UnigramModel:
    """Unigram `counts` (key, count). Each text is tokenized into words plus one end token."""

    counts: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count token occurrences across all rows."""
        return cls(count_keys(docs, _tokenize, "string"))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return (doc_key, n_tokens, n_known, train_tokens, base_score) for each document.

        The score is a log10 probability with additive smoothing: a pseudo-count of 0.5 is added to
        each known token and to a single bucket for all out-of-vocabulary tokens.
        """
        n_train, vocab_size = (
            self.counts.agg(F.sum("count"), F.count("*")).fillna(0).first()
        )
        smoothed_total = n_train + _PSEUDO_COUNT * (vocab_size + 1)
        count = F.coalesce("count", F.lit(0))
        score_cols = {
            "n_known": (count > 0).cast("double"),
            "base_score": F.log10((count + _PSEUDO_COUNT) / smoothed_total),
        }

        def with_token_scores(df: DataFrame) -> DataFrame:
            return (
                df.join(self.counts, "key", "left")
                .withColumns(score_cols)
                .drop("count")
            )

        return sum_values(docs, _tokenize, self.counts, with_token_scores).select(
            KEY,
            F.col("n_keys").alias("n_tokens"),
            F.col("n_known").cast("bigint"),
            F.lit(n_train).cast("bigint").alias("train_tokens"),
            "base_score",
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    end_token = pa.scalar(_END_TOKEN, texts.type)
    space = pa.scalar(" ", texts.type)
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.fill_null("")), end_token, space
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim(terminated, WHITE_SPACE))
    return tokens.flatten(), tokens.value_lengths().to_numpy().astype(np.int64)
