"""Test language model scores against a byte-by-byte reference PPM implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cardiflow.llm import ppm
from cardiflow.llm.lm_scoring import score_language
from cardiflow.session import BROADCAST_ROW_LIMIT, configured
from tests.llm.support import make_documents, with_conflicting_columns, words


class ReferencePpm:
    """PPM method D with exclusion, updating contexts from the longest down to the first match."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, byte in self.events(text):
                for start in range(order + 1):
                    self.trie[context[start:]][byte] += 1
                    if self.trie[context[start:]][byte] > 1:
                        break

    def events(self, text):
        data = b"\xff" * self.order + " ".join(words(text)).encode() + b"\xff"
        return [
            (data[n - self.order : n], data[n]) for n in range(self.order, len(data))
        ]

    def chance(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                b: n for b, n in self.trie[context[start:]].items() if b not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            escape_prob *= len(counts) / 2 / sum(counts.values()) if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        event_counts = Counter(self.events(text)).items()
        return sum(n * math.log10(self.chance(*event)) for event, n in event_counts)


def babble(seed: int) -> str:
    return "".join(
        random.Random(seed).choices(["ta", "Te", "ko", "é", "n", " ", "\n"], k=60)
    )


TRAINING_DOCS = [
    *enumerate(map(babble, range(30))),
    (30, None),
    (31, " "),
    (0, babble(0)),
]
UNSEEN_DOCS = [
    (40, babble(40)),
    (None, "ÄÖ END \N{GRINNING FACE}"),
    (41, babble(41) * 3000),
    (41, ""),
]


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpm([text for _, text in TRAINING_DOCS], 4)
    for context in (b"tate", b"zzko", b"zzzz", b"\xff" * 4):
        assert sum(model.chance(context, byte) for byte in range(256)) == pytest.approx(
            1
        )


@pytest.mark.parametrize(
    ("training", "order", "broadcast_rows"),
    [
        (TRAINING_DOCS, 4, 500_000),
        (TRAINING_DOCS, 5, 60),
        (TRAINING_DOCS, 3, 0),
        ([], 4, 500_000),
    ],
)
def test_scores_match_brute_force(spark, monkeypatch, training, order, broadcast_rows):
    monkeypatch.setattr(ppm, "_GRAMS_PER_SHARD", 100)
    docs = with_conflicting_columns(make_documents(spark, TRAINING_DOCS + UNSEEN_DOCS))
    with configured(spark, {BROADCAST_ROW_LIMIT.setting: str(broadcast_rows)}):
        rows = score_language(docs, make_documents(spark, training), order).collect()
    model = ReferencePpm([text for _, text in training], order)
    counts = Counter(token for _, text in training for token in [*words(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert len(rows) == len(TRAINING_DOCS + UNSEEN_DOCS)
    for row in rows:
        token_freqs = [counts[token] for token in [*words(row.text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_freqs),
            sum(map(bool, token_freqs)),
        )
        assert (row.train_tokens, row.key) == (counts.total(), "mine")
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_freqs)
        )
        assert row.score == pytest.approx(model.score(row.text), rel=1e-10)


def test_empty_input_returns_no_scores(spark):
    assert score_language(
        make_documents(spark, []), make_documents(spark, TRAINING_DOCS)
    ).isEmpty()
