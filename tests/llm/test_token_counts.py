"""Test chunked token counts against encoding each text in a single pass."""

import os
import random
import re
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardiflow.llm import token_counts
from cardiflow.llm.encoders import JsonEncoder
from cardiflow.llm.token_counts import count_tokens
from cardiflow.session import materialize
from tests.llm.support import make_documents, random_text, with_conflicting_columns

# Tokenizer edge cases, concatenated at random to build test inputs.
TEXT_FRAGMENTS = [
    *(
        "the",
        "It's",
        "'ll",
        "'",
        "2024",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "</s>",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t\r\n",
        "\x1c",
        "\N{NO-BREAK SPACE}",
        "ΟΔΟΣ",
        "İ",
        "漢字",
    ),
    *("e\N{COMBINING ACUTE ACCENT}", "\N{COMBINING DOT BELOW}", "\N{GRINNING FACE}"),
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_counter(path: str):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([5, 40, 100, 2000]))))
        for n in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, random_text(0, 500)),
        *[(202, random_text(1, 20_000))] * 2,
    ]
    rows += [
        (203, f"{random_text(2, 900)} {'ab' * 300} {random_text(3, 900)}"),
        (204, "a" + " " * 1500 + "b"),
    ]
    path = tokenizer_path(name)
    docs = with_conflicting_columns(make_documents(spark, rows))
    results = count_tokens(docs, path, chunk_chars=200, overlap=80).collect()
    reference_count = reference_token_counter(path)
    assert len(results) == len(rows)
    for row in results:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens, row.size) == (
            len(text.encode()),
            reference_count(text),
            "mine",
        )
    n_chunks = {row.doc_id: row.n_chunks for row in results}
    assert (n_chunks[200], n_chunks[202], n_chunks[204]) == (1, 700, 1)
    assert 1 < n_chunks[203] < 30


def test_only_text_near_chunk_boundaries_is_fully_encoded(spark, monkeypatch):
    encoded_chars = spark.sparkContext.accumulator(0)

    class SpyEncoder(JsonEncoder):
        def encode(self, text):
            encoded_chars.add(len(text))
            return super().encode(text)

    monkeypatch.setattr(token_counts, "load_encoder", SpyEncoder)
    texts = [
        random_text(0, 20_000),
        "".join(random.Random(1).choices(TEXT_FRAGMENTS, k=60_000)),
    ]
    path = tokenizer_path("word_bpe_49k.json")
    counts_df = count_tokens(make_documents(spark, enumerate(texts)), path).select(
        "doc_id", "n_tokens"
    )
    assert sorted(counts_df.collect()) == list(
        enumerate(map(reference_token_counter(path), texts))
    )
    assert 0 < encoded_chars.value < sum(map(len, texts)) / 5


def test_text_column_is_not_shuffled_when_broadcast_is_disabled(
    spark, tight_limits, capsys
):
    texts = [random_text(0, 5), random_text(1, 300)]
    path = tokenizer_path("word_bpe_49k.json")
    docs = materialize(make_documents(spark, enumerate(texts)))
    counts_df = count_tokens(docs, path, chunk_chars=200, overlap=80).select(
        "doc_id", "n_tokens"
    )
    counts_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert sorted(counts_df.collect()) == list(
        enumerate(map(reference_token_counter(path), texts))
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    docs = make_documents(spark, [])
    path = tokenizer_path("word_bpe_49k.json")
    assert count_tokens(docs, path).isEmpty()
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(docs, path, chunk_chars=10, overlap=6)
    with pytest.raises(ValueError, match=".json or .model"):
        count_tokens(docs, "vocabulary.txt")
