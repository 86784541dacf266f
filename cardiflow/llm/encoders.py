"""A common interface over tokenizer formats for counting tokens and encoding with offsets."""

from collections.abc import Sequence
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardiflow.llm.texts import WHITE_SPACE, counts_to_offsets, run_starts

_WORDS_PER_CALL = 200
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_WORDS = ("It", "'s", "42", "7", "?!", "...", "café", "a")


class Encoding(NamedTuple):
    """Token ids, their character offsets, and the index of the first token of each unit.

    A unit is a span of text, usually a word, that the tokenizer encodes independently.
    """

    ids: Sequence[int]
    offsets: Sequence[tuple[int, int]]
    unit_starts: Sequence[int]


class JsonEncoder:
    """Encoder for a Hugging Face `tokenizers` file. Its pre-tokenizer defines the units."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.drops_white_space = _drops_white_space(tokenizer)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode(self, text: str) -> Encoding:
        """Encode a text without adding special tokens."""
        tokens = self._tokenizer.value.encode(text, add_special_tokens=False)
        return Encoding(
            tokens.ids, tokens.offsets, run_starts(np.array(tokens.word_ids)).tolist()
        )

    def counts(self, texts: pa.Array) -> Sequence[int]:
        """Return the token count of each text.

        If words are tokenized independently, each distinct word is encoded only once.
        """
        encode = self._tokenizer.value.encode
        if not self.drops_white_space:
            return [
                len(encode(text.as_py(), add_special_tokens=False)) for text in texts
            ]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        token_counts = []
        for word_batch in batched(words.dictionary.to_pylist(), _WORDS_PER_CALL):
            offsets = encode(" ".join(word_batch), add_special_tokens=False).offsets
            word_bounds = counts_to_offsets([len(word) + 1 for word in word_batch])
            token_counts += np.diff(
                np.searchsorted([start for start, _ in offsets], word_bounds)
            ).tolist()
        cumulative_counts = counts_to_offsets(
            np.array(token_counts, np.int32)[words.indices.to_numpy()]
        )
        return np.diff(cumulative_counts[word_lists.offsets.to_numpy()])


class PieceEncoder:
    """Encoder for a SentencePiece model. Units are words, unless any piece spans a space."""

    drops_white_space = False

    def __init__(self, spark: SparkSession, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        self._has_units = not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        self._model = spark.sparkContext.broadcast(model)

    def encode(self, text: str) -> Encoding:
        """Encode a text without adding special tokens."""
        tokens = self._model.value.encode(text, out_type="offset_mapping")
        word_starts = [
            index
            for index, (prev_piece, piece) in enumerate(pairwise(tokens["pieces"]), 1)
            if self._has_units and piece[0] == _SPACE_MARK != prev_piece[-1]
        ]
        return Encoding(tokens["ids"], tokens["offsets"], [0, *word_starts])

    def counts(self, texts: pa.Array) -> Sequence[int]:
        """Return the token count of each text."""
        return [len(self._model.value.encode(text.as_py())) for text in texts]


Encoder = JsonEncoder | PieceEncoder


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load a `.json` or `.model` tokenizer and broadcast its fixed vocabulary to the executors."""
    encoder_classes = {".json": JsonEncoder, ".model": PieceEncoder}
    if Path(path).suffix not in encoder_classes:
        raise ValueError(f"A tokenizer file must end in .json or .model: {path}")
    return encoder_classes[Path(path).suffix](spark, str(path))


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace only separates units and is never encoded in the tokens."""

    def encode_ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_token_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    expected_ids = [token for word in _PROBE_WORDS for token in encode_ids(word)]
    return all(
        space not in added_token_text
        and not encode_ids(space * 3)
        and encode_ids(space.join(_PROBE_WORDS)) == expected_ids
        for space in WHITE_SPACE
    )
