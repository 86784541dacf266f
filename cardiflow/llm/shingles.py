"""Word and character shingles for a batch of texts, hashed to 64-bit fingerprints.

A text shorter than the shingle width produces one shingle, and an empty text produces none. Two
distinct shingles collide with probability 1 in 2**64.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardiflow.functions.draws import mix_hash64
from cardiflow.llm.texts import (
    counts_to_offsets,
    sliding_uint64,
    run_starts,
    split_words,
    utf8_bytes,
)

Shingles = tuple[np.ndarray, np.ndarray]

# Odd numbers with well-mixed bits, from the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def word_shingles(texts: pa.Array, width: int) -> Shingles:
    """Return a flat array of `width`-word shingle hashes and the count per text."""
    words, counts = split_words(texts)
    return _hash_windows(_hash_words(words), counts, width)


def character_shingles(
    texts: pa.Array, width: int, dtype: type = np.uint64
) -> Shingles:
    """Return a flat array of `width`-character shingle hashes and the count per text.

    Texts are lower-cased first. 32-bit fingerprints are faster to compute and suffice for a sketch.
    """
    lowercased = pc.utf8_lower(texts)
    utf32_bytes = str(utf8_bytes(lowercased)[0], "utf-8").encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, "<u4").astype(dtype, copy=False)
    return _hash_windows(code_points, pc.utf8_length(lowercased).to_numpy(), width)


def to_shingle_sets(shingles: Shingles) -> list[np.ndarray]:
    """Return each text's distinct shingles in ascending order."""
    values, counts = shingles
    sorted_hashes = (
        np.sort(values[start:end])
        for start, end in pairwise(counts_to_offsets(counts).tolist())
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word in 8-byte blocks."""
    data, sizes = utf8_bytes(words)
    n_blocks = (sizes + 7) >> 3
    block_offsets = counts_to_offsets(n_blocks)
    byte_offsets = 8 * (
        np.arange(block_offsets[-1]) - np.repeat(block_offsets[:-1], n_blocks)
    )
    blocks = sliding_uint64(data)[
        np.repeat(counts_to_offsets(sizes)[:-1], n_blocks) + byte_offsets
    ]
    blocks[block_offsets[1:] - 1] &= _LOW_BYTE_MASKS[sizes - 8 * (n_blocks - 1)]
    blocks += (byte_offsets + 1).view(np.uint64) * _HASH_INCREMENT
    return np.add.reduceat(mix_hash64(blocks), block_offsets[:-1]) + sizes.view(
        np.uint64
    )


def _hash_windows(tokens: np.ndarray, counts: np.ndarray, width: int) -> Shingles:
    """Hash each sliding window of `width` tokens that does not cross a text boundary."""
    if not len(tokens):
        return tokens, counts
    increment = _HASH_INCREMENT.astype(tokens.dtype)
    multiplier = _HASH_MULTIPLIER.astype(tokens.dtype)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    if padding.any():
        tokens = np.insert(tokens, np.repeat(np.cumsum(counts), padding), increment)
        counts = counts + padding
    ends = np.cumsum(counts)[counts > 0]
    hashes = tokens * multiplier
    in_bounds = np.ones(len(tokens), bool)
    for offset in range(1, width):
        hashes[:-offset] += tokens[offset:]
        hashes *= multiplier
        in_bounds[ends - offset] = False
    half_bits = 4 * tokens.itemsize
    hashes ^= hashes >> half_bits
    hashes *= increment
    hashes ^= hashes >> half_bits
    return hashes[in_bounds], np.maximum(counts - width + 1, 0)
