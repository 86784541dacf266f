"""Banded MinHash signatures using one permutation hashing.

The hash range is split into bins, and a signature holds the minimum of each (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin is filled by probing other bins in a fixed random
order, so its collision probability for two sets still equals their Jaccard similarity
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from dataclasses import dataclass

import numpy as np

from cardiflow.functions.draws import mix_hash64
from cardiflow.llm.shingles import Shingles
from cardiflow.spec import SEED

_EMPTY_BIN = np.uint32(2**32 - 1)
_INITIAL_DENSIFY_PROBES = 4
# The low half of a 32-bit shingle selects the bin, and the high half is its value in that bin.
_VALUE_BITS = 16


@dataclass(frozen=True)
class Banding:
    """LSH banding with a probe order (a column of `lenders`) and a hash multiplier per bin."""

    n_bands: int
    lenders: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, n_bands: int, rows_per_band: int) -> "Banding":
        """Create a scheme with `n_bands` bands of `rows_per_band` MinHash values each."""
        rng = np.random.default_rng(SEED)
        n_bins = n_bands * rows_per_band
        # Use a shuffled Latin square so every bin is probed exactly once per round.
        row_perm, col_perm, symbol_perm = (rng.permutation(n_bins) for _ in range(3))
        factors = rng.integers(2**64, size=(n_bins, 1), dtype=np.uint64)
        return cls(
            n_bands, symbol_perm[(row_perm[:, None] + col_perm) % n_bins], factors | 1
        )

    def bands(self, shingles: Shingles) -> np.ndarray:
        """Return a row of band hashes per text. Each text needs at least one 32-bit shingle."""
        values, counts = shingles
        n_bins, n_texts = len(self.lenders), len(counts)
        flat_indices = ((values & 2**_VALUE_BITS - 1) * n_bins >> _VALUE_BITS) * n_texts
        flat_indices += np.repeat(np.arange(n_texts, dtype=np.uint32), counts)
        minima = np.full(n_bins * n_texts, _EMPTY_BIN)
        np.minimum.at(minima, flat_indices, values >> _VALUE_BITS)
        terms = self._densified(minima.reshape(n_bins, n_texts)) * self.factors
        sums = terms.reshape(self.n_bands, n_bins // self.n_bands, n_texts).sum(axis=1)
        return mix_hash64(sums.T)

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        """Fill empty bins with growing batches of probes, skipping completed signatures."""
        signatures, text_indices, n_probed = (
            minima.T.copy(),
            np.arange(minima.shape[1]),
            0,
        )
        original = current = minima
        while (has_empty_bin := current.max(axis=0) == _EMPTY_BIN).any():
            text_indices, original, current = (
                arr.compress(has_empty_bin, axis=-1)
                for arr in (text_indices, original, current)
            )
            probes = np.arange(
                n_probed,
                min(2 * n_probed + _INITIAL_DENSIFY_PROBES, len(minima)),
                dtype=np.uint32,
            )
            # Put the probe number in the high bits so the minimum is the first successful probe.
            for probe in probes:
                np.minimum(
                    current,
                    original[self.lenders[probe]] | (probe + 1) << _VALUE_BITS,
                    out=current,
                )
            signatures[text_indices], n_probed = current.T, n_probed + len(probes)
        return signatures.T
