"""Deterministic pseudo-random values derived from a row key and a seed.

Unlike `rand` and `randn` they do not change with partitioning, row order or task retries.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The multipliers of the SplitMix64 generator.
_MIXING_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def random_long(seed: int, *key_cols: Column | str) -> Column:
    """Return a 64-bit value, uniformly distributed over the bigint range."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from (0, 1]; different salts give independent samples."""
    bits = F.shiftrightunsigned(random_long(seed, F.lit(salt), *key_cols), 11)
    return (bits + 1) / 2.0**53


def normal(seed: int, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, "radius", *key_cols)))
    return radius * F.cos(math.tau * uniform(seed, "angle", *key_cols))


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Hash uint64 keys inside a task with the SplitMix64 finaliser (bijective, full avalanche)."""
    hashes = keys ^ (keys >> 30)
    hashes *= _MIXING_FACTORS[0]
    hashes ^= hashes >> 27
    hashes *= _MIXING_FACTORS[1]
    hashes ^= hashes >> 31
    return hashes
