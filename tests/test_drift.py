"""Tests for Kolmogorov-Smirnov distances under simulated drift, against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from cardiflow.operators import sketches
from tests.support import column, ks_distance, collect_by_key, table


def sample(seed: int, n_rows: int, mean: float) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    dense = rng.normal(mean, 1, n_rows)
    return {
        "day": rng.integers(3, size=n_rows),
        "dense": dense,
        "tied": np.where(rng.random(n_rows) < 1 / 3, 0.0, (2 * dense).round()),
    }


def test_approx_ks_distances_are_within_error_bound(spark):
    reference = sample(4, 40_000, 0.0)
    current = sample(5, 25_000, 0.1)
    dfs = (
        spark.createDataFrame(pa.table(data)).repartition(5)
        for data in (reference, current)
    )
    actual = collect_by_key(
        sketches.approx_ks_distances(*dfs, ["dense", "tied"]), "feature"
    )
    assert len(actual) == 2
    for name, row in actual.items():
        assert (row.n_reference, row.n_current) == (40_000, 25_000)
        assert (
            abs(row.stat - ks_distance(reference[name], current[name]))
            <= row.error_bound
            <= 0.005
        )
