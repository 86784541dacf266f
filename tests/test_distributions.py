"""Tests for exact and approximate distribution statistics and correlations against NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from cardiflow.operators import densities, distributions, profiling, sketches
from cardiflow.operators.counts import ValueCounts
from cardiflow.operators.distributions import QUARTILES
from cardiflow.plans import exploration
from cardiflow.session import create_local_dataframe
from tests.support import INF, NAN, append_table_file, make_exam, collect_by_key, table

N_ROWS = 3000


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    dense = rng.lognormal(size=N_ROWS)
    dense[::50], dense[1::70] = NAN, INF
    return {
        "label": rng.integers(2, size=N_ROWS),
        "dense": dense,
        "tied": np.where(
            rng.random(N_ROWS) < 1 / 3, 0.0, rng.normal(240, 50, N_ROWS).round()
        ),
        "far": 1e9 + rng.normal(size=N_ROWS),
        "constant": np.full(N_ROWS, 0.1),
        "absent": np.full(N_ROWS, NAN),
    }


@pytest.fixture(scope="module")
def rows(spark, columns):
    return spark.createDataFrame(pa.table(columns))


def finite_values(values: np.ndarray) -> np.ndarray:
    return values[np.isfinite(values)]


def assert_rank_within(values, estimate, probability, rank_error):
    assert np.sum(values < estimate) <= (probability + rank_error) * len(values) + 1
    assert np.sum(values <= estimate) >= (probability - rank_error) * len(values) - 1


@pytest.mark.usefixtures("any_limits")
def test_summary_statistics_match_numpy(rows, columns):
    actual = collect_by_key(
        distributions.describe(ValueCounts.of(rows, list(columns))), "feature"
    )
    for name in ("dense", "tied", "far"):
        values = finite_values(columns[name])
        moments = [len(values), values.mean(), values.std(ddof=1)]
        expected = [*moments, *np.quantile(values, [0, *QUARTILES.values(), 1])]
        assert actual[name][1:] == pytest.approx(expected, rel=1e-9)
    assert actual["constant"][1:] == (N_ROWS, 0.1, 0, *[0.1] * 5)
    assert actual["absent"][1:] == (0, *[None] * 7)


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    values = [-0.3, -0.2, 0.1, 0.15, 0.2, 0.25, 0.3, 0.6, 0.7, None]
    counts = ValueCounts.of(
        create_local_dataframe(spark, zip(values), "x double"), ["x"]
    )
    stats = distributions.compute_iqr_stats(counts).first()
    assert (stats.whisker_low, stats.whisker_high) == (-0.2, 0.6)
    assert (stats.outlier_count, stats.outlier_ratio_pct) == (2, 20)


def test_histograms_share_bin_edges_and_match_numpy(rows, columns):
    counts = ValueCounts.of(rows, ["dense", "constant", "absent"], ["label"])
    actual = collect_by_key(
        densities.compute_histograms(counts, n_bins=20), "feature", "label", "bin"
    )
    assert len(actual) == 2 * 20
    edges = np.histogram_bin_edges(finite_values(columns["dense"]), 20)
    for label in (0, 1):
        values = finite_values(columns["dense"][columns["label"] == label])
        bin_densities = [actual["dense", label, i].density for i in range(20)]
        assert bin_densities == pytest.approx(
            np.histogram(values, edges, density=True)[0]
        )


def test_kernel_densities_match_exact_kde(rows, columns):
    counts = ValueCounts.of(
        rows, ["dense", "tied", "far", "constant", "absent"], ["label"]
    )
    actual = collect_by_key(
        densities.estimate_kernel_densities(counts), "feature", "label", "point_no"
    )
    assert len(actual) == 3 * 2 * 200
    for name, label in {key[:2] for key in actual}:
        grid = np.linspace(
            finite_values(columns[name]).min(), finite_values(columns[name]).max(), 200
        )
        values = finite_values(columns[name][columns["label"] == label])
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        curve = [actual[name, label, i] for i in range(200)]
        assert [point.x for point in curve] == pytest.approx(grid, rel=1e-12)
        assert [point.density for point in curve] == pytest.approx(
            expected, rel=0.003, abs=1e-200
        )


def test_approx_quartiles_are_within_rank_error(rows, columns):
    features = ["dense", "tied", "absent"]
    quartiles_df = sketches.approx_quartiles(rows.repartition(5), features, ["label"])
    actual = collect_by_key(quartiles_df, "feature", "label")
    assert len(actual) == 4
    for (name, label), row in actual.items():
        values = finite_values(columns[name][columns["label"] == label])
        assert row.n_values == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for quartile, probability in QUARTILES.items():
            assert_rank_within(values, row[quartile], probability, 0.005)


def test_outliers_outside_approx_iqr_bounds_are_counted_exactly(
    spark, columns, tmp_path
):
    readings = enumerate(columns["dense"].tolist())
    requests = [
        {"request_id": request_id, "chol": chol} for request_id, chol in readings
    ]
    append_table_file(
        tmp_path, "requests", table(spark, "requests", requests + requests[:900])
    )
    [row] = exploration.approx_iqr_outliers(spark, tmp_path).collect()
    values = finite_values(columns["dense"])
    assert (row.feature, row.n_values) == ("chol", len(values))
    assert_rank_within(values, row.q1, 0.25, 0.001)
    assert_rank_within(values, row.q3, 0.75, 0.001)
    assert row.outlier_count == np.sum(
        (values < row.lower_bound) | (values > row.upper_bound)
    )


def test_duplicates_are_included_in_site_quartiles_but_excluded_from_kde(
    spark, tmp_path
):
    ages = [40.0, 40.0, 40.0, 60.0]
    exams = [
        make_exam(record_id=i, source="north", age=age) for i, age in enumerate(ages)
    ]
    append_table_file(tmp_path, "exams", table(spark, "exams", exams))
    age_stats = collect_by_key(
        exploration.approx_site_quartiles(spark, tmp_path), "feature"
    )["age"]
    assert (age_stats.n_values, age_stats.median) == (4, 40)
    curve = collect_by_key(exploration.kde_by_target(spark, tmp_path), "point_no")
    assert curve[0].density == pytest.approx(curve[199].density)


def test_correlations_use_pairwise_complete_rows(rows, columns):
    actual = collect_by_key(
        profiling.compute_correlations(rows, list(columns)), "variable_a", "variable_b"
    )
    assert len(actual) == len(columns) ** 2
    for (a, b), row in actual.items():
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        assert row.n_pairs == both_finite.sum()
        if {a, b} & {"constant", "absent"}:
            assert row.correlation is None
        else:
            expected = np.corrcoef(columns[a][both_finite], columns[b][both_finite])[
                0, 1
            ]
            assert row.correlation == pytest.approx(expected, abs=1e-6)


def test_column_is_sparse_only_above_missing_ratio_threshold(spark):
    df = spark.range(10).selectExpr(
        "if(id < 4, NULL, 1D) AS above",
        "if(id < 3, double('nan'), 1D) AS on",
        "'' AS text",
    )
    assert profiling.flag_sparse_columns(df, df.columns).collect() == [
        ("above", 0.4, True, None),
        ("on", 0.3, False, 1),
        ("text", 0.0, False, 2),
    ]
