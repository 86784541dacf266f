"""Tests for logistic regression, kernel SVMs and Platt scaling against NumPy references."""

from itertools import product

import numpy as np
import pytest

from cardiflow.models import hinge, svc
from cardiflow.models.calibration import fit_sigmoids
from cardiflow.models.hinge import fit_svms
from cardiflow.models.logistic import LogisticRegression
from cardiflow.models.svc import RadialSVC
from cardiflow.session import create_local_dataframe
from cardiflow.sources.tables import read_table
from tests.support import INF, NAN, column, make_labelled_points, collect_by_key


def logistic_gradient(x, labels, weights, intercept, c=1.0):
    """Return the gradient of the L2-regularised logistic loss.

    The objective is strictly convex, so the gradient is zero only at the optimum.
    """
    errors = 1 / (1 + np.exp(-(x @ weights + intercept))) - labels
    return [*(weights + c * errors @ x), c * errors.sum()]


def assert_optimal_sigmoid(row, margins, labels):
    n_positive = np.sum(labels == 1)
    n_negative = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scores = row.sigmoid_a * margins + row.sigmoid_b
    errors = targets - np.exp(-np.logaddexp(0, scores))
    standardised = (margins - margins.mean()) / margins.std()
    assert (row.n_positive, row.n_negative) == (n_positive, n_negative)
    assert [errors.mean(), (errors * standardised).mean()] == pytest.approx(
        [0, 0], abs=1e-8
    )
    assert row.loss == pytest.approx(
        np.mean(np.logaddexp(0, scores) - (1 - targets) * scores)
    )


@pytest.mark.parametrize("noise", [1.0, 0.0], ids=["overlapping", "separable"])
def test_logistic_regression_converges_to_regularised_optimum(spark, noise):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(size=300), rng.integers(4, size=300), np.full(300, 2.0)]
    )
    labels = x[:, 0] + x[:, 1] + noise * rng.normal(size=300) > 2
    model = LogisticRegression(c=0.5).fit(
        make_labelled_points(spark, x, labels), ["x0", "x1", "x2"]
    )
    gradient = logistic_gradient(
        x, labels, np.array(model.weights), model.intercept, c=0.5
    )
    assert gradient == pytest.approx([0] * 4, abs=1e-6)


def test_each_svm_minimises_hinge_loss_on_its_subset(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    signs = np.where(x + rng.normal(size=400) > np.linspace(-1, 2, 400), 1, -1)
    df = make_labelled_points(spark, x[:, None], signs > 0).repartition(9, "label")
    flagged_df = df.selectExpr("*", "true AS all_rows", "record_id < 150 AS first_rows")
    models = fit_svms(flagged_df, ["x0"], ["all_rows", "first_rows"], np.asarray, c=0.5)

    def objective(weight, intercept, n_rows):
        margin_violations = 1 - signs * (weight * x + intercept)
        return weight**2 / 2 + 0.5 * np.maximum(margin_violations, 0)[:n_rows].sum()

    grid = list(product(np.linspace(0, 2, 101), np.linspace(-1, 1, 101)))
    for name, n_rows in (("all_rows", 400), ("first_rows", 150)):
        min_loss = min(objective(*point, n_rows) for point in grid)
        assert objective(*models[name], n_rows) == pytest.approx(min_loss, rel=1e-3)


def test_warm_start_converges_to_same_svm_in_fewer_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(20_000, 2))
    df = make_labelled_points(spark, x, x.sum(axis=1) > rng.normal(size=len(x)))
    df, pass_counts, sum_over_rows = (
        df.selectExpr("*", "true AS all_rows"),
        [],
        hinge._sum_over_rows,
    )

    def spy_sum_over_rows(input_df, *args):
        pass_counts[-1] += input_df is df
        return sum_over_rows(input_df, *args)

    def fit():
        pass_counts.append(0)
        return fit_svms(df, ["x0", "x1"], ["all_rows"], np.asarray, c=1.0)["all_rows"]

    monkeypatch.setattr(hinge, "_sum_over_rows", spy_sum_over_rows)
    cold_start_model = fit()
    monkeypatch.setattr(hinge, "_COLD_START_ROWS", 10_000)
    assert fit() == pytest.approx(cold_start_model, abs=1e-6)
    assert pass_counts[1] <= pass_counts[0] / 2


def test_kernel_svm_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 2))
    df = make_labelled_points(spark, x, x.prod(axis=1) > rng.normal(size=500))
    first, second = (
        column(RadialSVC().validate(df.repartition(n), df, ["x0", "x1"]), "margin")
        for n in (1, 7)
    )
    assert first == pytest.approx(second, abs=1e-8)


def test_kernel_svm_learns_circular_boundary_with_calibrated_probabilities(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(13_000, 2))
    x[:4000] = x[0]
    risk = 1 / (1 + np.exp(-8 * (np.hypot(*x.T) - 1.2)))
    df = make_labelled_points(spark, x, rng.random(len(x)) < risk).repartition(4)
    model = RadialSVC().fit(df.filter("record_id < 12000"), ["x0", "x1"])
    assert model.gamma == pytest.approx(1 / (2 * x[:12_000].var()))

    predictions_df = model.predict(df.filter("record_id >= 12000"), ["x0", "x1"])
    kernels = np.exp(
        -model.gamma * np.square(x[12_000:, None] - model.points).sum(axis=2)
    )
    margins = kernels @ model.coefs + model.intercept
    assert column(predictions_df, "margin") == pytest.approx(margins, abs=1e-8)
    assert np.mean(column(predictions_df, "prediction") == (risk[12_000:] > 0.5)) > 0.96
    assert (
        np.abs(column(predictions_df, "probability_disease") - risk[12_000:]).mean()
        < 0.04
    )


@pytest.mark.usefixtures("any_limits")
def test_fits_optimal_sigmoid_per_group(spark):
    rng = np.random.default_rng(2)
    margins = rng.normal(size=200)
    groups = {
        "usual": (margins, (margins + rng.normal(size=200) > 0.5).astype(int)),
        "separable": (margins, (margins > 0).astype(int)),
        "reversed and far out": (
            1e4 - 500 * margins,
            (margins > rng.normal(size=200)).astype(int),
        ),
        "one class": (margins[:9], np.ones(9, int)),
    }
    rows = [
        (name, float(margin), int(label))
        for name, group in groups.items()
        for margin, label in zip(*group)
    ]
    invalid_rows = [
        ("usual", NAN, 1),
        ("usual", INF, 0),
        ("usual", None, 0),
        ("usual", 0.5, 2),
    ]
    constant_rows = [("constant", 0.1, 0), ("constant", 0.1, 1)]
    df = create_local_dataframe(
        spark,
        rows + invalid_rows + constant_rows,
        "run string, margin double, label int",
    )
    actual = collect_by_key(fit_sigmoids(df, ["run"]), "run")
    assert set(actual) == set(groups)
    for name, group in groups.items():
        assert_optimal_sigmoid(actual[name], *group)


def test_calibration_uses_one_out_of_fold_margin_per_row_of_large_table(
    spark, monkeypatch
):
    x = np.random.default_rng(0).normal(size=(10_500, 2))
    calibration_ids = []

    def spy_fit_sigmoids(margins_df, group_cols):
        calibration_ids.extend(column(margins_df, "record_id"))
        return fit_sigmoids(margins_df, group_cols)

    monkeypatch.setattr(svc, "fit_sigmoids", spy_fit_sigmoids)
    RadialSVC(n_landmarks=10).fit(
        make_labelled_points(spark, x[:, :1], x.sum(axis=1) > 0), ["x0"]
    )
    assert calibration_ids == list(range(len(x)))
