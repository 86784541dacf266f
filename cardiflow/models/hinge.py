"""Linear support vector machines, fitted by Newton's method with one aggregation per iteration.

The hinge loss is smoothed, less with each iteration (Chapelle, "Training a support vector
machine in the primal", 2007). This converges to a unique optimum in about ten passes.
MLlib's `LinearSVC` takes about seventy, caches every mapped row, and returns a solution that
depends on how the rows were partitioned.

On a large table those ten passes run on a sample to provide a warm start. A few passes over
the full table then converge to the same optimum.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.draws import uniform
from cardiflow.functions.values import any_of
from cardiflow.session import materialize_and_count
from cardiflow.spec import SEED

logger = logging.getLogger(__name__)

# Maps an input matrix, one row per record, to a feature matrix.
FeatureMap = Callable[[np.ndarray], np.ndarray]

_MAX_PASSES = 100
_NARROWING, _FINAL_WIDTH = 0.6, 0.05
_TOLERANCE = 1e-8
# Negligible, but keeps the intercept finite when all rows belong to one class.
_INTERCEPT_PENALTY = 1e-6
# Rows below this fraction of the maximum curvature do not affect the step direction.
_FLAT_TOLERANCE = 1e-8
_ROWS_PER_BLOCK = 1024
_COLD_START_ROWS = 1_000_000
_WARM_UP_SHARE = 1 / 8


@dataclass(frozen=True)
class _Search:
    """Optimiser state for one SVM: the next coefficients to evaluate and the best so far."""

    trial: np.ndarray
    best: np.ndarray
    best_loss: float = math.inf
    width: float = 1.0
    converged: bool = False

    def sums(
        self, design_matrix: np.ndarray, signed_labels: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the loss, gradient and Hessian at `trial` over the rows in `mask`, as one vector."""
        scaled_slack = (1 - signed_labels * (design_matrix @ self.trial)) / self.width
        loss = np.logaddexp(0, scaled_slack)
        slope = np.exp(scaled_slack - loss) * mask
        curvature = slope * (1 - slope) / self.width
        active_idx = np.flatnonzero(curvature > _FLAT_TOLERANCE * curvature.max())
        weighted_rows = design_matrix.take(active_idx, axis=0)
        weighted_rows *= np.sqrt(curvature.take(active_idx))[:, None]
        total_loss = self.width * loss[mask].sum()
        return np.concatenate(
            [
                [total_loss],
                -(slope * signed_labels) @ design_matrix,
                (weighted_rows.T @ weighted_rows).ravel(),
            ]
        )

    def advanced(self, sums: np.ndarray) -> "_Search":
        """Take a Newton step from the trial point, or backtrack halfway if the objective increased."""
        n_coefs = len(self.trial)
        penalty = np.r_[np.ones(n_coefs - 1), _INTERCEPT_PENALTY]
        loss = sums[0] + penalty @ np.square(self.trial) / 2
        if loss > self.best_loss * (1 + _TOLERANCE):
            return replace(self, trial=(self.trial + self.best) / 2)
        gradient = sums[1 : n_coefs + 1] + penalty * self.trial
        step = np.linalg.solve(
            sums[n_coefs + 1 :].reshape(n_coefs, n_coefs) + np.diag(penalty), gradient
        )
        return _Search(
            trial=self.trial - step,
            best=self.trial,
            best_loss=loss,
            width=max(self.width * _NARROWING, _FINAL_WIDTH),
            converged=self.width == _FINAL_WIDTH
            and gradient @ step < _TOLERANCE * loss,
        )


def fit_svms(
    rows: DataFrame,
    inputs: Sequence[str],
    subset_cols: Sequence[str],
    features: FeatureMap,
    c: float,
) -> dict[str, np.ndarray]:
    """Minimise `|w|^2 / 2 + c * (sum of hinge losses)` on several subsets, sharing each data pass.

    Each of `subset_cols` names a boolean column that selects rows. The result maps that name to
    one weight per feature followed by the intercept. `rows` must have `record_id` and `label`.
    """
    return _fit(rows, rows.count(), inputs, subset_cols, features, c)


def _fit(
    rows: DataFrame,
    n_rows: int,
    inputs: Sequence[str],
    subset_cols: Sequence[str],
    features: FeatureMap,
    c: float,
) -> dict[str, np.ndarray]:
    initial_coefs = np.zeros(features(np.zeros((1, len(inputs)))).shape[1] + 1)
    width = 1.0
    if n_rows > _COLD_START_ROWS:
        sampled_df = rows.filter(
            uniform(SEED, f"warm-up at {c}", "record_id") <= _WARM_UP_SHARE
        )
        in_any_subset = any_of(map(F.col, subset_cols)).alias("_used")
        warm_start_df, n_sampled = materialize_and_count(
            sampled_df.select("record_id", "label", *inputs, in_any_subset)
        )
        [initial_coefs] = _fit(
            warm_start_df, n_sampled, inputs, ["_used"], features, c / _WARM_UP_SHARE
        ).values()
        width = _FINAL_WIDTH
    searches = dict.fromkeys(
        subset_cols, _Search(initial_coefs, initial_coefs, width=width)
    )
    for _ in range(_MAX_PASSES):
        pending = {
            name: search for name, search in searches.items() if not search.converged
        }
        if not pending:
            break
        for name, sums in zip(pending, _sum_over_rows(rows, inputs, features, pending)):
            searches[name] = pending[name].advanced(c * sums)
    else:
        logger.warning(
            "A support vector machine did not converge in %d passes", _MAX_PASSES
        )
    return {name: search.trial for name, search in searches.items()}


def _sum_over_rows(
    rows: DataFrame,
    inputs: Sequence[str],
    features: FeatureMap,
    searches: Mapping[str, _Search],
) -> np.ndarray:
    """Aggregate each search's `sums` over its subset; the result size is independent of row count."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        feature_matrix = features(np.column_stack([batch[name] for name in inputs]))
        design_matrix = np.c_[feature_matrix, np.ones(len(batch))]
        signed_labels = 2.0 * batch["label"].to_numpy() - 1
        masks = {name: np.asarray(batch[name], bool) for name in searches}
        return np.hstack(
            [
                searches[name].sums(design_matrix, signed_labels, mask)
                for name, mask in masks.items()
            ]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROWS_PER_BLOCK)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BLOCK)
        )
        sums = np.atleast_1d(sum(map(sum_batch, chunks), 0.0))
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    totals_df = (
        rows.select("label", *inputs, *searches)
        .mapInArrow(sum_partition, "place bigint, part double")
        .groupBy("place")
        .agg(F.sum("part").alias("total"))
    )
    return (
        totals_df.toArrow()
        .sort_by("place")["total"]
        .to_numpy()
        .reshape(len(searches), -1)
    )
