"""Support vector classification with an RBF kernel and calibrated probabilities.

An exact kernel SVM evaluates the kernel for all pairs of rows. The Nystroem method (Williams and
Seeger, 2001) compares each row with a fixed number of landmarks instead, which reduces the problem
to a linear SVM over all rows. The decision function is still a weighted sum of kernels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.functions.draws import uniform
from cardiflow.functions.values import sigmoid
from cardiflow.models.base import Classifier, Learner, predict_from_margin
from cardiflow.models.calibration import fit_sigmoids
from cardiflow.models.hinge import fit_svms
from cardiflow.operators.splits import folds
from cardiflow.spec import N_FOLDS, SEED

_KERNELS_PER_BLOCK = 65_536
_SMALLEST_EIGENVALUE = 1e-6


def _rbf_kernel(x: np.ndarray, centers: np.ndarray, gamma: float) -> np.ndarray:
    """Compute `exp(-gamma * |row - center|^2)` for each row of `x` and each of `centers`."""
    kernels = x @ (2 * centers.T)
    kernels -= np.square(x).sum(axis=1)[:, None] + np.square(centers).sum(axis=1)
    kernels *= gamma
    return np.exp(kernels, out=kernels)


@dataclass(frozen=True)
class KernelClassifier(Classifier):
    """Predicts disease when the margin is positive, even if the calibrated probability disagrees."""

    points: np.ndarray
    coefs: np.ndarray
    intercept: float
    gamma: float
    sigmoid_a: float = 0.0
    sigmoid_b: float = 0.0

    family = "svc"
    _NUMBERS = ("intercept", "gamma", "sigmoid_a", "sigmoid_b")

    @property
    def has_probabilities(self) -> bool:
        return (self.sigmoid_a, self.sigmoid_b) != (0.0, 0.0)

    def predict(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        params_bc = df.sparkSession.sparkContext.broadcast(
            (self.points, self.coefs, self.gamma)
        )

        @F.arrow_udf("double")
        def kernel_sum(*columns: pa.Array) -> pa.Array:
            points, coefs, gamma = params_bc.value
            x = np.column_stack(columns)
            blocks = np.array_split(x, len(x) * len(points) // _KERNELS_PER_BLOCK + 1)
            sums = [_rbf_kernel(block, points, gamma) @ coefs for block in blocks]
            return pa.array(np.concatenate(sums))

        margin_df = df.withColumn("margin", kernel_sum(*inputs) + self.intercept)
        probability = sigmoid(-(self.sigmoid_a * F.col("margin") + self.sigmoid_b))
        return predict_from_margin(margin_df, probability)

    def to_record(self, spark: SparkSession, parts_dir: str) -> dict[str, Any]:
        pairs = zip(self.coefs.tolist(), self.points.tolist())
        vectors = [{"coef": coef, "point": point} for coef, point in pairs]
        return {
            "vectors": vectors,
            **{name: getattr(self, name) for name in self._NUMBERS},
        }

    @classmethod
    def from_record(
        cls, spark: SparkSession, record: Mapping[str, Any], parts_dir: str
    ) -> "KernelClassifier":
        vectors = record["vectors"]
        points = np.array([vec["point"] for vec in vectors]).reshape(
            -1, len(record["inputs"])
        )
        coefs = np.array([vec["coef"] for vec in vectors])
        return cls(points, coefs, *(record[name] for name in cls._NUMBERS))


class _KernelMap(NamedTuple):
    """Nystroem feature map: projects kernel values at `landmarks` onto an orthonormal `basis`."""

    landmarks: np.ndarray
    gamma: float
    basis: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return _rbf_kernel(x, self.landmarks, self.gamma) @ self.basis


@dataclass(frozen=True)
class RadialSVC(Learner):
    """Minimises `|f|^2 / 2 + c * (sum of hinge losses)` over the span of the landmarks' kernels.

    gamma is 1 / (number of inputs * variance of all input values).
    """

    c: float = 1.0
    n_landmarks: int = 100
    seed: int = SEED

    def fit(self, train_df: DataFrame, inputs: Sequence[str]) -> KernelClassifier:
        """Fit on all rows, then calibrate probabilities on out-of-fold margins."""
        folds_df = folds(
            train_df.select("record_id", "label", *inputs), N_FOLDS, self.seed + 1
        )
        subset_filters = [
            F.lit(True),
            *(folds_df.fold != fold for fold in range(N_FOLDS)),
        ]
        final_model, *fold_models = self._fit_subsets(folds_df, inputs, subset_filters)

        margin_dfs = (
            model.predict(folds_df.filter(folds_df.fold == fold), inputs)
            for fold, model in enumerate(fold_models)
        )
        out_of_fold_df = reduce(DataFrame.unionByName, margin_dfs).withColumn(
            "model", F.lit(0)
        )
        params = fit_sigmoids(out_of_fold_df, ["model"]).first()
        if params is None:
            return replace(final_model, sigmoid_a=-1.0)
        return replace(
            final_model, sigmoid_a=params.sigmoid_a, sigmoid_b=params.sigmoid_b
        )

    def validate(
        self, train_df: DataFrame, validation_df: DataFrame, inputs: Sequence[str]
    ) -> DataFrame:
        """Fit and predict without calibration, which has no effect on the predicted class."""
        [model] = self._fit_subsets(train_df, inputs, [F.lit(True)])
        return model.predict(validation_df, inputs)

    def _fit_subsets(
        self,
        train_df: DataFrame,
        inputs: Sequence[str],
        subset_filters: Sequence[Column],
    ) -> list[KernelClassifier]:
        """Fit one uncalibrated classifier per filter, on the rows that match it."""
        nystroem = self._kernel_map(train_df, inputs)
        flags = {
            f"_subset{index}": condition
            for index, condition in enumerate(subset_filters)
        }
        svm_coefs = fit_svms(
            train_df.withColumns(flags), inputs, list(flags), nystroem, self.c
        )
        return [
            KernelClassifier(
                nystroem.landmarks, nystroem.basis @ weights, intercept, nystroem.gamma
            )
            for *weights, intercept in map(np.ndarray.tolist, svm_coefs.values())
        ]

    def _kernel_map(self, train_df: DataFrame, inputs: Sequence[str]) -> _KernelMap:
        """Build a Nystroem map from randomly sampled landmarks, dropping near-zero eigenvalues."""
        values_df = train_df.select(F.explode(F.array(*inputs)).alias("value"))
        [variance] = values_df.agg(F.var_pop("value")).first()
        gamma = 1 / (len(inputs) * variance) if variance else 1.0

        random_order_df = train_df.orderBy(uniform(self.seed, "landmark", "record_id"))
        landmarks = np.array(random_order_df.select(*inputs).take(self.n_landmarks))
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        mask = eigenvalues > _SMALLEST_EIGENVALUE * eigenvalues.max()
        return _KernelMap(
            landmarks, gamma, eigenvectors[:, mask] / np.sqrt(eigenvalues[mask])
        )
