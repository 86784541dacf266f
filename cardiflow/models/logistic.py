"""L2-regularised logistic regression, trained with MLlib and scored as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml import classification
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.functions.values import sigmoid
from cardiflow.models.base import Classifier, Learner, predict_from_margin

# Newton's method converges quadratically, so the remaining error is about the last step squared.
_NEWTON_STEP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """Predicts disease when the margin (weighted sum of inputs plus intercept) is positive."""

    weights: tuple[float, ...]
    intercept: float

    family = "logistic"

    def predict(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        terms = (
            weight * F.col(name)
            for weight, name in zip(self.weights, inputs, strict=True)
        )
        margin_df = df.withColumn("margin", sum(terms, F.lit(self.intercept)))
        return predict_from_margin(margin_df, sigmoid(F.col("margin")))

    def to_record(self, spark: SparkSession, parts_dir: str) -> dict[str, Any]:
        return {"weights": self.weights, "intercept": self.intercept}

    @classmethod
    def from_record(
        cls, spark: SparkSession, record: Mapping[str, Any], parts_dir: str
    ) -> "LinearClassifier":
        return cls(tuple(record["weights"]), record["intercept"])


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Minimises `|w|^2 / 2 + c * (sum of log losses)`; the intercept is not penalised."""

    c: float = 1.0
    max_iter: int = 1000

    def fit(self, train_df: DataFrame, inputs: Sequence[str]) -> LinearClassifier:
        """Fit with L-BFGS, then refine the coefficients with Newton's method.

        L-BFGS stops once the loss no longer changes, so the last digits of its weights depend on
        the order in which partitions were summed. One Newton step is usually enough to converge.
        """
        estimator = classification.LogisticRegression(
            regParam=1 / (self.c * train_df.count()),
            standardization=False,
            maxIter=self.max_iter,
        )
        assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
        model = estimator.fit(assembler.transform(train_df))
        coefficients = np.append(model.coefficients.toArray(), model.intercept)
        for _ in range(self.max_iter - model.summary.totalIterations):
            step = self._newton_step(coefficients, train_df, inputs)
            coefficients -= step
            if np.abs(step).max() < _NEWTON_STEP_TOLERANCE:
                break
        return _as_classifier(coefficients)

    def _newton_step(
        self, coefficients: np.ndarray, train_df: DataFrame, inputs: Sequence[str]
    ) -> np.ndarray:
        """Return the step to subtract, computing the gradient and Hessian in one aggregation."""
        terms = [*map(F.col, inputs), F.lit(1.0)]
        probability = F.col("probability_disease")
        error = probability - F.col("label")
        curvature = probability * (1 - probability)
        upper_indices = np.triu_indices(len(terms))
        predictions_df = _as_classifier(coefficients).predict(train_df, inputs)
        gradient, hessian_entries = predictions_df.agg(
            F.array(*(F.sum(error * term) for term in terms)),
            F.array(
                *(
                    F.sum(curvature * terms[i] * terms[j])
                    for i, j in zip(*upper_indices)
                )
            ),
        ).first()
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_entries
        penalty = np.diag([1 / self.c] * len(inputs) + [0.0])
        return np.linalg.solve(hessian + penalty, gradient + penalty @ coefficients)


def _as_classifier(coefficients: np.ndarray) -> LinearClassifier:
    *weights, intercept = coefficients.tolist()
    return LinearClassifier(tuple(weights), intercept)
