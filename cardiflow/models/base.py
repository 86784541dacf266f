"""Base classes for every model family: `Learner` (estimator) and `Classifier` (fitted model)."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Classifier(ABC):
    """A fitted classifier over encoded features, which are non-null doubles."""

    family: ClassVar[str]

    @property
    def has_probabilities(self) -> bool:
        """Whether `probability_disease` is a meaningful probability estimate."""
        return True

    @abstractmethod
    def predict(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Add `prediction`, the unrounded `probability_disease` and, if available, `margin`."""

    @abstractmethod
    def to_record(self, spark: SparkSession, parts_dir: str) -> dict[str, Any]:
        """Return this family's saved-model fields; write data too big for a row to `parts_dir`."""

    @classmethod
    @abstractmethod
    def from_record(
        cls, spark: SparkSession, record: Mapping[str, Any], parts_dir: str
    ) -> "Classifier":
        """Load a classifier serialized by `to_record`."""


class Learner(ABC):
    """A classifier's hyperparameters. Training rows have record_id, label and encoded features."""

    @abstractmethod
    def fit(self, train_df: DataFrame, feature_cols: Sequence[str]) -> Classifier:
        """Fit a classifier on `train_df`, which is read several times."""

    def validate(
        self, train_df: DataFrame, validation_df: DataFrame, feature_cols: Sequence[str]
    ) -> DataFrame:
        """Add `prediction` to `validation_df`. The model is discarded, so a full fit is optional."""
        return self.fit(train_df, feature_cols).predict(validation_df, feature_cols)


def predict_from_margin(df: DataFrame, probability: Column) -> DataFrame:
    """Add `probability_disease`, and predict disease where `margin` is positive."""
    prediction = (F.col("margin") > 0).cast("int")
    return df.withColumns(
        {"prediction": prediction, "probability_disease": probability}
    )


def predict_from_probability(df: DataFrame, probability: Column) -> DataFrame:
    """Add `probability_disease`, and predict disease where it exceeds 0.5."""
    prediction = (F.col("probability_disease") > 0.5).cast("int")
    return df.withColumn("probability_disease", probability).withColumn(
        "prediction", prediction
    )
