"""Imputation, scaling and categorical encoding, fitted on training data only.

MLlib's built-in stages would give different results: its imputer uses an approximate median, its
scaler uses the sample standard deviation, and its indexer sorts codes as strings. All statistics
here are exact and computed in a single pass over the data.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardiflow.functions.values import double_literal, finite_or_null
from cardiflow.operators.counts import ValueCounts, sum_counts
from cardiflow.operators.distributions import summarize
from cardiflow.operators.encoding import Codebook
from cardiflow.spec import HEART_EXAMS, N_FOLDS, TableSpec

MAX_INLINE_CATEGORIES = 256


def compute_preprocessor_state(
    counts: ValueCounts, spec: TableSpec = HEART_EXAMS, max_categories: float = math.inf
) -> DataFrame:
    """Compute the preprocessing statistics, with one row per group and feature.

    For continuous features, `fill` is the median, and `center` and `spread` are the mean and
    population standard deviation after imputation (`spread` is 1 for a constant feature). For
    categorical features, `fill` is the mode (the smallest on ties), and `categories` lists the
    distinct values in ascending order, or is null if there are more than `max_categories`.
    """
    value = F.col("value")
    is_categorical = F.col("feature").isin(list(spec.categorical))
    is_low_cardinality = is_categorical & (F.col("distinct_total") <= max_categories)
    mode_sort_key = F.when(value.isNotNull(), F.struct(-F.col("n"), value))
    summary_df = summarize(
        counts,
        F.min_by(value, mode_sort_key).alias("commonest"),
        F.count(value).cast("int").alias("n_distinct"),
        F.sort_array(F.collect_list(F.when(is_low_cardinality, value))).alias("codes"),
    )

    # Imputation shifts the mean towards the median; their difference adds to the sum of squares.
    missing_rate = F.try_divide("missing_count", "n_records")
    offset = F.col("median") - F.col("mean")
    center = F.col("mean") + missing_rate * offset
    sum_of_squares = (
        F.col("squares") + F.col("n_values") * missing_rate * offset * offset
    )
    stddev = F.sqrt(F.try_divide(sum_of_squares, "n_records"))
    scale = F.when(F.col("n_distinct") == 1, 1.0).otherwise(stddev)
    return summary_df.select(
        *counts.keys,
        F.when(is_categorical, "categorical").otherwise("continuous").alias("kind"),
        F.col("n_records").alias("n_train"),
        F.when(is_categorical, F.col("commonest"))
        .otherwise(F.col("median"))
        .alias("fill"),
        F.when(~is_categorical, center).alias("center"),
        F.when(~is_categorical, scale).alias("spread"),
        F.when(is_categorical, F.col("n_distinct")).alias("n_categories"),
        F.when(F.size("codes") > 0, F.col("codes")).alias("categories"),
    )


def count_values_outside_folds(
    df: DataFrame, spec: TableSpec = HEART_EXAMS, n_folds: int = N_FOLDS
) -> ValueCounts:
    """For each `fold`, count the values in all other folds, in a single pass over the data."""
    fold_counts = ValueCounts.of(df, spec.features, ["fold"])
    counts_df = fold_counts.table
    if not fold_counts.max_rows:
        # Pooled counts include every feature even for empty input, so every fold will too.
        counts_df = fold_counts.regrouped().table.withColumn("fold", F.lit(0))
    # Zero the held-out counts rather than drop them, so a fold appears even if it is the only one.
    exploded_df = counts_df.withColumn(
        "left_out", F.explode(F.lit(list(range(n_folds))))
    ).selectExpr(
        "left_out AS fold",
        "feature",
        "if(fold = left_out, NULL, value) AS value",
        "if(fold = left_out, 0, n) AS n",
    )
    return replace(
        fold_counts,
        table=sum_counts(exploded_df, ["fold"]),
        max_rows=fold_counts.max_rows + 1,
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted encoding of one feature. A feature with no values has no `fill` and encodes to null."""

    feature: str
    fill: float | None
    center: float = 0.0
    spread: float = 1.0
    categories: tuple[float, ...] = ()
    codebook: Codebook | None = None

    @property
    def filled(self) -> Column:
        """The feature with missing values imputed."""
        return F.coalesce(finite_or_null(self.feature), double_literal(self.fill))

    @property
    def coded(self) -> Column:
        """The imputed value as a category index (-1 if unseen), or standardised if continuous."""
        if self.fill is None:
            return double_literal(None)
        if self.categories:
            return F.array_position(F.lit(list(self.categories)), self.filled) - 1.0
        return (self.filled - self.center) / self.spread


class PreprocessorModel(Model):
    """A fitted preprocessor. `transform` replaces each feature with its encoded value."""

    def __init__(self, inputs: Sequence[FeatureEncoding]):
        super().__init__()
        self.inputs = tuple(inputs)

    @property
    def features(self) -> list[str]:
        """The feature column names, which are the same for input and output."""
        return [encoding.feature for encoding in self.inputs]

    def only(self, features: Sequence[str]) -> "PreprocessorModel":
        """Return a preprocessor for the given features, excluding any without training values."""
        return PreprocessorModel(
            [
                enc
                for enc in self.inputs
                if enc.feature in features and enc.fill is not None
            ]
        )

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute missing values without scaling or encoding; count them per row as `n_missing`."""
        n_missing = sum(
            finite_or_null(name).isNull().cast("int") for name in self.features
        )
        imputed_cols = {encoding.feature: encoding.filled for encoding in self.inputs}
        return df.withColumns({**imputed_cols, "n_missing": n_missing})

    def code(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Encode the features into `output_cols`."""
        encoded_cols = {}
        for encoding, name in zip(self.inputs, output_cols, strict=True):
            if encoding.codebook is None:
                encoded_cols[name] = encoding.coded
            else:
                df = encoding.codebook.encode(
                    df, finite_or_null(encoding.feature), name
                )
                encoded_cols[name] = F.col(name).cast("double")
        return df.withColumns(encoded_cols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.code(dataset, self.features)


class Preprocessor(Estimator):
    """Fits a `PreprocessorModel`; usable as a stage of an MLlib pipeline.

    The fitted statistics are inlined into query plans as literals. A feature with more categories
    than `max_inline_categories` is encoded by joining a lookup table instead.
    """

    def __init__(
        self,
        spec: TableSpec = HEART_EXAMS,
        max_inline_categories: int = MAX_INLINE_CATEGORIES,
    ):
        super().__init__()
        self.spec = spec
        self.max_inline_categories = max_inline_categories

    def fit_per_fold(
        self, df: DataFrame, n_folds: int = N_FOLDS
    ) -> list[PreprocessorModel]:
        """Fit one model per `fold`, each with that fold held out."""
        states = defaultdict(list)
        for state in self._learn(count_values_outside_folds(df, self.spec, n_folds)):
            states[state.fold].append(state)
        return [
            self._model(states[fold], df.filter(df.fold != fold))
            for fold in range(n_folds)
        ]

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        return self._model(
            self._learn(ValueCounts.of(dataset, self.spec.features)), dataset
        )

    def _learn(self, counts: ValueCounts) -> list[Row]:
        return compute_preprocessor_state(
            counts, self.spec, self.max_inline_categories
        ).collect()

    def _model(self, states: Sequence[Row], train_df: DataFrame) -> PreprocessorModel:
        sorted_states = sorted(
            states, key=lambda state: self.spec.features.index(state.feature)
        )
        return PreprocessorModel(
            [_build_encoding(state, train_df) for state in sorted_states]
        )


def _build_encoding(state: Row, train_df: DataFrame) -> FeatureEncoding:
    if state.fill is None:
        return FeatureEncoding(state.feature, None)
    if state.kind == "continuous":
        return FeatureEncoding(state.feature, state.fill, state.center, state.spread)
    if state.categories is not None:
        return FeatureEncoding(
            state.feature, state.fill, categories=tuple(state.categories)
        )
    codebook = Codebook.fit(train_df, finite_or_null(state.feature))
    return FeatureEncoding(state.feature, state.fill, codebook=codebook)
