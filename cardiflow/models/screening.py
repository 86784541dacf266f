"""End-to-end screening model that maps a patient's raw features to a prediction."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.structs import explode_structs, record
from cardiflow.functions.values import class_name, round_probability
from cardiflow.models.base import Classifier, Learner
from cardiflow.models.preprocessing import Preprocessor, PreprocessorModel
from cardiflow.models.selection import select_by_importance
from cardiflow.spec import DEPLOYED_VERSION, HEART_EXAMS, TableSpec

RESULT_COLUMNS = (
    "prediction",
    "probability_no_disease",
    "probability_disease",
    "label",
)


class ScreeningModel(Model):
    """A preprocessor for the selected features, followed by a classifier.

    `transform` adds `prediction`, the unrounded `probability_disease` and, for model families that
    have one, `margin`. The feature columns are left unchanged.
    """

    def __init__(
        self,
        preprocessor: PreprocessorModel,
        classifier: Classifier,
        version: str = DEPLOYED_VERSION,
    ):
        super().__init__()
        self.preprocessor = preprocessor
        self.classifier = classifier
        self.version = version

    @property
    def features(self) -> list[str]:
        """The features that the model uses."""
        return self.preprocessor.features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = [f"_input{index}" for index in range(len(self.features))]
        encoded_df = self.preprocessor.code(dataset, inputs)
        return self.classifier.predict(encoded_df, inputs).drop(*inputs)


class ScreeningEstimator(Estimator):
    """Fits preprocessing, feature selection and a classifier on the same labelled records.

    The input is scanned many times, so pass a table or a materialised DataFrame.
    """

    def __init__(self, learner: Learner, spec: TableSpec = HEART_EXAMS):
        super().__init__()
        self.learner = learner
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> ScreeningModel:
        return fit_classifier(
            self.learner, fit_input_preprocessor(dataset, self.spec), dataset
        )


def has_both_classes(labelled_df: DataFrame) -> bool:
    """Return whether the `label` column contains both classes."""
    return bool(labelled_df.selectExpr("min(label) < max(label)").first()[0])


def fit_input_preprocessor(
    train_df: DataFrame, spec: TableSpec = HEART_EXAMS
) -> PreprocessorModel:
    """Fit a preprocessor and keep only the selected features. Any classifier can reuse it."""
    if not has_both_classes(train_df):
        raise ValueError("Training needs records of both classes")
    preprocessor = Preprocessor(spec).fit(train_df)
    return preprocessor.only(select_by_importance(train_df, preprocessor).selected)


def fit_classifier(
    learner: Learner, preprocessor: PreprocessorModel, train_df: DataFrame
) -> ScreeningModel:
    """Fit a classifier on the output of a preprocessor that was fitted on the same records."""
    return ScreeningModel(
        preprocessor,
        learner.fit(preprocessor.transform(train_df), preprocessor.features),
    )


def with_prediction_struct(
    df: DataFrame, model: ScreeningModel, output_col: str
) -> DataFrame:
    """Add a model's version, family, prediction and probability as one struct column."""
    prediction_struct = record(
        model_version=model.version,
        family=model.classifier.family,
        prediction=F.col("prediction"),
        probability_disease=F.col("probability_disease"),
    )
    return model.transform(df).select(*df.columns, prediction_struct.alias(output_col))


def predict_with_models(df: DataFrame, models: Sequence[ScreeningModel]) -> DataFrame:
    """Return the `with_prediction_struct` fields per input row and model, in a single pass."""
    struct_cols = [f"_answer{index}" for index in range(len(models))]
    predictions_df = df
    for model, name in zip(models, struct_cols):
        predictions_df = with_prediction_struct(predictions_df, model, name)
    return predictions_df.select(*df.columns, explode_structs(map(F.col, struct_cols)))


def with_result_columns(predictions_df: DataFrame, rounded: bool = True) -> DataFrame:
    """Add the remaining `RESULT_COLUMNS`: both probabilities and the class name as `label`.

    Probabilities are rounded to 4 decimals unless `rounded` is false.
    """
    p_disease = F.col("probability_disease")
    probabilities = {
        "probability_no_disease": 1 - p_disease,
        "probability_disease": p_disease,
    }
    if rounded:
        probabilities = {
            name: round_probability(col) for name, col in probabilities.items()
        }
    return predictions_df.withColumns(
        {**probabilities, "label": class_name(F.col("prediction"))}
    )
