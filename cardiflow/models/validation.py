"""Cross-validation of the full model pipeline, with no leakage from the held-out fold."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardiflow.functions.structs import explode_structs, record
from cardiflow.models.base import Learner, predict_from_probability
from cardiflow.models.forest import RandomForest, validate_forests
from cardiflow.models.preprocessing import Preprocessor, PreprocessorModel
from cardiflow.models.selection import select_by_importance
from cardiflow.operators.evaluation import compute_confusion_matrix, with_scores
from cardiflow.session import run_concurrently, create_local_dataframe
from cardiflow.spec import HEART_EXAMS, N_FOLDS, TableSpec

_MATRIX_SCHEMA = "learner_no int, fold int, tn bigint, fp bigint, fn bigint, tp bigint"


def cross_validate(
    records: DataFrame,
    learners: Sequence[Learner],
    spec: TableSpec = HEART_EXAMS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return confusion counts and scores per `learner_no` (index in `learners`) and `fold`.

    Preprocessing and feature selection are refitted for each fold. They do not depend on the
    classifier, so all learners share them. `records` must have a `fold` and be cheap to reread.
    """
    preprocessors = Preprocessor(spec).fit_per_fold(records, n_folds)
    fold_jobs = (
        partial(_validate_fold, records, fold, preprocessor, learners)
        for fold, preprocessor in enumerate(preprocessors)
    )
    matrices = chain.from_iterable(run_concurrently(records.sparkSession, fold_jobs))
    return with_scores(
        create_local_dataframe(records.sparkSession, matrices, _MATRIX_SCHEMA)
    )


def _validate_fold(
    records: DataFrame,
    fold: int,
    preprocessor: PreprocessorModel,
    learners: Sequence[Learner],
) -> list[Row]:
    """Return one confusion matrix per learner. Forests with the same `sampling` train together."""
    raw_train_df = records.filter(records.fold != fold)
    encoder = preprocessor.only(
        select_by_importance(raw_train_df, preprocessor).selected
    )
    train_df = encoder.transform(raw_train_df)
    validation_df = encoder.transform(records.filter(records.fold == fold))

    def evaluate_learner(index: int) -> list[Row]:
        predictions_df = learners[index].validate(
            train_df, validation_df, encoder.features
        )
        return _collect_confusion_matrices(
            predictions_df.withColumn("learner_no", F.lit(index))
        )

    def evaluate_forests(indices: Sequence[int]) -> list[Row]:
        forests = [learners[index] for index in indices]
        vote_structs = (
            record(learner_no=index, vote=F.col("probabilities")[position])
            for position, index in enumerate(indices)
        )
        probabilities_df = validate_forests(
            forests, train_df, validation_df, encoder.features
        )
        per_forest_df = probabilities_df.select(
            "fold", "label", explode_structs(vote_structs)
        )
        return _collect_confusion_matrices(
            predict_from_probability(per_forest_df, F.col("vote"))
        )

    jobs, indices_by_sampling = [], defaultdict(list)
    for index, learner in enumerate(learners):
        if isinstance(learner, RandomForest):
            indices_by_sampling[learner.sampling].append(index)
        else:
            jobs.append(partial(evaluate_learner, index))
    jobs += [
        partial(evaluate_forests, indices) for indices in indices_by_sampling.values()
    ]
    return list(chain.from_iterable(run_concurrently(records.sparkSession, jobs)))


def _collect_confusion_matrices(predictions_df: DataFrame) -> list[Row]:
    return compute_confusion_matrix(predictions_df, ["learner_no", "fold"]).collect()
