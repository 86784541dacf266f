"""Training job: split, cross-validate, tune, track each run and save the highest-recall model.

Model directory layout:

    best/                       the model loaded by scoring and monitoring
    comparison.parquet          the runs from which `best` was selected
    split.parquet               the hold-out split used to evaluate `best`
    grid_search.parquet         the cross-validated recall of each forest in the grid search
    run_records.parquet         append-only log of every run's tags, params and metrics
    runs/<round_id>/<run_name>/ each run's model, confusion matrix and classification report
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardiflow.functions.scores import CONFUSION_COLUMNS, METRIC_COLUMNS
from cardiflow.jobs.features import write_split
from cardiflow.jobs.ingest import read_labelled
from cardiflow.models.base import Learner
from cardiflow.models.forest import RandomForest
from cardiflow.models.logistic import LogisticRegression
from cardiflow.models.screening import (
    ScreeningModel,
    fit_classifier,
    fit_input_preprocessor,
)
from cardiflow.models.store import save_model
from cardiflow.models.svc import RadialSVC
from cardiflow.models.validation import cross_validate
from cardiflow.operators import evaluation
from cardiflow.operators.splits import holdout_and_folds
from cardiflow.session import run_concurrently, create_local_dataframe, materialize
from cardiflow.sources.run_log import (
    RunRecord,
    append_runs,
    generate_timestamp_id,
    write_confusion_matrices,
)
from cardiflow.sources.sinks import write_csv, write_table
from cardiflow.sources.tables import double_schema, read_table
from cardiflow.spec import HEART_EXAMS, SEED, TableSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Candidate:
    """A classifier to evaluate, with the names and params used to track its run."""

    name: str
    family: str
    learner: Learner
    params: Mapping[str, object] = field(default_factory=dict)
    tuned: bool = False


def forest_candidate(name: str, forest: RandomForest, tuned: bool = False) -> Candidate:
    """Build a candidate that tracks the random forest's hyperparameters."""
    params = {
        "n_estimators": forest.n_trees,
        "max_depth": forest.max_depth,
        "min_samples_split": forest.min_split,
    }
    return Candidate(name, "RandomForest", forest, params, tuned)


LOGISTIC = Candidate(
    "LogisticRegression",
    "LogisticRegression",
    LogisticRegression(),
    {"max_iter": LogisticRegression.max_iter},
)
SVC = Candidate("SVC", "SVC", RadialSVC(), {"kernel": "rbf"})
FOREST = forest_candidate("RandomForest", RandomForest())
CANDIDATES = (LOGISTIC, SVC, FOREST)

TUNED_RUN = "RandomForest_Tuned"
GRID_TABLE = "grid_search"

# Hyperparameter grid, ordered by maximum depth, minimum split size and number of trees.
FOREST_GRID = tuple(
    RandomForest(n_trees, max_depth, min_split)
    for max_depth, min_split, n_trees in product((None, 10, 20), (2, 5), (100, 200))
)


@dataclass(frozen=True)
class Run:
    """A fitted candidate with its predictions and hold-out confusion counts and metrics."""

    candidate: Candidate
    model: ScreeningModel
    holdout: Row
    predicted: DataFrame

    def as_record(self, cv_means: Mapping[str, float]) -> RunRecord:
        """Convert this run to a record for the run log."""
        candidate, holdout = self.candidate, self.holdout
        return RunRecord(
            candidate.name,
            tags={"model_family": candidate.family}
            | ({"tuned": True} if candidate.tuned else {}),
            params={"model": candidate.name, "random_state": SEED, **candidate.params},
            metrics={**{name: holdout[name] for name in METRIC_COLUMNS}, **cv_means},
            artifacts={
                "confusion_matrix": holdout.matrix_json,
                "selected_features": ", ".join(self.model.features),
            },
        )


def best_model_path(model_dir: str) -> str:
    """Return the path of the best model in `model_dir`."""
    return f"{model_dir}/best"


class Experiment:
    """A set of training runs that share a train/test split and a fitted preprocessor.

    Preprocessing and feature selection do not depend on the classifier, so they are fitted once
    on the training set. Hold-out records never leak into these steps or a classifier. The split has
    `is_test` and `fold` columns and is read repeatedly, so it should be table-backed or materialised.
    """

    def __init__(self, split: DataFrame, model_dir: str, spec: TableSpec = HEART_EXAMS):
        self.spark = split.sparkSession
        self.model_dir = model_dir
        self.spec = spec
        self.round_id = generate_timestamp_id()
        self.split = split
        self.training = self.split.filter("NOT is_test")
        self.inputs = fit_input_preprocessor(self.training, spec)

    def cross_validate(self, learners: Sequence[Learner]) -> list[dict[str, float]]:
        """Return each learner's mean metrics over the same five folds of the training set."""
        fold_scores = cross_validate(self.training, learners, self.spec)
        means = sorted(
            evaluation.average_fold_scores(fold_scores, ["learner_no"]).collect()
        )
        return [
            {f"cv_{name}_mean": row[f"cv_{name}_mean"] for name in METRIC_COLUMNS}
            for row in means
        ]

    def run(self, candidate: Candidate, predict_all: bool = False) -> Run:
        """Fit a candidate, evaluate it on the hold-out set and save its model and reports."""
        model = fit_classifier(candidate.learner, self.inputs, self.training)
        predictions = model.transform(
            self.split if predict_all else self.split.filter("is_test")
        )
        scores = evaluation.evaluate(predictions.filter("is_test"))
        scores = materialize(evaluation.with_matrix_json(scores))
        run_dir = f"{self.model_dir}/runs/{self.round_id}/{candidate.name}"
        classification_report = evaluation.build_classification_report(scores, [])
        holdout, *_ = run_concurrently(
            self.spark,
            [
                scores.first,
                partial(save_model, self.spark, model, run_dir),
                partial(write_confusion_matrices, scores, [], run_dir),
                partial(write_csv, classification_report, run_dir, "per_class_report"),
            ],
        )
        metrics_str = ", ".join(
            f"{name} {holdout[name]:.4f}" for name in METRIC_COLUMNS
        )
        logger.info(
            "%s on the hold-out: %s, %s",
            candidate.name,
            metrics_str,
            holdout.matrix_json,
        )
        return Run(candidate, model, holdout, predictions)

    def compete(
        self, candidates: Sequence[Candidate], grid: Sequence[RandomForest]
    ) -> tuple[list[Run], dict[str, dict[str, float]]]:
        """Train the candidates and the grid's best forest; return the runs and mean CV metrics."""
        learners = [candidate.learner for candidate in candidates]
        means, *runs = run_concurrently(
            self.spark,
            [
                partial(self.cross_validate, [*learners, *grid]),
                *(partial(self.run, candidate) for candidate in candidates),
            ],
        )
        cv_means = {
            candidate.name: metrics for candidate, metrics in zip(candidates, means)
        }
        if grid:
            best_idx = self._report_grid(grid, means[len(candidates) :])
            runs.append(
                self.run(forest_candidate(TUNED_RUN, grid[best_idx], tuned=True))
            )
            cv_means[TUNED_RUN] = means[len(candidates) + best_idx]
        return runs, cv_means

    def _report_grid(
        self, grid: Sequence[RandomForest], cv_means: Sequence[Mapping[str, float]]
    ) -> int:
        """Write each grid point's mean recall and return the index of the best (first on ties)."""
        recalls = [metrics["cv_recall_mean"] for metrics in cv_means]
        best_idx = recalls.index(max(recalls))
        rows = [
            (
                idx,
                forest.max_depth,
                forest.min_split,
                forest.n_trees,
                recall,
                idx == best_idx,
            )
            for idx, (forest, recall) in enumerate(zip(grid, recalls))
        ]
        schema = """grid_point int, max_depth int, min_samples_split int, n_estimators int,
            cv_recall_mean double, is_best boolean"""
        grid_results = create_local_dataframe(self.spark, rows, schema).coalesce(1)
        write_table(grid_results, self.model_dir, GRID_TABLE)
        params = forest_candidate(TUNED_RUN, grid[best_idx]).params
        logger.info(
            "Best forest: %s, with cross-validated recall %.4f",
            params,
            recalls[best_idx],
        )
        return best_idx

    def record(
        self,
        runs: Sequence[Run],
        cv_means: Mapping[str, Mapping[str, float]] | None = None,
    ) -> None:
        """Append runs to the run log, with mean cross-validation metrics where available."""
        records = [
            run.as_record((cv_means or {}).get(run.candidate.name, {})) for run in runs
        ]
        append_runs(self.spark, self.model_dir, self.round_id, records)


def run_training(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Run `train_and_select` on the labelled records in `data_dir`."""
    return train_and_select(read_labelled(spark, data_dir), model_dir)


def train_and_select(
    records: DataFrame,
    model_dir: str,
    candidates: Sequence[Candidate] = CANDIDATES,
    grid: Sequence[RandomForest] = FOREST_GRID,
    spec: TableSpec = HEART_EXAMS,
) -> DataFrame:
    """Train every candidate and a tuned forest, and save the run with the best hold-out recall.

    Returns a comparison table of the runs in candidate order; `is_best` marks the first run
    with the highest recall. An empty `grid` skips tuning.
    """
    experiment = Experiment(holdout_and_folds(records), model_dir, spec)
    spark = experiment.spark
    runs, cv_means = experiment.compete(candidates, grid)
    # Omit the tuned forest's CV metrics: it was selected on CV recall, so they would be biased.
    experiment.record(
        runs, {candidate.name: cv_means[candidate.name] for candidate in candidates}
    )

    best_run = max(runs, key=lambda run: run.holdout.recall)
    logger.info(
        "Best model: %s, with recall %.4f",
        best_run.candidate.name,
        best_run.holdout.recall,
    )
    n_train = write_split(experiment.split, model_dir).filter("NOT is_test").count()
    save_model(spark, best_run.model, best_model_path(model_dir))
    return write_table(
        _build_run_comparison(spark, runs, best_run, n_train), model_dir, "comparison"
    )


def _build_run_comparison(
    spark: SparkSession, runs: Sequence[Run], best_run: Run, n_train: int
) -> DataFrame:
    """Build a table with one row per run, in a single partition to preserve their order."""
    rows = [
        (
            run.candidate.name,
            n_train,
            run.holdout.n_records,
            run.model.features,
            *(run.holdout[name] for name in (*CONFUSION_COLUMNS, *METRIC_COLUMNS)),
            run is best_run,
        )
        for run in runs
    ]
    schema = f"""run_name string, n_train bigint, n_test bigint, selected_features array<string>,
        tn bigint, fp bigint, fn bigint, tp bigint, {double_schema(METRIC_COLUMNS)}, is_best boolean"""
    return create_local_dataframe(spark, rows, schema).coalesce(1)


def train_candidate(
    records: DataFrame,
    candidate: Candidate,
    model_dir: str,
    spec: TableSpec = HEART_EXAMS,
) -> DataFrame:
    """Train one candidate and log its run; return all records with `is_test` and predictions."""
    experiment = Experiment(holdout_and_folds(records), model_dir, spec)
    run = experiment.run(candidate, predict_all=True)
    experiment.record([run])
    return run.predicted


def tune_forest(
    records: DataFrame,
    model_dir: str,
    grid: Sequence[RandomForest] = FOREST_GRID,
    spec: TableSpec = HEART_EXAMS,
) -> DataFrame:
    """Run a grid search on cross-validated recall, then refit the best forest and log its run.

    Returns one row per `grid_point`; only the best has a `test_balanced_accuracy`.
    """
    experiment = Experiment(holdout_and_folds(records), model_dir, spec)
    [run], _ = experiment.compete([], grid)
    experiment.record([run])
    holdout_score = F.when(F.col("is_best"), run.holdout.balanced_accuracy)
    grid_results = read_table(experiment.spark, model_dir, GRID_TABLE)
    return grid_results.withColumn("test_balanced_accuracy", holdout_score)


def cross_validate_candidates(
    folds: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    spec: TableSpec = HEART_EXAMS,
) -> DataFrame:
    """Return confusion counts and metrics per `run_name` and `fold`, and log each run's means."""
    fold_scores = cross_validate(
        folds, [candidate.learner for candidate in candidates], spec
    )
    for means in sorted(
        evaluation.average_fold_scores(fold_scores, ["learner_no"]).collect()
    ):
        metrics_str = ", ".join(
            f"{name} {means[f'cv_{name}_mean']:.4f}" for name in METRIC_COLUMNS
        )
        run_name = candidates[means.learner_no].name
        logger.info("%s over %d folds: %s", run_name, means.n_folds, metrics_str)
    indexed_names = enumerate(candidate.name for candidate in candidates)
    name_lookup = create_local_dataframe(
        folds.sparkSession, indexed_names, "learner_no int, run_name string"
    )
    return fold_scores.join(name_lookup, "learner_no").select(
        "run_name", "fold", *CONFUSION_COLUMNS, *METRIC_COLUMNS
    )
