"""Run a cardiflow job. Paths can be on any file system that Spark can access."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardiflow.jobs.cycle import run_cycle
from cardiflow.jobs.explore import run_exploration
from cardiflow.jobs.ingest import run_ingest
from cardiflow.jobs.monitor import run_monitoring
from cardiflow.jobs.retrain import run_retraining
from cardiflow.jobs.score import run_scoring
from cardiflow.jobs.train import run_training
from cardiflow.plans.catalog import all_queries, takes_output_dir
from cardiflow.session import build_session
from cardiflow.sources.sinks import write_table
from cardiflow.spec import DEPLOYED_VERSION

_SITES_HELP = "a table or CSV file of source and file_name"
_DATA_HELP = "a folder with exams.parquet, or the output folder of `ingest`"
_MODEL_HELP = "a saved model, such as <model_dir>/best, or a table of models"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    if options["command"] == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardiflow").setLevel(logging.INFO)
    spark = build_session(f"cardiflow {options.pop('command')}")
    job = options.pop("job")
    try:
        job(spark, **options).show(truncate=False)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardiflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[..., DataFrame], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        return subparser

    ingest = add_command(
        "ingest", run_ingest, "Load the clinics' files into the modelling table."
    )
    ingest.add_argument("sites_path", help=_SITES_HELP)
    ingest.add_argument(
        "input_path", help="a folder of the clinics' files, or a table of lines"
    )
    ingest.add_argument("output_dir")

    explore = add_command("explore", run_exploration, "Profile the raw records.")
    explore.add_argument(
        "data_dir", help="a folder with exams.parquet or with the clinics' files"
    )
    explore.add_argument("report_dir")
    explore.add_argument("--sites-path", help=f"for the clinics' files, {_SITES_HELP}")

    train = add_command(
        "train", run_training, "Train and tune all classifiers and save the best."
    )
    train.add_argument("data_dir", help=_DATA_HELP)
    train.add_argument("model_dir")

    retrain = add_command(
        "retrain", run_retraining, "Challenge a model with confirmed diagnoses."
    )
    retrain.add_argument(
        "data_dir", help="a folder with the tables exams, requests and outcomes"
    )
    retrain.add_argument("model_path", help=_MODEL_HELP)
    retrain.add_argument("model_dir")

    score = add_command(
        "score", _run_scoring, "Check and score CSV files, and log each call."
    )
    score.add_argument(
        "input_path", help="a CSV file, a folder of them, or a table of uploads"
    )
    score.add_argument("model_path", help=_MODEL_HELP)
    score.add_argument("log_dir")
    score.add_argument(
        "--output-dir", help="where to write the predictions and the intake report"
    )
    score.add_argument(
        "--labels-path", help="a table of upload_id, row_no and true_label"
    )
    score.add_argument(
        "--version", default=DEPLOYED_VERSION, help="the model version to load"
    )

    monitor = add_command(
        "monitor", run_monitoring, "Test for drift and measure what it costs."
    )
    monitor.add_argument("data_dir", help=_DATA_HELP)
    monitor.add_argument("model_path", help=_MODEL_HELP)
    monitor.add_argument("report_dir")
    monitor.add_argument(
        "--logs", dest="log_paths", nargs="*", default=[], help="prediction logs"
    )
    monitor.add_argument(
        "--split-dir", help="the model_dir in which training stored its split"
    )
    monitor.add_argument(
        "--history-dir", help="where the growing log lies; by default report_dir"
    )
    monitor.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC; by default now"
    )
    monitor.add_argument(
        "--version", default=DEPLOYED_VERSION, help="the model version to load"
    )

    cycle = add_command("cycle", run_cycle, "Train, score and monitor in turn.")
    cycle.add_argument(
        "data_dir", help="a folder with the tables exams, uploads and log_lines"
    )
    cycle.add_argument("work_dir")

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query = add_command(
        "query", _run_query, "Run a ready-made query and write result.parquet."
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="as listed by `queries`"
    )
    query.add_argument("data_dir")
    query.add_argument("output_dir")
    return parser


def _run_scoring(spark: SparkSession, **options: str | None) -> DataFrame:
    """Score the input files, skipping rejected ones; exit with an error if none is valid."""
    results, intake_report = run_scoring(spark, **options)
    if intake_report.filter("status = 'ok'").isEmpty():
        raise SystemExit("None of the input files could be scored")
    return results


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    query = all_queries()[name]
    paths = (data_dir, output_dir) if takes_output_dir(query) else (data_dir,)
    return write_table(query(spark, *paths), output_dir, "result")
