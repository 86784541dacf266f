"""Tests for the command-line interface."""

import pytest

from cardiflow import cli
from cardiflow.models.store import save_model
from cardiflow.plans.catalog import all_queries
from cardiflow.sources.tables import read_table, table_path
from tests.support import read_output_text


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)

    def run_command(*args: object) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_monitoring_reads_ingest_and_scoring_outputs(
    spark, run, data_dir, chol_model, tmp_path
):
    ingest_dir, model_dir, log_dir, report_dir = (
        tmp_path / name for name in ("loaded", "model", "log", "reports")
    )
    save_model(spark, chol_model, model_dir)
    run(
        "ingest",
        table_path(data_dir, "sites"),
        table_path(data_dir, "site_lines"),
        ingest_dir,
    )
    assert "No Disease" in run(
        "score", table_path(data_dir, "uploads"), model_dir, log_dir
    )
    assert "degradation" in run(
        "monitor", ingest_dir, model_dir, report_dir, "--logs", log_dir
    )
    assert (
        not read_table(spark, report_dir, "log_lines")
        .filter("log_name LIKE '%.txt'")
        .isEmpty()
    )


def test_scoring_fails_without_model_or_valid_input_file(
    spark, run, chol_model, tmp_path
):
    (tmp_path / "patients.csv").write_text("age,sex\n50,1\n")
    args = ("score", tmp_path / "patients.csv", tmp_path / "model", tmp_path / "log")
    with pytest.raises(SystemExit, match="no saved model"):
        run(*args)
    save_model(spark, chol_model, tmp_path / "model")
    with pytest.raises(SystemExit, match="None of the input files"):
        run(*args)


def test_query_command_writes_result(spark, run, data_dir, tmp_path):
    assert "ratio_pct" in run("query", "class_ratio", data_dir, tmp_path)
    assert read_table(spark, tmp_path, "result").count() == 2
    run("query", "confusion_matrices", data_dir, tmp_path)
    assert "confusion_matrix" in read_output_text(tmp_path / "confusion_matrix.json")
    with pytest.raises(SystemExit):
        run("query", "no_such_query", data_dir, tmp_path)


def test_lists_all_queries_with_descriptions(run):
    descriptions = dict(line.split(": ", 1) for line in run("queries").splitlines())
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
