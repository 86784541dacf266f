"""Tests for scans and shuffles in the physical plans of queries."""

import re

import pytest

from cardiflow.plans.catalog import all_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name: str) -> str:
        all_queries()[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("parse_site_lines", 0),
        ("upload_column_check", 0),
        ("clean_labelled_exams", 1),
        ("range_violation_rows", 1),
        ("approx_site_quartiles", 1),
        ("classification_report", 1),
        ("score_requests_logistic", 1),
        ("parse_log_entries", 1),
        ("prediction_totals", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = dict(
        re.findall(
            r"^(PushedFilters|ReadSchema): (.*)", plan_of("holdout_metrics"), re.M
        )
    )
    assert "IsNull(fold)" in scan["PushedFilters"]
    assert "margin" not in scan["ReadSchema"]


def test_each_line_is_validated_and_parsed_once(plan_of):
    plan = plan_of("parse_site_lines")
    assert plan.count("{13}") == 1
    assert plan.count("from_csv(") == 1


def test_unused_log_arrays_are_pruned_before_shuffle(plan_of):
    assert "Probabilities" not in plan_of("parse_log_entries")
