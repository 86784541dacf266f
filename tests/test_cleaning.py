"""Tests for deduplication, labelling and range validation."""

import pytest

from cardiflow.operators import cleaning, ranges
from cardiflow.session import create_local_dataframe
from tests.support import INF, NAN, make_exam, collect_by_key, table


@pytest.fixture
def exams(spark):
    return table(
        spark,
        "exams",
        [
            make_exam(record_id=7, source="north", chol=None, target=2.0),
            make_exam(record_id=3, source="north", chol=NAN, target=2.0),
            make_exam(record_id=9, source="north", chol=INF, target=2.0),
            make_exam(record_id=4, source="south", chol=None, target=2.0),
            make_exam(record_id=5, source="north", chol=None, target=2.0, ca=1.0),
            make_exam(record_id=6, source="north", target=NAN),
            make_exam(record_id=8, source="north", target=0.0),
        ],
    )


def test_deduplication_keeps_lowest_id_and_compares_non_feature_columns(exams):
    labels = dict(cleaning.clean_records(exams).select("record_id", "label").collect())
    assert labels == {3: 1, 4: 1, 5: 1, 6: 0, 8: 0}


def test_undiagnosed_records_can_be_dropped(exams):
    cleaned_df = cleaning.clean_records(exams, undiagnosed="drop")
    assert set(collect_by_key(cleaned_df, "record_id")) == {3, 4, 5, 8}
    with pytest.raises(ValueError, match="undiagnosed"):
        cleaning.clean_records(exams, undiagnosed="guess")


def test_duplicates_are_counted_per_source(exams):
    report_df = cleaning.count_duplicates_by_source(cleaning.deduplicate_records(exams))
    assert sorted(report_df.collect()) == [("north", 6, 4, 2, 3), ("south", 1, 1, 0, 1)]


def test_error_lists_all_missing_features(exams):
    with pytest.raises(ValueError, match="chol, cp"):
        cleaning.require_features(exams.drop("cp", "chol"))


def test_boundary_and_missing_values_are_not_range_violations(spark):
    requests = [
        make_exam(request_id=1, age=120.0, chol=0.0, cp=2.5),
        make_exam(request_id=2, age=NAN, chol=INF, sex=None),
        make_exam(request_id=3, sex=-9.0, age=120.5, oldpeak=-0.1),
    ]
    out_of_range_df = ranges.filter_out_of_range(table(spark, "requests", requests))
    actual = out_of_range_df.select("request_id", "violations").collect()
    assert actual == [(3, ["age", "oldpeak", "sex"])]


def test_range_check_warns_on_violations_and_skips_missing_columns(spark, caplog):
    rows = [(40.0, 601.0), (None, -1.0), (NAN, 5.0)]
    df = create_local_dataframe(spark, rows, "age double, chol double")
    assert ranges.check_ranges(df).collect() == [
        ("age", 1, 120, 40, 40, 0),
        ("chol", 0, 600, -1, 601, 2),
    ]
    assert "valid range in: chol" in caplog.text
    assert ranges.check_ranges(spark.range(3)).isEmpty()
