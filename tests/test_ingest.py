"""Tests for ingesting clinic files from disk and merging deliveries into a store."""

import pyarrow.parquet as pq
import pytest

from cardiflow.jobs import deliveries, explore
from cardiflow.plans import exploration, intake
from cardiflow.sources import site_files
from cardiflow.sources.tables import read_table
from tests.support import NAN, collect_by_key, table

# Synthetic patient records.
DISEASE_LINE = "61,1,4,138,-.5,0,2,125,1,3.,2,?,,3"
DISEASE_LINE_REFORMATTED = " 61.0 ,1,4,138,-0.50,-0,2,125,1,3,2,,?,3\t\r"
UNDIAGNOSED_LINE = "44,0,2,120,210,0,0,170,0,.4,1,0,3,?"

FILES = {"north": "north 1+1.data", "south": "south.data", "west": "west.data"}


def make_site_lines(spark, file_name, *lines):
    rows = (
        {"line_id": n, "file_name": file_name, "line": line}
        for n, line in enumerate(lines)
    )
    return table(spark, "site_lines", rows)


@pytest.fixture
def sites(spark):
    return site_files.create_sites_table(spark, FILES)


@pytest.fixture
def arrivals(tmp_path):
    """Create a landing directory with sites.csv, two of its three files and one unlisted file."""
    (tmp_path / "files").mkdir()
    contents = {
        FILES[
            "north"
        ]: f"{DISEASE_LINE}\n\n{DISEASE_LINE_REFORMATTED}\n61,1\n61,1\n{UNDIAGNOSED_LINE}",
        FILES["south"]: f"{DISEASE_LINE}\n",
        "stray.data": f"{DISEASE_LINE}\n",
    }
    for name, content in contents.items():
        (tmp_path / "files" / name).write_bytes(content.encode())
    csv_lines = ["source,file_name", *map(",".join, FILES.items())]
    (tmp_path / "sites.csv").write_text("\n".join(csv_lines))
    return tmp_path


def test_parser_accepts_only_plain_decimal_numbers(spark, sites):
    invalid_ages = [
        "NaN",
        "1e2",
        "+4",
        '"44"',
        "4.4.",
        "-",
        ".",
        "4 4",
        "٤٤",
        "44d",
        "??",
    ]
    expected = {
        DISEASE_LINE: "ok",
        DISEASE_LINE_REFORMATTED: "ok",
        "," * 13: "ok",
        " \t\r": "blank",
    }
    expected |= dict.fromkeys(
        [DISEASE_LINE + ",", DISEASE_LINE.replace(",", ";"), DISEASE_LINE * 2],
        "field_count",
    )
    expected |= {age + UNDIAGNOSED_LINE[2:]: "bad_number" for age in invalid_ages}
    parsed_df = site_files.parse_lines(
        make_site_lines(spark, "south.data", *expected), sites
    )
    actual = collect_by_key(parsed_df, "line")
    assert {line: row.status for line, row in actual.items()} == expected
    assert actual[DISEASE_LINE][5:] == (
        61,
        1,
        4,
        138,
        -0.5,
        0,
        2,
        125,
        1,
        3,
        2,
        None,
        None,
        3,
    )
    assert actual[DISEASE_LINE_REFORMATTED][5:] == actual[DISEASE_LINE][5:]
    assert actual[DISEASE_LINE + ","][5:] == (None,) * 14


def test_manifest_reports_file_presence_and_size(sites, arrivals):
    actual = collect_by_key(
        site_files.build_folder_manifest(arrivals / "files", sites), "source"
    )
    assert {source: row.present for source, row in actual.items()} == {
        "north": True,
        "south": True,
        "west": False,
    }
    assert (actual["south"].size_bytes, actual["west"].size_bytes) == (
        len(DISEASE_LINE) + 1,
        None,
    )


@pytest.mark.usefixtures("any_limits")
def test_merge_delivery_is_idempotent(spark, sites, tmp_path):
    history_df = table(
        spark, "exams", [{"source": "south", "age": NAN}, {"source": "south"}]
    )
    batch_df = make_site_lines(
        spark,
        "south.data",
        DISEASE_LINE,
        DISEASE_LINE_REFORMATTED,
        "," * 13,
        "cut,short",
    )

    def merge(lines_df, existing_df=None):
        return deliveries.merge_delivery(
            lines_df, sites, tmp_path, existing_df
        ).collect()

    assert merge(batch_df, history_df) == [("south", 1, 3, 1, 2)]
    assert merge(batch_df, history_df) == [("south", 2, 3, 0, 2)]
    assert sorted(merge(make_site_lines(spark, "west.data", DISEASE_LINE))) == [
        ("south", 2, 0, 0, 2),
        ("west", 0, 1, 1, 1),
    ]
    assert read_table(spark, tmp_path, deliveries.STORE_TABLE).count() == 3


def test_dropping_sparse_columns_keeps_all_rows(spark, data_dir, tmp_path):
    intake.drop_sparse_columns(spark, data_dir, tmp_path)
    exams_df = read_table(spark, data_dir, "exams")
    dense_df = read_table(spark, tmp_path, "dense")
    assert set(exams_df.columns) - set(dense_df.columns) == {"slope", "ca", "thal"}
    assert dense_df.count() == exams_df.count()


def test_site_files_can_be_explored_before_ingestion(spark, arrivals):
    report_dir = arrivals / "reports"
    overview_df = explore.run_exploration(
        spark, arrivals / "files", report_dir, arrivals / "sites.csv"
    )
    chol_stats = collect_by_key(overview_df, "feature")["chol"]
    assert (chol_stats.n_records, chol_stats.median, chol_stats.out_of_range) == (
        3,
        -0.5,
        True,
    )
    assert (
        collect_by_key(read_table(spark, report_dir, "duplicates"), "source")[
            "north"
        ].n_dropped
        == 1
    )
    manifest_df = read_table(spark, report_dir, "manifest").select("source", "present")
    assert dict(manifest_df.collect()) == {"north": True, "south": True, "west": False}


def test_exploration_writes_every_report(spark, data_dir, tmp_path):
    exploration.eda_report(spark, data_dir, tmp_path)
    row_counts = {
        path.stem: pq.read_table(path).num_rows for path in tmp_path.iterdir()
    }
    assert len(row_counts) == 14
    assert all(row_counts.values())
    expected = {
        "column_profile": 15,
        "correlations": 36,
        "histograms": 500,
        "split_summary": 2,
    }
    assert expected.items() <= row_counts.items()
