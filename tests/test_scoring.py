"""Tests for validating and scoring uploaded CSV files."""

import numpy as np
import pytest
from cardiflow.plans import scoring
from cardiflow.session import configured
from cardiflow.sources.tables import read_table
from cardiflow.sources.uploads import read_uploads, split_contents
from tests.support import collect_by_key, table

HEADER = "age,sex,cp,trestbps,chol,fbs,restecg,thalach,exang,oldpeak"

# Synthetic uploads, some intentionally malformed.
UPLOADS = {
    1: f"\ufeff{HEADER}\r\n\r\n50,1,2,130, 300 ,0,0,150,0,.5\r\n130,1,2,130,,0,0,150,0,-1\r\n",
    2: f" \nchol,target,ward,{HEADER}\n350,1,east,50,1,2,130,100,0,0,150,0,0",
    3: "age,sex,CP, trestbps,fbs,restecg,thalach,exang,oldpeak\n50,1,2,130,0,0,150,0,0",
    4: f"{HEADER}\n50,1,2,130,300,0,0,150,0,0\n50,1,2",
    5: f"{HEADER}\n50,1,2,130,?,0,0,150,0,0",
    6: f"{HEADER}\n",
    7: " \n\n",
}


def make_uploads(spark, contents):
    rows = (
        {"upload_id": upload_id, "content": content}
        for upload_id, content in contents.items()
    )
    return split_contents(table(spark, "uploads", rows))


@pytest.fixture(params=["table", "files"])
def uploads(request, spark, tmp_path):
    if request.param == "table":
        return make_uploads(spark, UPLOADS)
    (tmp_path / "in").mkdir()
    for upload_id, content in UPLOADS.items():
        (tmp_path / "in" / f"{upload_id}.csv").write_bytes(content.encode())
    return read_uploads(spark, tmp_path / "in")


def test_large_upload_is_split_across_partitions_and_preserves_row_numbers(spark):
    upload = make_uploads(spark, {1: "\n\n".join(["age", *map(str, range(1, 20_002))])})
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines_pdf = upload.lines.selectExpr(
            "row_no", "line", "spark_partition_id() AS task"
        ).toPandas()
    assert len(lines_pdf) == 20_001
    assert (lines_pdf["line"].astype(int) == lines_pdf["row_no"]).all()
    assert lines_pdf["task"].nunique() > 3


def test_intake_report_matches_scored_totals_for_every_sample_upload(spark, data_dir):
    report = collect_by_key(scoring.upload_intake_report(spark, data_dir), "upload_id")
    scored_pdf = scoring.score_uploaded_files(spark, data_dir).toPandas()
    totals_pdf = scored_pdf.groupby("upload_id")["prediction"].agg(["count", "sum"])
    assert {
        upload_id: (row.n_patients, row.n_disease) for upload_id, row in report.items()
    } == {
        upload_id: (
            tuple(totals_pdf.loc[upload_id])
            if upload_id in totals_pdf.index
            else (0, 0)
        )
        for upload_id in collect_by_key(
            read_table(spark, data_dir, "uploads"), "upload_id"
        )
    }
