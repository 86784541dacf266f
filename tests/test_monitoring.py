"""Tests for the monitoring job and the weekly report."""

import csv

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardiflow.jobs import weekly
from cardiflow.sources.sinks import write_table
from cardiflow.sources.tables import read_table
from tests.support import table


def test_write_table_rejects_overwriting_its_source(spark, tmp_path):
    written_df = write_table(spark.range(3), tmp_path / "a b", "log_lines")
    with pytest.raises(ValueError, match="cannot be replaced"):
        write_table(written_df.union(spark.range(1)), tmp_path / "a b", "log_lines")
    assert written_df.count() == 3
