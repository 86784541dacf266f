"""Shared test helpers for building small tables, querying DuckDB and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardiflow.session import create_local_dataframe
from cardiflow.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted fields with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_dataframe(
        spark, ([row.get(col) for col in columns] for row in rows), SCHEMAS[name]
    )


def make_exam(**overrides: object) -> dict:
    """Return plausible synthetic patient features, with optional overrides or extra fields."""
    continuous = {
        "age": 57.0,
        "trestbps": 128.0,
        "chol": 231.0,
        "thalach": 152.0,
        "oldpeak": 0.6,
    }
    return (
        continuous
        | {"sex": 1.0, "cp": 3.0, "fbs": 0.0, "restecg": 1.0, "exang": 0.0}
        | overrides
    )


def make_labelled_points(
    spark: SparkSession, x: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Create a training DataFrame with one feature (x0, x1, ...) per column of `x`."""
    features = {f"x{i}": column for i, column in enumerate(x.T)}
    columns = {
        "record_id": np.arange(len(x)),
        "label": labels.astype(np.int32),
        **features,
    }
    return spark.createDataFrame(pa.table(columns))


def column(df: DataFrame, name: str, order: str = "record_id") -> np.ndarray:
    """Collect one column of a small DataFrame as a NumPy array, sorted by `order`."""
    return df.toArrow().sort_by(order)[name].to_numpy()


def ks_distance(first: Iterable[float], second: Iterable[float]) -> float:
    """Compute the two-sample Kolmogorov-Smirnov (KS) statistic by brute force."""
    first, second = np.sort(list(first)), np.sort(list(second))
    values = np.concatenate([first, second])
    ecdfs = [
        np.searchsorted(sample, values, "right") / len(sample)
        for sample in (first, second)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())


def exact_ks_p_value(stat: float, n: int, m: int) -> float:
    """Compute the exact KS p-value from an integer count of lattice paths staying below `stat`."""
    threshold = round(stat * n * m)
    paths = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            n_paths = paths[j] + (paths[j - 1] if j else 0)
            paths[j] = n_paths if abs(i * m - j * n) < threshold else 0
    return (math.comb(n + m, n) - paths[m]) / math.comb(n + m, n)


def read_output_text(output_dir: Path) -> str:
    """Concatenate the text, CSV or JSON part files in a Spark output directory."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(output_dir.glob("part-*"))
    )


def append_table_file(data_dir: Path, name: str, data: DataFrame | pa.Table) -> None:
    """Append a Parquet part file to the named table in `data_dir`."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect a small DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(statement))


def assert_same_rows(
    actual: DataFrame, expected: pa.Table, tolerances: Mapping[str, float] | None = None
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared to within 1e-9; `tolerances` overrides the absolute tolerance per column.
    """
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    abs_tols = [
        (tolerances or {}).get(name, 1e-9) for name in actual_table.column_names
    ]
    for row, expected_row in zip(_sorted_rows(actual_table), _sorted_rows(expected)):
        if row != expected_row:
            assert all(map(_is_close, row, expected_row, abs_tols)), (
                actual_table.column_names,
                row,
                expected_row,
            )


def _column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in arrow_table.schema]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    """Return sorted rows, using float columns last so rounding does not affect the order."""
    fields = [field for field in arrow_table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = arrow_table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(ours, theirs, tolerance: float) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=tolerance)
    return ours == theirs
