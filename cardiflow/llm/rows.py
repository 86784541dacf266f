"""Document keys and helpers for joining per-document results back to the source rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiflow.operators.joins import materialize_lookup
from cardiflow.session import BROADCAST_ROW_LIMIT

KEY = "doc_key"
KEY_FIELD = f"{KEY} struct<doc_id: bigint, text_hash: bigint>"

_MAX_ID = 2**63 - 1
_SAMPLE_HASH_RANGE = 2**53


def doc_key() -> Column:
    """Build a sortable document key that tolerates duplicate and null ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash")
    ).alias(KEY)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results` to `docs` on `doc_key`, replacing columns of `docs` with the same name."""
    join_key = unused_column_name(docs, KEY)
    keyed_docs = docs.withColumn(join_key, doc_key()).drop(*results.drop(KEY).columns)
    return keyed_docs.join(
        results.withColumnRenamed(KEY, join_key), join_key, how
    ).drop(join_key)


def bounded_lookup(df: DataFrame, max_rows: int) -> DataFrame:
    """Like `materialize_lookup`, but skip materializing and counting a table known to be small."""
    can_broadcast = max_rows <= BROADCAST_ROW_LIMIT.of(df.sparkSession)
    return F.broadcast(df) if can_broadcast else materialize_lookup(df)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of `struct` as columns, replacing any with the same name."""
    temp_col = unused_column_name(df, "fields")
    nested = df.withColumn(temp_col, struct)
    return (
        nested.drop(*nested.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Append `results` as columns, replacing any with the same name."""
    return with_struct_fields(
        df, F.struct(*(value.alias(name) for name, value in results.items()))
    )


def deduplicate_docs(
    docs: DataFrame, has_duplicates: Column, *extra_keys: str
) -> DataFrame:
    """Deduplicate by `doc_key` and `extra_keys`, shuffling only rows known to have duplicates."""
    window = Window.partitionBy(doc_key(), *extra_keys).orderBy(
        F.struct("*").cast("string")
    )
    rank_col = unused_column_name(docs, "place")
    ranked = docs.filter(has_duplicates).withColumn(
        rank_col, F.row_number().over(window)
    )
    return docs.filter(~has_duplicates).union(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def draw(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic value in [0, 1), uniform over distinct inputs."""
    return F.pmod(F.xxhash64(*cols), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` of the `n_rows` rows, lowest hash first."""
    row_hash = draw(*df.columns)
    return (
        df.filter(row_hash * n_rows < 2 * max_rows + 100)
        .orderBy(row_hash)
        .limit(max_rows)
    )
