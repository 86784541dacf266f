"""Many-to-one joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiflow.session import BROADCAST_ROW_LIMIT, materialize_and_count


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `n_rows` is within the session's limit."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROW_LIMIT.of(df.sparkSession) else df


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, adding a broadcast hint if it is small.

    Larger tables fall back to a shuffle join. Because they are then read from storage rather
    than from an aggregation on the join key, AQE can split skewed partitions on the other side.
    """
    return broadcast_if_small(*materialize_and_count(lookup_df))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to `lookup_df`; see `materialize_lookup`."""
    return df.join(materialize_lookup(lookup_df), list(join_keys), how)


def join_feature_stats(
    df: DataFrame, stats_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `df` to `stats_df`, which has one row per `feature`.

    `stats_df` is always broadcast: its size is bounded by the column count, not the row count.
    """
    return df.join(F.broadcast(stats_df), "feature", how)
