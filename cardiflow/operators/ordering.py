"""Running totals and row numbers within groups of any size.

A plain window sorts each group in a single task. That is the cheapest plan for small groups and
is used only when they are known to be small. Otherwise rows are range-bucketed by the sort key,
and each bucket is summed independently and offset by the totals of the preceding buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardiflow.session import GROUP_ROW_LIMIT
from cardiflow.spec import SEED

_BUCKETS_PER_LIMIT = 16
_MAX_BUCKETS = 50_000

# Row-based window frames.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    weights: Mapping[str, Column],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add `<name>_upto` and `<name>_total` for each named weight.

    `<name>_upto` is the running total including the current row; `<name>_total` is the group total.

    Args:
        df: scanned several times if groups are large, so pass a table or materialized DataFrame.
        group_cols: the grouping columns; null keys also form groups.
        order: the sort column (ascending, nulls first), which must be unique within a group.
        weights: the expressions to sum, keyed by output column prefix.
        max_group_size: a known upper bound on rows per group, which may avoid counting them.
    """
    limit = GROUP_ROW_LIMIT.of(df.sparkSession)
    bucket_id = (
        None
        if max_group_size <= limit
        else bucket_large_groups(df, group_cols, order, limit)
    )
    if bucket_id is not None:
        return _running_totals_by_bucket(
            df.withColumn("_slice", bucket_id), group_cols, order, weights
        )
    group_window = Window.partitionBy(*group_cols).orderBy(order)
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(weight).over(group_window.rowsBetween(*frame))
            for suffix, frame in (
                ("upto", CUMULATIVE_FRAME),
                ("total", UNBOUNDED_FRAME),
            )
            for name, weight in weights.items()
        }
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add `output_col`, a 1-based bigint row number per group; see `with_running_totals`."""
    numbered_df = with_running_totals(df, group_cols, order, {output_col: F.lit(1)})
    return numbered_df.withColumnRenamed(f"{output_col}_upto", output_col).drop(
        f"{output_col}_total"
    )


def bucket_large_groups(
    df: DataFrame, group_cols: Sequence[str], order: str, limit: int
) -> Column | None:
    """Return a bucket ID that increases with `order`, or None if no group exceeds `limit` rows.

    Bucket boundaries are randomly sampled, up to about `_MAX_BUCKETS`, so no group has a large
    bucket. They are embedded in the plan as a literal so that every scan and task retry uses the
    same boundaries; results do not depend on which are sampled.
    """
    max_group_size, n_rows = (
        df.groupBy(*group_cols).count().agg(F.max("count"), F.sum("count")).first()
    )
    if max_group_size is None or max_group_size <= limit:
        return None
    sample_fraction = min(_BUCKETS_PER_LIMIT / limit, _MAX_BUCKETS / n_rows, 1.0)
    boundaries = F.sort_array(F.collect_set(order))
    sample_df = df.select(order).sample(sample_fraction, SEED)
    boundaries_json, n_boundaries = sample_df.agg(
        F.to_json(boundaries), F.size(boundaries)
    ).first()
    boundaries_literal = F.from_json(
        F.lit(boundaries_json), ArrayType(df.schema[order].dataType)
    )
    return _count_at_or_below(boundaries_literal, n_boundaries, F.col(order))


def _count_at_or_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""
    strides = [2**power for power in reversed(range(max(length.bit_length(), 1)))]

    def advance(count: Column, stride: Column) -> Column:
        candidate = count + stride
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _running_totals_by_bucket(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals, seeding each bucket with an offset row that sums earlier buckets.

    Adding the offsets with a union instead of a join shuffles the data rows only once.
    """
    weighted_df = bucketed_df.withColumns(
        {"_is_row": F.lit(True)}
        | {f"_{name}": weight for name, weight in weights.items()}
    )
    sums = {name: F.sum(f"_{name}") for name in weights}
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_buckets = window.rowsBetween(*PRECEDING_FRAME)
    all_buckets = window.rowsBetween(*UNBOUNDED_FRAME)
    offsets_df = (
        weighted_df.groupBy(*group_cols, "_slice")
        .agg(*(total.alias(f"_{name}") for name, total in sums.items()))
        .select(
            *group_cols,
            "_slice",
            F.lit(False).alias("_is_row"),
            *(
                total.over(preceding_buckets).alias(f"_{name}")
                for name, total in sums.items()
            ),
            *(
                total.over(all_buckets).alias(f"{name}_total")
                for name, total in sums.items()
            ),
        )
    )
    bucket_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy("_is_row", order)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        weighted_df.unionByName(offsets_df, allowMissingColumns=True)
        .select(
            *bucketed_df.columns,
            "_is_row",
            *(
                total.over(bucket_window).alias(f"{name}_upto")
                for name, total in sums.items()
            ),
            *(
                F.first(f"{name}_total").over(bucket_window).alias(f"{name}_total")
                for name in sums
            ),
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )
