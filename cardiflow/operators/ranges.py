"""Range validation for feature values.

Missing values are not violations, and features absent from the input are skipped.
Violations are reported but never fail a job: patients with out-of-range values are still scored.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.structs import explode_structs, record
from cardiflow.functions.values import any_of, finite_or_null
from cardiflow.session import create_local_dataframe, materialize
from cardiflow.spec import HEART_EXAMS, TableSpec

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """feature string, min_allowed double, max_allowed double,
    observed_min double, observed_max double, n_violations bigint"""


def _violation_conditions(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Map each feature in `df` to its out-of-range condition."""
    input_cols = set(df.columns)
    return {
        name: ~finite_or_null(name).between(low, high)
        for name, (low, high) in spec.ranges.items()
        if name in input_cols
    }


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_compact(names.cast("array<string>"))


def with_violations(df: DataFrame, spec: TableSpec = HEART_EXAMS) -> DataFrame:
    """Add `violations`, the names of the row's features that are out of range."""
    return df.withColumn(
        "violations", _matching_condition_names(_violation_conditions(df, spec))
    )


def filter_out_of_range(df: DataFrame, spec: TableSpec = HEART_EXAMS) -> DataFrame:
    """Return rows with at least one out-of-range value, along with their `violations`."""
    conditions = _violation_conditions(df, spec)
    out_of_range_df = df.filter(any_of(conditions.values()))
    return out_of_range_df.withColumn(
        "violations", _matching_condition_names(conditions)
    )


def violation_aggregates(df: DataFrame, spec: TableSpec = HEART_EXAMS) -> list[Column]:
    """Return the `n_violating` (row count) and `violations` (feature names) aggregates for `df`."""
    conditions = _violation_conditions(df, spec)
    group_conditions = {
        name: F.bool_or(condition) for name, condition in conditions.items()
    }
    return [
        F.count_if(any_of(conditions.values())).alias("n_violating"),
        _matching_condition_names(group_conditions).alias("violations"),
    ]


def count_range_violations(
    df: DataFrame, group_cols: Sequence[str], spec: TableSpec = HEART_EXAMS
) -> DataFrame:
    """Compute n_rows, n_missing and n_violations per group and feature. Supports streaming."""
    feature_stats = (
        record(
            feature=name,
            n_rows=F.count(F.lit(1)),
            n_missing=F.count_if(finite_or_null(name).isNull()),
            n_violations=F.count_if(condition),
        )
        for name, condition in _violation_conditions(df, spec).items()
    )
    return df.groupBy(*group_cols).agg(explode_structs(feature_stats))


def check_ranges(df: DataFrame, spec: TableSpec = HEART_EXAMS) -> DataFrame:
    """Compare each feature's min and max with its range in one pass, and warn about violations."""
    feature_stats = [
        record(
            feature=name,
            min_allowed=float(spec.ranges[name][0]),
            max_allowed=float(spec.ranges[name][1]),
            observed_min=F.min(finite_or_null(name)),
            observed_max=F.max(finite_or_null(name)),
            n_violations=F.count_if(condition),
        )
        for name, condition in _violation_conditions(df, spec).items()
    ]
    if not feature_stats:
        return create_local_dataframe(df.sparkSession, [], _SUMMARY_SCHEMA)
    summary_df = materialize(df.agg(explode_structs(feature_stats)))
    out_of_range_features = [
        row.feature for row in summary_df.collect() if row.n_violations
    ]
    if out_of_range_features:
        logger.warning(
            "Values outside the valid range in: %s", ", ".join(out_of_range_features)
        )
    return summary_df
