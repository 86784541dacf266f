"""Value counts, from which all exact feature statistics are derived.

Counting uses map-side aggregation, so even a heavily skewed value is reduced to a single row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.values import finite_or_null
from cardiflow.operators.joins import materialize_lookup, join_feature_stats
from cardiflow.session import create_local_dataframe, materialize_and_count


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format, with `id_cols`, `feature` and the cleaned `value`."""
    if not features:
        return df.selectExpr(*id_cols, "'' AS feature", "0D AS value").filter("false")
    cleaned_cols = [finite_or_null(name).alias(name) for name in features]
    return df.unpivot(list(id_cols), cleaned_cols, "feature", "value")


def count_values(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value per group and feature, as `n`, in a single pass."""
    grouped = unpivot_features(df, features, by).groupBy(*by, "feature", "value")
    return grouped.agg(F.count("*").alias("n"))


def sum_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts in a union of `count_values` results."""
    return counts_df.groupBy(*by, "feature", "value").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class ValueCounts:
    """The result of `count_values`, stored for reuse across statistics.

    Attributes:
        table: the `by` columns, feature, value (null for missing) and n. It is cheap to reread.
        features: the features that were counted.
        by: the grouping columns.
        max_rows: an upper bound on the number of rows per group and feature.
    """

    table: DataFrame
    features: tuple[str, ...]
    by: tuple[str, ...]
    max_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> "ValueCounts":
        """Compute and materialise the value counts of `df`."""
        table, n_rows = materialize_and_count(count_values(df, features, by))
        return cls(table, tuple(features), tuple(by), n_rows)._with_every_feature()

    @property
    def keys(self) -> list[str]:
        """The key columns that identify one distribution."""
        return [*self.by, "feature"]

    def only(self, features: Sequence[str]) -> "ValueCounts":
        """Filter the counts to the given features."""
        table = self.table.filter(F.col("feature").isin(list(features)))
        return replace(self, table=table, features=tuple(features))

    def union(self, other: "ValueCounts") -> "ValueCounts":
        """Union these counts with the counts of other features that use the same grouping."""
        table = self.table.unionByName(other.table)
        features = self.features + other.features
        return ValueCounts(table, features, self.by, max(self.max_rows, other.max_rows))

    def regrouped(self, **group_exprs: Column) -> "ValueCounts":
        """Re-aggregate the counts by new grouping expressions, or globally if none are given.

        An expression may be a generator such as `explode`, which counts a value several times.
        """
        table = sum_counts(self.table.withColumns(group_exprs), list(group_exprs))
        return replace(self, table=table, by=tuple(group_exprs))._with_every_feature()

    def with_pooled(self) -> "ValueCounts":
        """Append the totals across all groups as an extra group with null keys."""
        totals_df = self.regrouped().table
        return replace(
            self, table=self.table.unionByName(totals_df, allowMissingColumns=True)
        )

    def beside(self, stats_df: DataFrame) -> DataFrame:
        """Join the counts with `stats_df`, which has one row per group and feature."""
        if not self.by:
            return join_feature_stats(self.table, stats_df)
        key_aliases = {key: f"_{key}" for key in self.keys}
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        lookup_df = materialize_lookup(stats_df.withColumnsRenamed(key_aliases))
        return self.table.join(lookup_df, join_condition).drop(*key_aliases.values())

    def _with_every_feature(self) -> "ValueCounts":
        """Return a zero count per feature for empty, ungrouped input, like a global aggregate."""
        if self.by or self.max_rows:
            return self
        zeros = [(name, None, 0) for name in self.features]
        schema = "feature string, value double, n bigint"
        return replace(
            self, table=create_local_dataframe(self.table.sparkSession, zeros, schema)
        )
