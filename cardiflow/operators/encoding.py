"""Ordinal encoding for numeric or string columns of any cardinality."""

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.operators.joins import materialize_lookup
from cardiflow.operators.ordering import with_row_numbers
from cardiflow.session import materialize

UNKNOWN_CODE = -1


class Codebook(NamedTuple):
    """A column's category-to-code mapping, stored as a DataFrame to support high cardinality.

    Attributes:
        codes: each `category` with its `code`, the 0-based rank in ascending order.
        fill: the mode (smallest on ties), used to impute nulls; None if there are no categories.
    """

    codes: DataFrame
    fill: Any

    @classmethod
    def fit(cls, train_df: DataFrame, value: Column) -> "Codebook":
        """Learn the categories from the rows in which `value` is not null."""
        categories_df = train_df.select(value.alias("category")).filter(
            "category IS NOT NULL"
        )
        counts_df = materialize(categories_df.groupBy("category").count())
        ranked_df = with_row_numbers(counts_df, [], "category", "place")
        mode_row = counts_df.orderBy(F.desc("count"), "category").first()
        return cls(
            materialize_lookup(ranked_df.selectExpr("category", "place - 1 AS code")),
            mode_row.category if mode_row else None,
        )

    def encode(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Encode `value` as a bigint in `output_col`; nulls are imputed, unseen values get -1."""
        codes_df = self.codes.selectExpr("category AS _category", "code AS _code")
        imputed_value = F.coalesce(value, F.lit(self.fill))
        return (
            df.join(codes_df, imputed_value == F.col("_category"), "left")
            .withColumn(output_col, F.coalesce("_code", F.lit(UNKNOWN_CODE)))
            .drop("_category", "_code")
        )
