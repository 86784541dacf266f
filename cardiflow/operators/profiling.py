"""Data profiling: missing values, class balance, category counts and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.functions.structs import explode_structs, record
from cardiflow.functions.values import finite_or_null, percent
from cardiflow.operators.cleaning import nullify_non_finite
from cardiflow.operators.counts import unpivot_features
from cardiflow.operators.joins import lookup_join
from cardiflow.operators.ordering import with_row_numbers
from cardiflow.session import create_local_dataframe, materialize
from cardiflow.spec import CLASS_NAMES

MAX_MISSING_FRACTION = 0.3


def _count_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with `n_rows` and a `columns` array of name, type and missing count."""
    dtypes, n_rows = dict(df.dtypes), F.count("*")

    def build_column_stats(name: str) -> Column:
        value = finite_or_null(name) if dtypes[name] in ("float", "double") else name
        return record(
            column_name=name, dtype=dtypes[name], missing_count=n_rows - F.count(value)
        )

    return df.agg(
        n_rows.alias("n_rows"),
        F.array(*map(build_column_stats, columns)).alias("columns"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's type and missing values; `sort_no` ranks the most missing first."""

    def with_sort_key(stats: Column) -> Column:
        return record(
            key=F.struct(-stats.missing_count, stats.dtype, stats.column_name),
            column=stats,
        )

    sorted_stats = F.sort_array(F.transform("columns", with_sort_key))["column"]
    return (
        _count_missing(df, df.columns)
        .select("n_rows", F.posexplode(sorted_stats).alias("place", "column"))
        .select(
            "column.*",
            percent(F.col("column.missing_count"), F.col("n_rows")).alias(
                "missing_ratio_pct"
            ),
            (F.col("place") + 1).alias("sort_no"),
        )
    )


def flag_sparse_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = MAX_MISSING_FRACTION
) -> DataFrame:
    """Flag columns as `dropped` if their fraction of missing values exceeds `threshold`.

    `kept_position` is the 1-based position of each retained column, in input order.
    """

    def missing_fraction(stats: Column) -> Column:
        return F.try_divide(stats.missing_count, F.col("n_rows"))

    retained_cols = F.filter(
        "columns",
        lambda stats: F.coalesce(missing_fraction(stats) <= threshold, F.lit(True)),
    )
    position = F.array_position("kept.column_name", F.col("column.column_name")).cast(
        "int"
    )
    return (
        _count_missing(df, columns)
        .select(
            "n_rows", retained_cols.alias("kept"), F.explode("columns").alias("column")
        )
        .select(
            "column.column_name",
            missing_fraction(F.col("column")).alias("missing_share"),
            (position == 0).alias("dropped"),
            F.when(position > 0, position).alias("kept_position"),
        )
    )


def _with_global_row_number(
    df: DataFrame, output_col: str, *order: Column | str
) -> DataFrame:
    """Add `output_col`, a 1-based int row number across a DataFrame of any size."""
    keyed_df = materialize(df.withColumn("_order", F.struct(*order)))
    numbered_df = with_row_numbers(keyed_df, [], "_order", output_col)
    return numbered_df.withColumn(output_col, F.col(output_col).cast("int")).drop(
        "_order"
    )


def sorted_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count each value of a numeric column; `sort_no` ranks the values ascending, nulls last."""
    counts_df = df.groupBy(finite_or_null(column).alias(column)).agg(
        F.count("*").alias("n_records")
    )
    ranked_df = _with_global_row_number(counts_df, "sort_no", F.isnull(column), column)
    return ranked_df.select("sort_no", column, "n_records")


def compute_class_distribution(
    labelled_df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Return each observed class's count and percentage, optionally weighted by `weight_col`."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    class_counts = (
        F.sum(F.when(F.col("label") == label, weight))
        for label in range(len(CLASS_NAMES))
    )
    class_stats = (
        record(
            class_name=name, n_records=count, ratio_pct=percent(count, F.sum(weight))
        )
        for name, count in zip(CLASS_NAMES, class_counts)
    )
    return labelled_df.agg(explode_structs(class_stats)).filter("n_records > 0")


def compute_class_distribution_by_source(labelled_df: DataFrame) -> DataFrame:
    """Return each source's record count, rank by size and class proportions."""
    sources_df = labelled_df.groupBy("source").agg(
        F.count("*").alias("n_records"),
        F.avg(1 - F.col("label")).alias("no_disease_ratio"),
        F.avg("label").alias("disease_ratio"),
    )
    ranked_df = _with_global_row_number(
        sources_df, "size_rank", -F.col("n_records"), "source"
    )
    return ranked_df.select(
        "source", "n_records", "size_rank", "no_disease_ratio", "disease_ratio"
    )


def _unpivot_categories(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    non_null_df = unpivot_features(df, features, id_cols).filter("value IS NOT NULL")
    return non_null_df.withColumnRenamed("value", "category")


def count_categories(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows per feature, category and label, excluding missing feature values."""
    return (
        _unpivot_categories(labelled_df, features, ["label"])
        .groupBy("feature", "category", "label")
        .agg(F.count("*").alias("n_records"))
    )


def find_unseen_categories(
    train_df: DataFrame, requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return request categories absent from `train_df`, with counts and first/last seen times.

    Known categories are removed first, so deduplication shuffles only the few remaining rows.
    """
    known_categories_df = _unpivot_categories(train_df, features).distinct()
    request_categories_df = _unpivot_categories(
        requests_df, features, ["request_id", "batch_id", "requested_at"]
    )
    return (
        lookup_join(
            request_categories_df,
            known_categories_df,
            ["feature", "category"],
            "left_anti",
        )
        .distinct()
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each ordered pair of variables, using pairwise-complete rows.

    All pairs are computed in one pass. r is null if either variable is constant, which is detected
    by comparing min and max because the computed variance may not be exactly zero.
    """
    pairs = list(combinations_with_replacement(sorted(variables), 2))
    x, y, r = F.col("x"), F.col("y"), F.col("r")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    x_cols, y_cols = (
        {name: F.col(name).alias(alias) for name in variables} for alias in "xy"
    )
    exploded_pairs = F.posexplode(
        F.array(*(F.struct(x_cols[a], y_cols[b]) for a, b in pairs))
    )
    pair_stats_df = (
        nullify_non_finite(df, variables)
        .select(exploded_pairs.alias("pair", "values"))
        .select("pair", "values.*")
        .dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("n_pairs"), F.when(both_vary, pearson).alias("r"))
    )
    matrix_df = create_local_dataframe(
        df.sparkSession,
        [
            (*pair, pairs.index(tuple(sorted(pair))))
            for pair in product(variables, repeat=2)
        ],
        "variable_a string, variable_b string, pair int",
    )
    is_perfect_corr = (F.col("variable_a") == F.col("variable_b")) | (F.abs(r) > 1)
    # One row per pair of variables, so the broadcast size is independent of the input row count.
    return (
        matrix_df.join(F.broadcast(pair_stats_df), "pair", "left")
        .withColumn("correlation", F.when(is_perfect_corr, F.signum(r)).otherwise(r))
        .fillna({"n_pairs": 0})
        .drop("pair", "r")
    )
