"""Exploratory data analysis job: profile the raw records and write the report tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.jobs.features import check_preprocessing
from cardiflow.models.preprocessing import Preprocessor
from cardiflow.operators import densities, distributions, profiling
from cardiflow.operators.cleaning import (
    deduplicate_records,
    count_duplicates_by_source,
    with_label,
)
from cardiflow.operators.counts import ValueCounts
from cardiflow.operators.joins import join_feature_stats
from cardiflow.operators.ranges import check_ranges
from cardiflow.operators.splits import holdout, summarize_split
from cardiflow.session import run_concurrently, materialize
from cardiflow.sources.files import is_parquet_path, require_path
from cardiflow.sources.sinks import write_table
from cardiflow.sources.site_files import (
    IS_READABLE,
    build_folder_manifest,
    build_manifest,
    parse_lines,
    read_lines_and_sites,
)
from cardiflow.sources.tables import read_table, table_path
from cardiflow.spec import HEART_EXAMS, TableSpec


def run_exploration(
    spark: SparkSession, data_dir: str, report_dir: str, sites_path: str | None = None
) -> DataFrame:
    """Run `explore` on the `exams` table in `data_dir`, or on its site files if `sites_path` is set.

    With `sites_path`, also write a `manifest` table of the site files received and their sizes.
    """
    if sites_path is None:
        require_path(spark, table_path(data_dir, "exams"), "table of exams")
        return explore(read_table(spark, data_dir, "exams"), report_dir)
    lines, sites = read_lines_and_sites(spark, data_dir, sites_path)
    manifest = (
        build_manifest(lines, sites)
        if is_parquet_path(data_dir)
        else build_folder_manifest(data_dir, sites)
    )
    write_table(manifest, report_dir, "manifest")
    valid_lines = parse_lines(lines, sites).filter(IS_READABLE)
    raw = valid_lines.selectExpr("line_id AS record_id", "source", *HEART_EXAMS.fields)
    return explore(materialize(raw), report_dir)


def explore(
    raw: DataFrame, report_dir: str, spec: TableSpec = HEART_EXAMS
) -> DataFrame:
    """Write the report tables to `report_dir` and return an overview with one row per feature.

    Deduplication, value counts and ranks are computed once, and the derived tables are then
    written concurrently. Preprocessing is also validated: the job fails if it drops rows, leaves
    missing values or is non-deterministic.
    """
    labelled = with_label(deduplicate_records(raw, spec), spec)
    columns = ["record_id", "source", "n_copies", *spec.features, "label"]
    records = materialize(labelled.select(*columns))
    counts_by_label = ValueCounts.of(records, spec.features, ["label"])
    continuous_counts = counts_by_label.only(spec.continuous)
    category_counts = counts_by_label.only(spec.categorical).table.dropna()
    summary = materialize(
        distributions.summarize(counts_by_label.with_pooled()).drop("squares")
    )
    overall_stats = summary.filter("label IS NULL").drop("label")

    report_builders: dict[str, Callable[[], DataFrame]] = {
        "kernel_densities": lambda: densities.estimate_kernel_densities(
            continuous_counts, summary=summary
        ),
        "box_plots": lambda: distributions.compute_boxplot_stats(
            continuous_counts, summary
        ),
        "histograms": lambda: densities.compute_histograms(continuous_counts),
        "outliers": lambda: distributions.summarize_outliers(
            continuous_counts.regrouped(), overall_stats
        ),
        "description": lambda: overall_stats,
        "correlations": lambda: profiling.compute_correlations(
            records, [*spec.continuous, "label"]
        ),
        "category_counts": lambda: category_counts.selectExpr(
            "feature", "value AS category", "label", "n AS n_records"
        ),
        "class_ratio": lambda: profiling.compute_class_distribution(
            counts_by_label.only(spec.features[:1]).table, "n"
        ),
        "ranges": lambda: check_ranges(records, spec),
        "split_summary": lambda: summarize_split(holdout(records)),
        "duplicates": lambda: count_duplicates_by_source(records),
        "column_profile": lambda: profiling.profile_columns(raw.drop("record_id")),
        "target_counts": lambda: profiling.sorted_value_counts(raw, spec.target),
        "sources": lambda: profiling.compute_class_distribution_by_source(
            with_label(raw, spec)
        ),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), report_dir, name)

    def validate_preprocessing() -> None:
        fitted = Preprocessor(spec).fit(records)
        check_preprocessing(records, fitted, [fitted, Preprocessor(spec).fit(records)])

    actions = [
        validate_preprocessing,
        *(partial(write_report, name) for name in report_builders),
    ]
    _, *report_tables = run_concurrently(raw.sparkSession, actions)
    return _build_overview(dict(zip(report_builders, report_tables)), spec)


def _build_overview(tables: dict[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Join the report tables that have one row per feature."""
    label_correlations = tables["correlations"].filter("variable_b = 'label'")
    feature_stats = (
        tables["ranges"],
        tables["outliers"].select("feature", "outlier_count"),
        label_correlations.selectExpr(
            "variable_a AS feature", "correlation AS label_correlation"
        ),
    )
    overview = tables["description"]
    for stats in feature_stats:
        overview = join_feature_stats(overview, stats, "left")
    is_continuous = F.col("feature").isin(list(spec.continuous))
    return overview.select(
        "feature",
        "n_records",
        "missing_count",
        "observed_min",
        "observed_max",
        (F.col("n_violations") > 0).alias("out_of_range"),
        F.when(is_continuous, F.col("mean")).alias("mean"),
        F.when(is_continuous, F.col("median")).alias("median"),
        "outlier_count",
        "label_correlation",
    )
