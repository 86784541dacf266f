"""A five-stage pipeline that turns raw documents into a training data mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables. Its
output is written as Parquet to the shared directory and read back for the next stage.

Every stage processes full texts, accepts nulls in any column and passes extra columns through.
Null text is treated as blank, and empty input produces empty output. Duplicate rows are treated
identically until the third stage deduplicates them. The mixing stage adds `copy` and `size`,
replacing any existing columns with those names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.llm.decontamination import drop_leaks
from cardiflow.llm.jaccard_join import drop_near_duplicates
from cardiflow.llm.line_dedup import drop_repeated_lines
from cardiflow.llm.mixing import mix_sources
from cardiflow.llm.queries import SOURCE_WEIGHTS, training_labels
from cardiflow.llm.toxicity import drop_toxic, fit_lexicon
from cardiflow.session import build_session, new_scratch_path
from cardiflow.sources.sinks import write_table
from cardiflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon fitted on the training labels."""
    return drop_toxic(docs, fit_lexicon(docs, training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate lines and any documents left empty. Already blank documents are kept."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Blank documents do not match each other."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or a long passage of one. Keep blank documents."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Drop blank documents."""
    return _recompute_n_chars(mix_sources(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to `documents`, leaving each one's result in `output_dir`."""
    results_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), results_dir, name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` after a stage has shortened the text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output_dir).show()
