"""Run a corpus query over a directory of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from cardiflow.llm import queries
from cardiflow.session import build_session
from cardiflow.sources.sinks import write_table

QUERIES = (
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.token_counts,
    queries.embedding_neighbours,
    queries.near_duplicates,
    queries.formatted_chats,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.deduplicated_lines,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write `<output_dir>/<query>.parquet` and show its first rows."""
    parser = argparse.ArgumentParser(prog="cardiflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="query", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    paths = [options.data_dir]
    if options.query is queries.archived_pages:
        paths.append(f"{options.output_dir}/archives")
    result = options.query(build_session(f"cardiflow {options.name}"), *paths)
    write_table(result, options.output_dir, options.name).show()


if __name__ == "__main__":
    main()
