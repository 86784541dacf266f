"""Registry of predefined queries, looked up by name from the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardiflow.plans import (
    evaluation,
    exploration,
    intake,
    logs,
    monitoring,
    preparation,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    intake,
    exploration,
    preparation,
    training,
    evaluation,
    scoring,
    logs,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries by name; every public function defined in a query module is a query."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def takes_output_dir(query: Query) -> bool:
    """Return whether the query accepts an `output_dir` for the tables it writes."""
    return "output_dir" in inspect.signature(query).parameters
