"""Helpers for building structs and exploding them into rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def record(**fields: Column | str | float) -> Column:
    """Build a struct with one field per keyword argument; Python values become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct."""
    return F.inline(F.array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a generator expression so they are evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter that references it, but
    Spark cannot push those filters through a generator.
    """
    return explode_structs([record(**columns)])
