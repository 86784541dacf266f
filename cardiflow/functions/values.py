"""Expressions for measurements, labels and rounding."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiflow.spec import CLASS_NAMES


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null and -0.0 with 0.0.

    Spark orders NaN above every number, so an uncleaned NaN would be treated as a very large value.
    """
    return F.expr(f"if(abs(`{col_name}`) < double('inf'), `{col_name}` + 0D, NULL)")


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even if the value is null."""
    return F.lit(value).cast("double")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def binary_label(grade: Column) -> Column:
    """Binarise a disease grade: 1 if it is positive, otherwise 0 (including null)."""
    return F.when(grade > 0, 1).otherwise(0)


def class_name(label: Column) -> Column:
    """Map label 0 or 1 to its class name; null for any other value."""
    negative_name, positive_name = CLASS_NAMES
    return F.when(label == 0, negative_name).when(label == 1, positive_name)


def percent(part: Column, total: Column) -> Column:
    """Compute a percentage of `total`, rounded half-even to 2 decimals; null if `total` is 0."""
    return F.bround(F.try_divide(100.0 * part, total), 2)


def round_probability(probability: Column) -> Column:
    """Round to 4 decimals in plain double arithmetic, which is far cheaper per row than `round`."""
    return F.rint(probability * 1e4) / 1e4


def sigmoid(score: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-score))
