"""Aggregates and orderings that select one row per group without collecting the whole group in a single task."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator * 100``, unrounded, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by code point order."""
    return min_by(
        value_column,
        when(isnotnull(value_column), struct(-col(count_column), value_column)),
    )


def nulls_last_ordering(*columns: str) -> Column:
    """Build a sort key for ``min_by`` that compares the columns in order, with nulls last."""
    return struct(*(field for name in columns for field in (isnull(name), col(name))))
