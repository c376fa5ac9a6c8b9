"""Common column predicates and expression helpers."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    sha2,
    transform,
    unhex,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def present(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return all_of(isnotnull(column) for column in columns)


def is_finite(column: str) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return (col(column) > -math.inf) & (col(column) < math.inf)


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), col(column))


def null_if_out_of_range(column: str, bounds: tuple[float, float]) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return when(col(column).between(*bounds), col(column))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, to shuffle instead of the full value."""
    return unhex(sha2(text, 256))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Prevent downstream filters from recomputing an expensive expression.

    Select the result as a top-level column. Catalyst inlines a projected expression into every
    filter it pushes down, but not the output of a generator. Filters on other columns are still
    pushed down to the scan.
    """
    return explode(array(value))
