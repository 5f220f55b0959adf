"""Column helpers for null handling, numeric parsing and other common expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    isnotnull,
    isnull,
    lit,
    nanvl,
    substring_index,
    transform,
    try_divide,
    when,
)

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return reduce(
        operator.add, (when(condition, 1).otherwise(0) for condition in conditions)
    ).cast("long")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that none of the given columns is null."""
    return all_of(isnotnull(name) for name in columns)


def first_true_key(conditions: Mapping[Any, Column]) -> Column:
    """Return the key of the first true condition, or null. Chain ``otherwise`` to set a default."""
    (first_key, first_condition), *remaining = conditions.items()
    case_expr = when(first_condition, first_key)
    for key, condition in remaining:
        case_expr = case_expr.when(condition, key)
    return case_expr


def first_null_column(columns: Iterable[str]) -> Column:
    """Return the name of the first null column, or null if there is none."""
    return first_true_key({name: isnull(name) for name in columns})


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Spark does not inline it into each filter that uses it."""
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or its lambdas reference it."""
    return transform(array(value), lambda x: body(x))[0]


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. NaN marks missing values in the source data, but Spark orders it above every number."""
    return nanvl(value, lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double. Returns null for ``#NULL!``, ``1,5``, ``1e3``, etc."""
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse like :func:`parse_decimal`, but truncate towards zero without losing precision on long codes."""
    return when(
        text.rlike(PLAIN_DECIMAL_PATTERN),
        substring_index(text, ".", 1).try_cast("long"),
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def interpolate_linear(
    x: Column, x0: Column, y0: Column, x1: Column, y1: Column
) -> Column:
    """Linearly interpolate between two points at ``x``, returning exactly ``y0`` at ``x0``."""
    return when(x == x0, y0).otherwise(try_divide(y1 - y0, x1 - x0) * (x - x0) + y0)
