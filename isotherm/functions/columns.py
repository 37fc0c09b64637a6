"""General helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, explode, lit, transform, when


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, columns)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def bind_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Return ``build_expr(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), build_expr)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Spark inlines a regular column's expression into every filter that references it. Such filters
    cannot be pushed below a generator, so an expensive parse is not repeated.
    """
    return explode(array(value))
