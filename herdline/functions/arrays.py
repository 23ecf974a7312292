"""Helpers for expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, lit, transform, zip_with


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not apply common subexpression elimination inside higher-order functions, so an expensive
    expression would otherwise be recomputed at every reference.
    """
    return get(transform(array(value), body), 0)


def array_sum(values: Column | str) -> Column:
    """Return the sum of a numeric array as a double, or 0 if the array is empty."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return array_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y)))
