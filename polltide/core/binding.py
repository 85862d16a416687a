"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator expression that returns it unchanged but blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression at every reference,
    regardless of cost. It does not push down filters on a generator's output.
    """
    return explode(array(value))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if many array elements reference it."""
    return get(transform(array(value), func), 0)
