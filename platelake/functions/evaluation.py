"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate `expr`.

    Spark pushes a filter below a projection by inlining the projected expression. It does not
    push one below a generator, so `expr` is exploded from a single-element array. Nested fields
    are not pruned through such a filter, so select the required fields first.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating `expr` once even if `body` uses it repeatedly or in a loop."""
    return transform(array(expr), lambda value: body(value))[0]
