"""Optimizer barrier that prevents Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(column: Column | str) -> Column:
    """Wrap a column in a single-row generator to block pushdown of predicates that reference it.

    Spark pushes a filter below a plain projection by inlining the projected expression. For parsing or
    model scoring, that repeats the work once per reference.
    """
    return explode(array(column))
