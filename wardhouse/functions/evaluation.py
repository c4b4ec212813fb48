"""Helpers to avoid repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that `expr` is evaluated once per row. The value is unchanged.

    Spark pushes a filter below a projection by inlining the projected expression at each reference,
    but cannot do so through a generator. Use this as the top-level expression in `withColumn`.
    """
    return explode(array(expr))
