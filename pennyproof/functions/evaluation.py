"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap a `withColumn` expression so it is evaluated once per row, regardless of downstream filters.

    Spark pushes a filter below a projection by inlining the projection's expressions into each predicate.
    It cannot inline the output of an explode, so exploding a single-element array blocks the pushdown.
    """
    return F.explode(F.array(expr))
