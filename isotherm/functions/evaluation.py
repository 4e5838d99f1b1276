"""Helpers that prevent an expensive expression from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return F.get(F.transform(F.array(expr), lambda value: func(value)), 0)


def with_pushdown_barrier(df: DataFrame, column_name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from inlining its expression.

    Catalyst pushes a filter through a projection by inlining, which would re-parse a document for
    every field in the predicate. It does not inline through a generator. This needs no shuffle,
    works on streams, and still allows filters on other columns to be pushed down to the scan.
    """
    return df.withColumn(column_name, F.explode(F.array(expr)))
