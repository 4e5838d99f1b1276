"""Numeric helpers. The array functions are intended for small arrays (a day or a week of values)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.evaluation import evaluate_once


def clip(value: Column, limit: Column | float) -> Column:
    """Clip `value` to the range [-`limit`, `limit`], preserving nulls."""
    return F.signum(value) * F.least(F.abs(value), F.lit(limit))


def array_count(values: Column) -> Column:
    """Count the non-null elements."""
    return F.size(F.array_compact(values))


def array_sum(values: Column) -> Column:
    """Return the sum of the non-null elements, or 0 if there are none."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + F.zeroifnull(value))


def array_median(values: Column) -> Column:
    """Return the median of the non-null elements, or null if there are none."""

    def compute_median(sorted_values: Column) -> Column:
        lower, upper = (
            F.shiftright(F.size(sorted_values) - offset, 1) for offset in (1, 0)
        )
        return (F.get(sorted_values, lower) + F.get(sorted_values, upper)) / 2

    return evaluate_once(F.sort_array(F.array_compact(values)), compute_median)


def collect_by_index(index: Column, value: Column | str, length: int) -> Column:
    """Aggregate rows into a fixed-length array with each value at its `index` and nulls elsewhere."""
    values_by_index = F.map_from_entries(
        F.collect_list(F.struct(index.cast("int"), value))
    )
    indices = F.sequence(F.lit(0), F.lit(length - 1))
    return evaluate_once(
        values_by_index,
        lambda lookup: F.transform(indices, lambda i: F.try_element_at(lookup, i)),
    )
