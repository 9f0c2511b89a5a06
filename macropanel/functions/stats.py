"""Statistical functions that handle edge cases Spark's built-in aggregates don't."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    count,
    covar_pop,
    get,
    lit,
    shiftright,
    stddev_pop,
    try_divide,
    when,
)

MIN_CORRELATION_PAIRS = 3

# Relative tolerance below which a difference between computed doubles is treated as rounding error.
FLOAT_TOLERANCE = 1e-12


def varies(value: Column | str) -> Column:
    """Aggregate: check whether the values differ. Unlike a variance check, this is unaffected by rounding error."""
    return F.min(value) < F.max(value)


def varies_beyond_tolerance(value: Column | str) -> Column:
    """Aggregate: like ``varies``, but ignore floating-point rounding differences between computed values."""
    return stddev_pop(value) > FLOAT_TOLERANCE * F.abs(avg(value))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute the correlation of non-null pairs; null with fewer than three or a constant column."""
    is_complete = x.isNotNull() & y.isNotNull()
    x = when(is_complete, x)
    y = when(is_complete, y)
    is_defined = (count(x) >= MIN_CORRELATION_PAIRS) & varies(x) & varies(y)
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def sorted_array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array without nulls, averaging the middle two elements for an even size."""
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def array_mean(array_col: Column) -> Column:
    """Return the mean of an array's non-null elements."""
    values = array_compact(array_col)
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def sum_columns(columns) -> Column:
    """Return the sum of one or more columns."""
    first, *rest = columns
    return sum(rest, first)
