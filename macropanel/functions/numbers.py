"""Missing values, rounding and period-on-period changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    isnotnull,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
    zeroifnull,
)


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null. Sources use both for missing values; downstream code sees only null."""
    return nanvl(col_name, lit(None))


def has_value(col_name: str = "value") -> Column:
    """Return true where the column is neither null nor NaN."""
    return isnotnull(col_name) & ~isnan(col_name)


def round2(value: Column) -> Column:
    """Round to two decimal places, half to even on the double that results from scaling by 100.

    This is how dataframe libraries round. Spark's ``round`` and ``bround`` use the decimal representation instead and
    give different results for values such as 1.015 and 0.545. Adding zero normalizes -0.0 to 0.0.
    """
    return rint(value * 100) / 100 + 0.0


def to_bigint_count(count: Column) -> Column:
    """Cast a count computed as a double to bigint, returning 0 for null and the maximum bigint on overflow."""
    return coalesce(zeroifnull(count).try_cast("bigint"), lit(2**63 - 1))


def exact_mean(col_name: str, places: int = 2) -> Column:
    """Aggregate: compute the mean of two-decimal values, rounded half away from zero to ``places`` (at most 2).

    Values are summed exactly as whole hundredths, so ties round deterministically regardless of row order.
    """
    hundredths = F.sum(rint(col(col_name) * 100))
    return (
        F.round(try_divide(hundredths, F.count(col_name) * 10 ** (2 - places)))
        / 10**places
        + 0.0
    )


def difference(value: Column, previous: Column) -> Column:
    """Return the change from the previous value, rounded to two decimal places."""
    return round2(value - previous)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change, rounded to two decimal places; null if the previous value is zero."""
    return round2((try_divide(value, previous) - 1) * 100)


def change_kind(old: Column, new: Column) -> Column:
    """Classify a change as ``added``, ``removed`` or ``changed``; null if the two values are equal."""
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return when(~old.eqNullSafe(new), change_type)
