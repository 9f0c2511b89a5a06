"""Deduplicate long-format observations into series with one value per entity, indicator and year.

Series are first aggregated into an array with one element per year. Regardless of duplicates, each map task therefore
shuffles only one small row per series, and later windows over the series reuse that shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    first,
    isnotnull,
    lag,
    lit,
    posexplode,
    when,
)

from macropanel.functions.numbers import difference, has_value, percent_change, round2
from macropanel.operators.ranking import by_year
from macropanel.panel import ANALYSIS_YEARS, CELL_KEY, SERIES_KEY, YearWindow


def observed(
    observations: DataFrame,
    indicators: Sequence[str] | None = None,
    years: YearWindow | None = None,
) -> DataFrame:
    """Return the rows that have a value, optionally filtered to the given indicators and years."""
    condition = has_value()
    if indicators is not None:
        condition &= col("indicator").isin(*indicators)
    if years is not None:
        condition &= years.covers()
    return observations.where(condition)


def array_by_year(years: YearWindow, agg_func: str = "max") -> Column:
    """Aggregate ``value`` with ``agg_func`` into an array with one element per year, null for years without data."""
    year_exprs = ", ".join(
        f"{agg_func}(if(year = {year}, value, null))" for year in years
    )
    return expr(f"array({year_exprs})")


def series_arrays(
    observations: DataFrame,
    indicators: Sequence[str] | None = None,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Return one row per series that has a value in the year range, with its ``array_by_year`` as ``by_year``."""
    return (
        observed(observations, indicators, years)
        .groupBy(*SERIES_KEY)
        .agg(array_by_year(years).alias("by_year"))
    )


def entity_arrays(
    observations: DataFrame,
    indicators: Sequence[str],
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Pivot to one row per entity, with an array column of yearly values per indicator. A missing series is null."""
    indicator_cols = [
        first(when(col("indicator") == name, col("by_year")), True).alias(name)
        for name in indicators
    ]
    return (
        series_arrays(observations, indicators, years)
        .groupBy("entity")
        .agg(*indicator_cols)
    )


def explode_year_arrays(
    series: DataFrame, years: YearWindow = ANALYSIS_YEARS
) -> DataFrame:
    """Explode ``by_year`` into one row per ``year`` with a non-null ``value``, keeping the other columns."""
    exploded = series.select("*", posexplode("by_year").alias("year", "value")).drop(
        "by_year"
    )
    return exploded.where(isnotnull("value")).withColumn(
        "year", col("year") + years.first
    )


def build_series_cells(
    observations: DataFrame,
    indicators: Sequence[str] | None = None,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Return one row per observed cell in the year range, deduplicated by keeping the maximum value."""
    return explode_year_arrays(series_arrays(observations, indicators, years), years)


def compute_changes_from_previous(cells: DataFrame) -> DataFrame:
    """Compute the absolute and percent change from each series' previous cell, on values rounded to two decimals."""
    window = by_year(*SERIES_KEY)
    value = col("value")
    previous_value = col("previous_value")
    return (
        cells.select(*CELL_KEY, round2(value).alias("value"))
        .withColumns(
            {
                "previous_year": lag("year").over(window),
                "previous_value": lag(value).over(window),
            }
        )
        .withColumns(
            {
                "abs_change": difference(value, previous_value),
                "pct_change": percent_change(value, previous_value),
            }
        )
    )


def with_fallback(
    source: DataFrame,
    fallback: DataFrame,
    source_origin: str = "source",
    covered: DataFrame | None = None,
    source_columns: Sequence[str] = (),
) -> DataFrame:
    """Return all source rows, plus the fallback rows of entities that are absent from the source.

    An entity never mixes the two, because they are different data vintages. ``origin`` records which one was used.
    ``covered`` is an optional smaller table listing the same entities as ``source``. Additional ``source_columns``
    are preserved, and are null in fallback rows.
    """
    columns = ["entity", "year", "indicator", "value"]
    if covered is None:
        covered = source.select("entity").distinct()
    fallback_rows = fallback.join(covered, "entity", "left_anti")
    return source.select(
        *columns, lit(source_origin).alias("origin"), *source_columns
    ).unionByName(
        fallback_rows.select(*columns, lit("fallback").alias("origin")),
        allowMissingColumns=True,
    )
