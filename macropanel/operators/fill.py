"""Gap filling: forward-fill missing values and backfill leading gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from macropanel.functions.numbers import has_value, nan_to_null
from macropanel.functions.stats import sum_columns
from macropanel.operators.ordered import OrderedRows, Scan, earliest, previous_non_null
from macropanel.panel import DEFAULT_SPEC, ROW_ORDER, PanelSpec


def build_entity_histories(
    panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC
) -> OrderedRows:
    """Order each entity's rows in the year range by year, then ``row_id``. A year may have any number of duplicates."""
    return OrderedRows.of(panel.where(spec.years.covers()), ["entity"], ROW_ORDER)


def build_fill_scans(values: dict[str, Column]) -> dict[str, Scan]:
    """Build the scans that ``gap_fill_value`` requires for each named column."""
    scans = {}
    for name, value in values.items():
        scans[f"_earlier_{name}"], scans[f"_first_{name}"] = previous_non_null(
            value
        ), earliest(value)
    return scans


def gap_fill_value(name: str) -> Column:
    """Return the fill value for a row: the previous non-null value, falling back to the first one in the series.

    This also equals the previous row's filled value, so row-to-row changes need no second pass.
    """
    return coalesce(f"_earlier_{name}", f"_first_{name}")


def fill_gaps(
    history: OrderedRows, measures: Sequence[str], backward: bool = True
) -> DataFrame:
    """Fill the null and NaN cells of each group, regardless of gap length. A series with no values stays null."""
    values = {name: nan_to_null(name) for name in measures}
    scans = build_fill_scans(values)
    filled = {
        name: coalesce(value, gap_fill_value(name) if backward else f"_earlier_{name}")
        for name, value in values.items()
    }
    return history.scan(**scans).rows.withColumns(filled).drop(*scans)


def filled_cells(history: OrderedRows, measures: Sequence[str]) -> DataFrame:
    """Return one row per panel row and measure, with the filled ``value``, its ``origin`` and its ``source_year``."""
    dated_values = {
        name: when(has_value(name), struct(col(name).alias("value"), "year"))
        for name in measures
    }
    candidates = [
        struct(
            lit(name).alias("indicator"),
            observed_value.alias("observed"),
            col(f"_earlier_{name}").alias("forward"),
            col(f"_first_{name}").alias("backward"),
        )
        for name, observed_value in dated_values.items()
    ]
    cells = history.scan(**build_fill_scans(dated_values)).rows.select(
        "row_id", "entity", "year", inline(array(*candidates))
    )
    origins = ("observed", "forward", "backward")
    source = coalesce(*origins)
    return cells.select(
        "row_id",
        "indicator",
        "entity",
        "year",
        source["value"].alias("value"),
        coalesce(
            *[when(isnotnull(origin), origin) for origin in origins], lit("none")
        ).alias("origin"),
        source["year"].alias("source_year"),
    )


def count_missing_cells(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Count each entity's missing cells in the year range, before and after filling.

    Only series with no values stay null after filling, so both counts come from one aggregation without a sort.
    """
    in_year_range = spec.years.covers()
    counts = panel.groupBy("entity").agg(
        count("*").alias("raw_rows"),
        count_if(in_year_range).alias("window_rows"),
        *[
            count_if(in_year_range & has_value(name)).alias(name)
            for name in spec.measures
        ],
    )
    row_count = col("window_rows")
    return counts.select(
        "entity",
        "raw_rows",
        row_count,
        sum_columns(row_count - col(name) for name in spec.measures).alias(
            "missing_before"
        ),
        sum_columns(
            when(col(name) == 0, row_count).otherwise(0) for name in spec.measures
        ).alias("missing_after"),
    )
