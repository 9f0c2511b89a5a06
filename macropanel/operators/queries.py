"""Query entry points for the panel operators. Each takes a Spark session and the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators import align, fill, quality, series
from macropanel.operators.ordered import OrderedRows
from macropanel.panel import MEASURES
from macropanel.sources.tables import InputTables


def fallback_when_no_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations of the catalog's measures, using fallback values only for entities that have none."""
    tables = InputTables(spark, data_dir)
    return series.with_fallback(
        _read_catalog_values(tables, "observations"),
        _read_catalog_values(tables, "fallback_series"),
    )


def align_series_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the catalog's series on entity and year. Duplicate years yield a Cartesian product."""
    tables = InputTables(spark, data_dir)
    return align.align_outer(
        _read_catalog_values(tables, "observations"), tables.catalog.measures
    )


def pivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per entity and year, with a count of the duplicate observations dropped."""
    tables = InputTables(spark, data_dir)
    return align.pivot(
        _read_catalog_values(tables, "observations"), tables.catalog.measures
    )


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the annual panel without backfilling, to avoid look-ahead bias in backtests."""
    return fill.fill_gaps(
        _read_panel_histories(spark, data_dir), MEASURES, backward=False
    )


def fill_gaps_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the gap-filled annual panel, with its fill direction and source year."""
    return fill.filled_cells(_read_panel_histories(spark, data_dir), MEASURES)


def profile_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's missing cells before and after gap filling."""
    return fill.count_missing_cells(InputTables(spark, data_dir).read("annual_panel"))


def series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and percent change from the previous observation in every series."""
    return series.compute_changes_from_previous(
        series.build_series_cells(InputTables(spark, data_dir).read("observations"))
    )


def check_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's unknown indicators, missing values, out-of-range years, duplicates and conflicts."""
    tables = InputTables(spark, data_dir)
    return quality.count_raw_violations(
        tables.read("observations"), tables.catalog.measures
    )


def _read_catalog_values(tables: InputTables, table_name: str) -> DataFrame:
    return series.observed(tables.read(table_name), tables.catalog.measures)


def _read_panel_histories(spark: SparkSession, data_dir: str) -> OrderedRows:
    return fill.build_entity_histories(
        InputTables(spark, data_dir).read("annual_panel")
    )
