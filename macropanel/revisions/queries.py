"""Queries over the revision feed. Each takes a SparkSession and the input data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macropanel.panel import CELL_KEY
from macropanel.revisions import cells, vintages
from macropanel.sources.tables import InputTables
from macropanel.storage.store import Store

SECOND_BATCH_FROM = datetime(2025, 7, 1, tzinfo=UTC)
QUARTER_STARTS = (
    date(2025, 4, 1),
    date(2025, 7, 1),
    date(2025, 10, 1),
    date(2026, 1, 1),
)


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations into the cells table, upsert the revisions in two batches and return the current cells."""
    tables = InputTables(spark, data_dir)
    store = Store.in_scratch(spark)
    store.replace(
        cells.CELLS, cells.build_extracted_cells(tables.read("observations")), CELL_KEY
    )
    in_second_batch = col("received_at") >= SECOND_BATCH_FROM
    for batch_filter in (~in_second_batch, in_second_batch):
        cells.merge_batch(store, tables.read("indicator_revisions").where(batch_filter))
    return cells.current_cells(store).drop("published_at")


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each cell, with its validity interval, to an SCD Type 2 history table."""
    history = vintages.build_version_history(_read_revisions(spark, data_dir))
    return Store.in_scratch(spark).replace("revision_history", history)


def panel_as_of_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the headline panel as of the end of each quarter of 2025."""
    return vintages.panel_as_of(_read_revisions(spark, data_dir), QUARTER_STARTS)


def revision_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude and direction of revisions relative to the first published values."""
    return vintages.revision_sizes(_read_revisions(spark, data_dir))


def real_growth_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the real growth proxy for each growth release, using inflation as of its publication time."""
    return vintages.real_growth_releases(_read_revisions(spark, data_dir))


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("indicator_revisions")
