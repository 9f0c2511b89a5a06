"""Dashboard feeds in JSON Lines format, with missing values written as explicit nulls."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from macropanel.operators.ranking import with_row_number, top_k
from macropanel.operators.sizing import with_parallelism_for
from macropanel.storage.addresses import publish
from macropanel.storage.warehouse import CHANGES, FACTS, SUMMARY, Warehouse


def full_columns(facts: DataFrame) -> DataFrame:
    """Return one row per entity, with each fact column collected into a year-ordered array for charting."""
    columns = [
        "year",
        *[name for name in facts.columns if name not in ("entity", "year")],
    ]
    # Collect structs (at most one per year) because collect_list drops null values.
    entity_series = facts.groupBy("entity").agg(
        sort_array(collect_list(struct(*columns))).alias("rows")
    )
    return entity_series.select(
        "entity", *[col("rows")[name].alias(name) for name in columns]
    )


def summary_records(summary: DataFrame) -> DataFrame:
    """Number the summary rows within each entity, oldest year first."""
    return _reorder_row_no_after_year(with_row_number(summary, ["entity"], ["year"]))


def change_records(changes: DataFrame, rows: int = 15) -> DataFrame:
    """Each entity's latest yearly changes, newest first."""
    return _reorder_row_no_after_year(top_k(changes, ["entity"], [desc("year")], rows))


# Feed name -> (source warehouse table, builder function).
FEEDS = {
    "full": (FACTS, full_columns),
    "summary": (SUMMARY, summary_records),
    "changes": (CHANGES, change_records),
}
FEED_FOLDERS = {
    "full": "feed_full_columns",
    "summary": "feed_summary_records",
    "changes": "feed_changes_records",
}


def publish_current(warehouse: Warehouse, output_dir: str) -> None:
    """Publish one load's three tables as Parquet and three feeds as JSON, each in a subdirectory of ``output_dir``."""
    tables = warehouse.tables()
    writers = {f"{output_dir}/{name}": df.write.parquet for name, df in tables.items()}
    for name, (table_name, build_feed) in FEEDS.items():
        writers[f"{output_dir}/{FEED_FOLDERS[name]}"] = _json_writer(
            build_feed(tables[table_name])
        )
    with with_parallelism_for(tables[FACTS]):
        publish(warehouse.spark, writers)


def write_feed(feed: DataFrame, output_dir: str) -> DataFrame:
    """Publish the feed to ``output_dir``, replacing any previous version, and read it back."""
    publish(feed.sparkSession, {output_dir: _json_writer(feed)})
    return feed.sparkSession.read.json(output_dir, schema=feed.schema, mode="FAILFAST")


def _json_writer(feed: DataFrame) -> Callable[[str], None]:
    return partial(feed.write.json, ignoreNullFields=False)


def _reorder_row_no_after_year(records: DataFrame) -> DataFrame:
    leading_columns = ["entity", "year", "row_no"]
    return records.select(
        *leading_columns,
        *[name for name in records.columns if name not in leading_columns],
    )
