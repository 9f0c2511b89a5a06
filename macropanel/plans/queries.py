"""Query entry points for the ETL pipeline and its phases. Each takes a Spark session and the input directory.

Queries that need a warehouse create one in the session's shared scratch directory and return its resulting contents.
"""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    col,
    count,
    desc,
    inline,
    lit,
    rint,
    sha2,
    try_sum,
    zeroifnull,
)

from macropanel.operators.align import pivot
from macropanel.operators.fill import build_entity_histories
from macropanel.operators.quality import check_results, standard_checks
from macropanel.operators.ranking import top_k
from macropanel.operators.series import observed
from macropanel.operators.sizing import with_parallelism_for
from macropanel.panel import CHANGE_MEASURES, MEASURES, ROW_ORDER
from macropanel.plans import incremental
from macropanel.plans.extract import extract
from macropanel.plans.gate import Gate, LoadResult, get_last_loaded_runs
from macropanel.plans.lineage import LINEAGE
from macropanel.plans.load import (
    AUDIT_LOG,
    METRIC_LOG,
    SKIP_LOG,
    LoadInputs,
    load_panel,
    load_responses,
    build_loaded_facts,
    run_etl,
)
from macropanel.plans.quarantine import QUARANTINE, failing_rows
from macropanel.plans.transform import clean, fact_columns, transform
from macropanel.reports import feeds
from macropanel.sources.archive import archive_superseded
from macropanel.sources.envelope import PAGE_KEY
from macropanel.sources.landing import land_responses, read_landed
from macropanel.sources.tables import InputTables
from macropanel.storage.database import Database
from macropanel.storage.scratch import cached, allocate_scratch_folder, materialize
from macropanel.storage.store import Store
from macropanel.storage.warehouse import (
    CHANGES,
    FACTS,
    SUMMARY,
    Warehouse,
    build_warehouse_tables,
)

# Cutoff timestamps that split the input of two-run queries into an earlier and a later batch.
SECOND_FETCH_FROM = datetime(2025, 7, 1, tzinfo=UTC)
NEW_REVISIONS_FROM = datetime(2025, 12, 24, tzinfo=UTC)


def extract_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract phase: return each entity's latest usable series in wide format and log skipped series."""
    inputs = LoadInputs.of(InputTables(spark, data_dir))
    extraction = extract(inputs.responses, inputs.catalog, inputs.fallback)
    Store.in_scratch(spark).replace(SKIP_LOG, extraction.skipped_series)
    return extraction.wide_rows()


def extract_skipped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested series that yielded no usable values, each with its skip reason."""
    inputs = LoadInputs.of(InputTables(spark, data_dir))
    return extract(inputs.responses, inputs.catalog, inputs.fallback).skipped_series


def transform_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform phase: fill, round and label every panel row in the analysis window, without validation."""
    tables = InputTables(spark, data_dir)
    facts = transform(
        build_entity_histories(tables.read("annual_panel")), tables.read("debt_lookup")
    )
    return facts.select("row_id", *fact_columns())


def latest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest eight transformed rows, numbered from oldest to newest."""
    newest_first = [desc(name) for name in ROW_ORDER]
    latest_rows = top_k(
        transform_fact_table(spark, data_dir), ["entity"], newest_first, 8
    )
    ascending_row_no = (
        F.max("row_no").over(Window.partitionBy("entity")) + 1 - col("row_no")
    )
    return latest_rows.select(
        "entity",
        ascending_row_no.alias("row_no"),
        "year",
        *CHANGE_MEASURES,
        "inflation_band",
        "debt_sustainability",
    )


def validate_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validate phase: six checks per entity. Use ``quality.all_passed`` for an overall pass/fail result."""
    panel = (
        InputTables(spark, data_dir)
        .read("annual_panel")
        .select("entity", *ROW_ORDER, *CHANGE_MEASURES)
    )
    return check_results(
        clean(build_entity_histories(panel), CHANGE_MEASURES), standard_checks()
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel rows that fail a check to a quarantine table and return them."""
    invalid_rows = failing_rows(InputTables(spark, data_dir).read("annual_panel"))
    return Store.in_scratch(spark).replace(QUARANTINE, invalid_rows).drop(*MEASURES)


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load phase: store the three tables, and return the summary beside the yearly changes."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.load(build_loaded_facts(spark, data_dir))
    tables = warehouse.tables()
    return tables[SUMMARY].join(
        tables[CHANGES].drop(*CHANGE_MEASURES), ["entity", "year"]
    )


def load_relational_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables to a database twice, as successive runs would, and read the yearly changes back."""
    database = Database.of_session(spark)
    with cached(build_loaded_facts(spark, data_dir)) as facts:
        for _ in range(2):
            database.publish(build_warehouse_tables(facts))
    return database.read(spark, CHANGES)


def warehouse_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each warehouse table's SQL view before and after the initial load."""
    warehouse = Warehouse.in_scratch(spark)

    def query_table_stats(phase: str) -> DataFrame:
        selects = [
            f"""SELECT '{phase}' AS phase, '{name}' AS table_name, {len(table.columns)} AS column_count,
                       count(*) AS row_count, count(DISTINCT entity) AS entity_count,
                       min(year) AS first_year, max(year) AS last_year
                FROM {name}"""
            for name, table in warehouse.tables().items()
        ]
        return warehouse.sql(" UNION ALL ".join(selects))

    stats_before = query_table_stats("before")
    warehouse.load(build_loaded_facts(spark, data_dir))
    return stats_before.union(query_table_stats("after"))


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load from the landed responses and return the stored fact table."""
    warehouse = Warehouse.in_scratch(spark)
    run_etl(spark, data_dir, warehouse.root)
    return warehouse.table(FACTS)


def etl_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return its audit record for each entity."""
    warehouse = Warehouse.in_scratch(spark)
    run_etl(spark, data_dir, warehouse.root)
    return warehouse.read(AUDIT_LOG).drop("run_no", "run_at")


def etl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return per-entity counts of records, columns, missing cells and violations."""
    warehouse = Warehouse.in_scratch(spark)
    run_etl(spark, data_dir, warehouse.root)
    return warehouse.read(METRIC_LOG).drop("run_no", "run_at")


def etl_trace_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load with tracing enabled and return the lineage table."""
    warehouse = Warehouse.in_scratch(spark)
    load_responses(LoadInputs.of(InputTables(spark, data_dir)), warehouse, trace=True)
    return warehouse.read(LINEAGE)


def etl_publish_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish the earlier responses, then all responses, and read the outputs as an external consumer."""
    warehouse = Warehouse.in_scratch(spark)
    publish_dir = allocate_scratch_folder(spark, "published")
    for inputs in _build_two_input_snapshots(spark, data_dir):
        load_responses(inputs, warehouse)
        feeds.publish_current(warehouse, publish_dir)

    def read_published_output(name: str) -> DataFrame:
        column_types = {"year": "int", **dict.fromkeys(CHANGE_MEASURES, "double")}
        has_arrays = name == feeds.FEED_FOLDERS["full"]
        schema = ", ".join(
            f"{column} {f'array<{dtype}>' if has_arrays else dtype}"
            for column, dtype in column_types.items()
        )
        reader = spark.read.schema(f"entity string, {schema}").options(
            recursiveFileLookup=True, mode="FAILFAST"
        )
        df = reader.load(
            f"{publish_dir}/{name}",
            "json" if name in feeds.FEED_FOLDERS.values() else "parquet",
        )
        value_columns = (
            [inline(arrays_zip(*column_types))] if has_arrays else column_types
        )
        return df.select(lit(name).alias("output_name"), "entity", *value_columns)

    return reduce(
        DataFrame.union,
        map(
            read_published_output,
            [FACTS, SUMMARY, CHANGES, *feeds.FEED_FOLDERS.values()],
        ),
    )


def etl_archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses, archive the superseded ones, and return each response's location and body checksum."""
    locations = {
        name: allocate_scratch_folder(spark, name) for name in ("landing", "archive")
    }
    land_responses(
        InputTables(spark, data_dir).read("api_responses"), locations["landing"]
    )
    archive_superseded(spark, **locations)
    response_dfs = [
        read_landed(spark.read, folder).withColumn("place", lit(name))
        for name, folder in locations.items()
    ]
    checksum = sha2("body", 256).alias("body_sha256")
    return reduce(DataFrame.unionByName, response_dfs).select(
        "response_id", *PAGE_KEY, "fetched_at", "place", checksum
    )


def etl_all_or_nothing_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fallback series, then the annual panel, with the ``ALL_OR_NOTHING`` policy and summarize each run."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    fallback_panel = pivot(
        observed(tables.read("fallback_series"), MEASURES), MEASURES
    ).drop("extra_rows")
    run_summaries = []
    for panel in (
        fallback_panel.withColumn("row_id", col("year")),
        tables.read("annual_panel"),
    ):
        result = load_panel(
            panel, tables.read("debt_lookup"), warehouse, gate=Gate.ALL_OR_NOTHING
        )
        run_summaries.append(_summarize_run(result, warehouse.table(FACTS)))
    return reduce(DataFrame.union, run_summaries)


def etl_refresh_keep_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier responses, then all responses, and return the summary with each entity's last loaded run."""
    warehouse = Warehouse.in_scratch(spark)
    for inputs in _build_two_input_snapshots(spark, data_dir):
        load_responses(inputs, warehouse, gate=Gate.KEEP_LAST_GOOD)
    summary = warehouse.table(SUMMARY)
    with with_parallelism_for(summary):
        return materialize(
            summary.join(get_last_loaded_runs(warehouse).hint("merge"), "entity"),
            "summary",
        )


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after the fact table write, restart it, and return reconciliation totals for each table."""
    inputs = LoadInputs.of(InputTables(spark, data_dir))
    warehouse = Warehouse.in_scratch(spark)

    def interrupt_load(table: str) -> None:
        raise InterruptedError(f"stopped after writing {table}")

    try:
        load_responses(
            inputs, Warehouse(spark, warehouse.root, on_written=interrupt_load)
        )
    except InterruptedError:
        load_responses(inputs, warehouse)

    table_dfs = [
        df.select(lit(name).alias("table_name"), "entity", "year", "inflation_pct")
        for name, df in warehouse.tables().items()
    ]
    totals = (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", "entity")
        .agg(
            count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            try_sum(rint(col("inflation_pct") * 100).try_cast("bigint")).alias(
                "inflation_hundredths"
            ),
        )
    )
    with with_parallelism_for(warehouse.table(FACTS)):
        return materialize(totals, "totals")


def etl_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations with the earlier revisions, apply the new ones, and return the stored fact table."""
    return _build_refreshed_warehouse(spark, data_dir).table(FACTS)


def etl_restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures that the incremental refresh added, removed or changed, to notify downstream consumers."""
    return incremental.get_last_refresh_restatements(
        _build_refreshed_warehouse(spark, data_dir)
    )


def _build_two_input_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[LoadInputs, LoadInputs]:
    inputs = LoadInputs.of(InputTables(spark, data_dir))
    return (
        replace(
            inputs,
            responses=inputs.responses.where(col("fetched_at") < SECOND_FETCH_FROM),
        ),
        inputs,
    )


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    revisions = tables.read("indicator_revisions")
    debt_lookup = tables.read("debt_lookup")
    is_new = col("received_at") >= NEW_REVISIONS_FROM
    incremental.run_initial_load(
        tables.read("observations"), revisions.where(~is_new), debt_lookup, warehouse
    )
    incremental.apply_revisions(revisions.where(is_new), debt_lookup, warehouse)
    return warehouse


def _summarize_run(result: LoadResult, stored_facts: DataFrame) -> DataFrame:
    fact_counts = result.facts.groupBy("entity").agg(count("*").alias("fact_rows"))
    validation_status = result.checks.groupBy("entity").agg(
        bool_and("passed").alias("entity_passed")
    )
    stored_counts = stored_facts.groupBy("entity").agg(count("*").alias("stored_rows"))
    return (
        fact_counts.join(validation_status, "entity")
        .join(stored_counts, "entity", "full")
        .select(
            lit(result.run_no).alias("run_no"),
            "entity",
            zeroifnull("fact_rows").alias("fact_rows"),
            "entity_passed",
            lit(result.loaded).alias("run_loaded"),
            zeroifnull("stored_rows").alias("stored_rows"),
        )
    )
