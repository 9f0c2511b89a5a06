"""Tests for the I/O, shuffle and compute costs of loads and updates, measured from Spark's event log."""

import json
import re
from contextlib import contextmanager
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    length,
    lit,
    posexplode,
    rand,
    timestamp_add,
)

from macropanel.operators.graph import connected_components, roll_up_forest
from macropanel.operators.ordered import MAX_GROUP_ROWS_SETTING
from macropanel.operators.sizing import with_min_parallelism
from macropanel.panel import (
    CELL_KEY,
    CHANGE_MEASURES,
    DEBT,
    HEADLINE_MEASURES,
    INFLATION,
)
from macropanel.plans import incremental
from macropanel.plans import queries as plans
from macropanel.plans.extract import extract
from macropanel.plans.load import LoadInputs, load_panel, load_responses
from macropanel.revisions import cells
from macropanel.sources.archive import archive_superseded
from macropanel.sources.landing import RESPONSES_PER_FILE, land_responses, read_landed
from macropanel.sources.tables import InputTables
from macropanel.storage.store import BUCKETS_SETTING, Store
from macropanel.storage.warehouse import Warehouse
from macropanel.streaming import responses, revisions
from tests.support import (
    CATALOG,
    body,
    make_df,
    timestamp_at_minute,
    make_response,
    write_tables,
)

ENTITIES = 20_000
VALUES_PER_TASK = 1000
# Lower the size thresholds so that Spark plans these small tables like large ones.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.macropanel.maxGroupRows": "5000",
}


@pytest.fixture
def measured(spark, tmp_path_factory):
    """Yield a context manager that collects metrics from a dedicated event log.

    A session-wide event log would slow down all other tests.
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def capture_metrics():
        cost = SimpleNamespace()
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield cost
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        cost.events = [
            json.loads(line) for line in (log_dir / "block").read_text().splitlines()
        ]
        tasks = [
            event["Task Metrics"] for event in cost.events if "Task Metrics" in event
        ]
        cost.read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
        cost.shuffled = sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        cost.task_rows = max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )
        cost.bytes_written = sum(
            task["Output Metrics"]["Bytes Written"] for task in tasks
        )
        cost.task_memory = max(task["Peak Execution Memory"] for task in tasks)

    spark.conf.set(BUCKETS_SETTING, "32")
    yield capture_metrics
    spark.conf.unset(BUCKETS_SETTING)


def feed(spark, entities, indicators, minute):
    """Generate one revision per indicator for ``entities`` entities, each with a different publication date."""
    df = spark.range(entities).select(
        "id", posexplode(lit(list(indicators))).alias("place", "indicator")
    )
    published_at = timestamp_add("DAY", "id", lit(timestamp_at_minute(minute)))
    return df.select(
        (minute * 10**6 + col("id") * 8 + col("place")).alias("revision_id"),
        col("id").cast("string").alias("entity"),
        "indicator",
        lit(2000).alias("year"),
        lit(float(minute)).alias("value"),
        published_at.alias("published_at"),
        published_at.alias("received_at"),
    )


def as_responses(rows):
    defaults = {
        "code": lit("C.1"),
        "page": lit(1),
        "body": lit(body({2000: 1})),
        "http_status": lit(200),
    }
    rows = rows.select(
        "entity",
        col("revision_id").alias("response_id"),
        col("published_at").alias("fetched_at"),
    )
    return rows.withColumns({**defaults, "error": lit(None).cast("string")})


def test_single_entity_batches_read_and_rewrite_one_bucket(spark, tmp_path, measured):
    store = Store(spark, str(tmp_path))
    store.replace(
        cells.CELLS,
        cells.last_revisions(feed(spark, ENTITIES, [INFLATION], 1)),
        CELL_KEY,
    )
    for minute in range(2, 22):
        with measured() as cost:
            cells.merge_batch(store, feed(spark, 1, [INFLATION], minute))
        assert 0 < cost.read < ENTITIES / 10 and cost.shuffled < ENTITIES / 20
    initial_folders, final_folders = (
        set(store.snapshot(version).folders(cells.CELLS)) for version in (1, 21)
    )
    assert (
        len(initial_folders) == len(final_folders) == 32
        and len(initial_folders - final_folders) == 1
    )
    assert cells.current_cells(store).agg(F.count("*"), F.sum("value")).first() == (
        ENTITIES,
        ENTITIES + 20,
    )


def test_incremental_refresh_and_restatements_avoid_full_scan(
    spark, tmp_path, measured
):
    warehouse = Warehouse(spark, str(tmp_path))
    lookup = make_df(spark, "debt_lookup", [])
    initial_revisions = feed(spark, ENTITIES, CHANGE_MEASURES, 1)
    incremental.run_initial_load(
        make_df(spark, "observations", []), initial_revisions, lookup, warehouse
    )
    with measured() as cost:
        incremental.apply_revisions(feed(spark, 1, [INFLATION], 2), lookup, warehouse)
        assert incremental.get_last_refresh_restatements(warehouse).collect() == [
            ("0", 2000, INFLATION, 1, 2, "changed")
        ]
    stored_rows = 6 * ENTITIES
    assert cost.read < stored_rows / 10 and cost.shuffled < stored_rows / 20


@pytest.mark.parametrize(
    ("job", "indicator"),
    [
        (revisions.current_values, DEBT),
        (revisions.band_change_alerts, DEBT),
        (revisions.release_sessions, DEBT),
        (revisions.refresh_yearly_changes, INFLATION),
        (
            lambda rows: revisions.daily_activity(
                rows, make_df(rows.sparkSession, "entities", [])
            ),
            DEBT,
        ),
        (lambda rows: responses.ingest_responses(as_responses(rows), CATALOG), DEBT),
    ],
    ids=[
        "current values",
        "alerts",
        "sessions",
        "yearly changes",
        "daily activity",
        "ingest",
    ],
)
def test_small_micro_batch_avoids_full_scan(spark, tmp_path, measured, job, indicator):
    store = Store(spark, str(tmp_path))
    for minute, num_entities in ((1, ENTITIES), (2, 1)):
        stream_job = job(feed(spark, num_entities, [indicator], minute))
        with measured() as cost, store.change() as txn:
            stream_job.apply(txn, stream_job.updates)
    assert 0 < cost.read < ENTITIES / 8 and cost.shuffled < ENTITIES / 10


@pytest.mark.parametrize("source", ["responses", "panel"])
def test_load_computes_gap_fill_once(spark, small_dir, tmp_path, measured, source):
    tables = InputTables(spark, small_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    with measured() as cost:
        if source == "panel":
            load_panel(
                tables.read("annual_panel"), tables.read("debt_lookup"), warehouse
            )
        else:
            load_responses(LoadInputs.of(tables), warehouse)

    def find_sort_metric_ids(node, under_fill_window=False):
        if under_fill_window and node["nodeName"] == "Sort":
            return {
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "peak memory"
            }
        under_fill_window |= bool(re.match(r"Window .*_earlier_", node["simpleString"]))
        return {
            metric_id
            for child in node["children"]
            for metric_id in find_sort_metric_ids(child, under_fill_window)
        }

    metric_ids = set().union(
        *(
            find_sort_metric_ids(event["sparkPlanInfo"])
            for event in cost.events
            if "sparkPlanInfo" in event
        )
    )
    gap_fill_stages = {
        event["Stage ID"]
        for event in cost.events
        if "Task Metrics" in event
        for update in event["Task Info"]["Accumulables"]
        if update["ID"] in metric_ids and int(update["Update"]) > 0
    }
    assert len(gap_fill_stages) == 1


def load_rows(rows):
    measures = dict.fromkeys(HEADLINE_MEASURES, rand(0))
    wide_df = rows.selectExpr(
        "id AS row_id", "string(key) AS entity", "2000 AS year"
    ).withColumns(measures)
    load_panel(wide_df, None, Warehouse.in_scratch(rows.sparkSession))


def extract_pages(rows):
    pages = as_responses(
        rows.selectExpr(
            "id AS revision_id", "string(key) AS entity", "timestamp(0) AS published_at"
        )
    )
    pages = pages.withColumn("page", col("response_id").cast("int"))
    extract(
        pages, CATALOG, make_df(rows.sparkSession, "fallback_series", [])
    ).values.collect()


def find_components(rows):
    connected_components(rows.selectExpr("id AS a", "key + 100 AS b")).count()


def roll_up(rows):
    roll_up_forest(
        rows.selectExpr("id AS node", "nullif(key, id) AS parent", "1 AS amount"),
        ["amount"],
    ).count()


@pytest.mark.parametrize("job", [load_rows, extract_pages, find_components, roll_up])
def test_hot_key_triggers_skew_join_optimization(spark, measured, job):
    skewed_df = spark.range(0, ENTITIES, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    for name, value in SCALED_DOWN_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with measured() as cost:
            job(skewed_df)
    finally:
        for name in SCALED_DOWN_SETTINGS:
            spark.conf.unset(name)
    assert any(
        "skew=true" in event.get("physicalPlanDescription", "") for event in cost.events
    )


def make_full_pages(spark, entities, minute):
    """Generate a synthetic response with 24 years of values for each of ``entities`` entities."""
    pages = as_responses(feed(spark, entities, [INFLATION], minute))
    return pages.withColumn("body", lit(body(dict.fromkeys(range(2000, 2024), minute))))


def test_landing_and_archiving_write_less_than_half_the_raw_body_size(
    spark, tmp_path, measured
):
    landing = str(tmp_path / "landing")
    archive = str(tmp_path / "archive")
    responses_df = (
        make_full_pages(spark, 2000, 1)
        .union(make_full_pages(spark, 2000, 2))
        .coalesce(2)
    )
    with measured() as cost:
        land_responses(responses_df, landing)
        archive_superseded(spark, landing, archive)
    assert (
        0 < cost.bytes_written < responses_df.agg(F.sum(length("body"))).first()[0] / 2
    )
    assert [
        read_landed(spark.read, folder).count() for folder in (landing, archive)
    ] == [2000, 2000]


def test_landing_uses_no_execution_memory_and_limits_records_per_file(
    spark, tmp_path, measured
):
    responses_df = make_full_pages(spark, 2 * RESPONSES_PER_FILE + 1, 1).withColumn(
        "code", expr("string(response_id % 2)")
    )
    with measured() as cost:
        land_responses(responses_df.coalesce(1), str(tmp_path))
    assert cost.task_memory == 0
    rows_per_file = (
        read_landed(spark.read, str(tmp_path)).groupBy("_metadata.file_path").count()
    )
    assert sorted(count for _, count in rows_per_file.collect()) == [
        1,
        RESPONSES_PER_FILE,
        RESPONSES_PER_FILE,
    ]


def max_rows_per_task(cost, pattern):
    """Return the largest per-task output row count of any plan node whose description matches ``pattern``."""

    def find_metric_ids(node):
        node_metrics = (
            node["metrics"] if re.match(pattern, node["simpleString"]) else []
        )
        ids = {
            metric["accumulatorId"]
            for metric in node_metrics
            if metric["name"] == "number of output rows"
        }
        return ids.union(*map(find_metric_ids, node["children"]))

    metric_ids = set().union(
        *(
            find_metric_ids(event["sparkPlanInfo"])
            for event in cost.events
            if "sparkPlanInfo" in event
        )
    )
    tasks = [event["Task Info"] for event in cost.events if "Task Metrics" in event]
    return max(
        int(update["Update"])
        for task in tasks
        for update in task["Accumulables"]
        if update["ID"] in metric_ids
    )


def test_ingest_deduplicates_years_without_aggregating_exploded_values(
    spark, tmp_path, measured
):
    records = [
        {"date": str(year), "value": value}
        for value in (1, 3, 2, 3)
        for year in range(2000, 2024)
    ]
    pages = make_full_pages(spark, 1000, 1).withColumn(
        "body", lit(json.dumps([{}, records]))
    )
    store = Store(spark, str(tmp_path))
    job = responses.ingest_responses(pages, CATALOG)
    with measured() as cost, store.change() as txn:
        job.apply(txn, job.updates)
    assert responses.ingested_values(store).groupBy("value").count().collect() == [
        (3, 24_000)
    ]
    assert max_rows_per_task(cost, r"\w+Aggregate") <= pages.count()


@pytest.fixture
def packed_dir(spark, tmp_path):
    """Write highly compressible synthetic responses with 36,000 values and limit each task to ``VALUES_PER_TASK``."""
    payload = body(dict.fromkeys(range(2000, 2024), 1))
    rows = [
        make_response(i, str(i // 3), CATALOG.codes[i % 3], payload)
        for i in range(1500)
    ]
    spark.conf.set(MAX_GROUP_ROWS_SETTING, str(VALUES_PER_TASK // 4))
    yield write_tables(tmp_path, api_responses=rows)
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


def test_load_with_extended_catalog_bounds_exploded_rows_per_task(
    spark, packed_dir, measured
):
    inputs = replace(
        LoadInputs.of(InputTables(spark, packed_dir)),
        catalog=CATALOG.extended("C.9", "added"),
    )
    with measured() as cost:
        load_responses(inputs, Warehouse.in_scratch(spark))
    assert max_rows_per_task(cost, r"Generate inline\(arrays_zip") < 2 * VALUES_PER_TASK


FULL_LOADS = [
    plans.etl_full_run,
    plans.etl_publish_current,
    plans.etl_refresh_keep_last_good,
    plans.etl_restart_after_stop,
    plans.etl_run_audit,
    plans.etl_run_metrics,
    plans.etl_trace_figures,
]


@pytest.mark.parametrize("query", FULL_LOADS)
def test_full_load_bounds_exploded_rows_per_task(spark, packed_dir, measured, query):
    with measured() as cost:
        query(spark, packed_dir)
    assert max_rows_per_task(cost, r"Generate inline\(arrays_zip") < 2 * VALUES_PER_TASK


def test_lineage_bounds_joined_rows_per_task(spark, packed_dir, measured):
    with measured() as cost:
        lineage = plans.etl_trace_figures(spark, packed_dir)
    assert lineage.count() == 500 * 24 * len(CATALOG.measures)
    assert (
        max_rows_per_task(cost, r"\w+Join \[entity#\d+, indicator.*LeftOuter")
        < 5 * VALUES_PER_TASK
    )


@pytest.fixture
def mixed_dir(spark, tmp_path):
    """Write synthetic data for 500 API entities and 1,500 fallback-only entities, and scale down task sizes to match."""
    payload = body(dict.fromkeys(range(2000, 2024), 1))
    rows = [
        make_response(i, str(i // 3), CATALOG.codes[i % 3], payload)
        for i in range(1500)
    ]
    fallback_rows = [
        (str(n), year, name, 1.0)
        for n in range(2000)
        for year in (2000, 2001)
        for name in CHANGE_MEASURES
    ]
    settings = {
        MAX_GROUP_ROWS_SETTING: str(VALUES_PER_TASK // 4),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield write_tables(tmp_path, api_responses=rows, fallback_series=fallback_rows)
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


def test_load_bounds_shuffle_rows_per_task(spark, mixed_dir, measured):
    with measured() as cost:
        facts = plans.etl_full_run(spark, mixed_dir)
    assert facts.count() == 500 * 24 + 1500 * 2
    assert cost.task_rows < VALUES_PER_TASK


def test_with_min_parallelism_preserves_and_restores_session_conf(spark, mixed_dir):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), with_min_parallelism(spark, 500):
        assert original_conf.items() < spark.conf.getAll.items()
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_publish_bounds_shuffle_rows_per_task(spark, mixed_dir, measured):
    with measured() as cost:
        published_df = plans.etl_publish_current(spark, mixed_dir)
    assert published_df.count() == 5 * (500 * 24 + 1500 * 2) + (500 * 15 + 1500 * 2)
    assert cost.task_rows < VALUES_PER_TASK


def max_broadcast_rows(cost):
    def find_metric_ids(node):
        node_metrics = (
            node["metrics"] if node["nodeName"] == "BroadcastExchange" else []
        )
        ids = {
            metric["accumulatorId"]
            for metric in node_metrics
            if metric["name"] == "number of output rows"
        }
        return ids.union(*map(find_metric_ids, node["children"]))

    metric_ids = set().union(
        *(
            find_metric_ids(event["sparkPlanInfo"])
            for event in cost.events
            if "sparkPlanInfo" in event
        )
    )
    updates = [
        update for event in cost.events for update in event.get("accumUpdates", [])
    ]
    return max(
        (row_count for metric_id, row_count in updates if metric_id in metric_ids),
        default=0,
    )


def test_keep_last_good_refresh_bounds_broadcast_and_shuffle_rows(
    spark, mixed_dir, measured
):
    with measured() as cost:
        summary = plans.etl_refresh_keep_last_good(spark, mixed_dir).collect()
    assert [row.run_no for row in summary] == [2] * (500 * 24 + 1500 * 2)
    assert (
        max_broadcast_rows(cost) < VALUES_PER_TASK and cost.task_rows < VALUES_PER_TASK
    )


def test_restart_bounds_reconciled_entities_per_task(spark, mixed_dir, measured):
    with measured() as cost:
        totals = plans.etl_restart_after_stop(spark, mixed_dir).collect()
    assert sorted(row.row_count for row in totals) == [2] * 3 * 1500 + [24] * 3 * 500
    assert (
        max_rows_per_task(cost, r"\w+Aggregate\(keys?=\[table_name.*functions=\[count")
        < VALUES_PER_TASK / 4
    )
    assert cost.task_rows < VALUES_PER_TASK


ENTITY_TOTALS_PATTERN = r"\w+Aggregate\(keys?=\[entity#\d+\], functions=\[max\(\(origin"


def test_run_audit_bounds_aggregated_entities_per_task(spark, mixed_dir, measured):
    with measured() as cost:
        audit = plans.etl_run_audit(spark, mixed_dir)
    assert dict(audit.groupBy("origin").sum("loaded_rows").collect()) == {
        "api": 500 * 24,
        "fallback": 1500 * 2,
    }
    assert max_rows_per_task(cost, ENTITY_TOTALS_PATTERN) < VALUES_PER_TASK / 10


def test_run_metrics_bounds_aggregated_entities_per_task(spark, mixed_dir, measured):
    with measured() as cost:
        metrics = plans.etl_run_metrics(spark, mixed_dir)
    records = metrics.where("metric = 'records'")
    assert records.agg(count_distinct("entity"), F.sum("value")).first() == (
        2000,
        1500 * 24,
    )
    assert max_rows_per_task(cost, ENTITY_TOTALS_PATTERN) < VALUES_PER_TASK / 10
