"""Tests for transforms, validation and quality gates, using small inputs whose results can be verified by hand."""

import json
import math
import re
from dataclasses import replace

import pytest

from macropanel.operators.fill import build_entity_histories
from macropanel.operators.quality import all_passed, check_results, standard_checks
from macropanel.panel import (
    CHANGE_MEASURES,
    DEBT,
    HEADLINE_MEASURES,
    INFLATION,
    MEASURES,
    PanelSpec,
    YearWindow,
)
from macropanel.plans import incremental
from macropanel.plans.gate import RUN_LOG, Gate
from macropanel.plans.lineage import LINEAGE
from macropanel.plans.load import (
    AUDIT_LOG,
    METRIC_LOG,
    SKIP_LOG,
    LoadInputs,
    load_panel,
    load_responses,
)
from macropanel.plans.quarantine import failing_rows
from macropanel.plans.transform import transform, build_validated_facts
from macropanel.revisions import cells
from macropanel.storage.database import Database
from macropanel.storage.store import Store
from macropanel.storage.warehouse import (
    FACTS,
    SCHEMAS,
    SUMMARY,
    Warehouse,
    build_warehouse_tables,
)
from tests.support import CATALOG, make_df, timestamp_at_minute, collect_sorted_rows

# Columns: entity, year, inflation, growth, exchange rate, debt. There is no row for 2003.
EDGE_ROWS = [
    ("a", 2004, 20.0, -20.0, 2.52, 75.0),
    ("a", 1999, 99.0, 1.0, 1.0, 10.0),
    ("a", 2001, 5.004, math.nan, 2.1, 60.0),
    ("a", 2005, 20.01, 30.0, 1.89, None),
    ("a", 2000, None, 2.0, 2.0, 59.99),
    ("a", 2002, 10.0, 3.0, None, 89.996),
]


def panel(spark, rows):
    columns = ("row_id", "entity", "year", *HEADLINE_MEASURES)
    return make_df(
        spark,
        "annual_panel",
        [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(rows)],
    )


def make_inputs(spark, series, catalog=CATALOG, fallback=()):
    """Build ``LoadInputs`` with one API response per (entity, code, records) tuple."""
    responses = [
        (
            response_id,
            entity,
            code,
            1,
            timestamp_at_minute(0),
            200,
            1,
            json.dumps([{}, [{"date": d, "value": v} for d, v in records]]),
        )
        for response_id, (entity, code, records) in enumerate(series)
    ]
    tables = make_df(spark, "api_responses", responses), make_df(
        spark, "fallback_series", fallback
    )
    return LoadInputs(tables[0], catalog, tables[1], make_df(spark, "debt_lookup", []))


def make_valid_series(entity):
    return [(entity, code, [("2000", 1), ("2001", 2)]) for code in CATALOG.codes[:3]]


def stored_keys(warehouse):
    """Return the stored (entity, year) keys, asserting that they match across all three tables."""
    keys, *other_keys = (
        collect_sorted_rows(table, "entity", "year")
        for table in warehouse.tables().values()
    )
    assert other_keys == [keys, keys]
    return keys


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_transform_filters_years_then_fills_rounds_and_derives_columns(spark):
    lookup_df = make_df(spark, "debt_lookup", [("a", 2005, 1.0), ("b", 2000, 59.996)])
    rows = [*EDGE_ROWS, ("b", 2000, 1, 1, 1, None), ("b", 2001, 1, 1, 1, None)]
    facts = build_validated_facts(
        panel(spark, rows), lookup_df, run_at=timestamp_at_minute(1)
    )
    assert collect_sorted_rows(
        facts,
        "entity",
        "year",
        *HEADLINE_MEASURES,
        "fx_yoy_change_pct",
        "real_gdp_proxy",
    ) == [
        ("a", 2000, 5.0, 2.0, 2.0, 59.99, None, -3.0),
        ("a", 2001, 5.0, 2.0, 2.1, 60.0, 5.0, -3.0),
        ("a", 2002, 10.0, 3.0, 2.1, 90.0, 0.0, -7.0),
        ("a", 2004, 20.0, -20.0, 2.52, 75.0, 20.0, -40.0),
        ("a", 2005, 20.01, 30.0, 1.89, 75.0, -25.0, 9.99),
        ("b", 2000, 1.0, 1.0, 1.0, 60.0, None, 0.0),
        ("b", 2001, 1.0, 1.0, 1.0, None, 0.0, 0.0),
    ]
    labels = collect_sorted_rows(
        facts, "entity", "year", "inflation_band", "debt_sustainability"
    )
    assert "".join(row[2][0] for row in labels) == "LLMHVLL"
    assert "".join(row[3][0] for row in labels) == "SWDWWWU"
    assert set(collect_sorted_rows(facts, "loaded_at")) == {("2025-01-01 00:01:00",)}


def test_fill_values_depend_on_year_window(spark):
    facts = build_validated_facts(
        panel(spark, EDGE_ROWS), spec=PanelSpec(years=YearWindow(1999, 2000))
    )
    assert collect_sorted_rows(facts, "year", INFLATION) == [(1999, 99.0), (2000, 99.0)]


def test_each_quality_check_detects_its_violation(spark):
    rows = [
        *EDGE_ROWS,
        *[("repeat", 2000, 1, 1, 1, 1)] * 3,
        ("deflation", 2000, -4.996, 1, 1, 1),
        ("boom", 2000, 1, 30.01, 1, 1),
        ("worthless", 2000, 1, 1, 0.004, 1),
        ("blank", 2000, None, None, 1, 1),
    ]
    results = check_results(
        transform(build_entity_histories(panel(spark, rows))),
        standard_checks(YearWindow(2000, 2004)),
    )
    assert set(
        collect_sorted_rows(
            results.where("NOT passed"), "entity", "check_name", "violations"
        )
    ) == {
        ("a", "Year range 2000-2004", 1),
        ("repeat", "No duplicate years", 2),
        ("deflation", "Inflation > -5%", 1),
        ("boom", "GDP growth in [-20%, 30%]", 1),
        ("worthless", "FX rate positive", 1),
        ("blank", "Inflation > -5%", 1),
        ("blank", "GDP growth in [-20%, 30%]", 1),
        ("blank", "No fully null rows", 1),
    }
    assert not all_passed(results) and all_passed(results.limit(0))


def test_quarantine_includes_raw_and_failing_values(spark):
    quarantined_df = failing_rows(
        panel(spark, [("a", 2000, -7.004, 1, 1, 1), ("a", 2001, None, 1, 1, 1)])
    )
    assert collect_sorted_rows(quarantined_df, "year", "bad_value", INFLATION) == [
        (2000, -7.0, -7.004),
        (2001, -7.0, None),
    ]


@pytest.mark.parametrize(
    ("gate", "loaded", "stored"),
    [
        (Gate.DROP_FAILED, True, [("good", 2001)]),
        (Gate.KEEP_LAST_GOOD, True, [("bad", 2000), ("gone", 2000), ("good", 2001)]),
        (Gate.ALL_OR_NOTHING, False, [("bad", 2000), ("gone", 2000), ("good", 2000)]),
    ],
)
def test_gate_policy_handles_invalid_entity(spark, warehouse, gate, loaded, stored):
    initial_rows = [(entity, 2000, 1, 1, 1, 1) for entity in ("good", "bad", "gone")]
    assert load_panel(panel(spark, initial_rows), None, warehouse, gate=gate).loaded
    new_df = panel(spark, [("good", 2001, 1, 1, 1, 1), ("bad", 2001, 1, 1, 0, 1)])
    result = load_panel(new_df, None, warehouse, gate=gate)
    assert result.loaded == loaded and stored_keys(warehouse) == stored
    assert collect_sorted_rows(result.rejected) == [("bad", ["FX rate positive"])]
    assert result.facts.count() == 2 and result.checks.count() == 12
    assert collect_sorted_rows(warehouse.read(RUN_LOG), "run_no", "loaded") == [
        (1, True),
        (2, loaded),
    ]


def test_table_schemas_match_before_and_after_first_load(spark, warehouse):
    empty_tables = {name: warehouse.sql(f"SELECT * FROM {name}") for name in SCHEMAS}
    load_panel(panel(spark, EDGE_ROWS), None, warehouse)
    for name, empty_df in empty_tables.items():
        loaded_df = warehouse.sql(f"SELECT * FROM {name}")
        assert (empty_df.count(), loaded_df.count(), loaded_df.dtypes) == (
            0,
            5,
            empty_df.dtypes,
        )


@pytest.mark.parametrize("last_table", SCHEMAS)
def test_interrupted_load_preserves_existing_tables_and_can_be_retried(
    spark, warehouse, last_table
):
    def interrupt_load(table_name):
        if table_name == last_table:
            raise InterruptedError

    warehouse.load(build_validated_facts(panel(spark, [("old", 2000, 1, 1, 1, 1)])))
    new_df = panel(spark, [("new", 2000, 1, 1, 1, 1)])
    with pytest.raises(InterruptedError):
        load_panel(
            new_df, None, Warehouse(spark, warehouse.root, on_written=interrupt_load)
        )
    assert (
        stored_keys(warehouse) == [("old", 2000)]
        and RUN_LOG not in warehouse.snapshot().tables
    )
    load_panel(new_df, None, warehouse)
    assert stored_keys(warehouse) == [("new", 2000)]


def test_load_logs_skipped_series_and_handles_large_cartesian_product(spark, warehouse):
    series = [
        *make_valid_series("a"),
        ("a", "C.4", [("2000", 1), ("2001Q1", 2)]),
        ("b", "C.1", [("2000", None)]),
    ]
    series += [
        ("flood", code, [("2000", 1)] * 49 + [("2000", 31)]) for code in CATALOG.codes
    ]
    fallback = [(entity, 2005, name, 3) for entity in "ab" for name in CHANGE_MEASURES]
    load_responses(
        make_inputs(spark, series, fallback=fallback), warehouse, timestamp_at_minute(5)
    )
    assert stored_keys(warehouse) == [("a", 2000), ("a", 2001), ("b", 2005)]
    assert collect_sorted_rows(warehouse.read(SKIP_LOG), "entity", "skip_reason") == [
        ("a", "malformed record"),
        ("b", "no values"),
    ]
    assert collect_sorted_rows(warehouse.read(AUDIT_LOG)) == [
        ("a", "api", 3, 6, 2, 2, 0, 2, 1, timestamp_at_minute(5)),
        ("b", "fallback", 0, 0, 1, 1, 0, 1, 1, timestamp_at_minute(5)),
        ("flood", "api", 8, 400, 50**8, 50**8, 2, 0, 1, timestamp_at_minute(5)),
    ]


def test_duplicate_year_counts_and_returns_all_row_combinations(spark, warehouse):
    series = [
        ("a", "C.1", [("2000", 1), ("2000", 2), ("2000", -4.996), ("2001", 1)]),
        ("a", "C.2", [("2000", 31), ("2000", -21), ("2001", 1)]),
        ("a", "C.3", [("2001", 0.004)]),
        ("a", "C.4", [("1999", 1)]),
    ]
    result = load_responses(make_inputs(spark, series), warehouse)
    assert collect_sorted_rows(
        result.checks.where("NOT passed"), "check_name", "violations"
    ) == [
        ("FX rate positive", 7),
        ("GDP growth in [-20%, 30%]", 6),
        ("Inflation > -5%", 2),
        ("No duplicate years", 5),
    ]
    duplicate_year_rows = [
        (2000, inflation, growth, 0) for inflation in (-5, 1, 2) for growth in (-21, 31)
    ]
    assert collect_sorted_rows(result.facts, "year", *CHANGE_MEASURES) == [
        *duplicate_year_rows,
        (2001, 1, 1, 0),
    ]
    metrics = warehouse.read(METRIC_LOG)
    assert metrics.count() == 18
    assert collect_sorted_rows(
        metrics.where("value > 0 AND metric != 'violations'"), "metric", "item", "value"
    ) == [
        ("columns", "extract", 5),
        ("columns", "transform", 12),
        ("missing", "after", 7),
        ("missing", "before", 13),
        ("records", "gdp_growth_pct", 3),
        ("records", "inflation_pct", 4),
        ("records", "official_fx_rate", 1),
        ("records", "private_credit_pct_gdp", 1),
    ]


def test_panel_load_logs_missing_counts_before_and_after_fill(spark, warehouse):
    load_responses(make_inputs(spark, make_valid_series("b")), warehouse)
    load_panel(panel(spark, EDGE_ROWS), None, warehouse)
    missing_counts = warehouse.read(METRIC_LOG).where(
        "metric = 'missing' AND run_no = 2"
    )
    assert collect_sorted_rows(missing_counts, "entity", "item", "value") == [
        ("a", "after", 0),
        ("a", "before", 4),
    ]


def test_lineage_records_fill_source_year_and_persists_for_retained_rows(
    spark, warehouse
):
    series = [
        ("a", "C.1", [("1999", 9), ("2001", 1.015)]),
        *make_valid_series("a")[1:],
        ("a", "C.4", [("2002", 1)]),
    ]
    initial_inputs = replace(
        make_inputs(spark, series),
        debt_lookup=make_df(spark, "debt_lookup", [("a", 2001, 59.996)]),
    )
    load_responses(initial_inputs, warehouse, trace=True)
    load_responses(
        make_inputs(spark, make_valid_series("b")), warehouse, gate=Gate.KEEP_LAST_GOOD
    )
    lineage = warehouse.read(LINEAGE)
    entity_lineage = lineage.where(
        f"entity = 'a' AND indicator IN ('{DEBT}', '{INFLATION}')"
    )
    assert lineage.count() == 5 * 8
    assert collect_sorted_rows(
        entity_lineage,
        "indicator",
        "year",
        "value",
        "source",
        "source_year",
        "raw_value",
        "response_id",
    ) == [
        (DEBT, 2000, None, "none", None, None, None),
        (DEBT, 2001, 60.0, "lookup", 2001, 59.996, None),
        (DEBT, 2002, None, "none", None, None, None),
        *[
            (INFLATION, year, 1.01, "api", 2001, 1.015, 0)
            for year in (2000, 2001, 2002)
        ],
    ]


def test_keep_last_good_supports_schema_evolution(spark, warehouse, capsys):
    load_responses(
        make_inputs(spark, make_valid_series("kept")),
        warehouse,
        gate=Gate.KEEP_LAST_GOOD,
    )
    extended_inputs = make_inputs(
        spark,
        [*make_valid_series("a"), ("a", "FOOD", [("2000", 3)])],
        CATALOG.extended("FOOD", "food"),
    )
    for _ in range(4):
        load_responses(extended_inputs, warehouse, gate=Gate.KEEP_LAST_GOOD)
    assert collect_sorted_rows(warehouse.table(FACTS), "entity", "food") == [
        ("a", 3),
        ("a", 3),
        ("kept", None),
        ("kept", None),
    ]
    for table in warehouse.tables().values():
        table.explain()
    assert re.findall("FileScan|Join", capsys.readouterr().out) == ["FileScan"] * 3


def test_sql_does_not_modify_session_temp_views(spark, warehouse):
    spark.range(3).cache().createTempView(FACTS)
    assert warehouse.sql(f"SELECT entity FROM {FACTS}").count() == 0
    assert (
        spark.table(FACTS).count() == 3
        and spark.catalog.isCached(FACTS)
        and not spark.catalog.tableExists(SUMMARY)
    )
    spark.catalog.dropTempView(FACTS)


def test_new_catalog_entry_adds_fact_column(spark, warehouse):
    series = [*make_valid_series("a"), ("a", "FOOD", [("2002", 1.015)])]
    load_responses(make_inputs(spark, series), warehouse)
    summary_columns = warehouse.table(SUMMARY).columns
    load_responses(
        make_inputs(spark, series, CATALOG.extended("FOOD", "food")), warehouse
    )
    assert warehouse.table(FACTS).columns[2:11] == [*MEASURES, "food"]
    assert collect_sorted_rows(warehouse.table(FACTS), "year", "food") == [
        (2000, 1.01),
        (2001, 1.01),
        (2002, 1.01),
    ]
    assert warehouse.table(SUMMARY).columns == summary_columns
    assert collect_sorted_rows(warehouse.read(AUDIT_LOG), "run_no", "loaded_rows") == [
        (1, 2),
        (2, 3),
    ]


def test_incremental_refresh_rebuilds_only_changed_entities(spark, warehouse):
    def make_revisions(*rows):
        rows = [
            (
                rev_id,
                entity,
                INFLATION,
                2000,
                value,
                timestamp_at_minute(rev_id),
                timestamp_at_minute(99),
            )
            for rev_id, entity, value in rows
        ]
        return make_df(spark, "indicator_revisions", rows)

    entities = ["broken", "late", "mended", "revised", "untouched", "withdrawn"]
    observations = make_df(
        spark,
        "observations",
        [(e, 2000, name, 1) for e in entities for name in CHANGE_MEASURES],
    )
    lookup_df = make_df(spark, "debt_lookup", [])
    incremental.run_initial_load(
        observations,
        make_revisions((5, "late", 2), (6, "mended", -9)),
        lookup_df,
        warehouse,
        timestamp_at_minute(1),
    )
    new_revisions = make_revisions(
        (4, "late", 3),
        (7, "mended", 4),
        (8, "revised", 5),
        (9, "broken", -9),
        (10, "withdrawn", None),
    )
    for run_at, expected_count in (
        (timestamp_at_minute(2), 4),
        (timestamp_at_minute(3), 0),
    ):
        assert (
            incremental.apply_revisions(
                new_revisions, lookup_df, warehouse, run_at
            ).facts.count()
            == expected_count
        )
        assert len(stored_keys(warehouse)) == 4
        assert collect_sorted_rows(
            warehouse.table(FACTS), "entity", INFLATION, "loaded_at"
        ) == [
            ("late", 2, "2025-01-01 00:01:00"),
            ("mended", 4, "2025-01-01 00:02:00"),
            ("revised", 5, "2025-01-01 00:02:00"),
            ("untouched", 1, "2025-01-01 00:01:00"),
        ]


def test_late_revision_does_not_restore_deleted_cell(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace(
        cells.CELLS,
        cells.build_extracted_cells(
            make_df(spark, "observations", [("a", 2000, "x", 1)])
        ),
    )
    tombstone = (2, "a", "x", 2000, math.nan, timestamp_at_minute(2))
    late_row = (3, "a", "x", 2000, 5, timestamp_at_minute(1))
    other_row = (4, "b", "x", 1, 7, timestamp_at_minute(0))
    for batch in ([tombstone], [late_row, other_row], [late_row, other_row, other_row]):
        cells.merge_batch(store, make_df(spark, "indicator_revisions", batch))
    assert collect_sorted_rows(
        cells.current_cells(store), "entity", "value", "revision_id"
    ) == [("b", 7, 4)]


def test_database_publish_retries_write_that_duplicated_rows(spark, monkeypatch):
    original_write, attempts = Database._write, []

    def write_duplicates_on_first_attempt(self, name, df):
        attempts.append(name)
        original_write(self, name, df.union(df) if attempts.count(name) == 1 else df)

    monkeypatch.setattr(Database, "_write", write_duplicates_on_first_attempt)
    database = Database.of_session(spark)
    tables = build_warehouse_tables(build_validated_facts(panel(spark, EDGE_ROWS)))
    database.publish(tables)
    assert all(
        collect_sorted_rows(database.read(spark, name)) == collect_sorted_rows(df)
        for name, df in tables.items()
    )


def test_failed_database_publish_preserves_existing_tables(spark):
    database = Database.of_session(spark)
    tables = build_warehouse_tables(build_validated_facts(panel(spark, EDGE_ROWS)))
    database.publish(tables)
    failing_df = tables[SUMMARY].selectExpr(
        "entity", "year", "int(raise_error('stopped by the test')) AS x"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        database.publish({FACTS: tables[FACTS].limit(1), SUMMARY: failing_df})
    assert all(
        collect_sorted_rows(database.read(spark, name)) == collect_sorted_rows(df)
        for name, df in tables.items()
    )
    assert (
        spark.read.jdbc(database.url, "sys.systables").where("tabletype = 'T'").count()
        == 3
    )
