"""Test the reports and feeds against hand-calculated results for a small panel."""

import json

import pytest

from macropanel.panel import DEBT, MEASURES
from macropanel.plans.load import build_loaded_facts
from macropanel.reports import feeds, queries, standard
from macropanel.storage.addresses import publish
from macropanel.storage.warehouse import SCHEMAS, Warehouse
from tests.support import collect_sorted_rows, write_tables

# entity, year, inflation, growth, exchange rate, credit, debt
PANEL = [
    ("007", 2008, 5.0, 2.97, 1.0, 15.0, 59.99),
    ("007", 2009, 20.0, 2.98, 1.05, 15.01, 60.0),
    ("007", 2010, 20.01, -2.97, 2.0, 20.0, 89.99),
    ("007", 2019, 25.0, -2.98, 2.3, 20.01, 90.0),
    ("007", 2020, None, 2.98, None, None, 90.01),
    ("007", 2023, 10.0, -2.98, 1.15, 3.0, 60.09),
    *[("long", 2000 + n, float(n), 1.0, 1.0, None, None) for n in range(16)],
    ("rejected", 2000, 99.0, 30.01, 1.0, 1.0, 1.0),
]
SUSTAINABLE = "Sustainable (<60%)"
WARNING = "Warning (60-90%)"
DISTRESS = "Distress (>90%)"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    columns = ("row_id", "entity", "year", *MEASURES)
    rows = [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(PANEL)]
    return write_tables(tmp_path_factory.mktemp("panel"), annual_panel=rows)


@pytest.fixture
def answer(spark, folder):
    def collect_entity_rows(query, *columns, entity="007"):
        return sorted(
            collect_sorted_rows(
                query(spark, folder).where(f"entity = '{entity}'").drop("entity"),
                *columns,
            )
        )

    return collect_entity_rows


def test_macro_summary(answer):
    assert answer(queries.report_macro_summary) == [
        (2008, 6, 5.0, 2.97, 1.0, 59.99, "Low (<5%)", SUSTAINABLE),
        (2009, 5, 20.0, 2.98, 1.05, 60.0, "High (10-20%)", WARNING),
        (2010, 4, 20.01, -2.97, 2.0, 89.99, "Very High (>20%)", WARNING),
        (2019, 3, 25.0, -2.98, 2.3, 90.0, "Very High (>20%)", DISTRESS),
        (2020, 2, 25.0, 2.98, 2.3, 90.01, "Very High (>20%)", DISTRESS),
        (2023, 1, 10.0, -2.98, 1.15, 60.09, "Moderate (5-10%)", WARNING),
    ]
    assert answer(queries.report_macro_summary, entity="rejected") == []


def test_decade_averages_round_ties_away_from_zero(answer):
    assert answer(queries.report_decade_averages) == [
        ("2000s", 12.5, 2.98, 1.03, 60.0),
        ("2010s", 22.51, -2.98, 2.15, 90.0),
        ("2020s", 17.5, 0.0, 1.73, 75.1),
    ]
    null_debt_rows = answer(queries.report_decade_averages, entity="long")
    assert null_debt_rows == [("2000s", 4.5, 1, 1, None), ("2010s", 12.5, 1, 1, None)]


def test_high_inflation_is_strictly_above_20_and_includes_filled_years(answer):
    assert answer(
        queries.report_high_inflation, "row_no", "year", "real_gdp_approx"
    ) == [
        (1, 2019, -27.98),
        (2, 2020, -22.02),
        (3, 2010, -22.98),
    ]


def test_recent_changes_span_missing_years_and_are_computed_before_limit(answer):
    assert answer(
        queries.report_recent_changes,
        "row_no",
        "inflation_change",
        "gdp_change",
        "fx_change",
    ) == [
        (1, -15.0, -5.96, -1.15),
        (2, 0.0, 5.96, 0.0),
        (3, 4.99, -0.01, 0.3),
        (4, 0.01, -5.95, 0.95),
        (5, 15.0, 0.01, 0.05),
        (6, None, None, None),
    ]
    latest_ten = answer(
        queries.report_recent_changes, "year", "inflation_change", entity="long"
    )
    assert latest_ten == [(year, 1.0) for year in range(2006, 2016)]


def test_debt_breakdown(answer):
    assert answer(queries.report_debt_breakdown) == [
        (DISTRESS, 2, 2, 0.0, 25.0),
        (SUSTAINABLE, 3, 1, 2.97, 5.0),
        (WARNING, 1, 3, -0.99, 16.67),
    ]
    assert answer(queries.report_debt_breakdown, entity="long") == [
        ("Unknown", 1, 16, 1.0, 7.5)
    ]


def test_fx_regime_boundary_values(answer):
    assert answer(
        queries.report_fx_regime, "year", "fx_yoy_change_pct", "fx_regime"
    ) == [
        (2009, 5.0, "Stable/Mild"),
        (2010, 90.48, "Sharp Depreciation"),
        (2019, 15.0, "Moderate Depreciation"),
        (2020, 0.0, "Stable/Mild"),
        (2023, -50.0, "Appreciation"),
    ]


def test_growth_extremes_break_ties_by_earliest_year(answer):
    years = [
        year
        for _, _, year in answer(
            queries.report_growth_extremes, "category", "row_no", "year"
        )
    ]
    assert (years[:5], years[5:]) == (
        [2019, 2023, 2010, 2008, 2009],
        [2009, 2020, 2008, 2010, 2019],
    )


def test_credit_depth_boundary_values(answer):
    assert answer(queries.report_credit_depth) == [
        (2008, 15.0, None, "Shallow"),
        (2009, 15.01, 0.01, "Moderate"),
        (2010, 20.0, 4.99, "Moderate"),
        (2019, 20.01, 0.01, "Deep"),
        (2020, 20.01, 0.0, "Deep"),
        (2023, 3.0, -17.01, "Shallow"),
    ]
    assert {row[1:] for row in answer(queries.report_credit_depth, entity="long")} == {
        (None, None, "Shallow")
    }


def test_debt_alerts_use_inclusive_upper_bounds_unlike_debt_classes(answer):
    alerts = [
        alert
        for _, alert in answer(queries.dashboard_debt_alerts, "year", "debt_alert")
    ]
    assert alerts == ["green", "green", "amber", "amber", "red", "amber"]


def test_feeds_keep_nulls_and_the_latest_15_changes(answer):
    assert answer(queries.feed_full_columns, "year", "fx_yoy_change_pct") == [
        ([2008, 2009, 2010, 2019, 2020, 2023], [None, 5.0, 90.48, 15.0, 0.0, -50.0])
    ]
    summary = answer(
        queries.feed_summary_records,
        "row_no",
        "year",
        DEBT,
        "has_debt_field",
        entity="long",
    )
    assert summary == [(n + 1, 2000 + n, None, True) for n in range(16)]
    changes = answer(
        queries.feed_changes_records,
        "row_no",
        "year",
        "inflation_pct_yoy",
        entity="long",
    )
    assert changes == [(n, 2016 - n, 1.0) for n in range(1, 16)]


def test_republishing_leaves_only_current_rows_in_each_output_path(
    spark, folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for condition in ("true", "year = 2019"):
        warehouse.load(build_loaded_facts(spark, folder).where(condition))
        standard.publish_pack(warehouse, f"{tmp_path}/reports")
        feeds.publish_current(warehouse, f"{tmp_path}/current")
    report_paths = [f"reports/{name}" for name in standard.REPORTS]
    for path in report_paths + [
        f"current/{name}" for name in (*SCHEMAS, *feeds.FEED_FOLDERS.values())
    ]:
        reader = spark.read.format("json" if "feed" in path else "parquet")
        published = reader.load(f"{tmp_path}/{path}", recursiveFileLookup=True)
        assert collect_sorted_rows(published, "entity") == [("007",)] * (
            2 if path.endswith("extremes") else 1
        )


def test_publish_preserves_output_on_failure_and_rejects_unmanaged_directories(
    spark, tmp_path
):
    def fail_write(path):
        raise InterruptedError

    feeds.write_feed(spark.range(1).coalesce(1), f"{tmp_path}/feed")
    with pytest.raises(InterruptedError):
        publish(
            spark,
            {
                f"{tmp_path}/feed": spark.range(5).write.json,
                f"{tmp_path}/other": fail_write,
            },
        )
    with pytest.raises(FileExistsError):
        feeds.write_feed(spark.range(5), str(tmp_path))
    assert [json.loads(path.read_text()) for path in tmp_path.glob("feed/*.json")] == [
        {"id": 0}
    ]
