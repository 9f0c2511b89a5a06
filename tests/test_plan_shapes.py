"""Test physical plan properties that affect scalability. Auto-broadcast joins are disabled to simulate large tables."""

import re

import pytest

from macropanel.cli import discover_queries

# Maximum shuffles allowed in each query's plan, including those for small lookup tables and final aggregations.
MAX_SHUFFLES = {
    "classify_responses": 1,
    "diff_refetched_values": 2,
    "pivot_indicators": 1,
    "series_changes": 1,
    "rolling_five_year_stats": 1,
    "interpolate_gaps": 1,
    "inflation_episodes": 1,
    "robust_outliers": 1,
    "panel_as_of_dates": 1,
    "real_growth_as_published": 1,
    "fetch_outage_spells": 1,
    "validate_fact_table": 1,
    "transform_fact_table": 2,
    "top_k_entities_per_year": 2,
    "report_fx_regime": 1,
    "report_growth_extremes": 1,
    "report_recent_changes": 1,
    "credit_trend_gap": 2,
    "report_decade_averages": 2,
    "report_debt_breakdown": 2,
    "stress_watchlist": 2,
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name, where="true"):
        discover_queries()[name](spark, small_dir).where(where).explain()
        return capsys.readouterr().out

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize(("name", "most"), MAX_SHUFFLES.items())
def test_plans_stay_in_the_jvm_and_within_shuffle_limit(plan_of, name, most):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) <= most
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|CartesianProduct|NestedLoop", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = re.findall(
        "FileScan.*", plan_of("report_fx_regime", where="entity = 'x'")
    )
    assert "GreaterThanOrEqual(year,2000)" in scan and "EqualTo(entity,x)" in scan
    assert "unemployment_pct" not in scan and "row_id" not in scan


@pytest.mark.parametrize(
    "name", ["flatten_responses", "diff_refetched_values", "check_page_completeness"]
)
def test_response_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_k_entities_per_year"))


@pytest.mark.parametrize(
    ("name", "column"),
    [("fetch_outage_spells", "body"), ("revision_size_stats", "note")],
)
def test_unused_text_columns_are_pruned(plan_of, name, column):
    assert column not in plan_of(name)
