"""Compare every query that has an exact result with its reference SQL, on both clean and dirty input tables."""

import pytest

from macropanel.analytics import queries as analytics
from macropanel.analytics import sql as analytics_sql
from macropanel.operators import queries as operators
from macropanel.operators import sql as operators_sql
from macropanel.plans import queries as plans
from macropanel.plans import sql as plans_sql
from macropanel.reports import queries as reports
from macropanel.reports import sql as reports_sql
from macropanel.revisions import queries as revisions
from macropanel.revisions import sql as revisions_sql
from macropanel.sources import queries as sources
from macropanel.sources import sql as sources_sql
from macropanel.streaming import queries as streaming
from macropanel.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

CASES = [
    (sources.scan_landed_responses, sources_sql.LANDED_RESPONSES),
    (sources.classify_responses, sources_sql.RESPONSE_STATUSES),
    (sources.flatten_responses, sources_sql.RESPONSE_VALUES),
    (sources.check_page_completeness, sources_sql.PAGE_COMPLETENESS),
    (sources.plan_refetch_requests, sources_sql.REFETCH_PLAN),
    (sources.fetch_outage_spells, sources_sql.OUTAGE_PERIODS),
    (sources.diff_refetched_values, sources_sql.REFETCH_DIFFERENCES),
    (operators.fallback_when_no_data, operators_sql.OBSERVATIONS_WITH_FALLBACK),
    (operators.align_series_outer, operators_sql.ALIGNED_SERIES),
    (operators.pivot_indicators, operators_sql.PIVOTED_INDICATORS),
    (operators.fill_gaps_with_origin, operators_sql.FILLED_CELLS),
    (operators.fill_forward, operators_sql.FORWARD_FILLED_PANEL),
    (operators.profile_missing_cells, operators_sql.MISSING_CELLS),
    (operators.series_changes, operators_sql.SERIES_CHANGES),
    (operators.check_raw_observations, operators_sql.RAW_DATA_ISSUES),
    (plans.extract_wide_panel, plans_sql.WIDE_PANEL),
    (plans.extract_skipped_series, plans_sql.SKIPPED_SERIES),
    (plans.transform_fact_table, plans_sql.FACT_ROWS),
    (plans.latest_periods, plans_sql.LATEST_PERIODS),
    (plans.validate_fact_table, plans_sql.CHECK_RESULTS),
    (plans.quarantine_bad_rows, plans_sql.QUARANTINED_ROWS),
    (plans.load_warehouse_tables, plans_sql.SUMMARY_WITH_CHANGES),
    (plans.load_relational_database, plans_sql.YEARLY_CHANGES),
    (plans.warehouse_sql_views, plans_sql.TABLE_OVERVIEW),
    (plans.etl_full_run, plans_sql.FULL_RUN_FACTS),
    (plans.etl_run_audit, plans_sql.RUN_AUDIT),
    (plans.etl_run_metrics, plans_sql.RUN_METRICS),
    (plans.etl_trace_figures, plans_sql.FIGURE_LINEAGE),
    (plans.etl_publish_current, plans_sql.PUBLISHED_FIGURES),
    (plans.etl_archive_responses, plans_sql.RESPONSE_LOCATIONS),
    (plans.etl_all_or_nothing_gate, plans_sql.GATED_RUNS),
    (plans.etl_refresh_keep_last_good, plans_sql.LAST_GOOD_SUMMARY),
    (plans.etl_restart_after_stop, plans_sql.TABLE_RECONCILIATION),
    (plans.etl_restated_figures, plans_sql.RESTATED_FIGURES),
    (plans.etl_incremental_refresh, plans_sql.REVISED_FACTS),
    (reports.report_macro_summary, reports_sql.MACRO_SUMMARY),
    (reports.report_decade_averages, reports_sql.DECADE_AVERAGES),
    (reports.report_high_inflation, reports_sql.HIGH_INFLATION),
    (reports.report_recent_changes, reports_sql.RECENT_CHANGES),
    (reports.report_debt_breakdown, reports_sql.DEBT_BREAKDOWN),
    (reports.report_fx_regime, reports_sql.FX_REGIMES),
    (reports.report_growth_extremes, reports_sql.GROWTH_EXTREMES),
    (reports.report_credit_depth, reports_sql.CREDIT_DEPTH),
    (reports.report_pack_publish, reports_sql.PACK_MANIFEST),
    (reports.dashboard_debt_alerts, reports_sql.CHART_SERIES),
    (reports.feed_full_columns, reports_sql.FULL_COLUMNS),
    (reports.feed_summary_records, reports_sql.SUMMARY_RECORDS),
    (reports.feed_changes_records, reports_sql.CHANGE_RECORDS),
    (analytics.series_coverage, analytics_sql.SERIES_COVERAGE),
    (analytics.inflation_episodes, analytics_sql.INFLATION_EPISODES),
    (analytics.rolling_five_year_stats, analytics_sql.ROLLING_STATS),
    (analytics.interpolate_gaps, analytics_sql.INTERPOLATED_SERIES),
    (analytics.robust_outliers, analytics_sql.OUTLIERS),
    (analytics.reconcile_fallback_values, analytics_sql.FALLBACK_RECONCILIATION),
    (analytics.top_k_entities_per_year, analytics_sql.LEAGUE_TABLE),
    (analytics.regional_rollup, analytics_sql.REGIONAL_ROLLUP),
    (analytics.peer_percentile_ranks, analytics_sql.PEER_RANKS),
    (analytics.indicator_correlation_matrix, analytics_sql.CORRELATION_MATRIX),
    (analytics.debt_band_transitions, analytics_sql.DEBT_TRANSITIONS),
    (analytics.band_shares_by_year, analytics_sql.BAND_SHARES),
    (analytics.fx_inflation_correlation, analytics_sql.FX_INFLATION_CORRELATION),
    (analytics.depreciation_event_study, analytics_sql.DEPRECIATION_EVENT_STUDY),
    (analytics.stress_watchlist, analytics_sql.STRESS_WATCHLIST),
    (analytics.compound_price_index, analytics_sql.COMPOUND_INDEXES),
    (analytics.hierarchy_rollup, analytics_sql.HIERARCHY_ROLLUP),
    (analytics.copied_series_groups, analytics_sql.COPY_GROUPS),
    (revisions.merge_revisions, revisions_sql.MERGED_CELLS),
    (revisions.revision_history, revisions_sql.VERSIONS),
    (revisions.panel_as_of_dates, revisions_sql.PANEL_AS_OF),
    (revisions.revision_size_stats, revisions_sql.REVISION_SIZES),
    (revisions.real_growth_as_published, revisions_sql.REAL_GROWTH_RELEASES),
    (streaming.stream_ingest_responses, streaming_sql.INGESTED_VALUES),
    (streaming.stream_fetch_health, streaming_sql.FETCH_HEALTH),
    (streaming.stream_current_values, streaming_sql.CURRENT_VALUES),
    (streaming.stream_quality_routing, streaming_sql.ROUTED_REVISIONS),
    (streaming.stream_daily_activity, streaming_sql.DAILY_ACTIVITY),
    (streaming.stream_band_change_alerts, streaming_sql.BAND_CHANGE_ALERTS),
    (streaming.stream_release_sessions, streaming_sql.RELEASE_SESSIONS),
    (streaming.stream_refresh_yearly_changes, streaming_sql.REVISED_YEARLY_CHANGES),
]
LOADS_IN_RESULT = {plans.etl_incremental_refresh: 2}

parametrize_cases = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_cases
def test_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    assert_matches_sql(
        query(spark, data_dir), sql, data_dir, loads=LOADS_IN_RESULT.get(query, 1)
    )


@parametrize_cases
def test_matches_sql_on_dirty_tables_with_split_groups(
    spark, hostile_dir, tiny_groups, query, sql
):
    assert_matches_sql(
        query(spark, hostile_dir), sql, hostile_dir, loads=LOADS_IN_RESULT.get(query, 1)
    )


@parametrize_cases
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir, may_be_empty=True)
