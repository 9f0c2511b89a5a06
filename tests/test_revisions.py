"""Tests for vintage and streaming queries, using small feeds with hand-computed expected results."""

import math
from datetime import date

import pytest

from macropanel.panel import DEBT, FX_RATE, GROWTH, INFLATION
from macropanel.revisions import queries as vintages
from macropanel.streaming import queries as streams
from tests.support import (
    body,
    timestamp_at_minute,
    make_response,
    collect_sorted_rows,
    write_tables,
)

DAY = 24 * 60


def make_revision(
    revision_id, value, minute, indicator=INFLATION, entity="a", year=2000, delay=0
):
    return (
        revision_id,
        entity,
        indicator,
        year,
        value,
        timestamp_at_minute(minute),
        timestamp_at_minute(minute + delay),
    )


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on a feed in which every row is delivered twice."""

    def run_query(query, feed, *columns, **tables):
        return collect_sorted_rows(
            query(
                spark, write_tables(tmp_path, indicator_revisions=feed * 2, **tables)
            ),
            *columns
        )

    return run_query


def test_history_merges_unchanged_values_and_keeps_zero_length_versions(answer):
    feed = [
        make_revision(1, 1, 0),
        make_revision(2, 1, 1),
        make_revision(3, 2, 2),
        make_revision(4, None, 2),
        make_revision(5, math.nan, 3),
    ]
    assert answer(
        vintages.revision_history,
        feed,
        "revision_id",
        "value",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (1, 1, timestamp_at_minute(0), timestamp_at_minute(2), False),
        (3, 2, timestamp_at_minute(2), timestamp_at_minute(2), False),
        (4, None, timestamp_at_minute(2), None, True),
    ]


def test_as_of_panel_excludes_revision_received_at_midnight_cutoff(answer):
    feed = [
        make_revision(1, 1.234, 0),
        make_revision(2, 2, 1, delay=90 * DAY - 1),
        make_revision(3, None, 200 * DAY),
    ]
    as_of_rows = answer(vintages.panel_as_of_dates, feed, "as_of", INFLATION)
    assert as_of_rows == [(date(2025, 4, 1), 1.234), (date(2025, 7, 1), 2)]


def test_revision_size_stats_compare_first_and_last_values(answer):
    values = {"up": [1, 9, 2, None], "down": [5, 2], "same": [4, 4], "once": [7]}
    entity_values = [(entity, value) for entity in values for value in values[entity]]
    feed = [
        make_revision(i, value, i, entity=entity)
        for i, (entity, value) in enumerate(entity_values)
    ]
    assert answer(vintages.revision_size_stats, feed) == [
        (INFLATION, 2000, 4, 8, 3, 1, 1, 4 / 3, 3)
    ]


def test_growth_joins_inflation_with_same_timestamp_regardless_of_revision_id(answer):
    feed = [make_revision(i, 3.004, i, GROWTH) for i in (1, 2, 3)]
    feed += [make_revision(9, 1.006, 2), make_revision(0, None, 3)]
    matched = answer(
        vintages.real_growth_as_published,
        feed,
        "revision_id",
        "inflation_revision_id",
        "real_gdp_proxy",
    )
    assert matched == [(1, None, None), (2, 9, 1.99), (3, 0, None)]


def test_current_value_uses_latest_published_revision(answer):
    feed = [make_revision(1, 1.234, 5), make_revision(2, 2, 4, delay=DAY)]
    feed += [
        make_revision(3, 3, 0, year=2001),
        make_revision(4, math.nan, 0, year=2001),
    ]
    assert answer(
        streams.stream_current_values, feed, "year", "value", "revision_id"
    ) == [(2000, 1.234, 1)]


def test_gap_of_exactly_30_minutes_extends_session(answer):
    feed = [
        make_revision(i, 1, minute, year=2000 + i)
        for i, minute in enumerate([29, 59, 89, 119 + 1 / 60])
    ]
    assert answer(streams.stream_release_sessions, feed) == [
        ("a", timestamp_at_minute(29), timestamp_at_minute(89), 3, 2000, 2002),
        (
            "a",
            timestamp_at_minute(119 + 1 / 60),
            timestamp_at_minute(119 + 1 / 60),
            1,
            2003,
            2003,
        ),
    ]


def test_band_change_alerts_use_rounded_debt(answer):
    feed = [
        make_revision(i, value, i, DEBT)
        for i, value in enumerate([59.994, 59.996, 89.99, 90, None])
    ]
    assert answer(
        streams.stream_band_change_alerts, feed, "revision_id", "from_label", "to_label"
    ) == [
        (1, "Sustainable (<60%)", "Warning (60-90%)"),
        (3, "Warning (60-90%)", "Distress (>90%)"),
        (4, "Distress (>90%)", "Unknown"),
    ]


def test_days_end_at_midnight_utc_and_exactly_24_hours_is_not_late(answer):
    feed = [
        make_revision(1, None, 0, delay=DAY),
        make_revision(2, 1, DAY - 1, delay=DAY + 1),
        make_revision(3, 1, DAY),
    ]
    feed += [
        make_revision(4, 1, 0, entity="no region"),
        make_revision(5, 1, 0, entity="unregistered"),
    ]
    entities = [{"entity": "a", "region_name": "North"}, {"entity": "no region"}]
    assert answer(streams.stream_daily_activity, feed, entities=entities) == [
        (date(2025, 1, 1), "North", 2, 1, 1, 1),
        (date(2025, 1, 1), "unknown", 2, 0, 0, 2),
        (date(2025, 1, 2), "North", 1, 0, 0, 1),
    ]


def test_quality_routing_applies_first_matching_rule(answer):
    feed = [
        make_revision(1, None, 0, "Inflation_Pct", year=1999),
        make_revision(2, None, 0, year=2024),
        make_revision(3, math.nan, 0),
    ]
    feed += [
        make_revision(4, -4.996, 0),
        make_revision(5, 30.004, 0, GROWTH),
        make_revision(6, 0.004, 0, FX_RATE),
    ]
    assert answer(
        streams.stream_quality_routing, feed, "revision_id", "outcome", "accepted"
    ) == [
        (1, "unknown_indicator", False),
        (2, "outside_window", False),
        (3, "withdrawal", True),
        (4, "out_of_range", False),
        (5, "ok", True),
        (6, "out_of_range", False),
    ]


def test_yearly_changes_exclude_withdrawn_year(answer):
    feed = [
        make_revision(1, 1, 0),
        make_revision(2, 9, 0, year=2001),
        make_revision(3, None, 1, year=2001),
    ]
    feed += [
        make_revision(4, 3.5, 0, year=2002),
        make_revision(5, 2, 0, GROWTH, year=2002),
    ]
    assert answer(streams.stream_refresh_yearly_changes, feed) == [
        ("a", 2000, 1, 2, None, None, None, None),
        ("a", 2002, 3.5, 2, None, 2.5, 0, None),
    ]


def test_seven_day_fetch_health_window_has_exclusive_end(answer):
    rows = [make_response(1, "a", "C.1", None, at=0, elapsed_ms=10)]
    rows.append(make_response(2, "a", "C.1", None, at=7 * DAY - 1, error="timeout"))
    rows.append(make_response(3, "a", "C.1", None, at=7 * DAY, elapsed_ms=99))
    windows = {
        start: metrics
        for start, _, *metrics in answer(
            streams.stream_fetch_health, [], api_responses=rows
        )
    }
    assert len(windows) == 14 and (
        windows[timestamp_at_minute(0)],
        windows[timestamp_at_minute(DAY)],
    ) == ([2, 1, 10, 10], [2, 1, 99, 99])


def test_empty_page_overwrites_values_but_malformed_page_does_not(answer):
    pages = [
        ("a", body({2000: 1.234})),
        ("a", "["),
        ("b", body({2000: 1})),
        ("b", body({})),
    ]
    rows = [
        make_response(i, entity, "C.1", payload)
        for i, (entity, payload) in enumerate(pages)
    ]
    assert answer(streams.stream_ingest_responses, [], api_responses=rows) == [
        ("a", INFLATION, 1, 2000, 1.234, 0)
    ]
