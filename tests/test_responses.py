"""Test parsing, landing, archiving and source health checks using handcrafted API responses."""

import json
from datetime import timedelta

import pytest

from macropanel.plans.load import LoadInputs, load_responses
from macropanel.sources import queries
from macropanel.sources.archive import archive_superseded
from macropanel.sources.envelope import parse_responses
from macropanel.sources.landing import land_responses, read_landed
from macropanel.storage.files import Location
from macropanel.storage.warehouse import FACTS, Warehouse
from tests.support import (
    CATALOG,
    body,
    make_df,
    timestamp_at_minute,
    make_response,
    collect_sorted_rows,
    write_tables,
)

RECORD = '"date":"2001","value":1.5'
UNUSUAL_BODIES = [
    '[{"pages":1,"pages":2},[{"entity":{"id":"a","id":"a"},' + RECORD + "}]]",
    '[{"pages":2},[{"note":"' + "x" * 21_000_000 + '",' + RECORD + "}]]",
    '[{"pages":2},[{"deep":' + "[" * 20_000 + "]" * 20_000 + "," + RECORD + "}]]",
]


def test_valid_edge_case_bodies_are_landed_parsed_and_loaded(spark, tmp_path):
    rows = [
        make_response(i, "a", CATALOG.codes[i], payload)
        for i, payload in enumerate(UNUSUAL_BODIES)
    ]
    land_responses(make_df(spark, "api_responses", rows), str(tmp_path / "landing"))
    landed = read_landed(spark.read, str(tmp_path / "landing"))
    assert (
        collect_sorted_rows(parse_responses(landed), "status", "pages_announced")
        == [("ok", 2)] * 3
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    empty_df = make_df(spark, "fallback_series", [])
    load_responses(
        LoadInputs(landed, CATALOG, empty_df, empty_df.drop("indicator")), warehouse
    )
    assert collect_sorted_rows(
        warehouse.table(FACTS), "year", *CATALOG.measures[:3]
    ) == [(2001, 1.5, 1.5, 1.5)]


@pytest.mark.parametrize(
    "header", ["{}", '{"page":1,"page":1}'], ids=["first parser", "second parser"]
)
def test_both_parsers_classify_responses_consistently(spark, header):
    # Each key is the part of the body after the header; most are deliberately malformed.
    cases = {
        ',[{"date":"2001","value":1},{"date":2002,"value":-2e3},{"date":"x","value":null},{},null,7,[]]] \n': (
            "ok",
            2,
        ),
        r',[{"note":"\"]}{[\\","more":{"value":[2]},' + RECORD + "}]]": ("ok", 1),
        "]": ("empty", 0),
        ",null]": ("empty", 0),
        ",{" + RECORD + "}]": ("empty", 0),
        ",[[{" + RECORD + "}]]]": ("empty", 0),
        "," + json.dumps("[{" + RECORD + "}]") + "]": ("empty", 0),
        ",[" + json.dumps("{" + RECORD + "}") + "]]": ("empty", 0),
        ',[{"date":2001.0,"value":1}]]': ("error", 0),
        ',[{"value":1}]]': ("error", 0),
        ',[{"date":"2001","value":"1"}]]': ("error", 0),
        ',[{"date":"2001","value":""}]]': ("error", 0),
        ',[{"date":"2001","value":"NaN"}]]': ("error", 0),
        ',[{"date":"2001","value":NaN}]]': ("error", 0),
        ',[{"date":"2001","value":[1]}]]': ("error", 0),
        ",[{'date':'2001','value':1}]]": ("error", 0),
        ',[{"deep":[[[1,]]],' + RECORD + "}]]": ("error", 0),
        ",[{" + RECORD + "}]": ("error", 0),
        ",[{" + RECORD + "}]] junk": ("error", 0),
        ",[{" + RECORD + "}]]}": ("error", 0),
        ",[{" + RECORD + "}]]]": ("error", 0),
        ",[{" + RECORD + '}]],"more":1': ("error", 0),
    }
    rows = [
        make_response(i, "a", "C.1", f"[{header}{suffix}")
        for i, suffix in enumerate(cases)
    ]
    parsed = sorted(parse_responses(make_df(spark, "api_responses", rows)).collect())
    assert {
        suffix: (row.status, len(row["values"])) for suffix, row in zip(cases, parsed)
    } == cases


@pytest.mark.parametrize("renames_before_the_stop", [0, 2, 5, 8, 1000])
def test_interrupted_archiving_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, renames_before_the_stop
):
    landing = str(tmp_path / "landing zone")
    archive = str(tmp_path / "archive")
    rows = [
        *[make_response(i, "007", "é *%2F ", body({2000: i})) for i in (1, 2)],
        *[make_response(i, "007", "é *%2F ", None, error="timeout") for i in (3, 4)],
        *[make_response(i, "b", "", "<html>", at=0) for i in (5, 6)],
        make_response(7, "b", "alone", body({})),
    ]
    land_responses(make_df(spark, "api_responses", rows), landing)
    original_move = Location.move_to
    allowed_moves = iter(range(renames_before_the_stop))
    with monkeypatch.context() as patch:
        patch.setattr(
            Location,
            "move_to",
            lambda self, target: (next(allowed_moves), original_move(self, target)),
        )
        try:
            archive_superseded(spark, landing, archive)
        except StopIteration:
            assert set(
                collect_sorted_rows(read_landed(spark.read, landing), "response_id")
            ) >= {(2,), (4,), (6,), (7,)}
    archive_superseded(spark, landing, archive)
    for folder, expected_ids in ((landing, (2, 4, 6, 7)), (archive, (1, 3, 5))):
        assert collect_sorted_rows(read_landed(spark.read, folder), *rows[0]) == [
            tuple(rows[n - 1].values()) for n in expected_ids
        ]


def test_completeness_counts_only_latest_usable_response_per_page(spark, tmp_path):
    rows = [
        make_response(1, "whole", "C.1", body({2000: 1, 2001: None}, pages=2, total=3)),
        make_response(2, "whole", "C.1", body({2002: 1}, pages=2, total=3), page=2),
        make_response(3, "short", "C.1", body({2000: 1}, pages=2, total=2)),
        make_response(4, "short", "C.1", body({2001: 1}, pages=2, total=2), page=2),
        make_response(
            5,
            "short",
            "C.1",
            body({2001: 1}, pages=2, total=2),
            page=2,
            http_status=400,
        ),
        make_response(6, "silent", "C.1", body({2000: 1})),
    ]
    assert collect_sorted_rows(
        queries.check_page_completeness(
            spark, write_tables(tmp_path, api_responses=rows)
        )
    ) == [
        ("short", "C.1", 2, 1, 2, 1, False),
        ("silent", "C.1", None, 1, None, 1, False),
        ("whole", "C.1", 2, 2, 3, 3, True),
    ]


def test_series_is_stale_only_after_more_than_180_days(spark, tmp_path):
    latest_fetch_minute = timedelta(days=180) // timedelta(minutes=1) + 1
    rows = [make_response(i, "a", f"C.{i}", body({}), at=1) for i in range(4, 9)]
    rows += [
        make_response(2, "a", "C.2", "[", at=0),
        make_response(3, "a", "C.3", body({2000: 1}), at=0),
    ]
    rows += [make_response(9, "unregistered", "other", None, at=latest_fetch_minute)]
    folder = write_tables(tmp_path, api_responses=rows, entities=[("a",)])
    assert collect_sorted_rows(queries.plan_refetch_requests(spark, folder)) == [
        ("a", "C.1", "never", None),
        ("a", "C.2", "failed", timestamp_at_minute(0)),
        ("a", "C.3", "stale", timestamp_at_minute(0)),
    ]


def test_outage_ends_even_if_response_body_is_unparseable(spark, tmp_path):
    rows = [
        make_response(1, "a", "C.1", None, http_status=400),
        make_response(2, "a", "c.1", None, http_status=None, error="timeout"),
        make_response(3, "a", "C.1", None, http_status=503),
        make_response(4, "a", "C.1", "<html>", http_status=None, at=3),
        make_response(5, "a", "C.2", body({}), http_status=429),
    ]
    assert collect_sorted_rows(
        queries.fetch_outage_spells(spark, write_tables(tmp_path, api_responses=rows))
    ) == [
        (
            1,
            "a",
            timestamp_at_minute(1),
            timestamp_at_minute(3),
            3,
            2,
            timestamp_at_minute(3),
        ),
        (5, "a", timestamp_at_minute(5), timestamp_at_minute(5), 1, 1, None),
    ]


def test_refetch_diff_skips_unusable_responses(spark, tmp_path):
    versions = [body({2000: 9}), body({2000: 1, 2001: 2, 2002: 3}), "["]
    versions.append(body({2000: 1.0, 2001: 2.5, 2002: None, 1900: 4}))
    rows = [make_response(i, "a", "C.1", payload) for i, payload in enumerate(versions)]
    rows.append(make_response(9, "lone", "C.1", body({2000: 1})))
    assert collect_sorted_rows(
        queries.diff_refetched_values(spark, write_tables(tmp_path, api_responses=rows))
    ) == [
        ("a", "inflation_pct", 1, 1900, "added", None, 4),
        ("a", "inflation_pct", 1, 2001, "changed", 2, 2.5),
        ("a", "inflation_pct", 1, 2002, "removed", 3, None),
    ]
