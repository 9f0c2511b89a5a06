"""Tests for the HTTP client and response parser. URLs and bodies are fake, and no network connections are opened."""

import io
import json
import time
from urllib.error import HTTPError

import pytest

from macropanel.panel import YearWindow
from macropanel.sources.api import (
    Endpoint,
    classify_fetch_outcomes,
    fetch_series,
    http_transport,
)
from macropanel.sources.envelope import flatten, parse_responses
from macropanel.sources.landing import land_responses, read_landed
from tests.support import make_df, timestamp_at_minute, collect_sorted_rows

ENDPOINT = Endpoint("https://api.example.invalid/entity/")


def make_fake_urlopen(log_file):
    """Return a fake ``urlopen`` that logs every call and responds based on the entity in the URL."""

    class FakeResponse(io.BytesIO):
        status = 200

    class SlowResponse(FakeResponse):
        def read1(self, size):
            time.sleep(0.05)
            return b" "

    def fake_urlopen(url, timeout):
        with open(log_file, "a") as log:
            print(timeout, url, file=log)
        entity = url.split("/")[4]
        page = int(url.rpartition("=")[2])
        if entity == "refused" or (entity, page) == ("paged", 2):
            raise HTTPError(url, 503, "unavailable", {}, None)
        if entity == "silent":
            raise TimeoutError("timed out")
        if entity == "trickle":
            return SlowResponse()
        header = {"pages": {"paged": 3, "long": 2005}.get(entity, 1)}
        return FakeResponse(
            json.dumps([header, [{"date": str(2000 + page), "value": page}]]).encode()
        )

    return fake_urlopen


def series(spark, *entities):
    return make_df(
        spark, "entity string, code string", [(entity, "C.1") for entity in entities]
    )


def test_url_includes_years_and_page_size_and_encodes_path(spark):
    request_df = make_df(
        spark, "entity string, code string, page int", [("a b/é+", "C.1", 2)]
    )
    (url,) = request_df.select(
        Endpoint("http://host/v2", YearWindow(1990, 1995), 10).url()
    ).first()
    assert (
        url
        == "http://host/v2/a%20b%2F%C3%A9%2B/indicator/C.1?format=json&date=1990:1995&per_page=10&page=2"
    )


def test_failures_are_recorded_without_aborting_other_requests(spark, tmp_path):
    log_file = tmp_path / "requests"
    transport = http_transport(
        timeout_seconds=1, open_url=make_fake_urlopen(str(log_file))
    )
    responses = fetch_series(
        series(spark, "plain", "paged", "refused", "silent", "trickle"),
        ENDPOINT,
        transport,
    )
    assert collect_sorted_rows(
        classify_fetch_outcomes(responses), "entity", "page", "outcome"
    ) == [
        ("paged", 1, "fetched"),
        ("paged", 2, "failed"),
        ("paged", 3, "fetched"),
        ("plain", 1, "fetched"),
        ("refused", 1, "failed"),
        ("silent", 1, "failed"),
        ("trickle", 1, "failed"),
    ]
    rows = collect_sorted_rows(flatten(parse_responses(responses)), "entity", "year")
    assert rows == [("paged", 2001), ("paged", 2003), ("plain", 2001)]
    assert dict(collect_sorted_rows(responses, "entity", "http_status")).items() >= {
        ("refused", 503),
        ("silent", None),
    }
    assert len(log_file.read_text().splitlines()) == 7


def test_pagination_requests_each_page_once_with_default_timeout(spark, tmp_path):
    log_file = tmp_path / "requests"
    responses = fetch_series(
        series(spark, "long"),
        ENDPOINT,
        http_transport(open_url=make_fake_urlopen(str(log_file))),
    )
    assert sorted(page for (page,) in collect_sorted_rows(responses, "page")) == list(
        range(1, 2006)
    )
    assert [line.split()[0] for line in log_file.read_text().splitlines()] == [
        "15"
    ] * 2005


def test_landing_appends_responses_and_keeps_numeric_codes_as_strings(spark, tmp_path):
    batches = [
        [(n, "007", "0042", 1, timestamp_at_minute(n), None, 3, "a\r\nb\0", "")]
        for n in (1, 2)
    ]
    for rows in batches:
        land_responses(make_df(spark, "api_responses", rows), str(tmp_path))
    columns = make_df(spark, "api_responses", []).columns
    assert (
        collect_sorted_rows(read_landed(spark.read, str(tmp_path)), *columns)
        == batches[0] + batches[1]
    )
    assert (tmp_path / "code=0042").is_dir()


@pytest.mark.parametrize(
    ("status", "bodies"),
    [
        (
            "ok",
            [
                '[{},[{"date":"2001","value":1.5},{"date":"bad","value":null}]]',
                ' [0,[{"value":3,"date":2001}]]\n',
            ],
        ),
        (
            "empty",
            [
                '[{},[{"date":"2001","value":null}]]',
                "[{},null]",
                "[{},[]]",
                "[]",
                '[{},[{"a":{"value":1}}]]',
            ],
        ),
        (
            "error",
            [
                '[{},[{"date":"2000Q1","value":2}]]',
                '[{},[{"date":"2001","value":"2"}]]',
                "<html>",
                None,
                "{}",
            ],
        ),
        (
            "error",
            [
                "[] []",
                "[],0",
                "[]]",
                "[1,]",
                "[" * 100_000,
                '[{},[{"date":"2001","value":NaN}]]',
            ],
        ),
    ],
)
def test_parser_derives_status_from_response_body(spark, status, bodies):
    responses = make_df(
        spark,
        "api_responses",
        [{"response_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(parse_responses(responses), "status") == [
        (status,)
    ] * len(bodies)


def test_numbers_are_parsed_to_the_nearest_double(spark):
    literals = [
        "0.1",
        "1.015",
        "123456789.123456789012",
        "1e-7",
        "-2E+3",
        "9007199254740993",
        "0." + "3" * 60,
        "1" * 45,
    ]
    body = (
        "[{},["
        + ",".join(f'{{"date":"2000","value":{literal}}}' for literal in literals)
        + "]]"
    )
    parsed_df = flatten(
        parse_responses(
            make_df(spark, "api_responses", [{"response_id": 1, "body": body}])
        )
    )
    assert collect_sorted_rows(parsed_df, "record_no", "value") == list(
        enumerate(map(float, literals), 1)
    )
