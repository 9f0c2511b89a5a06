"""Helpers that build input tables and compare results."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from macropanel.panel import MEASURES
from macropanel.sources.catalog import Catalog
from macropanel.sources.schemas import SCHEMAS

CATALOG = Catalog(
    tuple((f"C.{position}", name) for position, name in enumerate(MEASURES, 1))
)
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at_minute(minute):
    return NEW_YEAR + timedelta(minutes=minute)


def body(values, **header):
    """Build a valid JSON response body from a mapping of year to value."""
    return json.dumps(
        [
            header,
            [{"date": str(year), "value": value} for year, value in values.items()],
        ]
    )


def make_response(response_id, entity, code, body_text, at=None, **overrides):
    """Build an ``api_responses`` row fetched at minute ``at``, which defaults to ``response_id``."""
    fetched_at = timestamp_at_minute(response_id if at is None else at)
    row = {
        "response_id": response_id,
        "entity": entity,
        "code": code,
        "page": 1,
        "fetched_at": fetched_at,
    }
    return {
        **row,
        "http_status": 200,
        "elapsed_ms": None,
        "body": body_text,
        "error": None,
        **overrides,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. ``schema`` is a table name or DDL string; missing columns are null."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    names = [name for name, _ in columns]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet. Omitted tables are empty, except the catalog, which uses ``CATALOG``."""
    catalog_rows = [
        (code, name, position, "percent")
        for position, (code, name) in enumerate(CATALOG.entries, 1)
    ]
    tables.setdefault("indicator_catalog", catalog_rows[::-1])
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def collect_sorted_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        zip(*[table[name].to_pylist() for name in columns or table.column_names]),
        key=_sort_key,
    )


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result, sql, data_dir, may_be_empty=False, loads=1):
    """Assert that ``result`` has the same schema and rows as the reference SQL query.

    ``loaded_at`` holds wall-clock time, so it only has to be well formed, with at most one distinct value per load.
    """
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert may_be_empty or len(expected)
    columns = [name for name in actual.column_names if name != "loaded_at"]
    assert_same_rows(
        collect_sorted_rows(actual, *columns), collect_sorted_rows(expected, *columns)
    )
    if "loaded_at" in actual.column_names and len(actual):
        timestamps = actual["loaded_at"].combine_chunks()
        timestamps = set(
            (
                timestamps.flatten()
                if pa.types.is_list(timestamps.type)
                else timestamps
            ).to_pylist()
        )
        assert len(timestamps) <= loads
        assert all(
            re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", timestamp)
            for timestamp in timestamps
        )


def _column_types(table):
    def normalize_type(dtype):
        if pa.types.is_list(dtype):
            return [normalize_type(dtype.value_type)]
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row):
    """Sort by non-float columns first so that floating-point error doesn't reorder rows."""
    exact_keys = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list | None)
    ]
    return repr(exact_keys), [
        (value is not None, value) for value in row if isinstance(value, float | None)
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return got == wanted
