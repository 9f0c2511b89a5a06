"""Source health checks on landed responses: missing pages, series to refetch, outages and restatements."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from macropanel.functions.instants import to_micros, micros_between
from macropanel.functions.numbers import change_kind
from macropanel.operators.ordered import OrderedRows, next_value, exclusive_running_sum
from macropanel.operators.ranking import top_k
from macropanel.sources.catalog import Catalog
from macropanel.sources.envelope import (
    FETCH_ORDER,
    PAGE_KEY,
    flatten,
    get_latest_pages,
    parse_responses,
    request_failed,
)


def page_completeness(responses: DataFrame) -> DataFrame:
    """Reconcile each series' valid page and record counts against the totals in the response headers.

    This is the only check that detects a missing page, which would otherwise be silently gap-filled.
    """
    check_cols = ("problem", "record_count", "pages_announced", "records_announced")
    pages = get_latest_pages(
        parse_responses(responses).select(*PAGE_KEY, *FETCH_ORDER, *check_cols)
    )
    is_valid = isnull("problem")
    series = pages.groupBy("entity", "code").agg(
        F.max(when(is_valid, F.col("pages_announced"))).alias("pages_announced"),
        count_if(is_valid).alias("pages_landed"),
        F.max(when(is_valid, F.col("records_announced"))).alias("records_announced"),
        F.sum(when(is_valid, F.col("record_count")).otherwise(0)).alias(
            "records_landed"
        ),
    )
    has_all_pages = equal_null("pages_announced", "pages_landed")
    return series.withColumn(
        "complete", has_all_pages & equal_null("records_announced", "records_landed")
    )


def build_refetch_plan(
    responses: DataFrame,
    entities: DataFrame,
    catalog: Catalog,
    max_age: timedelta = timedelta(days=180),
) -> DataFrame:
    """Return the series to request in the next fetch, each with a ``reason``: never fetched, failed or stale.

    Age is measured against the latest response rather than the current time, so the plan is reproducible.
    """
    pages = get_latest_pages(
        parse_responses(catalog.name_series(responses)).select(
            *PAGE_KEY, *FETCH_ORDER, "problem"
        )
    )
    series = pages.groupBy("entity", "code").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        count("problem").alias("bad_pages"),
    )
    max_fetched_at = responses.agg(F.max("fetched_at")).scalar()
    reason = (
        when(isnull("last_fetched_at"), "never")
        .when(F.col("bad_pages") > 0, "failed")
        .when(
            micros_between("last_fetched_at", max_fetched_at) > to_micros(max_age),
            "stale",
        )
    )
    expected = catalog.expected_series(entities).join(
        series, ["entity", "code"], "left"
    )
    return expected.select(
        "entity", "code", reason.alias("reason"), "last_fetched_at"
    ).where(isnotnull("reason"))


def find_outage_periods(responses: DataFrame) -> DataFrame:
    """Find each entity's periods of consecutive failed requests and the time of the next successful request."""
    requests = responses.select(
        "entity", "code", *FETCH_ORDER, request_failed().alias("failed")
    )
    # Gaps and islands: the number of preceding successes identifies the outage that a failure belongs to.
    timeline = OrderedRows.of(requests, ["entity"], FETCH_ORDER).scan(
        spell=exclusive_running_sum((~F.col("failed")).cast("int")),
        next_fetched_at=next_value(F.col("fetched_at")),
    )
    sort_key = struct(*FETCH_ORDER)
    outages = (
        timeline.rows.where("failed")
        .groupBy("entity", "spell")
        .agg(
            min_by("response_id", sort_key).alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
            count_distinct("code").alias("codes_affected"),
            max_by("next_fetched_at", sort_key).alias("recovered_at"),
        )
    )
    return outages.select(
        "first_response_id",
        "entity",
        "started_at",
        "ended_at",
        "failures",
        "codes_affected",
        "recovered_at",
    )


def diff_refetched_pages(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the values added, removed or changed between the last two valid responses for each page."""
    page_key = ("entity", "indicator", "page")
    valid = parse_responses(catalog.name_series(responses)).where(isnull("problem"))
    last_two = top_k(
        valid.select(*page_key, *FETCH_ORDER, "values"),
        page_key,
        [desc(col) for col in FETCH_ORDER],
        2,
    )
    refetched = last_two.withColumn(
        "fetches", count("*").over(Window.partitionBy(*page_key))
    ).where("fetches = 2")
    old, new = F.col("old_value"), F.col("new_value")
    return (
        flatten(refetched)
        .groupBy(*page_key, "year")
        .agg(
            F.max(when(F.col("row_no") == 2, F.col("value"))).alias("old_value"),
            F.max(when(F.col("row_no") == 1, F.col("value"))).alias("new_value"),
        )
        .select(*page_key, "year", change_kind(old, new).alias("change"), old, new)
        .where(isnotnull("change"))
    )
