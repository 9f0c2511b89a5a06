"""Streaming jobs for landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    inline_outer,
    isnotnull,
    sort_array,
    transform,
    when,
    window,
)

from macropanel.operators.ranking import latest, filter_newer_than_stored
from macropanel.sources.catalog import Catalog
from macropanel.sources.envelope import FETCH_ORDER, parse_responses, request_failed
from macropanel.storage.scratch import cached, materialize
from macropanel.storage.store import Draft, Store
from macropanel.streaming.runner import StreamJob

PAGE_VALUES = "page_values"
QUARANTINED_RESPONSES = "quarantined_responses"
FETCH_HEALTH = "fetch_health"

_SERIES_PAGE_KEY = ("entity", "indicator", "page")


def ingest_responses(responses: DataFrame, catalog: Catalog) -> StreamJob:
    """Upsert each page's values from its latest valid response, and quarantine invalid responses unmodified."""
    is_invalid = isnotnull("problem")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        parsed_df = parse_responses(batch_df.withColumn("raw", col("body")))
        with cached(
            parsed_df.withColumn("body", when(is_invalid, col("raw"))).drop("raw")
        ) as parsed_df:
            valid_df = parsed_df.where(~is_invalid).select(
                *_SERIES_PAGE_KEY, *FETCH_ORDER, "values"
            )
            pages_df = latest(valid_df, _SERIES_PAGE_KEY, FETCH_ORDER)
            if PAGE_VALUES in draft.tables:
                pages_df = materialize(pages_df, "pages")
                stored_df = draft.read_matching(
                    PAGE_VALUES, pages_df.select(*_SERIES_PAGE_KEY)
                )
                pages_df = filter_newer_than_stored(
                    pages_df, stored_df, _SERIES_PAGE_KEY, FETCH_ORDER
                )
            draft.upsert(
                PAGE_VALUES, _explode_yearly_values(pages_df), _SERIES_PAGE_KEY
            )
            draft.append(
                QUARANTINED_RESPONSES,
                parsed_df.where(is_invalid).select(*responses.columns, "problem"),
            )

    return StreamJob(catalog.name_series(responses), process_batch)


def ingested_values(store: Store) -> DataFrame:
    """Read the current values written by ``ingest_responses``."""
    return (
        store.read(PAGE_VALUES)
        .where(isnotnull("year"))
        .select(*_SERIES_PAGE_KEY, "year", "value", "response_id")
    )


def fetch_health(responses: DataFrame, window_days: int = 7) -> StreamJob:
    """Aggregate requests, failures and response times per code, over sliding windows starting at each UTC midnight."""
    windowed_df = responses.groupBy(
        window("fetched_at", f"{window_days} days", "1 day"), "code"
    ).agg(
        count("*").alias("requests"),
        count_if(request_failed()).alias("failures"),
        avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    updates_df = windowed_df.select(
        col("window.start").alias("window_start"), "*"
    ).drop("window")
    return StreamJob(
        updates_df,
        lambda draft, batch_df: draft.upsert(
            FETCH_HEALTH, batch_df, ["window_start", "code"]
        ),
    )


def _explode_yearly_values(pages_df: DataFrame) -> DataFrame:
    """Explode each page into one row per year, keeping the maximum value for that year.

    Years are deduplicated within each page's array, since an aggregation would hold an entry for every value in a task.
    """
    records = transform("values", lambda record: record.dropFields("record_no"))
    ranked_df = pages_df.withColumn("ranked", sort_array(records, asc=False))
    max_per_year = F.filter(
        "ranked",
        lambda record, index: ~record.year.eqNullSafe(get("ranked", index - 1).year),
    )
    # An empty page keeps one null row as a tombstone, so a late-arriving older response can't repopulate it.
    return ranked_df.select(*_SERIES_PAGE_KEY, *FETCH_ORDER, inline_outer(max_per_year))
