"""Fetch series for each entity from a paginated API, distributing the requests across executors."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from time import monotonic
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnotnull,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    url_encode,
    when,
    xxhash64,
)

from macropanel.panel import ANALYSIS_YEARS, YearWindow
from macropanel.sources.catalog import Catalog
from macropanel.sources.envelope import PAGE_KEY, parse_page_counts, request_failed
from macropanel.storage.scratch import materialize

# Maps each request (entity, code, page, url) to one response row matching TRANSPORT_RESPONSE_SCHEMA.
Transport = Callable[[DataFrame], DataFrame]
TRANSPORT_RESPONSE_SCHEMA = "entity string, code string, page int, http_status int, elapsed_ms int, body string, error string"

_PAGES_PER_CHUNK = 1000
_RESPONSES_PER_BATCH = 256
_READ_BYTES = 64 * 1024


@dataclass(frozen=True)
class Endpoint:
    """API endpoint configuration: base URL, year range and records per page."""

    base_url: str
    years: YearWindow = ANALYSIS_YEARS
    page_size: int = 100

    def url(self) -> Column:
        """Build the request URL from each row's ``entity``, ``code`` and ``page``."""
        entity, code = (
            replace(url_encode(name), lit("+"), lit("%20"))
            for name in ("entity", "code")
        )
        query = f"?format=json&date={self.years.first}:{self.years.last}&per_page={self.page_size}&page="
        base = lit(f"{self.base_url.rstrip('/')}/")
        return concat(
            base,
            entity,
            lit("/indicator/"),
            code,
            lit(query),
            col("page").cast("string"),
        )


def http_transport(
    timeout_seconds: float = 15,
    tasks: int | None = None,
    connections_per_task: int = 8,
    open_url: Callable = urlopen,
) -> Transport:
    """Create a transport that sends up to ``tasks * connections_per_task`` concurrent requests from the executors.

    Requests time out after ``timeout_seconds`` and are not retried. Failures are recorded in the ``error`` column.
    """

    # Use closures so that Spark serializes them by value and executors don't need this package installed.
    def send_request(url: str) -> tuple:
        start_time = monotonic()
        status = body = error = None
        try:
            with open_url(url, timeout=timeout_seconds) as response:
                status, content = response.status, bytearray()
                while chunk := response.read1(_READ_BYTES):
                    content += chunk
                    if monotonic() - start_time > timeout_seconds:
                        raise TimeoutError(
                            f"no complete answer within {timeout_seconds} s"
                        )
                body = content.decode("utf-8-sig")
        except Exception as exc:
            status, error = (
                getattr(exc, "status", status),
                f"{type(exc).__name__}: {exc}",
            )
        return status, round(1000 * (monotonic() - start_time)), body, error

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = {
            "http_status": pa.int32(),
            "elapsed_ms": pa.int32(),
            "body": pa.string(),
            "error": pa.string(),
        }
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                    sub_batch = batch.slice(offset, _RESPONSES_PER_BATCH)
                    response_columns = zip(
                        *pool.map(send_request, sub_batch["url"].to_pylist())
                    )
                    for (name, data_type), column in zip(
                        fields.items(), response_columns
                    ):
                        sub_batch = sub_batch.append_column(
                            name, pa.array(column, data_type)
                        )
                    yield sub_batch.drop_columns(["url"])

    def transport(requests: DataFrame) -> DataFrame:
        task_count = tasks or requests.sparkSession.sparkContext.defaultParallelism
        return requests.repartition(task_count, "url").mapInArrow(
            fetch_batches, TRANSPORT_RESPONSE_SCHEMA
        )

    return transport


def fetch_series(
    series: DataFrame,
    endpoint: Endpoint,
    transport: Transport | None = None,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Fetch all pages for the given (``entity``, ``code``) pairs and return them as ``api_responses`` rows.

    First pages are fetched first, and their page counts determine the remaining requests. Each phase is materialized
    to shared storage before use, so neither downstream steps nor executor loss resend a completed request.
    """
    transport = transport or http_transport()
    fetch_timestamp = lit(fetched_at or datetime.now(UTC))

    def fetch_pages(requests: DataFrame) -> DataFrame:
        return materialize(
            transport(requests.select(*PAGE_KEY, endpoint.url().alias("url"))),
            "responses",
        )

    first_pages = fetch_pages(series.withColumn("page", lit(1)))
    responses = first_pages.unionByName(fetch_pages(_list_remaining_pages(first_pages)))
    return responses.select(
        xxhash64(*PAGE_KEY, fetch_timestamp).alias("response_id"),
        *PAGE_KEY,
        fetch_timestamp.alias("fetched_at"),
        "http_status",
        "elapsed_ms",
        "body",
        "error",
    )


def fetch_catalog(
    entities: DataFrame,
    catalog: Catalog,
    endpoint: Endpoint,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch every catalog series for every entity."""
    return fetch_series(catalog.expected_series(entities), endpoint, transport)


def classify_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Classify each request as ``fetched`` or ``failed`` and report the size of fetched bodies in bytes."""
    is_fetched = ~request_failed() & isnotnull("body")
    return responses.select(
        *PAGE_KEY,
        when(is_fetched, "fetched").otherwise("failed").alias("outcome"),
        when(is_fetched, octet_length("body").cast("bigint")).alias("body_bytes"),
    )


def _list_remaining_pages(first_pages: DataFrame) -> DataFrame:
    """Generate a row for each page after the first, in chunks so that a very long series is spread across tasks."""
    last_page = col("pages_announced").try_cast("int")
    start = col("start")
    chunks = (
        parse_page_counts(first_pages.where(~request_failed()))
        .withColumn(
            "start",
            explode(
                when(last_page > 1, sequence(lit(2), last_page, lit(_PAGES_PER_CHUNK)))
            ),
        )
        .repartition("entity", "code", "start")
    )
    end = start + least(lit(_PAGES_PER_CHUNK - 1), last_page - start)
    return chunks.withColumn("page", explode(sequence(start, end)))
