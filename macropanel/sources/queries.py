"""Queries on the landed API responses. Each takes a Spark session and the folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2, size

from macropanel.sources import health
from macropanel.sources.envelope import PAGE_KEY, flatten, parse_responses
from macropanel.sources.landing import land_responses, read_landed
from macropanel.sources.tables import InputTables
from macropanel.storage.scratch import allocate_scratch_folder


def scan_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all responses through a landing zone and return each body's size and checksum to verify integrity."""
    folder = allocate_scratch_folder(spark, "landing")
    land_responses(InputTables(spark, data_dir).read("api_responses"), folder)
    return read_landed(spark.read, folder).select(
        "response_id",
        *PAGE_KEY,
        "error",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as ok, empty or error, and count its values."""
    parsed = parse_responses(InputTables(spark, data_dir).read("api_responses"))
    return parsed.select(
        "response_id",
        *PAGE_KEY,
        "status",
        size("values").cast("bigint").alias("value_count"),
    )


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid responses for catalog series, including older fetches, into long-format observations."""
    tables = InputTables(spark, data_dir)
    values = flatten(
        parse_responses(tables.catalog.name_series(tables.read("api_responses")))
    )
    return values.select(
        "response_id", "record_no", "entity", "indicator", "year", "value"
    )


def check_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all expected pages and records have landed for each series."""
    return health.page_completeness(InputTables(spark, data_dir).read("api_responses"))


def plan_refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected series that were never fetched, failed on the last fetch or are more than 180 days old."""
    tables = InputTables(spark, data_dir)
    return health.build_refetch_plan(
        tables.read("api_responses"), tables.read("entities"), tables.catalog
    )


def fetch_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's periods of consecutive failed requests and their recovery times."""
    return health.find_outage_periods(
        InputTables(spark, data_dir).read("api_responses")
    )


def diff_refetched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values added, removed or changed between the last two valid responses for each page."""
    tables = InputTables(spark, data_dir)
    return health.diff_refetched_pages(tables.read("api_responses"), tables.catalog)
