"""Parse API responses, whose bodies are JSON arrays of ``[header, records]``.

Bodies are parsed map-side in the JVM, so only the few extracted values need to be shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    get,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    ltrim,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from macropanel.functions.json_text import (
    parse_json_array,
    parse_nested_array,
    get_json_field,
    is_fully_parsed,
    parse_variant_with_sentinel,
)
from macropanel.operators.ranking import latest

PAGE_KEY = ("entity", "code", "page")
FETCH_ORDER = ("fetched_at", "response_id")

_JSON_WHITE_SPACE = " \t\r\n"


def request_failed() -> Column:
    """Return true where the client or server reported an error. A null status alone is not a failure."""
    return isnotnull("error") | (col("http_status") >= 400).eqNullSafe(True)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's ``body`` and replace it with the following columns.

    - ``problem``: why the response is invalid, or null. One malformed record invalidates the whole response.
    - ``status``: ``error`` if the response is invalid, ``ok`` if it has at least one value, otherwise ``empty``.
    - ``values``: (``record_no``, ``year``, ``value``) for each record with a non-null value; empty on error.
    - ``record_count``, ``pages_announced``, ``records_announced``: the actual record count and the header's totals.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    content = struct(
        "is_array",
        array_compact("records").alias("values"),
        size("records").alias("record_count"),
        _header_count("pages").alias("pages_announced"),
        _header_count("total").alias("records_announced"),
    )
    # The generator blocks predicate pushdown. Filters pushed through a plain projection would reparse each body.
    parsed = (
        _with_document(_repartition_small_input(responses))
        .withColumn(
            "records", coalesce(_document_records(), _member_records(), array())
        )
        .select(*passthrough_cols, content.alias("content"))
        .select(*passthrough_cols, inline(array("content")))
    )
    error_reason = (
        when(request_failed(), "request failed")
        .when(~col("is_array"), "body is not a JSON array")
        .when(
            exists(
                "values", lambda record: record.year.isNull() | record.value.isNull()
            ),
            "malformed record",
        )
    )
    is_invalid = isnotnull("problem")
    status = when(is_invalid, "error").when(size("values") > 0, "ok").otherwise("empty")
    values = when(is_invalid, array()).otherwise(col("values"))
    return (
        parsed.withColumn("problem", error_reason)
        .withColumns({"status": status, "values": values})
        .drop("is_array")
    )


def parse_page_counts(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the header's page count, ``pages_announced``, without extracting the records."""
    with_page_counts = _with_document(responses).withColumn(
        "pages_announced", _header_count("pages")
    )
    return with_page_counts.drop("body", "document", "members", "is_array")


def get_latest_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest response for each page, even if it is invalid."""
    return latest(parsed, PAGE_KEY, FETCH_ORDER)


def flatten(parsed: DataFrame) -> DataFrame:
    """Explode ``values`` into one row per value, with ``record_no``, ``year`` and ``value`` columns."""
    return parsed.select("*", inline("values")).drop("values")


def _with_document(responses: DataFrame) -> DataFrame:
    """Add ``is_array`` and either a ``document`` variant whose first element is the body, or the body's ``members``.

    Only bodies that the fast parser rejects are parsed a second time, down to the record fields.
    """
    body = col("body")
    is_array_start = ltrim(body, lit(_JSON_WHITE_SPACE)).startswith("[")
    return (
        responses.withColumn("document", parse_variant_with_sentinel(body))
        .withColumn(
            "members",
            when(isnull("document") & is_array_start, parse_json_array(body, levels=3)),
        )
        .withColumn(
            "is_array",
            is_array_start
            & (is_fully_parsed(col("document"), body) | isnotnull("members")),
        )
    )


def _document_records() -> Column:
    def parse(record: Column, index: Column) -> Column:
        # Cast to a string, the number 2001.0 would lose its fractional part and be accepted as a year.
        is_string_or_int = schema_of_variant(record.date).isin("STRING", "BIGINT")
        date = when(is_string_or_int, record.date.try_cast("string"))
        # Serialized as JSON, a quoted number keeps its quotes and so fails the cast.
        value = to_json(record.value).try_cast("double")
        return when(
            ~is_variant_null(record.value) & record.value.isNotNull(),
            _parse_record(index, date, value),
        )

    return transform(
        try_variant_get(
            "document", "$[0][1]", "array<struct<date: variant, value: variant>>"
        ),
        parse,
    )


def _member_records() -> Column:
    def parse(record: Column, index: Column) -> Column:
        parsed = _parse_record(
            index,
            get_json_field(record, "date", "string"),
            get_json_field(record, "value", "double"),
        )
        return when(get_json_field(record, "value", "string").isNotNull(), parsed)

    return transform(parse_nested_array(get("members", 1)), parse)


def _parse_record(index: Column, date: Column, value: Column) -> Column:
    """Build a record struct whose year and value are each null if malformed. Callers null out records with no value."""
    year = when(date.rlike(r"\A[0-9]{4}\z"), date.try_cast("int"))
    return struct(
        (index + 1).alias("record_no"), year.alias("year"), value.alias("value")
    )


def _header_count(name: str) -> Column:
    text = to_json(try_variant_get("document", f"$[0][0].{name}", "variant"))
    return when(
        col("is_array"),
        coalesce(
            text.try_cast("bigint"), get_json_field(get("members", 0), name, "bigint")
        ),
    )


def _repartition_small_input(responses: DataFrame) -> DataFrame:
    """Repartition an input with very few partitions to parallelize parsing. Large inputs are not shuffled."""
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.isStreaming or 4 * responses.rdd.getNumPartitions() > parallelism:
        return responses
    return responses.repartition(parallelism, "response_id")
