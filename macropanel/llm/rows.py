"""Helpers for preserving input columns across operators.

While an operator runs, the input columns are packed into a struct named ``row`` to avoid name collisions with
intermediate columns. A result column overwrites an input column of the same name; all others pass through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

DOC_KEY = ["id", "check"]
_MAX_ID = 2**63 - 1


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add ``extra_cols`` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_cols.items()]
    )


def pack_with_key(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack documents and add the non-null ``DOC_KEY`` columns, which sort them by ``doc_id``, nulls last.

    Rows share a key only if they have the same ``doc_id`` and the same ``text``.
    """
    return pack_rows(
        docs,
        id=coalesce(col("doc_id").cast("long"), lit(_MAX_ID)),
        check=_text_check(),
        **extra_cols
    )


def unpack_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns from the ``row`` struct and add ``result_cols``."""
    row = col("row")
    for name in result_cols:
        row = row.withField(name, col("results")[name])
    with_results = rows.select(
        "row",
        struct(*[value.alias(name) for name, value in result_cols.items()]).alias(
            "results"
        ),
    )
    return with_results.select(row.alias("row")).select("row.*")


def unpack_with_text(rows: DataFrame, text: Column, **result_cols: Column) -> DataFrame:
    """Unpack documents with a new ``text``, recomputing ``n_chars``, if present, where the text changed."""
    rows = rows.withColumn("new_text", text)
    text = col("new_text")
    return _with_text(rows, text, text != col("row.text"), result_cols)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return its output rows and texts with exactly the columns of ``docs``."""
    input_cols = {
        name: col(name) for name in ("doc_id", "source", "text") if name in docs.columns
    }
    rows = pack_rows(docs, **input_cols, old_check=_text_check())
    rows = operator(rows.withColumn("row", col("row").withField("text", lit(""))))
    return _with_text(rows, col("text"), _text_check() != col("old_check"), {})


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than once per element in ``func``'s lambdas."""
    return transform(array(value), func)[0]


def _with_text(
    rows: DataFrame, text: Column, text_changed: Column, result_cols: dict[str, Column]
) -> DataFrame:
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text).cast(row_schema["n_chars"].dataType)
        result_cols = {
            "n_chars": when(text_changed, length).otherwise(col("row.n_chars")),
            **result_cols,
        }
    return unpack_rows(rows, text=text, **result_cols)


def _text_check() -> Column:
    return xxhash64("text", isnull("text"))
