"""Select the latest, top-k and bottom-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, struct, when


def by_year(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` (default: entity) and ordered by year. Assumes one row per year."""
    return Window.partitionBy(*(keys or ["entity"])).orderBy("year")


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per group. Aggregating reduces skewed groups before the shuffle and works on streams."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_last")
    )
    return latest_df.select(
        [name if name in keys else f"_last.{name}" for name in df.columns]
    )


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that are newer, according to ``order_by``, than every stored row with the same key."""
    stored_versions = stored.select(
        *[col(name).alias(f"_stored_{name}") for name in (*keys, *order_by)]
    )
    key_conditions = [col(name) == col(f"_stored_{name}") for name in keys]
    is_stale = struct(*order_by) <= struct(
        *[col(f"_stored_{name}").alias(name) for name in order_by]
    )
    return incoming.join(stored_versions, [*key_conditions, is_stale], "left_anti")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group. Intended for groups known to be small."""
    return df.withColumn(
        "row_no", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with ``row_no``. Spark keeps only ``k`` per group in each map task."""
    return with_row_number(df, keys, order_by).where(col("row_no") <= k)


def extremes(
    df: DataFrame, keys: Sequence[str], measure: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` rows of each group, labelled by ``category``. A row may appear in both."""
    top_label = f"Top {k}"
    bottom_label = f"Bottom {k}"
    labelled = df.withColumn("category", explode(lit([top_label, bottom_label])))
    sort_key = when(col("category") == top_label, -col(measure)).otherwise(col(measure))
    return top_k(
        labelled, [*keys, "category"], [sort_key.asc_nulls_last(), tie_breaker], k
    )
