"""Reshape long-format observations into wide rows with one column per measure.

The three variants differ only in how they handle duplicate cells. All expect every input row to have a value for one
of the measures.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from macropanel.functions.stats import sum_columns
from macropanel.operators.ordered import get_max_group_rows
from macropanel.storage.scratch import materialize

ENTITY_YEAR = ("entity", "year")


def pivot(values: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot to one row per entity and year, keeping each cell's maximum. ``extra_rows`` counts dropped duplicates."""
    max_values = [F.max(_measure_value(name)).alias(name) for name in measures]
    wide = values.groupBy(*ENTITY_YEAR).agg(
        *max_values, F.count("*").alias("extra_rows")
    )
    non_null_count = sum_columns(isnotnull(name).cast("int") for name in measures)
    return wide.withColumn("extra_rows", col("extra_rows") - non_null_count)


def align_outer(
    values: DataFrame, measures: Sequence[str], keys: Sequence[str] = ENTITY_YEAR
) -> DataFrame:
    """Full outer join the measures' series on ``keys``. A duplicate year yields the Cartesian product of its values.

    Nearly all years have no duplicates, and these use a single aggregation instead of a chain of joins.
    """
    counts = array(
        *[greatest(F.count(_measure_value(name)), lit(1)) for name in measures]
    )
    max_values = [F.max(_measure_value(name)).alias(name) for name in measures]
    wide = values.groupBy(*keys).agg(*max_values, counts.alias("counts"))
    has_duplicates = array_max("counts") > 1
    # Materialize the duplicate keys so that Spark can broadcast them if they are few, or use a skew join otherwise.
    duplicate_year_values = values.join(
        materialize(
            wide.where(has_duplicates).select(*keys, "counts"), "repeated-years"
        ),
        list(keys),
    )
    return (
        wide.where(~has_duplicates)
        .drop("counts")
        .unionByName(_expand_repeated_years(duplicate_year_values, measures, keys))
    )


def align_counted(
    values: DataFrame,
    measures: Sequence[str],
    conditions: Mapping[str, Column],
    keys: Sequence[str] = ENTITY_YEAR,
) -> DataFrame:
    """Count the rows of ``align_outer`` without generating them, as a few duplicates in eight series yield billions.

    Returns one row per key, with each measure's maximum and the number of combinations as ``copies``. ``conditions``
    maps some measures to a predicate on ``value``. The ``tallies`` struct counts the combinations matching each one,
    with null where the year has no value for that measure. Counts are doubles, which are exact up to 2**53.
    """

    def count_combinations(exclude: str | None = None) -> Column:
        return math.prod(
            greatest(F.count(_measure_value(name)), lit(1.0))
            for name in measures
            if name != exclude
        )

    match_counts = [
        (
            F.sum(when(col("indicator") == name, condition.cast("double")))
            * count_combinations(exclude=name)
        ).alias(name)
        for name, condition in conditions.items()
    ]
    max_values = [F.max(_measure_value(name)).alias(name) for name in measures]
    return values.groupBy(*keys).agg(
        *max_values,
        count_combinations().alias("copies"),
        struct(*match_counts).alias("tallies"),
    )


def _measure_value(measure: str) -> Column:
    return when(col("indicator") == measure, col("value"))


def _expand_repeated_years(
    values: DataFrame, measures: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Expand duplicate years into the Cartesian product of their values, using a hypercube join.

    Each series' values are hashed into buckets (``shares``), and a tile combines one bucket from every series, so no
    task holds an entire hot key or emits an entire large product. ``counts`` holds the number of values per measure.
    """
    spark = values.sparkSession
    num_duplicated_measures = size(F.filter("counts", lambda count: count > 1))
    bucket_size = floor(
        F.pow(lit(get_max_group_rows(spark)), 1 / num_duplicated_measures)
    )
    num_buckets = element_at(
        "shares", array_position(lit(list(measures)), col("indicator")).cast("int")
    )
    num_salts = least("copies", num_buckets)
    bucketed = (
        values.groupBy(*keys, "counts", "indicator", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "shares", transform("counts", lambda count: ceil(count / bucket_size))
        )
        .withColumn("hand", explode(sequence(lit(0), num_salts - 1)))
        .withColumn("share", pmod(F.hash("value") + col("hand"), num_buckets))
        .withColumn(
            "copies", floor((col("copies") + col("hand")) / num_salts).cast("int")
        )
    )
    tile_keys = [*keys, "shares"]
    for i, name in enumerate(measures):
        all_buckets = sequence(lit(0), col("shares")[i] - 1)
        target_buckets = when(col("indicator") == name, array("share")).otherwise(
            all_buckets
        )
        bucketed = bucketed.withColumn(f"share_{i}", explode(target_buckets))
        tile_keys.append(f"share_{i}")

    value_lists = [
        collect_list(when(col("indicator") == name, array_repeat("value", "copies")))
        for name in measures
    ]
    # Tiles have small inputs but large outputs, so their partitions must not be coalesced by input size.
    repartitioned = bucketed.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *tile_keys
    )
    expanded = repartitioned.groupBy(*tile_keys).agg(
        *[flatten(lists).alias(name) for lists, name in zip(value_lists, measures)]
    )
    for i, name in enumerate(measures):
        # A missing series joins as null, whereas a tile with an empty bucket produces no rows.
        has_output = (col("shares")[i] == 1) | (size(name) > 0)
        expanded = expanded.where(has_output).withColumn(name, explode_outer(name))
    return expanded.select(*keys, *measures)
