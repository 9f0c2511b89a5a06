"""Approximate aggregations. Only fixed-size sketches are shuffled, regardless of input size or skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from macropanel.functions.instants import utc_month
from macropanel.operators.series import observed
from macropanel.panel import ANALYSIS_YEARS, YearWindow

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def indicator_quantiles(
    observations: DataFrame,
    rank_error: float = 0.002,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Estimate quantiles per indicator and year.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    estimates = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        observed(observations, years=years)
        .groupBy("indicator", "year")
        .agg(
            count("*").alias("value_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )


def monthly_revision_sketches(revisions: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of the revised entities and cells per indicator and month (0.8% standard error)."""
    # Hash first to reduce the composite key to one value and to count empty strings, which the sketch would skip.
    return revisions.groupBy(
        "indicator", utc_month("published_at").alias("period")
    ).agg(
        hll_sketch_agg(xxhash64("entity"), precision).alias("entities"),
        hll_sketch_agg(xxhash64("entity", "year"), precision).alias("cells"),
    )


def distinct_revision_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct entity and cell counts per month, and for the period ``all`` by merging monthly sketches."""
    periods = sketches.withColumn("period", explode(array("period", lit("all"))))
    merged = periods.groupBy("indicator", "period").agg(
        hll_union_agg("entities").alias("entities"),
        hll_union_agg("cells").alias("cells"),
    )
    # An unmerged sketch's estimate depends on update order. Union it with itself to make the estimate deterministic.
    return merged.select(
        "indicator",
        "period",
        hll_sketch_estimate(hll_union("entities", "entities")).alias("entity_count"),
        hll_sketch_estimate(hll_union("cells", "cells")).alias("cell_count"),
    )


def most_revised_entities(revisions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all entities with at least ``min_share`` of an indicator's rows, and none below half that.

    The frequent-items sketch tracks enough items to keep its error below ``min_share / 4``, so a threshold of
    ``0.75 * min_share`` satisfies both guarantees.
    """
    k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    top_k = call_function("approx_top_k", col("entity"), lit(k), lit(max_items_tracked))
    return (
        revisions.groupBy("indicator")
        .agg(top_k.alias("frequent"), count("*").alias("total_rows"))
        .select(
            "indicator",
            inline("frequent").alias("entity", "estimated_rows"),
            "total_rows",
        )
        .where(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )
