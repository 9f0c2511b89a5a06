"""Per-entity audit records and metrics for a load. Both are derived from a single aggregation, with no joins."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from macropanel.functions.numbers import nan_to_null, to_bigint_count
from macropanel.operators.quality import standard_checks
from macropanel.panel import DEBT, PanelSpec
from macropanel.plans.transform import DERIVED_COLUMNS
from macropanel.storage.store import empty_table


def compute_entity_totals(
    wide_df: DataFrame, checks: DataFrame, spec: PanelSpec, *sources: DataFrame
) -> DataFrame:
    """Aggregate totals for each entity in ``wide_df`` or ``sources``, weighting each wide row by ``copies``.

    Each source must have an ``entity`` column and may also provide a ``value_count`` per ``indicator``.
    """
    values = struct(*[nan_to_null(name).alias(name) for name in spec.measures])
    phase_dfs = [
        empty_table(
            wide_df.sparkSession, "entity string, indicator string, value_count bigint"
        ),
        *sources,
        wide_df.select("entity", "origin", "year", "copies", values.alias("values")),
        checks.select("entity", "check_name", "violations"),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), phase_dfs
    )
    combined_df = combined_df.withColumn(
        "fact_rows", when(spec.years.covers(), col("copies"))
    )
    series_aggs = [
        f"""struct('{name}' AS name, count(values.{name}) > 0 AS present,
                   sum(if(indicator = '{name}', value_count, 0)) AS records,
                   zeroifnull(sum(if(isnotnull(values.{name}), fact_rows, null))) AS cells)"""
        for name in spec.measures
    ]
    check_aggs = [
        struct(
            lit(check.name).alias("name"),
            F.max(
                when(col("check_name") == check.name, col("violations")).otherwise(0)
            ).alias("violations"),
        )
        for check in standard_checks(spec.years)
    ]
    origin = when(bool_or(col("origin") == "api"), "api").when(
        F.count("origin") > 0, "fallback"
    )
    return combined_df.groupBy("entity").agg(
        origin.otherwise("none").alias("origin"),
        zeroifnull(F.sum("copies")).alias("wide_rows"),
        zeroifnull(F.sum("fact_rows")).alias("fact_rows"),
        expr(f"array({', '.join(series_aggs)})").alias("series"),
        array(*check_aggs).alias("checks"),
    )


def build_audit(totals: DataFrame, loaded: bool) -> DataFrame:
    """Return each entity's data origin and its record counts after each phase."""
    failed_checks = _count_positive("checks.violations")
    return totals.select(
        "entity",
        "origin",
        _count_positive("series.records").alias("series_extracted"),
        expr(
            "aggregate(series.records, 0L, (total, records) -> total + records)"
        ).alias("records_extracted"),
        to_bigint_count(col("wide_rows")).alias("wide_rows"),
        to_bigint_count(col("fact_rows")).alias("fact_rows"),
        failed_checks.alias("failed_checks"),
        to_bigint_count(when((failed_checks == 0) & loaded, col("fact_rows"))).alias(
            "loaded_rows"
        ),
    )


def metrics(totals: DataFrame) -> DataFrame:
    """Return run metrics as (``entity``, ``metric``, ``item``, ``value``) rows.

    Metrics cover records per series, columns, missing cells and violations. Column and missing-cell counts include only
    series with a value in any year. After filling, gaps remain only in series with no value in the analysis window.
    """
    missing_count_template = "aggregate(present, 0D, (total, it) -> total + {})"
    added_debt_column = f"int(NOT array_contains(present.name, '{DEBT}'))"
    scalar_metrics = {
        ("columns", "extract"): "if(wide_rows > 0, 1 + size(present), 0)",
        (
            "columns",
            "transform",
        ): f"if(wide_rows > 0, 1 + size(present) + {len(DERIVED_COLUMNS)} + {added_debt_column}, 0)",
        ("missing", "before"): missing_count_template.format("fact_rows - it.cells"),
        ("missing", "after"): missing_count_template.format(
            "if(it.cells = 0, fact_rows, 0)"
        ),
    }
    metric_structs = concat(
        transform(
            "series",
            lambda series: _metric("records", series["name"], series["records"]),
        ),
        array(
            *[
                _metric(name, lit(item), expr(sql_expr))
                for (name, item), sql_expr in scalar_metrics.items()
            ]
        ),
        transform(
            "checks",
            lambda check: _metric("violations", check["name"], check["violations"]),
        ),
    )
    return totals.withColumn(
        "present", expr("filter(series, it -> it.present)")
    ).select("entity", inline(metric_structs))


def _metric(name: str, item: Column, value: Column) -> Column:
    return struct(
        lit(name).alias("metric"),
        item.alias("item"),
        to_bigint_count(value).alias("value"),
    )


def _count_positive(array_column: str) -> Column:
    return size(F.filter(array_column, lambda count: count > 0)).cast("bigint")
