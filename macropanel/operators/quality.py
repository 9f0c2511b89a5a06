"""Data quality checks that an entity's fact rows must pass before they are loaded."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from macropanel.functions.numbers import has_value, round2, to_bigint_count
from macropanel.functions.stats import sum_columns
from macropanel.operators.series import array_by_year
from macropanel.panel import (
    ANALYSIS_YEARS,
    FX_RATE,
    GROWTH,
    INFLATION,
    SERIES_KEY,
    YearWindow,
)


@dataclass(frozen=True)
class QualityCheck:
    """A named row-level condition. A row fails if the condition is false or null, as it is for a missing value.

    For pre-aggregated input, ``failing_rows`` gives the number of failing fact rows that each row represents.
    """

    name: str
    holds: Column
    measure: str | None = None
    failing_rows: Column | None = None

    @property
    def violated(self) -> Column:
        return ~self.holds.eqNullSafe(True)

    @property
    def violations(self) -> Column:
        """Aggregate expression that counts the failing fact rows."""
        return (
            count_if(self.violated)
            if self.failing_rows is None
            else to_bigint_count(F.sum(self.failing_rows))
        )


# The valid range of each checked measure: (check name, measure, predicate).
RANGE_RULES = (
    ("Inflation > -5%", INFLATION, lambda value: value > -5),
    ("GDP growth in [-20%, 30%]", GROWTH, lambda value: value.between(-20, 30)),
    ("FX rate positive", FX_RATE, lambda value: value > 0),
)


def year_range_check(years: YearWindow = ANALYSIS_YEARS) -> QualityCheck:
    return QualityCheck(f"Year range {years}", years.covers())


def standard_checks(years: YearWindow = ANALYSIS_YEARS) -> list[QualityCheck]:
    """Return the six standard checks. Requires the transform's ``repeats_year``, true for all but a year's first row."""
    return [
        QualityCheck("No duplicate years", ~col("repeats_year")),
        year_range_check(years),
        *[
            QualityCheck(name, in_range(col(measure)), measure)
            for name, measure, in_range in RANGE_RULES
        ],
        QualityCheck("No fully null rows", isnotnull(INFLATION) | isnotnull(GROWTH)),
    ]


def out_of_range_conditions() -> dict[str, Column]:
    """Map each checked measure to a condition that is true when a raw ``value`` is out of range after rounding."""
    return {
        measure: ~in_range(round2(col("value"))) for _, measure, in_range in RANGE_RULES
    }


def counted_checks(years: YearWindow = ANALYSIS_YEARS) -> list[QualityCheck]:
    """Adapt the standard checks to transformed ``align_counted`` rows built with ``out_of_range_conditions``.

    Violation counts for observed values come from ``tallies``. A filled or missing value fails in all of the year's
    rows or in none.
    """
    row_count, (duplicate_check, *other_checks) = col("copies"), standard_checks(years)
    checks = [replace(duplicate_check, failing_rows=row_count - 1)]
    for check in other_checks:
        violation_count = col("tallies")[check.measure] if check.measure else lit(None)
        checks.append(
            replace(
                check,
                failing_rows=coalesce(violation_count, when(check.violated, row_count)),
            )
        )
    return checks


def check_results(facts: DataFrame, checks: Sequence[QualityCheck]) -> DataFrame:
    """Return one row per entity and check, with ``violations``, ``passed`` and whether the entity passed all checks."""
    columns = [f"check_{i}" for i in range(len(checks))]
    counts = facts.groupBy("entity").agg(
        *[c.violations.alias(name) for c, name in zip(checks, columns)]
    )
    result_structs = [
        struct(
            lit(check.name).alias("check_name"),
            count.alias("violations"),
            (count == 0).alias("passed"),
        )
        for check, count in zip(checks, map(col, columns))
    ]
    entity_passed = sum_columns(map(col, columns)) == 0
    return counts.select(
        "entity", inline(array(*result_structs)), entity_passed.alias("entity_passed")
    )


def all_passed(results: DataFrame) -> bool:
    """Return whether every check in the ``check_results`` output passed. An empty batch passes."""
    return results.where(~col("passed")).isEmpty()


def with_entity_passed(facts: DataFrame, checks: Sequence[QualityCheck]) -> DataFrame:
    """Add ``entity_passed`` without a join or an extra shuffle. Assumes a bounded number of fact rows per year."""
    any_violated = reduce(or_, (check.violated for check in checks))
    return facts.withColumn(
        "entity_passed", ~bool_or(any_violated).over(Window.partitionBy("entity"))
    )


def violations(facts: DataFrame, checks: Sequence[QualityCheck]) -> DataFrame:
    """Return each failing row once per failed check, with the ``check_name`` and the offending ``bad_value``."""
    violation_structs = []
    for check in checks:
        bad_value = col(check.measure) if check.measure else lit(None).cast("double")
        violation = struct(
            lit(check.name).alias("check_name"), bad_value.alias("bad_value")
        )
        violation_structs.append(when(check.violated, violation))
    return facts.select("*", inline(array(*violation_structs))).where(
        isnotnull("check_name")
    )


def out_of_range(indicator: Column, value: Column) -> Column:
    """Return a condition on long-format rows that is true where ``value`` is out of range for its ``indicator``."""
    return reduce(
        or_,
        (
            (indicator == measure) & ~in_range(value)
            for _, measure, in_range in RANGE_RULES
        ),
    )


def count_raw_violations(
    observations: DataFrame, measures: Sequence[str], years: YearWindow = ANALYSIS_YEARS
) -> DataFrame:
    """Count each entity's raw violations that pivoting would hide. A row counts only in its first matching category."""
    category = (
        when(~col("indicator").isin(*measures), "unknown")
        .when(~has_value(), "missing")
        .when(~years.covers(), "outside")
        .otherwise("usable")
    )
    classified = observations.withColumns(
        {"kind": category, "value": when(category == "usable", col("value"))}
    )
    count_conditions = {
        f"{name}_rows": col("kind") == name
        for name in ("unknown", "missing", "outside", "usable")
    }
    series_stats = classified.groupBy(*SERIES_KEY).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        array_by_year(years, "min").alias("least"),
        array_by_year(years, "max").alias("greatest"),
    )
    # One flag per usable cell, true if its rows have conflicting values.
    conflict_flags = array_compact(
        zip_with(
            "least", "greatest", lambda min_value, max_value: min_value < max_value
        )
    )
    violation_counts = (
        series_stats.withColumn("cells", conflict_flags)
        .groupBy("entity")
        .agg(
            F.sum(sum_columns(map(col, count_conditions))).alias("total_rows"),
            *[F.sum(name).alias(name) for name in count_conditions],
            F.sum(col("usable_rows") - size("cells")).alias("duplicate_rows"),
            F.sum(size(array_remove("cells", False))).alias("conflicting_cells"),
        )
    )
    return violation_counts.withColumn("passed", col("duplicate_rows") == 0)
