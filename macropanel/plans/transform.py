"""Transform raw wide-format rows into fact rows.

Step order affects the results. Out-of-range years are filtered first, so 1999 is never forward-filled into 2000. Gaps
are filled next, then measures are rounded before labels and changes are derived, so 5.004 is classified as low
inflation. "Previous" always means the entity's preceding row, even when the years are not consecutive.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, get, isnotnull, lit, when
from pyspark.sql.types import NumericType

from macropanel.functions.bands import DEBT_CLASSES, INFLATION_BANDS
from macropanel.functions.instants import format_utc_timestamp
from macropanel.functions.numbers import difference, nan_to_null, percent_change, round2
from macropanel.operators.fill import build_fill_scans, gap_fill_value
from macropanel.operators.ordered import (
    OrderedRows,
    get_max_group_rows,
    find_skewed_groups,
    previous_non_null,
)
from macropanel.operators.quality import (
    QualityCheck,
    standard_checks,
    with_entity_passed,
)
from macropanel.operators.series import observed, array_by_year
from macropanel.panel import (
    DEBT,
    DEFAULT_SPEC,
    FX_RATE,
    GROWTH,
    INFLATION,
    ROW_ORDER,
    PanelSpec,
)

DERIVED_COLUMNS = (
    "inflation_band",
    "fx_yoy_change_pct",
    "debt_sustainability",
    "real_gdp_proxy",
    "data_source",
    "loaded_at",
)


def fact_columns(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """Return the fact table's column names in schema order."""
    return ["entity", "year", *spec.measures, *DERIVED_COLUMNS]


def infer_measures(panel: DataFrame) -> tuple[str, ...]:
    """Infer the measures of a panel without a catalog: all numeric columns except year and row ID."""
    numeric_columns = [
        field.name for field in panel.schema if isinstance(field.dataType, NumericType)
    ]
    return tuple(name for name in numeric_columns if name not in ROW_ORDER)


def clean(ordered_rows: OrderedRows, measures: Sequence[str]) -> DataFrame:
    """Gap-fill and round the measures, and flag each row after the first per entity and year with ``repeats_year``."""
    return _drop_helper_columns(_clean_ordered_rows(ordered_rows, measures).rows)


def transform(
    ordered_rows: OrderedRows,
    debt_lookup: DataFrame | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    run_at: datetime | None = None,
) -> DataFrame:
    """Clean the rows as in ``clean`` and add the derived columns. Other columns pass through.

    ``debt_lookup`` is a fallback only for entities with no debt values; a partial series is gap-filled as usual.
    """
    cleaned = _clean_ordered_rows(ordered_rows, spec.measures)
    if debt_lookup is not None:
        # After gap filling, debt is null only where the whole series is missing.
        debt_with_fallback = coalesce(
            DEBT, round2(get("_debt_by_year", col("year") - spec.years.first))
        )
        cleaned = cleaned.with_group_row(_debt_by_year(debt_lookup, spec)).with_columns(
            {DEBT: debt_with_fallback}
        )
    previous_rate = when(isnotnull("_previous_year"), round2(gap_fill_value(FX_RATE)))
    derived_columns: dict[str, Column] = {
        "inflation_band": INFLATION_BANDS.label(INFLATION),
        "fx_yoy_change_pct": percent_change(col(FX_RATE), previous_rate),
        "debt_sustainability": DEBT_CLASSES.label(DEBT),
        "real_gdp_proxy": difference(col(GROWTH), col(INFLATION)),
        "data_source": lit(spec.data_source),
        "loaded_at": lit(format_utc_timestamp(run_at or datetime.now(UTC))),
    }
    return _drop_helper_columns(cleaned.rows.withColumns(derived_columns))


def build_validated_facts(
    panel: DataFrame,
    debt_lookup: DataFrame | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    run_at: datetime | None = None,
    checks: Sequence[QualityCheck] | None = None,
) -> DataFrame:
    """Build fact rows for the entities that pass every quality check, as a single lazy plan.

    An entity with a duplicate year fails validation regardless of its values, so duplicates are merged up front. This
    limits each entity to one row per year in the range. The panel is shuffled once, and the result stays partitioned
    by entity and sorted by year.
    """
    facts = transform(
        OrderedRows.bounded(_merge_duplicate_years(panel, spec), ["entity"], ["year"]),
        debt_lookup,
        spec,
        run_at,
    )
    unique_year_check = QualityCheck("One row per year", col("copies") == 1)
    checked_facts = with_entity_passed(
        facts, [unique_year_check, *(checks or standard_checks(spec.years))]
    )
    return checked_facts.where("entity_passed").select(fact_columns(spec))


def _merge_duplicate_years(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Deduplicate by entity and year, with the row count in ``copies``. Only skewed entities are pre-aggregated."""

    def aggregate_by_entity_year(df: DataFrame) -> DataFrame:
        max_measures = [F.max(name).alias(name) for name in spec.measures]
        return df.groupBy("entity", "year").agg(
            F.sum("copies").alias("copies"), *max_measures
        )

    df = panel.where(spec.years.covers()).select(
        "entity", "year", lit(1).alias("copies"), *spec.measures
    )
    if skewed_entities := find_skewed_groups(
        df, ["entity"], get_max_group_rows(panel.sparkSession)
    )["entity"].to_pylist():
        is_skewed = col("entity").isin(skewed_entities)
        df = aggregate_by_entity_year(df.where(is_skewed)).union(df.where(~is_skewed))
    return aggregate_by_entity_year(df.repartition("entity"))


def _clean_ordered_rows(
    ordered_rows: OrderedRows, measures: Sequence[str]
) -> OrderedRows:
    measure_columns = {name: nan_to_null(name) for name in measures}
    scanned = ordered_rows.scan(
        _previous_year=previous_non_null(col("year")),
        **build_fill_scans(measure_columns),
    )
    filled_columns = {
        name: round2(coalesce(column, gap_fill_value(name)))
        for name, column in measure_columns.items()
    }
    return scanned.with_columns(
        {**filled_columns, "repeats_year": equal_null("year", "_previous_year")}
    )


def _debt_by_year(debt_lookup: DataFrame, spec: PanelSpec) -> DataFrame:
    """Aggregate to one row per entity, so the join reuses the window partitioning without shuffling facts by year."""
    return (
        observed(debt_lookup, years=spec.years)
        .groupBy("entity")
        .agg(array_by_year(spec.years).alias("_debt_by_year"))
    )


def _drop_helper_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[name for name in df.columns if name.startswith("_")])
