"""Identify the raw rows that fail validation so they can be quarantined and corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from macropanel.operators.fill import build_entity_histories
from macropanel.operators.quality import standard_checks, violations, year_range_check
from macropanel.panel import DEFAULT_SPEC, PanelSpec
from macropanel.plans.transform import clean

QUARANTINE = "quarantined_rows"


def failing_rows(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row per panel row and failed check, with the raw measures.

    As in validation, checks run on filled and rounded values; ``bad_value`` holds the value that failed. Rows outside
    the analysis window are reported only for the year range check.
    """
    checks = standard_checks(spec.years)
    checked_measures = [check.measure for check in checks if check.measure]
    df = panel.select(
        "row_id",
        "entity",
        "year",
        *checked_measures,
        struct(*spec.measures).alias("raw")
    )
    in_window_violations = violations(
        clean(build_entity_histories(df, spec), checked_measures), checks
    )
    year_range_violations = violations(
        df.where(~spec.years.covers()), [year_range_check(spec.years)]
    )
    columns = ["row_id", "check_name", "entity", "year", "bad_value", "raw.*"]
    return in_window_violations.select(columns).union(
        year_range_violations.select(columns)
    )
