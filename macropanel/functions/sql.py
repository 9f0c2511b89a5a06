"""Shared fragments of the DuckDB queries in the ``sql`` modules, which tests use to validate the Spark queries."""


def round2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


def exact_mean(expr: str, places: int = 2) -> str:
    """Build SQL for a mean rounded half away from zero, using integer arithmetic."""
    total = f"sum(round({expr} * 100)::HUGEINT)"
    divisor = f"(count({expr}) * {10 ** (2 - places)})"
    return f"((sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})))::DOUBLE / {10**places})"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def correlation(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN count(*) {non_null} >= 3 AND count(DISTINCT {x}) {non_null} > 1 AND count(DISTINCT {y}) {non_null} > 1
                    THEN corr({x}, {y}) END"""


def inflation_band(expr: str) -> str:
    return f"""CASE WHEN {expr} IS NULL THEN 'nan' WHEN {expr} <= 5 THEN 'Low (<5%)'
                    WHEN {expr} <= 10 THEN 'Moderate (5-10%)' WHEN {expr} <= 20 THEN 'High (10-20%)'
                    ELSE 'Very High (>20%)' END"""


def debt_class(expr: str) -> str:
    return f"""CASE WHEN {expr} IS NULL THEN 'Unknown' WHEN {expr} < 60 THEN 'Sustainable (<60%)'
                    WHEN {expr} < 90 THEN 'Warning (60-90%)' ELSE 'Distress (>90%)' END"""


def cells(table: str = "observations") -> str:
    """Build a subquery for the maximum value per entity, indicator and year in the analysis window."""
    return f"""(SELECT entity, indicator, year, max(value) AS value FROM {table}
                WHERE NOT isnan(value) AND year BETWEEN 2000 AND 2023 GROUP BY ALL)"""


def pivot_columns(measures) -> str:
    return ", ".join(
        f"max(value) FILTER (indicator = '{name}') AS {name}" for name in measures
    )


def outer_join(table: str, measures, join_keys: str = "entity, year") -> str:
    first, *rest = (
        f"(SELECT {join_keys}, value AS {name} FROM {table} WHERE indicator = '{name}')"
        for name in measures
    )
    joins = " ".join(f"FULL JOIN {subquery} USING ({join_keys})" for subquery in rest)
    return f"SELECT {join_keys}, {', '.join(measures)} FROM {first} {joins}"
