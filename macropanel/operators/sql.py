"""DuckDB SQL equivalents of ``queries`` over the same tables, used as reference results in tests."""

from macropanel.functions.sql import (
    cells,
    nan_to_null,
    outer_join,
    pivot_columns,
    round2,
)
from macropanel.panel import MEASURES

_IN_CATALOG = (
    "NOT isnan(value) AND indicator IN (SELECT indicator FROM indicator_catalog)"
)
_VALID_OBSERVATIONS_CTE = f"kept AS (SELECT entity, year, indicator, value FROM observations WHERE {_IN_CATALOG})"
_PANEL_CELLS = " UNION ALL ".join(
    f"SELECT row_id, '{name}' AS indicator, entity, year, {nan_to_null(name)} AS value FROM annual_panel"
    for name in MEASURES
)

OBSERVATIONS_WITH_FALLBACK = f"""
WITH {_VALID_OBSERVATIONS_CTE}
SELECT *, 'source' AS origin FROM kept
UNION ALL
SELECT entity, year, indicator, value, 'fallback' FROM fallback_series
WHERE {_IN_CATALOG} AND entity NOT IN (SELECT entity FROM kept)
"""

ALIGNED_SERIES = f"WITH {_VALID_OBSERVATIONS_CTE} {outer_join('kept', MEASURES)}"

PIVOTED_INDICATORS = f"""
WITH {_VALID_OBSERVATIONS_CTE}
SELECT entity, year, {pivot_columns(MEASURES)}, count(*) - count(DISTINCT indicator) AS extra_rows FROM kept GROUP BY ALL
"""

FORWARD_FILLED_PANEL = f"""
SELECT row_id, entity, year,
       {", ".join(f"last_value({nan_to_null(name)} IGNORE NULLS) OVER w AS {name}" for name in MEASURES)}
FROM annual_panel WHERE year BETWEEN 2000 AND 2023 WINDOW w AS (PARTITION BY entity ORDER BY year, row_id)
"""

FILLED_CELLS = f"""
WITH neighbours AS (
    SELECT *, last_value(value IGNORE NULLS) OVER up AS before, first_value(value IGNORE NULLS) OVER down AS after,
           last_value(CASE WHEN value IS NOT NULL THEN year END IGNORE NULLS) OVER up AS year_before,
           first_value(CASE WHEN value IS NOT NULL THEN year END IGNORE NULLS) OVER down AS year_after
    FROM ({_PANEL_CELLS}) WHERE year BETWEEN 2000 AND 2023
    WINDOW up AS (PARTITION BY entity, indicator ORDER BY year, row_id ROWS UNBOUNDED PRECEDING),
           down AS (PARTITION BY entity, indicator ORDER BY year, row_id
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT row_id, indicator, entity, year, coalesce(before, after) AS value,
       CASE WHEN neighbours.value IS NOT NULL THEN 'observed' WHEN before IS NOT NULL THEN 'forward'
            WHEN after IS NOT NULL THEN 'backward' ELSE 'none' END AS origin,
       coalesce(year_before, year_after) AS source_year
FROM neighbours
"""

MISSING_CELLS = f"""
SELECT panel.entity, count(DISTINCT row_id) AS raw_rows,
       count(DISTINCT row_id) FILTER (origin IS NOT NULL) AS window_rows,
       count(*) FILTER (origin != 'observed') AS missing_before, count(*) FILTER (origin = 'none') AS missing_after
FROM annual_panel AS panel LEFT JOIN ({FILLED_CELLS}) USING (row_id) GROUP BY ALL
"""

SERIES_CHANGES = f"""
WITH rounded AS (SELECT * REPLACE ({round2("value")} AS value) FROM {cells()}), paired AS (
    SELECT *, lag(year) OVER w AS previous_year, lag(value) OVER w AS previous_value
    FROM rounded WINDOW w AS (PARTITION BY entity, indicator ORDER BY year)
)
SELECT *, {round2("value - previous_value")} AS abs_change,
       {round2("(value / nullif(previous_value, 0) - 1) * 100")} AS pct_change
FROM paired
"""

RAW_DATA_ISSUES = """
WITH classed AS (
    SELECT *, CASE WHEN indicator NOT IN (SELECT indicator FROM indicator_catalog) THEN 'unknown'
                   WHEN value IS NULL OR isnan(value) THEN 'missing'
                   WHEN year NOT BETWEEN 2000 AND 2023 THEN 'outside' ELSE 'usable' END AS kind
    FROM observations
), compared AS (
    SELECT *, count(DISTINCT value) OVER (PARTITION BY entity, indicator, year, kind) AS variants FROM classed
)
SELECT entity, count(*) AS total_rows, count(*) FILTER (kind = 'unknown') AS unknown_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows, count(*) FILTER (kind = 'outside') AS outside_rows,
       count(*) FILTER (kind = 'usable') AS usable_rows,
       usable_rows - count(DISTINCT (indicator, year)) FILTER (kind = 'usable') AS duplicate_rows,
       count(DISTINCT (indicator, year)) FILTER (kind = 'usable' AND variants > 1) AS conflicting_cells,
       duplicate_rows = 0 AS passed
FROM compared GROUP BY entity
"""
