"""DuckDB reference SQL for ``queries``, run on the same input tables to produce expected results for the tests."""

from macropanel.functions.sql import exact_mean, round2
from macropanel.panel import CREDIT, DEBT, FX_RATE, GROWTH, INFLATION, MEASURES
from macropanel.plans.sql import (
    YEAR_WINDOW,
    CHANGE_COLUMNS,
    DERIVED,
    PANEL_LOAD,
    SUMMARY_COLUMNS,
)


def _row_number_sql(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY entity ORDER BY {order_by})::INT AS row_no"


def _yoy_change_sql(measure: str) -> str:
    return round2(f"{measure} - lag({measure}) OVER {YEAR_WINDOW}")


_LOADED = f"WITH {PANEL_LOAD}"

MACRO_SUMMARY = f"""{_LOADED}
SELECT entity, year, {_row_number_sql("year DESC")}, {INFLATION}, {GROWTH}, {FX_RATE} AS usd_rate, {DEBT} AS govt_debt_pct_gdp,
       inflation_band, debt_sustainability
FROM loaded
"""

DECADE_AVERAGES = f"""{_LOADED}
SELECT entity, (year // 10 * 10) || 's' AS decade, {exact_mean(INFLATION)} AS avg_inflation,
       {exact_mean(GROWTH)} AS avg_gdp_growth, {exact_mean(FX_RATE)} AS avg_usd_rate,
       {exact_mean(DEBT, 1)} AS avg_debt_pct_gdp
FROM loaded GROUP BY entity, decade
"""

HIGH_INFLATION = f"""{_LOADED}
SELECT entity, year, {_row_number_sql(f"{INFLATION} DESC, year")}, {INFLATION}, {GROWTH}, {FX_RATE},
       real_gdp_proxy AS real_gdp_approx
FROM loaded WHERE {INFLATION} > 20
"""

RECENT_CHANGES = f"""{_LOADED}
SELECT entity, year, {_row_number_sql("year DESC")}, {INFLATION}, {_yoy_change_sql(INFLATION)} AS inflation_change,
       {GROWTH}, {_yoy_change_sql(GROWTH)} AS gdp_change, {FX_RATE}, {_yoy_change_sql(FX_RATE)} AS fx_change
FROM loaded QUALIFY row_no <= 10
"""

DEBT_BREAKDOWN = f"""{_LOADED}
SELECT entity, debt_sustainability, {_row_number_sql("count(*) DESC, debt_sustainability")}, count(*) AS years_count,
       {exact_mean(GROWTH)} AS avg_gdp_growth, {exact_mean(INFLATION)} AS avg_inflation
FROM loaded GROUP BY entity, debt_sustainability
"""

FX_REGIMES = f"""{_LOADED}
SELECT entity, year, {INFLATION}, fx_yoy_change_pct,
       CASE WHEN fx_yoy_change_pct > 15 THEN 'Sharp Depreciation'
            WHEN fx_yoy_change_pct > 5 THEN 'Moderate Depreciation'
            WHEN fx_yoy_change_pct >= 0 THEN 'Stable/Mild' ELSE 'Appreciation' END AS fx_regime
FROM loaded QUALIFY row_number() OVER {YEAR_WINDOW} > 1
"""

GROWTH_EXTREMES = f"""{_LOADED}
SELECT entity, 'Top 5' AS category, year, {_row_number_sql(f"{GROWTH} DESC, year")}, {GROWTH}, {INFLATION}
FROM loaded QUALIFY row_no <= 5
UNION ALL
SELECT entity, 'Bottom 5', year, {_row_number_sql(f"{GROWTH}, year")}, {GROWTH}, {INFLATION} FROM loaded QUALIFY row_no <= 5
"""

CREDIT_DEPTH = f"""{_LOADED}
SELECT entity, year, {CREDIT}, {_yoy_change_sql(CREDIT)} AS yoy_change,
       CASE WHEN {CREDIT} > 20 THEN 'Deep' WHEN {CREDIT} > 15 THEN 'Moderate' ELSE 'Shallow' END AS credit_depth
FROM loaded
"""

PACK_MANIFEST = f"""{_LOADED}, sizes AS (
    SELECT entity, count(*) AS macro_summary, count(*) AS credit_depth, count(*) - 1 AS fx_regime,
           least(count(*), 10) AS recent_changes, least(2 * count(*), 10) AS growth_extremes,
           count(DISTINCT year // 10) AS decade_averages, count(*) FILTER ({INFLATION} > 20) AS high_inflation,
           count(DISTINCT debt_sustainability) AS debt_breakdown
    FROM loaded GROUP BY entity
)
SELECT report_name, entity, row_count
FROM (UNPIVOT sizes ON COLUMNS(* EXCLUDE (entity)) INTO NAME report_name VALUE row_count) WHERE row_count > 0
"""

CHART_SERIES = f"""{_LOADED}
SELECT entity, year, {INFLATION}, {GROWTH}, {FX_RATE}, {CREDIT}, {DEBT},
       CASE WHEN {DEBT} > 90 THEN 'red' WHEN {DEBT} > 60 THEN 'amber' ELSE 'green' END AS debt_alert
FROM loaded
"""

FULL_COLUMNS = f"""{_LOADED}
SELECT entity, {", ".join(f"list({name} ORDER BY year) AS {name}" for name in ("year", *MEASURES, *DERIVED))}
FROM loaded GROUP BY entity
"""

SUMMARY_RECORDS = f"""{_LOADED}
SELECT entity, year, {_row_number_sql("year")}, {SUMMARY_COLUMNS}, true AS has_debt_field FROM loaded
"""

CHANGE_RECORDS = f"""{_LOADED}
SELECT entity, year, {_row_number_sql("year DESC")}, {CHANGE_COLUMNS} FROM loaded QUALIFY row_no <= 15
"""
