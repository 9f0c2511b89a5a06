"""Reference DuckDB SQL for ``queries``. Tests run it on the same tables to get the exact expected results."""

from macropanel.functions.sql import cells, correlation
from macropanel.plans.sql import YEAR_WINDOW, PANEL_LOAD

_CELLS = f"cells AS {cells()}"
_COMPARABLE = f"""{_CELLS}, comparable AS (
    SELECT cells.*, coalesce(region_name, 'unknown') AS region_name, coalesce(income_group, 'unknown') AS income_group,
           CASE WHEN population > 0 THEN population END AS weight
    FROM cells JOIN indicator_catalog USING (indicator) LEFT JOIN entities USING (entity)
    WHERE indicator != 'official_fx_rate'
)"""

SERIES_COVERAGE = f"""
WITH {_CELLS}, calendar AS (
    SELECT entity, indicator, unnest(range(2000, 2024))::INT AS year FROM entities, indicator_catalog
), marked AS (
    SELECT *, year - coalesce(max(year) FILTER (value IS NOT NULL)
                              OVER (PARTITION BY entity, indicator ORDER BY year), 1999) AS gap
    FROM calendar LEFT JOIN cells USING (entity, indicator, year)
)
SELECT entity, indicator, count(value)::INT AS years_covered, min(year) FILTER (gap = 0) AS first_year,
       max(year) FILTER (gap = 0) AS last_year, max(gap) AS longest_gap
FROM marked GROUP BY ALL
"""

INFLATION_EPISODES = f"""
WITH {_CELLS}, high AS (
    SELECT *, year - row_number() OVER {YEAR_WINDOW} AS run FROM cells WHERE indicator = 'inflation_pct' AND value > 20
)
SELECT entity, min(year) AS start_year, max(year) AS end_year, count(*)::INT AS years_count,
       max(value) AS peak_inflation, first(year ORDER BY value DESC, year) AS peak_year,
       (product(1 + value / 100) - 1) * 100 AS price_rise_pct
FROM high GROUP BY entity, run
"""

ROLLING_STATS = f"""
WITH {_CELLS}
SELECT entity, indicator, own.year, count(*) AS years_count, avg(past.value) AS mean_value,
       stddev_samp(past.value) AS volatility
FROM cells AS own JOIN cells AS past USING (entity, indicator)
WHERE past.year BETWEEN own.year - 4 AND own.year GROUP BY ALL
"""

INTERPOLATED_SERIES = f"""
WITH {_CELLS}, calendar AS (
    SELECT entity, indicator, unnest(range(min(year), max(year) + 1))::INT AS year FROM cells GROUP BY entity, indicator
)
SELECT c.*, CASE WHEN l.year = r.year THEN l.value
                 ELSE (l.value * (r.year - c.year) + r.value * (c.year - l.year)) / (r.year - l.year) END AS value,
       l.year != r.year AS interpolated
FROM calendar AS c
ASOF JOIN cells AS l ON c.entity = l.entity AND c.indicator = l.indicator AND c.year >= l.year
ASOF JOIN cells AS r ON c.entity = r.entity AND c.indicator = r.indicator AND c.year <= r.year
"""

OUTLIERS = f"""
WITH {_CELLS}, centred AS (
    SELECT *, median(value) OVER (PARTITION BY entity, indicator) AS series_median
    FROM cells WHERE indicator != 'official_fx_rate' QUALIFY count(*) OVER (PARTITION BY entity, indicator) >= 8
), spread AS (
    SELECT *, median(abs(value - series_median)) OVER (PARTITION BY entity, indicator) AS mad FROM centred
)
SELECT *, (value - series_median) / (1.4826 * nullif(mad, 0)) AS score FROM spread WHERE abs(score) > 5
"""

FALLBACK_RECONCILIATION = f"""
SELECT entity, indicator, count(ours.value + theirs.value) AS years_both,
       count(*) FILTER (theirs.value IS NULL) AS years_fallback_only,
       count(*) FILTER (ours.value IS NULL) AS years_source_only,
       avg(abs(ours.value - theirs.value)) AS mean_abs_diff, max(abs(ours.value - theirs.value)) AS max_abs_diff
FROM {cells("fallback_series")} AS ours FULL JOIN {cells()} AS theirs USING (entity, indicator, year)
GROUP BY entity, indicator HAVING count(ours.value) > 0
"""

LEAGUE_TABLE = f"""
WITH {_CELLS}, listed AS (SELECT * FROM cells SEMI JOIN indicator_catalog USING (indicator))
SELECT indicator, year, 'Top 5' AS category,
       row_number() OVER (PARTITION BY indicator, year ORDER BY value DESC, entity)::INT AS row_no, entity, value
FROM listed QUALIFY row_no <= 5
UNION ALL
SELECT indicator, year, 'Bottom 5',
       row_number() OVER (PARTITION BY indicator, year ORDER BY value, entity)::INT AS row_no, entity, value
FROM listed QUALIFY row_no <= 5
"""

REGIONAL_ROLLUP = f"""
WITH {_COMPARABLE}
SELECT indicator, year,
       CASE grouping(region_name, income_group) WHEN 0 THEN 'region_income' WHEN 1 THEN 'region' ELSE 'total'
       END AS grain,
       coalesce(region_name, 'all') AS region_name, coalesce(income_group, 'all') AS income_group,
       count(*) AS entity_count, avg(value) AS mean_value, sum(weight * value) / sum(weight) AS weighted_mean
FROM comparable GROUP BY indicator, year, ROLLUP (comparable.region_name, comparable.income_group)
"""

PEER_RANKS = f"""
WITH {_COMPARABLE}
SELECT entity, indicator, year, income_group, value, count(*) OVER peers AS peer_count,
       percent_rank() OVER (peers ORDER BY value) AS peer_rank, median(value) OVER peers AS peer_median
FROM comparable WINDOW peers AS (PARTITION BY indicator, year, income_group)
"""

CORRELATION_MATRIX = f"""
WITH {_CELLS}, listed AS (SELECT * FROM cells JOIN indicator_catalog USING (indicator))
SELECT year, a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS pairs,
       {correlation("a.value", "b.value")} AS correlation
FROM listed AS a JOIN listed AS b USING (entity, year) WHERE a.ordinal < b.ordinal GROUP BY ALL
"""

DEBT_TRANSITIONS = f"""
WITH {PANEL_LOAD}, moves AS (
    SELECT b.year, a.debt_sustainability AS from_label, b.debt_sustainability AS to_label, count(*) AS transitions
    FROM loaded AS a JOIN loaded AS b ON a.entity = b.entity AND a.year + 1 = b.year GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY year, from_label) AS share FROM moves
"""

BAND_SHARES = f"""
WITH {PANEL_LOAD}
SELECT *, entity_count / sum(entity_count) OVER (PARTITION BY year) AS share
FROM (SELECT year, inflation_band, debt_sustainability, count(*) AS entity_count FROM loaded GROUP BY ALL)
"""

FX_INFLATION_CORRELATION = f"""
WITH {PANEL_LOAD}
SELECT entity, count(fx_yoy_change_pct) AS pairs, {correlation("fx_yoy_change_pct", "inflation_pct")} AS corr_same,
       {correlation("fx_yoy_change_pct", "next_inflation")} AS corr_next
FROM (SELECT *, lead(inflation_pct) OVER {YEAR_WINDOW} AS next_inflation FROM loaded) GROUP BY entity
"""

DEPRECIATION_EVENT_STUDY = f"""
WITH {PANEL_LOAD}
SELECT coalesce(income_group, 'unknown') AS income_group, near.year - events.year AS year_offset, count(*) AS pairs,
       avg(near.inflation_pct) AS mean_inflation, avg(near.gdp_growth_pct) AS mean_growth
FROM loaded AS events JOIN loaded AS near USING (entity) LEFT JOIN entities USING (entity)
WHERE events.fx_yoy_change_pct > 15 AND abs(near.year - events.year) <= 3 GROUP BY ALL
"""

STRESS_WATCHLIST = f"""
WITH {PANEL_LOAD}, signals AS (
    SELECT entity, year, inflation_pct > 20 AS high_inflation, (fx_yoy_change_pct > 15) IS TRUE AS sharp_depreciation,
           (central_govt_debt_pct_gdp >= 90) IS TRUE AS debt_distress,
           high_inflation::INT + sharp_depreciation::INT + debt_distress::INT >= 2 AS listed
    FROM loaded
)
SELECT * EXCLUDE (listed), lag(listed) OVER {YEAR_WINDOW} IS NOT TRUE AS is_new FROM signals QUALIFY listed
"""

COMPOUND_INDEXES = f"""
WITH {PANEL_LOAD}
SELECT entity, year,
       100 * product(1 + inflation_pct / 100) OVER so_far / first(1 + inflation_pct / 100) OVER so_far AS price_index,
       100 * product(1 + gdp_growth_pct / 100) OVER so_far / first(1 + gdp_growth_pct / 100) OVER so_far
           AS output_index,
       100 * official_fx_rate / first(official_fx_rate) OVER so_far AS fx_index,
       100 * price_index / fx_index AS dollar_price_index
FROM loaded WINDOW so_far AS {YEAR_WINDOW}
"""

HIERARCHY_ROLLUP = f"""
WITH RECURSIVE {_CELLS}, links AS (
    SELECT entity, parent_entity AS parent FROM entities WHERE parent_entity IN (SELECT entity FROM entities)
), reach AS (
    SELECT * FROM links UNION SELECT reach.entity, links.parent FROM reach JOIN links ON reach.parent = links.entity
), ancestors AS (
    SELECT entity, entity AS ancestor, 0 AS depth FROM entities
    UNION ALL
    SELECT ancestors.entity, parent, depth + 1 FROM ancestors JOIN links ON ancestor = links.entity
    WHERE links.entity NOT IN (SELECT entity FROM reach WHERE entity = parent)
), rates AS (
    SELECT entity, value, population FROM cells JOIN entities USING (entity)
    WHERE indicator = 'inflation_pct' AND year = 2023 AND population > 0
)
SELECT * FROM (SELECT entity, arg_max(ancestor, depth) AS root_entity, max(depth) AS depth FROM ancestors GROUP BY ALL)
JOIN (
    SELECT ancestor AS entity, count(*) AS members, sum(value * population) / sum(population) AS weighted_inflation
    FROM ancestors LEFT JOIN rates USING (entity) GROUP BY ancestor
) USING (entity)
"""

COPY_GROUPS = f"""
WITH RECURSIVE {_CELLS}, runs AS (
    SELECT entity, indicator, year,
           list(value + 0.0) OVER (PARTITION BY entity, indicator ORDER BY year RANGE 5 PRECEDING) AS run
    FROM cells WHERE indicator != 'official_fx_rate' QUALIFY len(run) = 6
), links AS (
    SELECT DISTINCT a.entity, b.entity AS other FROM runs AS a JOIN runs AS b USING (indicator, year, run)
    WHERE a.entity != b.entity
), reach AS (
    SELECT * FROM links UNION SELECT reach.entity, links.other FROM reach JOIN links ON reach.other = links.entity
)
SELECT entity, min(other) AS group_entity, count(*) AS group_size FROM reach GROUP BY entity
"""
