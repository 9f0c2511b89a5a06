"""DuckDB reference SQL for ``queries``, run on the same input tables to produce expected results for the tests."""

from macropanel.functions.sql import nan_to_null, pivot_columns, round2
from macropanel.panel import HEADLINE_MEASURES

REVISIONS = f"""
revisions AS (
    SELECT DISTINCT revision_id, entity, indicator, year, {nan_to_null("value")} AS value, published_at, received_at
    FROM indicator_revisions
), last_revisions AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (PARTITION BY entity, indicator, year ORDER BY published_at DESC, revision_id DESC) = 1
)"""

MERGED_CELLS = f"""
WITH {REVISIONS}
SELECT entity, indicator, year, value, revision_id FROM last_revisions WHERE value IS NOT NULL
UNION ALL
SELECT entity, indicator, year, max(value), NULL
FROM observations ANTI JOIN last_revisions USING (entity, indicator, year)
WHERE NOT isnan(value) GROUP BY entity, indicator, year
"""

VERSIONS = f"""
WITH {REVISIONS}, starts AS (
    SELECT * FROM revisions WINDOW w AS (PARTITION BY entity, indicator, year ORDER BY published_at, revision_id)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT revision_id, entity, indicator, year, value, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY entity, indicator, year ORDER BY published_at, revision_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
"""

PANEL_AS_OF = f"""
WITH {REVISIONS}, known AS (
    SELECT * FROM revisions
    JOIN (SELECT unnest(['2025-04-01', '2025-07-01', '2025-10-01', '2026-01-01'])::DATE AS as_of)
      ON epoch(received_at) < epoch(as_of)
    WHERE year BETWEEN 2000 AND 2023 AND indicator IN {HEADLINE_MEASURES}
    QUALIFY 1 = row_number()
        OVER (PARTITION BY as_of, entity, indicator, year ORDER BY published_at DESC, revision_id DESC)
)
SELECT as_of, entity, year, {pivot_columns(HEADLINE_MEASURES)} FROM known WHERE value IS NOT NULL GROUP BY ALL
"""

REVISION_SIZES = f"""
WITH {REVISIONS}, drifts AS (
    SELECT entity, indicator, year, count(*) AS n,
           last(value ORDER BY published_at, revision_id) - first(value ORDER BY published_at, revision_id) AS drift
    FROM revisions WHERE value IS NOT NULL GROUP BY ALL
)
SELECT indicator, year, count(*) AS cells, sum(n)::BIGINT AS revisions, count(*) FILTER (n > 1) AS revised_cells,
       count(*) FILTER (drift > 0) AS raised_cells, count(*) FILTER (drift < 0) AS lowered_cells,
       avg(abs(drift)) FILTER (n > 1) AS mean_abs_drift, max(abs(drift)) FILTER (n > 1) AS max_abs_drift
FROM drifts GROUP BY ALL
"""

REAL_GROWTH_RELEASES = f"""
WITH {REVISIONS}, inflation AS (
    SELECT * FROM revisions WHERE indicator = 'inflation_pct'
    QUALIFY row_number() OVER (PARTITION BY entity, year, published_at ORDER BY revision_id DESC) = 1
)
SELECT g.revision_id, g.entity, g.year, g.published_at, i.revision_id AS inflation_revision_id,
       {round2(f"{round2('g.value')} - {round2('i.value')}")} AS real_gdp_proxy
FROM revisions AS g
ASOF LEFT JOIN inflation AS i ON g.entity = i.entity AND g.year = i.year AND g.published_at >= i.published_at
WHERE g.indicator = 'gdp_growth_pct' AND g.value IS NOT NULL
"""
