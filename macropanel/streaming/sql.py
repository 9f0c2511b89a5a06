"""DuckDB SQL equivalents of the final results of ``queries``, run over the same tables as a reference in tests."""

from macropanel.functions.sql import debt_class, round2
from macropanel.panel import CHANGE_MEASURES
from macropanel.plans.sql import CHANGE_COLUMNS, cleaned_sql, wide_sql
from macropanel.revisions.sql import REVISIONS
from macropanel.sources.sql import USABLE_PAGES

INGESTED_VALUES = f"""
WITH {USABLE_PAGES}
SELECT entity, indicator, page, year, max(value) AS value, response_id
FROM usable JOIN valued USING (response_id) WHERE age = 1 GROUP BY ALL
"""

FETCH_HEALTH = """
SELECT to_timestamp((floor(epoch(fetched_at) / 86400) - days_back) * 86400) AS window_start, code, count(*) AS requests,
       count(*) FILTER (error IS NOT NULL OR http_status >= 400) AS failures, avg(elapsed_ms) AS mean_elapsed_ms,
       max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT *, unnest(range(7)) AS days_back FROM api_responses) GROUP BY ALL
"""

CURRENT_VALUES = f"""
WITH {REVISIONS}
SELECT entity, indicator, year, value, revision_id, published_at FROM last_revisions WHERE value IS NOT NULL
"""

ROUTED_REVISIONS = f"""
WITH {REVISIONS}
SELECT revision_id, entity,
       CASE WHEN code IS NULL THEN 'unknown_indicator'
            WHEN year NOT BETWEEN 2000 AND 2023 THEN 'outside_window' WHEN value IS NULL THEN 'withdrawal'
            WHEN indicator = 'inflation_pct' AND {round2("value")} <= -5
              OR indicator = 'gdp_growth_pct' AND {round2("value")} NOT BETWEEN -20 AND 30
              OR indicator = 'official_fx_rate' AND {round2("value")} <= 0 THEN 'out_of_range'
            ELSE 'ok' END AS outcome,
       outcome IN ('ok', 'withdrawal') AS accepted
FROM revisions LEFT JOIN indicator_catalog USING (indicator)
"""

DAILY_ACTIVITY = f"""
WITH {REVISIONS}
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_on, coalesce(region_name, 'unknown') AS region_name,
       count(*) AS revisions, count(*) - count(value) AS withdrawals,
       count(*) FILTER (epoch(received_at) - epoch(published_at) > 86400) AS late_revisions,
       count(DISTINCT entity) AS entity_count
FROM revisions LEFT JOIN entities USING (entity) GROUP BY ALL
"""

BAND_CHANGE_ALERTS = f"""
WITH {REVISIONS}
SELECT revision_id, entity, year, published_at,
       lag(to_label) OVER (PARTITION BY entity, year ORDER BY published_at, revision_id) AS from_label, to_label
FROM (SELECT *, {debt_class(round2("value"))} AS to_label FROM revisions WHERE indicator = 'central_govt_debt_pct_gdp')
QUALIFY from_label != to_label
"""

RELEASE_SESSIONS = f"""
WITH {REVISIONS}, pauses AS (
    SELECT *, epoch(published_at) - lag(epoch(published_at)) OVER (PARTITION BY entity ORDER BY published_at) AS pause
    FROM revisions
)
SELECT entity, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS revisions,
       min(year) AS first_year, max(year) AS last_year
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY entity ORDER BY published_at) AS session FROM pauses)
GROUP BY entity, session
"""

REVISED_YEARLY_CHANGES = f"""
WITH {REVISIONS}
SELECT entity, year, {CHANGE_COLUMNS} FROM {cleaned_sql(wide_sql("last_revisions", CHANGE_MEASURES), CHANGE_MEASURES)}
"""
