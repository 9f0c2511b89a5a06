"""DuckDB SQL reference implementations of ``queries``, run over the same tables to get expected results in tests."""

PARSED = """
bodies AS (
    SELECT * EXCLUDE (body), error IS NOT NULL OR coalesce(http_status >= 400, false) AS failed,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS document
    FROM api_responses
), members AS (
    SELECT response_id, unnest(list) AS member, generate_subscripts(list, 1)::INT AS record_no
    FROM (SELECT response_id, json_extract(document, '$[1][*]') AS list FROM bodies)
), valued AS (
    SELECT response_id, record_no,
           CASE WHEN regexp_full_match(member ->> 'date', '[0-9]{4}') THEN (member ->> 'date')::INT END AS year,
           CASE WHEN json_type(member, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (member ->> 'value')::DOUBLE END AS value
    FROM members WHERE json_type(member, '$.value') != 'NULL'
), responses AS (
    SELECT *,
           failed OR document IS NULL
               OR response_id IN (SELECT response_id FROM valued WHERE year IS NULL OR value IS NULL) AS bad,
           row_number() OVER (PARTITION BY entity, code, page ORDER BY fetched_at DESC, response_id DESC) = 1 AS latest
    FROM bodies
)"""

LANDED_RESPONSES = """
SELECT response_id, entity, code, page, error, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM api_responses
"""

RESPONSE_STATUSES = f"""
WITH {PARSED}
SELECT response_id, entity, code, page, CASE WHEN bad THEN 'error' WHEN n > 0 THEN 'ok' ELSE 'empty' END AS status,
       CASE WHEN bad THEN 0 ELSE coalesce(n, 0) END AS value_count
FROM responses LEFT JOIN (SELECT response_id, count(*) AS n FROM valued GROUP BY ALL) USING (response_id)
"""

RESPONSE_VALUES = f"""
WITH {PARSED}
SELECT response_id, record_no, entity, indicator, year, value
FROM responses JOIN indicator_catalog USING (code) JOIN valued USING (response_id) WHERE NOT bad
"""

PAGE_COMPLETENESS = f"""
WITH {PARSED}, series AS (
    SELECT entity, code,
           max(try_cast(json_extract(document, '$[0].pages')::VARCHAR AS BIGINT)) FILTER (NOT bad) AS pages_announced,
           count(*) FILTER (NOT bad) AS pages_landed,
           max(try_cast(json_extract(document, '$[0].total')::VARCHAR AS BIGINT)) FILTER (NOT bad) AS records_announced,
           coalesce(sum(json_array_length(document, '$[1]')) FILTER (NOT bad), 0)::BIGINT AS records_landed
    FROM responses WHERE latest GROUP BY ALL
)
SELECT *, coalesce(pages_announced = pages_landed AND records_announced = records_landed, false) AS complete FROM series
"""

REFETCH_PLAN = f"""
WITH {PARSED}, series AS (
    SELECT entity, code, max(fetched_at) AS last_fetched_at, bool_or(bad AND latest) AS bad FROM responses GROUP BY ALL
)
SELECT entity, code,
       CASE WHEN last_fetched_at IS NULL THEN 'never' WHEN bad THEN 'failed'
            WHEN (SELECT epoch(max(fetched_at)) FROM api_responses) - epoch(last_fetched_at) > 180 * 86400 THEN 'stale'
       END AS reason, last_fetched_at
FROM (SELECT entity, code FROM entities, indicator_catalog) LEFT JOIN series USING (entity, code)
WHERE reason IS NOT NULL
"""

OUTAGE_PERIODS = """
WITH requests AS (
    SELECT entity, code, response_id, fetched_at, error IS NOT NULL OR coalesce(http_status >= 400, false) AS failed,
           row_number() OVER w AS place, lead(fetched_at) OVER w AS next_at
    FROM api_responses WINDOW w AS (PARTITION BY entity ORDER BY fetched_at, response_id)
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY entity ORDER BY place) AS spell FROM requests WHERE failed
)
SELECT first(response_id ORDER BY place) AS first_response_id, entity, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, count(*) AS failures, count(DISTINCT code) AS codes_affected,
       last(next_at ORDER BY place) AS recovered_at
FROM failures GROUP BY entity, spell
"""

USABLE_PAGES = f"""{PARSED}, usable AS (
    SELECT response_id, entity, indicator, page, count(*) OVER (PARTITION BY entity, code, page) AS fetches,
           row_number() OVER (PARTITION BY entity, code, page ORDER BY fetched_at DESC, response_id DESC) AS age
    FROM responses JOIN indicator_catalog USING (code) WHERE NOT bad
)"""

REFETCH_DIFFERENCES = f"""
WITH {USABLE_PAGES}, paired AS (
    SELECT entity, indicator, page, year, max(value) FILTER (age = 2) AS old_value,
           max(value) FILTER (age = 1) AS new_value
    FROM usable JOIN valued USING (response_id) WHERE fetches > 1 GROUP BY ALL
)
SELECT entity, indicator, page, year,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_value, new_value
FROM paired WHERE old_value IS DISTINCT FROM new_value
"""
