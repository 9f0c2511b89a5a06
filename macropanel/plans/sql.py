"""The results of ``queries`` as plain DuckDB SQL over the same tables, for the tests to compare with.

``loaded_at`` is the time of the statement, so it matches a load's only in its format.
"""

from macropanel.functions.sql import (
    debt_class,
    inflation_band,
    nan_to_null,
    outer_join,
    pivot_columns,
    round2,
)
from macropanel.panel import (
    CHANGE_MEASURES,
    DEBT,
    DEFAULT_SPEC,
    HEADLINE_MEASURES,
    MEASURES,
)
from macropanel.revisions.sql import MERGED_CELLS
from macropanel.sources.sql import PARSED

YEAR_WINDOW = "(PARTITION BY entity ORDER BY year)"
DERIVED = (
    "inflation_band",
    "fx_yoy_change_pct",
    "debt_sustainability",
    "real_gdp_proxy",
    "data_source",
    "loaded_at",
)
SUMMARY_COLUMNS = f"{', '.join(HEADLINE_MEASURES)}, inflation_band, debt_sustainability"
YOY_DIFFERENCES = ", ".join(
    f"{round2(f'{name} - lag({name}) OVER {YEAR_WINDOW}')} AS {name}_yoy"
    for name in CHANGE_MEASURES
)
CHANGE_COLUMNS = f"{', '.join(CHANGE_MEASURES)}, {YOY_DIFFERENCES}"


def cleaned_sql(wide: str, measures) -> str:
    """The window's rows of ``wide``, filled and rounded."""
    filled = ", ".join(
        round2(
            f"coalesce(last_value({nan_to_null(name)} IGNORE NULLS) OVER up, "
            f"first_value({nan_to_null(name)} IGNORE NULLS) OVER down)"
        )
        + f" AS {name}"
        for name in measures
    )
    return f"""(
    SELECT row_id, entity, year, {filled} FROM {wide} WHERE year BETWEEN 2000 AND 2023
    WINDOW up AS (PARTITION BY entity ORDER BY year, row_id ROWS UNBOUNDED PRECEDING),
           down AS (PARTITION BY entity ORDER BY year, row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


def load_sql(wide: str, measures=MEASURES) -> str:
    """The steps ``facts``, ``failures`` and ``loaded`` for the wide rows of ``wide``."""
    return f"""
with_debt AS (
    SELECT cleaned.* REPLACE (
        CASE WHEN count({DEBT}) OVER (PARTITION BY entity) = 0 THEN {round2(nan_to_null("value"))} ELSE {DEBT} END
        AS {DEBT})
    FROM {cleaned_sql(wide, measures)} AS cleaned LEFT JOIN debt_lookup USING (entity, year)
), facts AS (
    SELECT *, {inflation_band("inflation_pct")} AS inflation_band,
           {round2("(official_fx_rate / nullif(lag(official_fx_rate) OVER history, 0) - 1) * 100")}
               AS fx_yoy_change_pct,
           {debt_class(DEBT)} AS debt_sustainability, {round2("gdp_growth_pct - inflation_pct")} AS real_gdp_proxy,
           '{DEFAULT_SPEC.data_source}' AS data_source,
           strftime(make_timestamp(epoch_us(now())), '%Y-%m-%d %H:%M:%S') AS loaded_at
    FROM with_debt WINDOW history AS (PARTITION BY entity ORDER BY year, row_id)
), failures AS (
    SELECT row_id, 'No duplicate years' AS check_name, entity, year, NULL::DOUBLE AS bad_value FROM facts
    QUALIFY row_number() OVER (PARTITION BY entity, year ORDER BY row_id) > 1
    UNION ALL SELECT row_id, 'Inflation > -5%', entity, year, inflation_pct FROM facts
    WHERE (inflation_pct > -5) IS NOT TRUE
    UNION ALL SELECT row_id, 'GDP growth in [-20%, 30%]', entity, year, gdp_growth_pct FROM facts
    WHERE (gdp_growth_pct BETWEEN -20 AND 30) IS NOT TRUE
    UNION ALL SELECT row_id, 'FX rate positive', entity, year, official_fx_rate FROM facts
    WHERE (official_fx_rate > 0) IS NOT TRUE
    UNION ALL SELECT row_id, 'No fully null rows', entity, year, NULL FROM facts
    WHERE inflation_pct IS NULL AND gdp_growth_pct IS NULL
), loaded AS (
    SELECT * EXCLUDE (row_id) FROM facts WHERE entity NOT IN (SELECT entity FROM failures)
)"""


def extract_sql(
    measures=MEASURES,
    catalog: str = "indicator_catalog",
    responses: str = "api_responses",
) -> str:
    """The steps ``extracted`` (long) and ``wide``."""
    return f"""{PARSED.replace("api_responses", responses)}, pages AS (
    SELECT response_id, entity, indicator FROM responses JOIN {catalog} USING (code) WHERE latest
    QUALIFY NOT bool_or(bad) OVER (PARTITION BY entity, code)
), fetched AS (
    SELECT entity, year, 'api' AS origin, indicator, value FROM pages JOIN valued USING (response_id)
), extracted AS (
    SELECT * FROM fetched UNION ALL
    SELECT entity, year, 'fallback', indicator, value FROM fallback_series SEMI JOIN {catalog} USING (indicator)
    WHERE NOT isnan(value) AND entity NOT IN (SELECT entity FROM fetched)
), wide AS ({outer_join("extracted", measures, "entity, year, origin")})"""


_NUMBERED_WIDE = "(SELECT *, row_number() OVER () AS row_id FROM wide)"

# Of a repeated year's values, the greatest fills the gaps around it.
_MAX_FILL_COLUMNS = ", ".join(
    f"""coalesce({name}, arg_max({name}, (year, {name})) OVER {YEAR_WINDOW},
                 arg_max({name}, (-year, {name})) OVER (PARTITION BY entity)) AS {name}"""
    for name in MEASURES
)
_WIDE_WITH_MAX_FILL = f"(SELECT row_id, entity, year, {_MAX_FILL_COLUMNS} FROM {_NUMBERED_WIDE} WHERE year BETWEEN 2000 AND 2023)"


def full_run_sql(
    measures=MEASURES,
    catalog: str = "indicator_catalog",
    responses: str = "api_responses",
) -> str:
    """The fact table after a load from the responses."""
    steps = f"{extract_sql(measures, catalog, responses)}, {load_sql(_NUMBERED_WIDE, measures)}"
    return f"WITH {steps} SELECT * FROM loaded"


def wide_sql(cells: str, measures=MEASURES) -> str:
    """One wide row per entity and year of long ``cells``."""
    return f"""(SELECT 0 AS row_id, entity, year, {pivot_columns(measures)} FROM {cells}
                WHERE NOT isnan(value) AND indicator IN {measures} GROUP BY entity, year)"""


PANEL_LOAD = load_sql("annual_panel")

WIDE_PANEL = f"WITH {extract_sql()} SELECT * FROM wide"

SKIPPED_SERIES = f"""
WITH {PARSED}
SELECT entity, indicator,
       coalesce(min(CASE WHEN failed THEN 'request failed' WHEN document IS NULL THEN 'body is not a JSON array'
                         WHEN bad THEN 'malformed record' END), 'no values') AS skip_reason
FROM responses JOIN indicator_catalog USING (code) LEFT JOIN valued USING (response_id)
WHERE latest GROUP BY entity, indicator HAVING bool_or(bad) OR count(value) = 0
"""

FACT_ROWS = f"WITH {PANEL_LOAD} SELECT * FROM facts"

LATEST_PERIODS = f"""
WITH {PANEL_LOAD}
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY year, row_id)::INT AS row_no, year,
       {", ".join(CHANGE_MEASURES)}, inflation_band, debt_sustainability
FROM (SELECT * FROM facts QUALIFY row_number() OVER (PARTITION BY entity ORDER BY year DESC, row_id DESC) <= 8)
"""

_CHECK_NAMES = """['No duplicate years', 'Year range 2000-2023', 'Inflation > -5%', 'GDP growth in [-20%, 30%]',
                  'FX rate positive', 'No fully null rows']"""

CHECK_RESULTS = f"""
WITH {PANEL_LOAD}, expected AS (
    SELECT entity, unnest({_CHECK_NAMES}) AS check_name
    FROM (SELECT DISTINCT entity FROM facts)
)
SELECT entity, check_name, count(row_id) AS violations, count(row_id) = 0 AS passed,
       entity IN (SELECT entity FROM loaded) AS entity_passed
FROM expected LEFT JOIN failures USING (entity, check_name) GROUP BY entity, check_name
"""

QUARANTINED_ROWS = f"""
WITH {PANEL_LOAD}
SELECT * FROM failures
UNION ALL SELECT row_id, 'Year range 2000-2023', entity, year, NULL FROM annual_panel
WHERE year NOT BETWEEN 2000 AND 2023
"""

SUMMARY_WITH_CHANGES = f"WITH {PANEL_LOAD} SELECT entity, year, {SUMMARY_COLUMNS}, {YOY_DIFFERENCES} FROM loaded"

YEARLY_CHANGES = f"WITH {PANEL_LOAD} SELECT entity, year, {CHANGE_COLUMNS} FROM loaded"

_TABLES = """(VALUES ('macro_indicators', 16), ('macro_summary', 8), ('yearly_changes', 8))
    AS tables(table_name, column_count)"""

TABLE_OVERVIEW = f"""
WITH {PANEL_LOAD}
SELECT 'after' AS phase, table_name, column_count, totals.* FROM {_TABLES}, (
    SELECT count(*) AS row_count, count(DISTINCT entity) AS entity_count, min(year) AS first_year,
           max(year) AS last_year
    FROM loaded) AS totals
UNION ALL SELECT 'before', table_name, column_count, 0, 0, NULL, NULL FROM {_TABLES}
"""

FULL_RUN_FACTS = full_run_sql()

_LISTED_ENTITIES = """(SELECT entity FROM api_responses JOIN indicator_catalog USING (code)
                       UNION SELECT entity FROM fallback_series)"""

RUN_AUDIT = f"""
WITH {extract_sql()}, {load_sql(_NUMBERED_WIDE)}
SELECT entity, coalesce((SELECT min(origin) FROM wide WHERE entity = e.entity), 'none') AS origin,
       (SELECT count(DISTINCT indicator) FROM fetched WHERE entity = e.entity) AS series_extracted,
       (SELECT count(*) FROM fetched WHERE entity = e.entity) AS records_extracted,
       (SELECT count(*) FROM wide WHERE entity = e.entity) AS wide_rows,
       (SELECT count(*) FROM facts WHERE entity = e.entity) AS fact_rows,
       (SELECT count(DISTINCT check_name) FROM failures WHERE entity = e.entity) AS failed_checks,
       (SELECT count(*) FROM loaded WHERE entity = e.entity) AS loaded_rows
FROM {_LISTED_ENTITIES} AS e
"""

RUN_METRICS = f"""
WITH {extract_sql()}, {load_sql(_WIDE_WITH_MAX_FILL)}, present AS (
    SELECT DISTINCT entity, indicator FROM extracted
), gaps AS (
    SELECT entity, count(*) - count(value) AS before, CASE WHEN count(value) = 0 THEN count(*) ELSE 0 END AS after
    FROM (FROM wide UNPIVOT INCLUDE NULLS (value FOR indicator IN ({", ".join(MEASURES)})))
    SEMI JOIN present USING (entity, indicator) WHERE year BETWEEN 2000 AND 2023 GROUP BY entity, indicator
), counted(entity, metric, item, value) AS (
    SELECT entity, 'records', indicator, count(*) FROM fetched GROUP BY entity, indicator
    UNION ALL SELECT entity, 'columns', 'extract', 1 + count(*) FROM present GROUP BY entity
    UNION ALL SELECT entity, 'columns', 'transform', 8 + count(*) FILTER (indicator != '{DEBT}') FROM present
    GROUP BY entity
    UNION ALL SELECT entity, 'missing', 'before', sum(before) FROM gaps GROUP BY entity
    UNION ALL SELECT entity, 'missing', 'after', sum(after) FROM gaps GROUP BY entity
    UNION ALL SELECT entity, 'violations', check_name, count(*) FROM failures GROUP BY entity, check_name
), items(metric, item) AS (
    SELECT 'records', indicator FROM indicator_catalog UNION ALL SELECT 'columns', unnest(['extract', 'transform'])
    UNION ALL SELECT 'missing', unnest(['before', 'after']) UNION ALL SELECT 'violations', unnest({_CHECK_NAMES})
)
SELECT entity, metric, item, coalesce(value, 0)::BIGINT AS value
FROM (FROM {_LISTED_ENTITIES}, items) LEFT JOIN counted USING (entity, metric, item)
"""

FIGURE_LINEAGE = f"""
WITH {extract_sql()}, {load_sql(_NUMBERED_WIDE)}, offers AS (
    SELECT entity, indicator, 'api' AS source, year AS source_year, value AS raw_value, response_id
    FROM pages JOIN valued USING (response_id)
    UNION ALL SELECT entity, indicator, origin, year, value, NULL FROM extracted WHERE origin = 'fallback'
    UNION ALL SELECT entity, '{DEBT}', 'lookup', year, value, NULL FROM debt_lookup WHERE NOT isnan(value)
)
SELECT f.entity, year, f.indicator, value, coalesce(source, 'none') AS source, source_year, raw_value, response_id,
       fetched_at
FROM (FROM loaded UNPIVOT INCLUDE NULLS (value FOR indicator IN ({", ".join(MEASURES)}))) AS f
LEFT JOIN (FROM offers WHERE source_year BETWEEN 2000 AND 2023) AS o
    ON f.entity = o.entity AND f.indicator = o.indicator AND (source != 'lookup' OR source_year = year)
LEFT JOIN (SELECT response_id, fetched_at FROM api_responses) USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY f.entity, year, f.indicator
    ORDER BY source = 'lookup', source_year > year, abs(source_year - year)) = 1
"""

PUBLISHED_FIGURES = f"""
SELECT output_name, entity, year, {", ".join(CHANGE_MEASURES)}
FROM ({FULL_RUN_FACTS}), (SELECT unnest(['macro_indicators', 'macro_summary', 'yearly_changes', 'feed_full_columns',
                                         'feed_summary_records', 'feed_changes_records']) AS output_name)
QUALIFY output_name != 'feed_changes_records'
    OR row_number() OVER (PARTITION BY output_name, entity ORDER BY year DESC) <= 15
"""

RESPONSE_LOCATIONS = f"""
WITH {PARSED}, staying AS (
    SELECT response_id FROM responses
    QUALIFY latest OR NOT bad AND row_number() OVER (
        PARTITION BY entity, code, page, bad ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT response_id, entity, code, page, fetched_at,
       CASE WHEN response_id IN (FROM staying) THEN 'landing' ELSE 'archive' END AS place, sha256(body) AS body_sha256
FROM api_responses
"""

_ENTITY_CHECK_STATUS = """
SELECT entity, count(*) AS fact_rows, entity IN (SELECT entity FROM loaded) AS entity_passed
FROM facts GROUP BY entity"""

GATED_RUNS = f"""
WITH run_1 AS (WITH {load_sql(wide_sql("fallback_series"))} {_ENTITY_CHECK_STATUS}),
run_2 AS (WITH {PANEL_LOAD} {_ENTITY_CHECK_STATUS}),
gate AS (
    SELECT NOT EXISTS (FROM run_1 WHERE NOT entity_passed) AS loaded_1,
           NOT EXISTS (FROM run_2 WHERE NOT entity_passed) AS loaded_2
), stored_1 AS (
    SELECT entity, fact_rows AS stored_rows FROM run_1 WHERE (SELECT loaded_1 FROM gate)
), stored_2 AS (
    SELECT * FROM stored_1 WHERE (SELECT NOT loaded_2 FROM gate)
    UNION ALL SELECT entity, fact_rows FROM run_2 WHERE (SELECT loaded_2 FROM gate)
)
SELECT 1 AS run_no, entity, coalesce(fact_rows, 0) AS fact_rows, entity_passed,
       (SELECT loaded_1 FROM gate) AS run_loaded, coalesce(stored_rows, 0) AS stored_rows
FROM run_1 FULL JOIN stored_1 USING (entity)
UNION ALL
SELECT 2, entity, coalesce(fact_rows, 0), entity_passed, (SELECT loaded_2 FROM gate), coalesce(stored_rows, 0)
FROM run_2 FULL JOIN stored_2 USING (entity)
"""

_EARLIER_RESPONSES = (
    "(FROM api_responses WHERE fetched_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')"
)

LAST_GOOD_SUMMARY = f"""
SELECT entity, year, {SUMMARY_COLUMNS}, run_no FROM (
    SELECT *, 1 AS run_no FROM ({full_run_sql(responses=_EARLIER_RESPONSES)})
    UNION ALL SELECT *, 2 FROM ({FULL_RUN_FACTS})
) QUALIFY run_no = max(run_no) OVER (PARTITION BY entity)
"""

TABLE_RECONCILIATION = f"""
SELECT table_name, entity, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year,
       sum(round(inflation_pct * 100)::BIGINT)::BIGINT AS inflation_hundredths
FROM ({FULL_RUN_FACTS}), {_TABLES} GROUP BY ALL
"""

REVISED_FACTS = f"WITH {load_sql(wide_sql(f'({MERGED_CELLS})'))} SELECT * FROM loaded"

_EARLIER_REVISIONS = "(FROM indicator_revisions WHERE received_at < TIMESTAMPTZ '2025-12-24 00:00:00+00')"


def _figures_sql(facts: str, column: str) -> str:
    measures = ", ".join(MEASURES)
    return f"""(UNPIVOT (SELECT entity, year, {measures} FROM ({facts}))
                ON {measures} INTO NAME indicator VALUE {column})"""


RESTATED_FIGURES = f"""
SELECT entity, year, indicator, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM {_figures_sql(REVISED_FACTS.replace("indicator_revisions", _EARLIER_REVISIONS), "old_value")}
FULL JOIN {_figures_sql(REVISED_FACTS, "new_value")} USING (entity, year, indicator)
WHERE old_value IS DISTINCT FROM new_value
"""
