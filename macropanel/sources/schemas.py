"""Input table schemas."""

from macropanel.panel import MEASURES

SCHEMAS = {
    "indicator_catalog": "code string, indicator string, ordinal int, unit string",
    "entities": (
        "entity string, entity_name string, region_name string, income_group string, population bigint, "
        "parent_entity string"
    ),
    "api_responses": (
        "response_id bigint, entity string, code string, page int, fetched_at timestamp, http_status int, "
        "elapsed_ms int, body string, error string"
    ),
    "observations": "entity string, year int, indicator string, value double",
    "annual_panel": "row_id bigint, entity string, year int, "
    + ", ".join(f"{name} double" for name in MEASURES),
    "fallback_series": "entity string, year int, indicator string, value double",
    "debt_lookup": "entity string, year int, value double",
    "indicator_revisions": (
        "revision_id bigint, entity string, indicator string, year int, value double, published_at timestamp, "
        "received_at timestamp, note string"
    ),
}
