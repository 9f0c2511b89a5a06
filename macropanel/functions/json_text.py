"""Strict parsing of JSON strings of any size and nesting depth.

Spark's parsers stop after the first JSON value and ignore trailing content. The input's own hash is therefore appended
as a sentinel, which shows whether the entire input was consumed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Options that lift the limits of Spark's JSON reader.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_BRACKET_SEGMENT_PATTERN = r'[\[\]{}](?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+")*+'
_QUOTE_BEFORE_BRACKET_PATTERN = r'"(?=(?:\s|\\[nrt])*+[\[{])'


def parse_variant_with_sentinel(text: Column) -> Column:
    """Parse into a ``[value, [sentinel]]`` variant. Fast, but null for duplicate keys, huge strings or deep nesting."""
    return try_parse_json(_wrap_with_sentinel(text, _sentinel_hash(text)))


def is_fully_parsed(variant: Column, text: Column) -> Column:
    """Check whether the result of ``parse_variant_with_sentinel`` covers the entire text."""
    return try_variant_get(variant, "$[1][0]", "string").eqNullSafe(
        _sentinel_hash(text)
    )


def parse_json_array(text: Column, levels: int) -> Column:
    """Parse exactly one JSON array into string elements, or return null. Slower than a variant, but has no limits.

    Arrays and objects nested deeper than ``levels`` are validated, but returned empty.
    """
    sentinel = _sentinel_hash(text)
    wrapper = concat(lit('{"skipped":'), text, lit(',"seal":'), sentinel, lit("}"))
    # String elements lose their quotes. Prefix those containing JSON so they aren't mistaken for arrays or objects.
    escaped = regexp_replace(
        _truncate_nesting(text, levels), _QUOTE_BEFORE_BRACKET_PATTERN, '"~'
    )
    parsed = array(
        from_json(
            _wrap_with_sentinel(escaped, sentinel),
            "array<array<string>>",
            _STRICT_JSON_OPTIONS,
        )
    )
    elements = get(F.filter(parsed, lambda outer: get(outer, 1) == array(sentinel)), 0)[
        0
    ]
    return when(get_json_field(wrapper, "seal", "string") == sentinel, elements)


def parse_nested_array(element: Column) -> Column:
    """Parse an element returned by ``parse_json_array`` into an array of strings; null if it isn't an array."""
    return from_json(element, "array<string>", _STRICT_JSON_OPTIONS)


def get_json_field(json_object: Column, name: str, data_type: str) -> Column:
    """Extract a field, or return null if it isn't of ``data_type``. Any non-null value can be read as a string."""
    return from_json(json_object, f"{name} {data_type}", _STRICT_JSON_OPTIONS)[name]


def _sentinel_hash(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column, sentinel: Column) -> Column:
    return concat(lit("["), text, lit(",["), sentinel, lit("]]"))


def _truncate_nesting(text: Column, levels: int) -> Column:
    """Empty the arrays and objects nested deeper than ``levels``.

    Spark can skip JSON of any depth, but can't return it as a string. Depth is opening minus closing brackets.
    """
    segments = transform(
        regexp_extract_all(text, lit(_BRACKET_SEGMENT_PATTERN), 0),
        lambda segment, index: struct(index.alias("place"), segment.alias("text")),
    )

    def get_bracket(segment: Column) -> Column:
        return substring(segment.text, 1, 1)

    def truncate_opening(segment: Column, num_opened: Column) -> Column:
        depth = 2 * num_opened + 1 - segment.place
        return when(depth <= levels, segment).when(
            depth == levels + 1, segment.withField("text", get_bracket(segment))
        )

    opening = F.filter(segments, lambda segment: get_bracket(segment).isin("[", "{"))
    closing = F.filter(segments, lambda segment: get_bracket(segment).isin("]", "}"))
    retained_segments = concat(
        array_compact(transform(opening, truncate_opening)),
        F.filter(
            closing,
            lambda segment, num_closed: segment.place - 2 * num_closed - 1 <= levels,
        ),
    )
    return array_join(sort_array(retained_segments)["text"], "")
