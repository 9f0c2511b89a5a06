"""Extend repeats that are maximal within their pieces to repeats that are maximal across the corpus.

A repeat is represented by its span at its first occurrence and its ``layout``, which identifies the set of occurrence
offsets relative to the first. Adjacent or overlapping spans with the same layout are merged. A span is also extended
while the neighbouring bytes match at every occurrence, including through substrings that also occur elsewhere. The
common prefix of all contexts equals that of the minimum and maximum context, so a repeat with many occurrences is
partially aggregated before the shuffle.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    md5,
    reverse,
    struct,
    substring,
    to_json,
    xxhash64,
)

from macropanel.llm.rows import DOC_KEY
from macropanel.llm.spans import with_run_id
from macropanel.llm.suffix_array import common_prefix
from macropanel.llm.tables import (
    prevent_broadcast,
    materialize,
    materialize_with_cleanup,
)

_INITIAL_STEP_BYTES = 64
_STEP_GROWTH = 8
_MAX_STEP_BYTES = 1 << 18
_NO_UPPER_BOUND = 2**31 - 1


def extend_to_maximal_repeats(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (``group_id``, ``length``, key, ``start``) per occurrence of each maximal repeat containing a fragment.

    ``fragments`` has all occurrences (key, ``start``, ``stop``) of each ``repeat``, and ``texts`` has (key, ``data``).
    """
    first_occurrences = fragments.groupBy("repeat").agg(
        F.min(struct(*DOC_KEY, "start", "stop")).alias("first")
    )
    shift = (col("start") - col("first.start")).alias("shift")
    offsets = fragments.join(materialize(first_occurrences, "firsts"), "repeat").select(
        "repeat", "first", *DOC_KEY, shift
    )
    offsets = materialize(offsets, "shifted")

    digests = offsets.groupBy("repeat", "first").agg(
        F.sum(xxhash64(*DOC_KEY, "shift").cast("decimal(38)")).alias("sum")
    )
    layout = struct("first.id", "first.check", "sum").alias("layout")
    spans = materialize(
        digests.select("repeat", layout, "first.start", "first.stop"), "spans"
    )
    representatives = materialize(
        spans.groupBy("layout").agg(F.min("repeat").alias("repeat")), "examples"
    )
    places = materialize(
        offsets.join(representatives, "repeat").select("layout", *DOC_KEY, "shift"),
        "places",
    )

    maximal_spans = materialize(
        _merge_spans(_extend_spans(_merge_spans(spans), places, texts)), "repeats"
    )
    return places.join(maximal_spans, "layout").select(
        md5(to_json(struct("layout", "start"))).alias("group_id"),
        (col("stop") - col("start")).alias("length"),
        *DOC_KEY,
        (col("start") + col("shift")).alias("start"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    by_run = with_run_id(spans, ["layout"]).groupBy("layout", "run")
    return by_run.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "run"
    )


def _extend_spans(spans: DataFrame, places: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend spans with an increasing step size, bounding each by its neighbours to avoid redundant comparisons."""
    layout_window = Window.partitionBy("layout").orderBy("start")
    bounds = {
        "floor": lag("stop", 1, 0).over(layout_window),
        "ceiling": lead("start", 1, _NO_UPPER_BOUND).over(layout_window),
    }
    pending = materialize(spans.withColumns(bounds), "spans")
    finished = []
    step = _INITIAL_STEP_BYTES
    while True:
        extended = materialize_with_cleanup(
            spans.sparkSession,
            "spans",
            partial(_extend_spans_once, pending, places, texts, step),
        )
        finished.append(extended.where("finished"))
        pending = extended.where("NOT finished").drop("finished")
        step = min(step * _STEP_GROWTH, _MAX_STEP_BYTES)
        if pending.isEmpty():
            return reduce(lambda acc, df: acc.union(df), finished)


def _extend_spans_once(
    spans: DataFrame, places: DataFrame, texts: DataFrame, step: int
) -> DataFrame:
    """Extend spans by up to ``step`` bytes at each end, setting ``finished`` if neither end moved a full step."""
    start = col("start")
    stop = col("stop")
    shift = col("shift")
    lookbehind = least(lit(step), start - col("floor"), start + shift)
    lookahead = least(lit(step), col("ceiling") - stop)
    probes = materialize(places.join(spans, "layout").distinct(), "probes")
    # Spark cannot reverse binary values, so the bytes are compared as hex strings.
    contexts = texts.join(prevent_broadcast(probes), DOC_KEY).select(
        *spans.columns,
        reverse(F.hex(substring("data", start + shift - lookbehind + 1, lookbehind)))
        .cast("binary")
        .alias("before"),
        F.hex(substring("data", stop + shift + 1, lookahead))
        .cast("binary")
        .alias("after"),
    )
    by_span = contexts.groupBy(*spans.columns)
    match_lengths = by_span.agg(
        _common_prefix_bytes("before").alias("back"),
        _common_prefix_bytes("after").alias("forth"),
    )
    new_bounds = {"start": start - col("back"), "stop": stop + col("forth")}
    return match_lengths.withColumns(new_bounds).select(
        *spans.columns, (greatest("back", "forth") < step).alias("finished")
    )


def _common_prefix_bytes(hex_col: str) -> Column:
    """Return an aggregate for the longest common prefix of the values in ``hex_col``, measured in whole bytes."""

    def prefix_lengths(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        return pa.array(
            [
                n // 2
                for n in map(
                    common_prefix, min_values.to_pylist(), max_values.to_pylist()
                )
            ],
            pa.int32(),
        )

    return arrow_udf(prefix_lengths, "int")(F.min(hex_col), F.max(hex_col))
