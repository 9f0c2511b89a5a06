"""Helpers for half-open spans (``start``, ``stop``) over the bytes or lines of a document."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    zip_with,
)

from macropanel.llm.rows import DOC_KEY
from macropanel.llm.tables import prevent_broadcast, materialize_with_cleanup


def with_run_id(spans: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Add a ``run`` id for each maximal group of adjacent or overlapping spans within ``partition_keys``."""
    window = Window.partitionBy(*partition_keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn("opens", col("start") > prev_max_stop)
    return with_run_starts.withColumn("run", count_if("opens").over(window)).drop(
        "opens"
    )


def with_merged_spans(
    docs: DataFrame, find_spans: Callable[[], DataFrame]
) -> DataFrame:
    """Merge the spans found in each keyed document and add them as the sorted, possibly empty array ``spans``."""

    def merge_spans() -> DataFrame:
        by_run = with_run_id(find_spans(), DOC_KEY).groupBy(*DOC_KEY, "run")
        runs = by_run.agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        return runs.groupBy(*DOC_KEY).agg(
            sort_array(collect_list("span")).alias("spans")
        )

    joined = docs.join(
        prevent_broadcast(
            materialize_with_cleanup(docs.sparkSession, "spans", merge_spans)
        ),
        DOC_KEY,
        "left",
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def outside(
    spans: Column, end: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(1-based position, length)`` to each gap before, between and after the sorted ``spans``."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], end)
    return zip_with(
        starts, stops, lambda start, stop: slice_fn(start + 1, stop - start)
    )


def covered(spans: Column) -> Column:
    """Return the total length of the disjoint ``spans``."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
