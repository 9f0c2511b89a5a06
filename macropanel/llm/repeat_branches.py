"""Expand the repeats that cover all duplicated text into the full set of maximal repeats.

Every maximal repeat has a covering repeat as its prefix. The suffixes at the occurrences of a covering repeat therefore
form one subtree of the corpus's longest common prefix (LCP) interval tree. Spark sorts the suffixes, and the scan keeps
only their positions and LCP lengths in memory. A document's suffix is shuffled once for each such occurrence in it, and
each subtree is processed by a single task.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, md5, substr, substring, when

from macropanel.llm.batches import ranges, slice_by_size
from macropanel.llm.rows import DOC_KEY
from macropanel.llm.suffix_array import DIVERSE, common_prefix, left_diverse_intervals
from macropanel.llm.tables import prevent_broadcast


def expand_repeat_branches(repeats: DataFrame, texts: DataFrame) -> DataFrame:
    """Return every occurrence of the maximal repeats that have one of ``repeats`` as a prefix.

    Both ``repeats`` and the result have columns (``group_id``, ``length``, key, ``start``); ``texts`` has
    (key, ``data``).
    """
    start = col("start")
    # The subtree of the shortest repeat at a position contains all other repeats that start there.
    min_length = F.min("length").over(Window.partitionBy(*DOC_KEY, "start"))
    roots = repeats.withColumn("shortest", min_length).where("length = shortest")
    occurrences = texts.dropDuplicates(DOC_KEY).join(prevent_broadcast(roots), DOC_KEY)
    left_byte = when(start > 0, substring("data", start, 1))
    suffix = substr("data", start + 1)
    suffixes = occurrences.select(
        "group_id", *DOC_KEY, "start", left_byte.alias("before"), suffix.alias("suffix")
    )
    sorted_suffixes = suffixes.repartition("group_id").sortWithinPartitions(
        "group_id", "suffix"
    )
    matches = sorted_suffixes.mapInArrow(
        _scan, "root string, first long, length long, id long, check long, start long"
    )
    group_id = md5(concat_ws(" ", "root", "first", "length")).alias("group_id")
    return matches.select(
        group_id, col("length").cast("int"), *DOC_KEY, start.cast("int")
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences of each left-diverse interval. Input must be grouped by root and sorted by suffix."""
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    for root, group_rows in groupby(rows, itemgetter(0)):
        positions = []
        lcp = []
        left_bytes = []
        prev_suffix = b""
        for _, *position, left_byte, suffix in group_rows:
            positions.append(position)
            lcp.append(common_prefix(prev_suffix, suffix))
            left_bytes.append(left_byte[0] if left_byte else DIVERSE)
            prev_suffix = suffix
        intervals = list(left_diverse_intervals(zip([*lcp[1:], 0], left_bytes), 1))
        (lengths, starts, stops), positions = np.array(intervals, np.int64).T, np.array(
            positions, np.int64
        )
        for chunk in slice_by_size(stops - starts):
            interval_idx, suffix_idx = ranges(
                starts[chunk], stops[chunk] - starts[chunk]
            )
            interval_cols = {
                "first": starts[chunk][interval_idx],
                "length": lengths[chunk][interval_idx],
            }
            position_cols = dict(zip([*DOC_KEY, "start"], positions[suffix_idx].T))
            yield pa.record_batch(
                {
                    "root": pa.repeat(root, len(suffix_idx)),
                    **interval_cols,
                    **position_cols,
                }
            )
