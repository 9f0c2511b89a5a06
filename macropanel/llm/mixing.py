"""Weighted mixing of data sources using only built-in DataFrame functions.

Each source's documents are ordered by a hash key, forming a token stream that repeats every epoch. The mix takes
exactly the source's token budget from the start of that stream. Document offsets are computed with a distributed
prefix sum: the key space is split into equal ranges, each range is sorted and summed independently, and only the range
totals are accumulated per source. This distributes a source of any size across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from macropanel.llm.rows import pack_rows, unpack_with_text, unpack_rows
from macropanel.llm.tables import materialize

_SPACE = r"\x20\x09-\x0D"
_RANGES_PER_PARTITION = 8


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{_SPACE}]+")), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*[lit(float(weight)) for weight in cycle])
    return (
        docs.select("source")
        .distinct()
        .select("source", get(weights, source_idx % len(cycle)).alias("weight"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return every document with ``taken``, the number of tokens sampled from it across all epochs.

    The total budget, ``share`` times the corpus token count, is allocated by ``weights`` (``source``, ``weight``). Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Per
    source, ``taken`` sums to the rounded ``target``. ``size`` is the token count of a document and defaults to the word
    count of ``text``. The output also includes ``size``, ``source_size`` and ``offset``, the document's token offset
    within an epoch. Output columns overwrite existing columns of the same name.

    A null source is treated as a regular source, and sources without a positive weight get no tokens. Null or empty
    text has size 0. Duplicate rows are each counted. The result depends on ``seed`` but not on the physical layout of
    the rows. Targets are computed in a single task, over one row per source.
    """
    plan = _build_mix_plan(
        docs,
        weights,
        share,
        max_epochs,
        seed,
        word_count("text") if size is None else size,
    )
    return unpack_rows(
        plan,
        **{
            name: col(name)
            for name in ("size", "source_size", "target", "offset", "taken")
        },
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per document and zero-based ``epoch`` that samples it.

    At most one row per source is truncated to fit the word budget. Documents without words are dropped.
    """
    plan = _build_mix_plan(docs, weights, share, max_epochs, seed, word_count("text"))
    epochs = when(
        col("taken") > 0, sequence(lit(0), expr("(taken - 1) div size").cast("int"))
    )
    exploded = plan.withColumn("epoch", explode(epochs))
    word_budget = col("taken") - col("epoch") * col("size")
    text = col("row.text")
    first_words = F.slice(
        split(text, f"(?<=[^{_SPACE}])(?=[{_SPACE}])"), 1, word_budget.cast("int")
    )
    truncated_text = when(
        word_budget < col("size"), array_join(first_words, "")
    ).otherwise(text)
    return unpack_with_text(exploded, truncated_text, epoch=col("epoch"))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int,
    size: Column,
) -> DataFrame:
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (_RANGES_PER_PARTITION * n_partitions).bit_length()
    sort_key = xxhash64(
        lit(seed), *[name for name in ("doc_id", "text") if name in docs.columns]
    )
    rows = pack_rows(
        docs,
        stream=_source_join_key(),
        size=greatest(size.cast("long"), lit(0)),
        key=sort_key,
    )
    rows = rows.withColumn("range", shiftright("key", 64 - range_bits))

    range_totals = materialize(
        rows.groupBy("stream", "range").agg(F.sum("size").alias("size")), "ranges"
    )
    sources = range_totals.groupBy("stream").agg(F.sum("size").alias("source_size"))
    range_offset = F.sum("size").over(
        Window.partitionBy("stream").orderBy("range")
    ) - col("size")
    offsets = range_totals.select("stream", "range", range_offset.alias("range_offset"))
    offsets = materialize(
        offsets.join(
            _compute_source_targets(sources, weights, share, max_epochs), "stream"
        ),
        "starts",
    )

    window = (
        Window.partitionBy("stream", "range")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offset = col("range_offset") + F.sum("size").over(window) - col("size")
    partial_epoch_tokens = greatest(
        least(col("remainder") - col("offset"), col("size")), lit(0)
    )
    rows_with_offset = rows.join(offsets, ["stream", "range"]).withColumn(
        "offset", doc_offset
    )
    return rows_with_offset.withColumn(
        "taken", col("whole_epochs") * col("size") + partial_epoch_tokens
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").alias("name"))


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` and split its budget into ``whole_epochs`` and a ``remainder``.

    Uses water-filling: each target is min(cap, level * weight), with the level chosen so that the targets sum to the
    total budget. With sources sorted by cap / weight, each yields a candidate level by assuming that exactly the
    preceding sources are capped. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    valid_weights = (
        weights.where(col("weight") > 0)
        .groupBy(_source_join_key().alias("stream"))
        .agg(F.max("weight").alias("weight"))
    )
    weight = col("weight").cast("double")
    size = col("source_size")
    cap = when(isnotnull(weight), size * float(max_epochs)).otherwise(0.0)
    running_window = Window.orderBy(cap / weight, "stream")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens_left = share * F.sum(size).over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    weight_left = F.sum(weight).over(Window.orderBy(desc(cap / weight), desc("stream")))
    levels = sources.join(valid_weights, "stream", "left").withColumn(
        "level", when(weight > 0, tokens_left / weight_left)
    )
    targets = levels.select(
        "stream",
        size,
        least(cap, F.max("level").over(full_window) * weight).alias("target"),
    )
    budget = least(F.round("target").cast("long"), floor(size * float(max_epochs)))
    return targets.withColumn("budget", budget).withColumns(
        {
            "whole_epochs": expr("budget div greatest(source_size, 1)"),
            "remainder": expr("budget % greatest(source_size, 1)"),
        }
    )
