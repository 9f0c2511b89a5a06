"""Line-level deduplication using only built-in DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each window, so identical windows are
guaranteed to share a fingerprint at the same offset. A passage can be a single line, so window widths range from one
to ``min_lines``. Positions are joined on their fingerprint, and each match is expanded into every window containing
it. A run of lines shorter than the widest window is therefore compared in full. A longer run is covered by the
overlapping windows of successive fingerprints.

Each window is compared with its first occurrence, which is found by aggregation. A heavily skewed line, such as one in
a third of all documents, therefore needs no pairwise comparisons and is partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_min,
    btrim,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from macropanel.llm.mixing import word_count
from macropanel.llm.rows import DOC_KEY, given, pack_with_key, unpack_with_text
from macropanel.llm.spans import outside, with_merged_spans
from macropanel.llm.tables import materialize

MIN_LINES = 3
MIN_CHARS = 200
MIN_WORDS = 50
MIN_DOCUMENTS = 5
_WHITE_SPACE = " \t\x0b\x0c\r"


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int | None = MIN_CHARS,
    min_words: int | None = MIN_WORDS,
    min_documents: int | None = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence by ``doc_id`` and then line number.

    A run extends in both directions as long as its lines match the earlier occurrence. It is removed if it totals at
    least ``min_lines`` lines, ``min_chars`` characters or ``min_words`` words. Regardless of size, it is also removed
    if it contains a line found in at least ``min_documents`` documents, or spans both documents entirely. Pass None to
    disable a threshold.

    Lines are trimmed and compared by 64-bit hash. Blank lines are ignored when matching and are removed only inside a
    run. Every document is returned, with the zero-based spans of its removed lines in ``deleted``, which overwrites
    any existing column of that name.

    Null text stays null, text with all lines removed becomes empty, and empty input gives empty output. Null ids sort
    last, and ties on id are broken by a hash of the text. Rows with the same id and text count as one document and get
    the same result.
    """
    rows = with_merged_spans(
        pack_with_key(docs),
        lambda: _find_duplicate_spans(
            docs, min_lines, min_chars, min_words, min_documents
        ),
    )
    remaining_lines = given(
        _split_lines(col("row.text")),
        lambda lines: flatten(
            outside(
                col("spans"), size(lines), lambda start, n: F.slice(lines, start, n)
            )
        ),
    )
    text = when(size("spans") > 0, array_join(remaining_lines, "\n")).otherwise(
        col("row.text")
    )
    return unpack_with_text(rows, text, deleted=col("spans"))


def _find_duplicate_spans(
    docs: DataFrame,
    min_lines: int,
    min_chars: int | None,
    min_words: int | None,
    min_documents: int | None,
) -> DataFrame:
    """Return possibly overlapping spans (key, ``start``, ``stop``) whose union is the lines to delete."""
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    # Use a width of at least 2: single-line windows don't overlap, so they would miss blank lines inside a run.
    run, width = col("run"), max(min_lines, 2)
    is_large = _meets_threshold(_array_sum(run["chars"]), min_chars) | _meets_threshold(
        _array_sum(run["words"]), min_words
    )
    is_passage = is_large | (size(run) >= min_lines) | (size(run) == col("n_lines"))
    is_min_hash = array_min(run["hash"]) == col("fingerprint")
    is_boilerplate = col("common") & (size(run) < min_lines)
    runs = _find_repeated_positions(docs, width, min_documents).withColumn(
        "run", explode(_candidate_windows(width))
    )
    eligible_runs = runs.where((is_passage & is_min_hash) | is_boilerplate).withColumns(
        {
            "lines": run["hash"],
            "start": run[0]["number"],
            "stop": element_at(run, -1)["number"] + 1,
        }
    )

    windows = materialize(
        eligible_runs.select(*DOC_KEY, "fingerprint", "lines", "start", "stop"),
        "extensions",
    )
    position = struct(*DOC_KEY, "start")
    earliest = windows.groupBy("fingerprint", "lines").agg(
        F.min(position).alias("earliest"), count("*").alias("n")
    )
    duplicates = windows.join(
        materialize(earliest.where("n > 1"), "earliest"), ["fingerprint", "lines"]
    )
    return duplicates.where(position > col("earliest")).select(
        *DOC_KEY, "start", "stop"
    )


def _find_repeated_positions(
    docs: DataFrame, width: int, min_documents: int | None
) -> DataFrame:
    """Return positions with a duplicate fingerprint, flagged ``common`` if in at least ``min_documents`` documents."""
    line_positions = given(
        _hash_lines(col("row.text")), lambda lines: _fingerprint_positions(lines, width)
    )
    positions = materialize(
        pack_with_key(docs).select(*DOC_KEY, inline(line_positions)), "fingerprints"
    )
    is_common = _meets_threshold(count_distinct(*DOC_KEY), min_documents).alias(
        "common"
    )
    duplicates = (
        positions.groupBy("fingerprint")
        .agg(count("*").alias("n"), is_common)
        .where("n > 1")
        .drop("n")
    )
    return positions.join(materialize(duplicates, "shared"), "fingerprint")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_lines(text: Column) -> Column:
    """Return the ``hash``, line ``number`` and size in ``chars`` and ``words`` of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        sizes = length(line).alias("chars"), word_count(line).alias("words")
        return when(
            line != "",
            struct(xxhash64(line).alias("hash"), line_number.alias("number"), *sizes),
        )

    trimmed = transform(_split_lines(text), lambda line: btrim(line, lit(_WHITE_SPACE)))
    return array_compact(transform(trimmed, to_line_struct))


def _fingerprint_positions(lines: Column, width: int) -> Column:
    """Return each line's ``fingerprint``, context lines (``around``) and one-based index within them (``place``)."""

    def to_position_struct(line: Column, index: Column) -> Column:
        pos = least(index + 1, lit(width))
        context = F.slice(lines, index + 2 - pos, pos + width - 1).alias("around")
        return struct(
            line["hash"].alias("fingerprint"),
            context,
            pos.alias("place"),
            size(lines).alias("n_lines"),
        )

    return transform(lines, to_position_struct)


def _candidate_windows(width: int) -> Column:
    """Return every window of up to ``width`` lines that contains the current position."""
    context, pos = col("around"), col("place")

    def windows_starting_at(start: Column) -> Column:
        ends = sequence(pos, least(start + width - 1, size(context)))
        return transform(ends, lambda end: F.slice(context, start, end - start + 1))

    return flatten(transform(sequence(lit(1), pos), windows_starting_at))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _meets_threshold(value: Column, threshold: int | None) -> Column:
    return lit(False) if threshold is None else value >= threshold
