"""Exact substring deduplication: find every byte string of a given length or more that occurs twice in a corpus.

A suffix array of the whole corpus would be many times its size, so it is built in independent partitions:

1. Texts are split into overlapping pieces such that equal strings of the minimum length lie in pieces with the same
   anchor. Only the anchors are shuffled, and pieces with a unique anchor are filtered out.
2. The remaining pieces are deduplicated, so any number of copies costs the same as two.
3. Pieces that share an anchor are indexed in an enhanced suffix array, whose interval tree gives the maximal repeats
   with all their occurrences. This step compares bytes, not hashes.
4. A skewed anchor with too many distinct pieces for one task, such as a common line in varying contexts, is
   reprocessed with longer anchors. At the last level the anchor is as long as the string, so it has a single piece or,
   for a run of one byte, one piece per length.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    make_valid_utf8,
    sort_array,
    substring,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from macropanel.llm.batches import ranges, utf8_slices
from macropanel.llm.repeat_branches import expand_repeat_branches
from macropanel.llm.repeat_extension import extend_to_maximal_repeats
from macropanel.llm.rows import DOC_KEY, given, pack_with_key, unpack_with_text
from macropanel.llm.spans import covered, outside, with_merged_spans
from macropanel.llm.suffix_array import EnhancedSuffixArray, Pieces, split_at_anchors
from macropanel.llm.tables import (
    prevent_broadcast,
    materialize,
    materialize_with_cleanup,
)

MIN_LENGTH = 200
MAX_PIECES = 1024
_PIECE_KEY = ["piece_id", "piece_check"]
_OCCURRENCE_SCHEMA = "id long, check long, start int, stop int, anchor long"
_PIECE_SCHEMA = "piece_id long, piece_check long"
_BATCH_BYTES = 1 << 17
_SEGMENT_BYTES = 1 << 20


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_pieces: int = MAX_PIECES
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_length`` UTF-8 bytes.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Adds ``removed`` (the merged byte spans removed), ``n_removed`` (their total length) and ``kept`` (the
    remaining bytes). ``text`` is replaced by the remaining text, with U+FFFD where a removal split a character.

    ``doc_id`` is an integer and may be null or duplicated; duplicate rows count as repeats of each other. A null text
    stays null and keeps no bytes, empty input gives empty output, and result columns overwrite columns of the same
    name. ``max_pieces`` bounds the size of one suffix array and doesn't affect the result.
    """
    search = _RepeatSearch(min_length, max_pieces, every_repeat=False)
    docs_with_spans = with_merged_spans(
        pack_with_key(docs), lambda: search.occurrences(_select_keyed_texts(docs))
    )
    parts = given(
        _text_as_utf8(),
        lambda data: outside(
            col("spans"),
            F.length(data),
            lambda start, length: substring(data, start, length),
        ),
    )
    # array_join requires strings. Spark preserves their bytes even when they aren't valid UTF-8.
    docs_with_parts = docs_with_spans.withColumn("parts", parts.cast("array<string>"))
    valid_text = array_join(transform("parts", lambda part: make_valid_utf8(part)), "")
    return unpack_with_text(
        docs_with_parts,
        when(F.size("spans") > 0, valid_text).otherwise(col("row.text")),
        removed=col("spans"),
        n_removed=covered(col("spans")),
        kept=array_join("parts", "").cast("binary"),
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces: int = MAX_PIECES,
    covering_only: bool = False,
) -> DataFrame:
    """Return one row (``group_id``, ``length``, ``doc_id``, ``start``) per occurrence of each maximal repeat.

    Lengths and offsets are in bytes. A group lists every occurrence of a substring of at least ``min_length`` bytes
    that can't be extended without losing an occurrence. Together the groups cover exactly the bytes that
    ``remove_repeats`` removes, and nulls and duplicate rows are handled the same way.

    Near duplicates or periodic text produce quadratically many rows. ``covering_only`` excludes repeats that are less
    frequent than each of their ``min_length``-byte substrings; the rest cover the same bytes in at most one row per
    byte.
    """

    def build_groups() -> DataFrame:
        fragments = _RepeatSearch(
            min_length, max_pieces, every_repeat=True
        ).occurrences(_select_keyed_texts(docs))
        repeats = extend_to_maximal_repeats(
            materialize(fragments, "fragments"), _select_keyed_texts(docs)
        )
        if not covering_only:
            repeats = expand_repeat_branches(
                materialize(repeats, "covering"), _select_keyed_texts(docs)
            )
        doc_ids = pack_with_key(docs).select(*DOC_KEY, "row.doc_id").distinct()
        return repeats.join(doc_ids, DOC_KEY).select(
            "group_id", "length", "doc_id", "start"
        )

    return materialize_with_cleanup(docs.sparkSession, "groups", build_groups)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return pack_with_key(docs).select(*DOC_KEY, _text_as_utf8().alias("data"))


def _text_as_utf8() -> Column:
    return coalesce("row.text", lit("")).cast("binary")


class _TextSegment(NamedTuple):
    """A slice of a document's bytes beginning at offset ``start``."""

    id: int
    check: int
    start: int
    data: bytes


class _DistinctPiece(NamedTuple):
    """A deduplicated piece. ``copied`` is true if it occurs more than once."""

    anchor: int
    piece_id: int
    piece_check: int
    copied: bool
    data: bytes


@dataclass(frozen=True)
class _RepeatSearch:
    """A search that returns all occurrences of each repeat if ``every_repeat`` is set, or else only covering spans."""

    min_length: int
    max_pieces: int
    every_repeat: bool

    def occurrences(self, texts: DataFrame, level: int = 0) -> DataFrame:
        """Return the repeated spans (key, ``start``, ``stop``, ``repeat``) in texts given as (key, ``data``)."""
        window_size = self.min_length
        if window_size < 1:
            raise ValueError("a repeat has at least one byte")
        gram_size = (-(-window_size // 4), window_size - window_size // 8, window_size)[
            level
        ]
        pieces = materialize(
            _find_candidate_pieces(texts, window_size, gram_size), "pieces"
        )
        distinct_pieces = pieces.groupBy("anchor", *_PIECE_KEY, "data").agg(
            (count("*") > 1).alias("copied")
        )
        matches = (
            self._scanned(distinct_pieces)
            if gram_size == window_size
            else self._by_anchor(materialize(distinct_pieces, "variants"), level)
        )
        doc_matches = pieces.select(*DOC_KEY, "start", *_PIECE_KEY).join(
            prevent_broadcast(matches), _PIECE_KEY
        )
        start = col("start") + col("begin")
        stop = col("start") + col("end")
        return doc_matches.select(
            *DOC_KEY, start.alias("start"), stop.alias("stop"), "repeat"
        )

    def _by_anchor(self, distinct_pieces: DataFrame, level: int) -> DataFrame:
        piece_counts = distinct_pieces.groupBy("anchor").count()
        skewed_anchors = materialize(
            piece_counts.where(col("count") > self.max_pieces).select("anchor"),
            "crowded",
        )
        matches = self._scanned(
            distinct_pieces.join(skewed_anchors, "anchor", "left_anti")
        )
        if skewed_anchors.isEmpty():
            return matches
        copies = explode(array_repeat("data", col("copied").cast("int") + 1))
        skewed_texts = (
            distinct_pieces.join(skewed_anchors, "anchor", "left_semi")
            .select(*_PIECE_KEY, copies)
            .toDF(*DOC_KEY, "data")
        )
        return matches.union(
            self.occurrences(materialize(skewed_texts, "texts"), level + 1).distinct()
        )

    def _scanned(self, distinct_pieces: DataFrame) -> DataFrame:
        scan = partial(
            _scan, min_length=self.min_length, every_repeat=self.every_repeat
        )
        by_anchor = distinct_pieces.repartition("anchor").sortWithinPartitions("anchor")
        return by_anchor.mapInArrow(
            scan, f"{_PIECE_SCHEMA}, begin int, end int, repeat binary"
        )


def _find_candidate_pieces(
    texts: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once, with their bytes and a 128-bit content hash."""

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[_TextSegment], Pieces]]:
        for segments in _batch_by_size(
            _iter_candidate_segments(batches, window_size),
            lambda segment: len(segment.data),
        ):
            yield segments, split_at_anchors(
                [segment.data for segment in segments], window_size, gram_size
            )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, pieces in split_batches(batches):
            yield pa.record_batch(
                {**_places(segments, pieces), "sightings": pieces.sightings}
            )

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, pieces in split_batches(batches):
            spans = zip(
                pieces.text.tolist(), pieces.start.tolist(), pieces.stop.tolist()
            )
            data = [
                segments[segment_idx].data[start:stop]
                for segment_idx, start, stop in spans
            ]
            hashes = np.frombuffer(
                b"".join(map(xxh3_128_digest, data)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch(
                {
                    **_places(segments, pieces),
                    **dict(zip(_PIECE_KEY, hashes.T)),
                    "data": data,
                }
            )

    texts = texts.where(F.length("data") >= window_size)
    by_anchor = texts.mapInArrow(
        extract_anchors, f"{_OCCURRENCE_SCHEMA}, sightings long"
    ).groupBy("anchor")
    # Listing unique rather than shared pieces needs only a simple aggregate, which reduces hot anchors map-side.
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "start", "stop")]
    singletons = by_anchor.agg(
        F.sum("sightings").alias("sightings"), *location_aggs
    ).where("sightings = 1")
    singleton_bounds = singletons.groupBy(*DOC_KEY).agg(
        flatten(sort_array(collect_list(array("start", "stop")))).alias("lone")
    )
    texts_with_bounds = texts.join(prevent_broadcast(singleton_bounds), DOC_KEY, "left")
    return texts_with_bounds.mapInArrow(
        extract_pieces, f"{_OCCURRENCE_SCHEMA}, {_PIECE_SCHEMA}, data binary"
    )


def _iter_candidate_segments(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[_TextSegment]:
    """Yield bounded segments that cover each window once, skipping windows in ``lone`` (start, stop, start, ...)."""
    for batch in batches:
        texts = chain.from_iterable(utf8_slices(batch["data"]))
        singleton_bounds = (
            batch["lone"] if "lone" in batch.schema.names else pa.nulls(len(batch))
        )
        for *key, data, spans in zip(
            batch["id"].to_pylist(), batch["check"].to_pylist(), texts, singleton_bounds
        ):
            bounds = spans.values.to_numpy().tolist() if spans.is_valid else []
            range_starts = [0, *(stop - window_size + 1 for stop in bounds[1::2])]
            range_stops = [*bounds[::2], len(data) - window_size + 1]
            for range_start, range_stop in zip(range_starts, range_stops):
                for start in range(range_start, range_stop, _SEGMENT_BYTES):
                    yield _TextSegment(
                        *key,
                        start,
                        data[
                            start : min(start + _SEGMENT_BYTES, range_stop)
                            + window_size
                            - 1
                        ],
                    )


def _batch_by_size(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    """Group items into batches large enough to amortize the overhead of a numpy pass."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _places(segments: list[_TextSegment], pieces: Pieces) -> dict[str, np.ndarray]:
    ids, checksums, offsets = np.array(
        [(segment.id, segment.check, segment.start) for segment in segments]
    )[pieces.text].T
    start = (offsets + pieces.start).astype(np.int32)
    stop = (offsets + pieces.stop).astype(np.int32)
    return {
        "id": ids,
        "check": checksums,
        "start": start,
        "stop": stop,
        "anchor": pieces.anchor,
    }


def _scan(
    batches: Iterator[pa.RecordBatch], min_length: int, every_repeat: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats within pieces. The input must be sorted by anchor."""
    rows = (
        map(
            _DistinctPiece,
            *(batch[name].to_pylist() for name in _DistinctPiece._fields),
        )
        for batch in batches
    )
    groups = (
        list(group)
        for _, group in groupby(chain.from_iterable(rows), attrgetter("anchor"))
    )
    for group_batch in _batch_by_size(
        groups, lambda group: sum(len(row.data) for row in group)
    ):
        _, *key_values, is_duplicated, pieces = zip(*chain.from_iterable(group_batch))
        suffix_array = EnhancedSuffixArray(pieces, np.array(is_duplicated), min_length)
        piece, begin, end, repeat = (
            _list_occurrences(suffix_array)
            if every_repeat
            else _find_covering_spans(suffix_array, len(pieces))
        )
        key_columns = {
            column: np.array(values, np.int64)[piece]
            for column, values in zip(_PIECE_KEY, key_values)
        }
        yield pa.record_batch(
            {
                **key_columns,
                "begin": begin.astype(np.int32),
                "end": end.astype(np.int32),
                "repeat": repeat,
            }
        )


def _list_occurrences(
    suffix_array: EnhancedSuffixArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    lengths, starts, stops = suffix_array.intervals.T
    hashes = [
        xxh3_128_digest(suffix_array.suffixes[start][:length])
        for length, start, _ in suffix_array.intervals.tolist()
    ]
    interval, suffix = ranges(starts, stops - starts)
    interval, piece, begin = np.unique(
        [interval, suffix_array.piece[suffix], suffix_array.offset[suffix]], axis=1
    )
    # All occurrences of a window are co-located, so a repeat as frequent as one of its windows has none missing.
    is_complete = (
        np.bincount(interval, minlength=len(hashes)) == suffix_array.rarest_windows()
    )[interval]
    interval = interval[is_complete]
    piece = piece[is_complete]
    begin = begin[is_complete]
    return (
        piece,
        begin,
        begin + lengths[interval],
        pa.array(hashes, pa.binary()).take(interval),
    )


def _find_covering_spans(
    suffix_array: EnhancedSuffixArray, num_pieces: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the single span covering each piece's repeats. They overlap, as a piece is shorter than two repeats."""
    lengths = suffix_array.longest_repeats()
    piece = suffix_array.piece[lengths > 0]
    offset = suffix_array.offset[lengths > 0]
    begin = np.full(num_pieces, np.iinfo(np.int32).max)
    end = np.zeros(num_pieces, np.int64)
    np.minimum.at(begin, piece, offset)
    np.maximum.at(end, piece, offset + lengths[lengths > 0])
    piece = np.flatnonzero(end)
    return piece, begin[piece], end[piece], pa.nulls(len(piece), pa.binary())
