"""Per-task repeat detection: split texts at anchors (minimizers) and scan an enhanced suffix array of the pieces.

The scan is the bottom-up traversal of the longest common prefix (LCP) interval tree in Abouelhoda, Kurtz and Ohlebusch,
"Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise, starmap
from typing import NamedTuple

import numpy as np

from macropanel.llm.batches import ranges

# Sentinel left context for a suffix with no preceding byte, or an interval whose suffixes follow different bytes.
DIVERSE = -1
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Pieces(NamedTuple):
    """Per-piece arrays: source text index, span, anchor hash, and the anchor's occurrence count in the input texts."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def split_at_anchors(texts: Sequence[bytes], window: int, ngram_size: int) -> Pieces:
    """Split texts of at least ``window`` bytes into pieces, so that each ``window``-byte span is in exactly one piece.

    A window's anchor is the minimum hash of its ``ngram_size``-byte n-grams, so equal windows have equal anchors. A
    piece holds up to ``window`` consecutive windows that share an anchor.
    """
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    ends = offsets + sizes - window + 1
    hashes = rolling_hashes(b"".join(texts), ngram_size)
    anchors = _sliding_minimum(hashes, window - ngram_size + 1)
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets, ends])
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < ends[text_idx]
    text_idx = text_idx[in_bounds]
    run_start = boundaries[:-1][in_bounds]
    run_stop = boundaries[1:][in_bounds]

    run_idx, chunk_idx = ranges(
        np.zeros_like(run_start), (run_stop - run_start - 1) // window + 1
    )
    text_idx = text_idx[run_idx]
    start = run_start[run_idx] + chunk_idx * window
    stop = np.minimum(start + window, run_stop[run_idx]) + window - 1
    anchor = anchors[start]
    low_hashes = np.sort(hashes[hashes <= anchor.max()])
    anchor_counts = np.searchsorted(low_hashes, anchor, side="right") - np.searchsorted(
        low_hashes, anchor
    )
    return Pieces(
        text_idx,
        start - offsets[text_idx],
        stop - offsets[text_idx],
        anchor,
        anchor_counts,
    )


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Return the polynomial hash of every ``width``-byte window. Collisions can only produce extra candidates."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(data, np.uint8) * _powers(_BASE, len(data)), out=prefix_sums[1:]
    )
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    hashes[1:] *= _powers(_INVERSE_BASE, len(hashes) - 1)
    return hashes.view(np.int64)


class EnhancedSuffixArray:
    """Sorted suffixes of the given pieces that can start a maximal repeat of at least ``min_length`` bytes.

    ``piece`` and ``offset`` locate each suffix. ``intervals`` has one (length, start, stop) row per maximal repeat,
    which is a prefix of all suffixes from ``start`` to ``stop``. A piece flagged in ``is_duplicated`` counts as
    occurring twice.
    """

    def __init__(
        self, pieces: Sequence[bytes], is_duplicated: np.ndarray, min_length: int
    ):
        self.pieces, self.min_length = pieces, min_length
        piece_idx, offset, left_context = _find_candidate_suffixes(
            pieces, is_duplicated, min_length
        )
        suffixes = [
            pieces[index][start:]
            for index, start in zip(piece_idx.tolist(), offset.tolist())
        ]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        self.suffixes = [suffixes[index] for index in order]
        self.piece = piece_idx[order]
        self.offset = offset[order]
        lcp = [*starmap(common_prefix, pairwise(self.suffixes)), 0]
        intervals = left_diverse_intervals(
            zip(lcp, left_context[order].tolist()), min_length
        )
        self.intervals = np.array(list(intervals), np.int64).reshape(-1, 3)

    def longest_repeats(self) -> np.ndarray:
        """Return the length of the longest maximal repeat that each suffix starts with."""
        longest = np.zeros(len(self.piece), np.int64)
        for length, start, stop in self.intervals[::-1].tolist():
            longest[start:stop] = length
        return longest

    def rarest_windows(self) -> np.ndarray:
        """Count how often each maximal repeat's rarest ``min_length``-byte window occurs in the distinct pieces."""
        width = self.min_length
        windows = [
            [piece[i : i + width] for i in range(len(piece) - width + 1)]
            for piece in self.pieces
        ]
        frequency = Counter(chain.from_iterable(windows))
        counts = [
            [frequency[window] for window in piece_windows] for piece_windows in windows
        ]
        lengths, starts, _ = self.intervals.T
        spans = zip(
            self.piece[starts].tolist(),
            self.offset[starts].tolist(),
            (lengths - width + 1).tolist(),
        )
        return np.array(
            [
                min(counts[piece_idx][offset : offset + n])
                for piece_idx, offset, n in spans
            ],
            np.int64,
        )


def left_diverse_intervals(
    suffixes: Iterable[tuple[int, int]], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, start, stop) for each LCP interval that is a maximal repeat, in post-order.

    Each sorted suffix is given as (LCP length with the next suffix, preceding byte). An interval's prefix is always
    right-maximal, and is also left-maximal if the bytes preceding its suffixes differ.
    """
    stack: list[tuple[int, int, int]] = []
    for index, (lcp, left_context) in enumerate(suffixes):
        start = index
        while stack and stack[-1][0] >= lcp:
            length, start, previous_context = stack.pop()
            if previous_context != left_context:
                left_context = DIVERSE
            if length > lcp and left_context == DIVERSE:
                yield length, start, index + 1
        if lcp >= min_length:
            stack.append((lcp, start, left_context))


def common_prefix(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (difference.bit_length() + 7) // 8


def _find_candidate_suffixes(
    pieces: Sequence[bytes], is_duplicated: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return (piece index, offset, preceding byte) for the suffixes that can start a maximal repeat.

    Suffixes are bucketed by a hash of their first ``min_length`` bytes. A bucket whose suffixes all have the same
    preceding byte contains no left-diverse interval, which prunes nearly all suffixes before sorting.
    """
    data = b"".join(pieces)
    sizes = np.array([len(piece) for piece in pieces])
    piece_idx, offset = ranges(np.zeros_like(sizes), sizes - min_length + 1)
    duplicate_idx = np.flatnonzero(is_duplicated)
    piece_idx = np.r_[piece_idx, duplicate_idx]
    offset = np.r_[offset, np.zeros_like(duplicate_idx)]
    position = (np.cumsum(sizes) - sizes)[piece_idx] + offset
    left_context = np.where(
        offset > 0, np.frombuffer(data, np.uint8)[position - 1], np.int16(DIVERSE)
    )

    hashes = rolling_hashes(data, min_length)[position]
    order = np.argsort(hashes)
    hashes = hashes[order]
    sorted_left = left_context[order]
    same_hash = hashes[1:] == hashes[:-1]
    bucket = np.r_[0, np.cumsum(~same_hash)]
    is_diverse = np.zeros(bucket[-1] + 1, bool)
    is_diverse[
        bucket[1:][
            same_hash
            & ((sorted_left[1:] != sorted_left[:-1]) | (sorted_left[1:] == DIVERSE))
        ]
    ] = True
    candidates = order[is_diverse[bucket]]
    return piece_idx[candidates], offset[candidates], left_context[candidates]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
