"""UDF helpers that process text in slices, so that task memory doesn't scale with Spark's Arrow batch size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split items into contiguous slices whose ``sizes`` sum to less than ``limit``, excluding each one's last item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(starts // limit, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(sizes)])
    )


def utf8_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts as UTF-8 bytes, one slice at a time. Nulls become empty bytes."""
    data = texts.cast(pa.large_binary())
    for row_slice in slice_by_size(pc.binary_length(data).fill_null(0).to_numpy()):
        yield [text or b"" for text in data[row_slice].to_pylist()]


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which maps a list of UTF-8 texts to one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, utf8_slices(texts))

    return make_nondeterministic_udf(apply, return_type)


def make_nondeterministic_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a nondeterministic Arrow UDF, so the optimizer won't duplicate it in each filter and expression."""
    return arrow_udf(func, return_type).asNondeterministic()


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array. Requires at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``start, ..., start + count - 1`` into two flat arrays: (range indices, values)."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(counts) - counts))[range_ids],
    )
