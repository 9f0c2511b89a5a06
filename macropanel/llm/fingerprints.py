"""Document fingerprints from Lempel-Ziv phrases (Raff and Nicholas, "An Alternative to NCD", 2017).

Text is parsed as in LZ78 compression: each phrase is the shortest one not yet in the dictionary. Texts that would
compress well together share many phrases, so the Jaccard similarity of two phrase sets is a proxy for compression
distance. It is estimated from a bounded-size signature of the smallest phrase hashes (a bottom-k MinHash sketch). A
fingerprint is the hex-encoded signature.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from macropanel.llm.batches import make_nondeterministic_udf, ranges, utf8_slices
from macropanel.llm.rows import pack_rows, unpack_rows

SIGNATURE_SIZE = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_fingerprints(
    docs: DataFrame, extra_cols: Sequence[str] = (), size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add a ``fingerprint`` of each document's full ``text``, and ``<name>_fingerprint`` for each of ``extra_cols``.

    No shuffle is needed, and duplicate texts across those columns or in nearby rows are parsed once. Equal texts have
    equal fingerprints, null or empty text has an empty fingerprint, and empty input gives empty output. Existing
    columns of the same names are replaced.
    """
    output_cols = {
        "text": "fingerprint",
        **{name: f"{name}_fingerprint" for name in extra_cols},
    }

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text_lists in batches:
            fingerprints = []
            for texts in utf8_slices(text_lists.flatten()):
                cache = {
                    text: compute_signature(text.decode(errors="replace"), size)
                    .tobytes()
                    .hex()
                    for text in set(texts)
                }
                fingerprints += map(cache.get, texts)
            yield pa.ListArray.from_arrays(
                len(output_cols) * np.arange(len(text_lists) + 1),
                pa.array(fingerprints, pa.string()),
            )

    packed_df = pack_rows(
        docs,
        found=make_nondeterministic_udf(fingerprint_batches, "array<string>")(
            array(*output_cols)
        ),
    )
    return unpack_rows(
        packed_df,
        **{
            name: col("found")[index] for index, name in enumerate(output_cols.values())
        },
    )


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given ``size``; null counts as empty.

    The union's smallest hashes are a uniform sample of it, and each signature contains every sampled hash from its set.
    The result is exact if the union has at most ``size`` phrases, and 1 for two empty texts.
    """

    def estimate_pair(left_hex: str | None, right_hex: str | None) -> float:
        hashes = np.sort(
            np.frombuffer(
                bytes.fromhex((left_hex or "") + (right_hex or "")), ">u4"
            ).astype(np.uint32)
        )
        in_both = hashes[1:] == hashes[:-1]
        sample_size = min(len(hashes) - np.count_nonzero(in_both), size)
        return (
            np.count_nonzero(in_both & (np.cumsum(~in_both) < size)) / sample_size
            if sample_size
            else 1.0
        )

    def estimate_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(estimate_pair, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.float64(),
        )

    return arrow_udf(estimate_batch, "double")(left, right)


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 phrase dictionary over the code points of ``text``."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def compute_signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the ``size`` smallest distinct phrase hashes in ascending order, as big-endian 32-bit integers."""
    phrases = list(extract_lz78_phrases(text))
    lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
    code_points = np.frombuffer("".join(phrases).encode("utf-32-le"), "<u4")
    _, positions = ranges(np.ones_like(lengths), lengths)
    sums = np.add.reduceat(
        _mix_hashes((positions << 32 | code_points).view(np.uint64)),
        np.cumsum(lengths) - lengths,
    )
    hashes = np.sort((_mix_hashes(sums) >> 32).astype(np.uint32))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])[
        :size
    ].astype(">u4")


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return (values ^ values >> 29) * _MULTIPLIER
