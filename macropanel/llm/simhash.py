"""Near-duplicate detection using SimHash (Charikar, 2002) with exact, tiled fingerprint comparison.

Fingerprints are deduplicated and packed into tiles by population count. Two tiles are compared, using numpy's XOR and
bit count, only if their population counts differ by at most the Hamming radius.

That prunes only about half of all pairs, so large inputs are first split into independent LSH buckets of a few dozen
tiles. Two fingerprints within the radius match in at least one of radius + 1 disjoint bit bands, so they share a bucket
and no edge is missed. The work per fingerprint stays constant until the bands use all 64 bits, at a few billion
fingerprints.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from macropanel.llm.batches import make_text_udf
from macropanel.llm.rows import DOC_KEY, pack_with_key
from macropanel.llm.tables import (
    prevent_broadcast,
    materialize,
    materialize_with_cleanup,
)
from macropanel.operators.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
TILE_SIZE = 4096
_SEED = 42
_PAIRS_PER_STEP = 1 << 16
_SHINGLES_PER_STEP = 1 << 15
_TILES_PER_GROUP = 16
_LINKS_PER_TASK = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (``doc_id``, ``fingerprint``, ``component_id``) per row, connecting fingerprints within ``radius`` bits.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all its ids are null.
    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are all returned, sharing an
    id does not connect rows, other columns are ignored, and an empty table gives no rows.
    """
    members = _assign_groups(docs, shingle_words, radius, tile_size)
    component_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id")), "least"
    )
    return members.join(component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    members = _assign_groups(docs, shingle_words, radius, tile_size)
    canonical_keys = (
        members.groupBy("group")
        .agg(F.min(struct(*DOC_KEY)).alias("keeper"))
        .select("keeper.*")
    )
    canonical_docs = pack_with_key(docs).join(
        prevent_broadcast(materialize(canonical_keys, "keepers")), DOC_KEY, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    return (
        canonical_docs.withColumn("copy", row_number).where("copy = 1").select("row.*")
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace and A-Z are lowercased. A text with too few words forms a single shingle.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        num_shingles = max(len(words) - shingle_words + 1, min(len(words), 1))
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _SHINGLES_PER_STEP):
            chunk = words[start : start + _SHINGLES_PER_STEP + shingle_words - 1]
            shingles = map(
                b" ".join,
                zip(
                    *(chunk[shift:] for shift in range(min(shingle_words, len(chunk))))
                ),
            )
            hashes = np.array(
                [xxh64_intdigest(shingle, _SEED) for shingle in shingles], np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, texts)), np.int64)
        )

    return make_text_udf(fingerprint_batch, "long")(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct fingerprints with the same components as all pairs within ``radius``."""
    band = explode(
        _lsh_bands(_band_bits(fingerprints.count(), tile_size, radius), radius)
    )
    banded = fingerprints.select(
        "fingerprint", band.alias("band"), bit_count("fingerprint").alias("ones")
    )
    blocking_keys = ["band", "ones"]
    tile_counts = materialize(
        banded.groupBy(*blocking_keys).agg(ceil(count("*") / tile_size).alias("tiles")),
        "sizes",
    )
    tiled = banded.join(tile_counts, blocking_keys).withColumn(
        "tile", pmod(xxhash64("fingerprint"), "tiles")
    )
    tiles = materialize(
        tiled.groupBy(*blocking_keys, "tile").agg(
            collect_list("fingerprint").alias("members")
        ),
        "tiles",
    )

    # Pair each tile with itself, later tiles of equal population count, and all tiles with up to ``radius`` more bits set.
    probes = tiles.withColumn("more", explode(sequence(lit(0), lit(radius))))
    probes = probes.withColumn("ones", col("ones") + col("more")).join(
        tile_counts, blocking_keys
    )
    target_tiles = sequence(
        when(col("more") == 0, col("tile")).otherwise(0), col("tiles") - 1
    )
    tile_pairs = probes.select(
        *blocking_keys,
        explode(target_tiles).alias("tile"),
        col("members").alias("visitors"),
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                build_spanning_edges(
                    find_pairs_within_radius(
                        left.values.to_numpy(), right.values.to_numpy(), radius
                    )
                )
                for left, right in zip(batch["visitors"], batch["members"])
            ]
            yield pa.record_batch(
                list(build_spanning_edges(np.hstack(forests))), ["a", "b"]
            )

    return (
        tile_pairs.join(tiles, [*blocking_keys, "tile"])
        .select("visitors", "members")
        .mapInArrow(compare_tiles, "a long, b long")
    )


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a (2, n) array of all pairs of unequal values from two tiles within Hamming distance ``radius``."""
    step = max(_PAIRS_PER_STEP // len(right), 1)
    matches = []
    for start in range(0, len(left), step):
        distances = np.bitwise_count(
            (left[start : start + step, None] ^ right).view(np.uint64)
        )
        matches.append(np.flatnonzero(distances <= radius) + start * len(right))
    left_idx, right_idx = np.divmod(np.concatenate(matches), len(right))
    pairs = np.stack([left[left_idx], right[right_idx]])
    return pairs[:, pairs[0] != pairs[1]]


def build_spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to a spanning forest with an edge from each value to the minimum of its connected component."""
    if pairs.shape[1] < 2:
        return pairs
    vertices, endpoints = np.unique(pairs, return_inverse=True)
    root = np.arange(len(vertices))
    while ((endpoints := root[endpoints])[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([vertices, vertices[root]])[:, vertices != vertices[root]]


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and ``group`` (the minimum fingerprint in its component)."""

    def build_members() -> DataFrame:
        rows = pack_with_key(
            docs, doc_id=col("doc_id"), fingerprint=simhash("text", shingle_words)
        )
        doc_fingerprints = materialize(rows.drop("row"), "fingerprints")
        distinct_fingerprints = materialize(
            doc_fingerprints.select("fingerprint").distinct(), "distinct"
        )
        groups = connected_components(
            _contract_edges(
                find_near_duplicate_edges(distinct_fingerprints, radius, tile_size)
            )
        )
        members = doc_fingerprints.join(
            materialize(groups.toDF("fingerprint", "group"), "groups"),
            "fingerprint",
            "left",
        )
        return members.withColumn("group", coalesce("group", "fingerprint"))

    return materialize_with_cleanup(docs.sparkSession, "members", build_members)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Compress paths within bounded-size partitions of the edges to reduce the number of passes over the full graph."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if pairs := [np.stack(batch.columns) for batch in batches]:
            yield pa.record_batch(
                list(build_spanning_edges(np.hstack(pairs))), ["a", "b"]
            )

    edges = materialize(edges, "links")
    return edges.repartition(edges.count() // _LINKS_PER_TASK + 1).mapInArrow(
        contract_partition, edges.schema
    )


def _band_bits(num_fingerprints: int, tile_size: int, radius: int) -> int:
    """Return the largest band width that leaves enough tiles per bucket, or 0 if replication outweighs the savings."""
    bits = min(
        (num_fingerprints // (_TILES_PER_GROUP * tile_size)).bit_length() - 1,
        64 // (radius + 1),
    )
    return bits if 2**bits > radius + 1 else 0


def _lsh_bands(bits: int, radius: int) -> Column:
    """Return a fingerprint's LSH bucket ids, each encoding a band's index and the fingerprint's bits in that band."""
    band_ids = range(radius + 1 if bits else 1)
    values = [
        shiftrightunsigned("fingerprint", band_id * bits).bitwiseAND(2**bits - 1)
        for band_id in band_ids
    ]
    return array(
        *[value * len(band_ids) + band_id for band_id, value in enumerate(values)]
    )
