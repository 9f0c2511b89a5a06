"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from macropanel.llm import simhash
from macropanel.llm.queries import simhash_groups
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    generate_text,
    records,
    stored,
    unordered,
    with_clashing_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bit_columns = zip(
        *(f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def all_close_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in hashed}
    components = connected_components(fingerprints, all_close_pairs(fingerprints))
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in hashed
                    if other in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in hashed
    ]


@pytest.mark.parametrize(
    ("band_bits", "radius"), [(0, 3), (3, 3), (16, 3), (None, 3), (0, 0), (9, 6)]
)
def test_tiling_preserves_connected_components_across_band_widths(
    spark, monkeypatch, band_bits, radius
):
    rng = random.Random(str(band_bits))
    fingerprints = {0, 7, -1, -(2**63), 2**63 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value - 2**63)
    if band_bits is not None:
        monkeypatch.setattr(simhash, "_band_bits", lambda *_: band_bits)
    edges = simhash.find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        radius,
        tile_size=3,
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, all_close_pairs(fingerprints, radius)
    )


def test_edge_case_groups_match_brute_force(spark):
    groups_df = simhash.find_near_duplicate_groups(
        with_clashing_columns(
            documents(spark, edge_case_rows()), "fingerprint", "group"
        )
    )
    rows = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in groups_df.collect()
    ]
    assert unordered(rows) == unordered(brute_force_clusters(edge_case_rows()))


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    input_rows = [
        (None, text),
        (9, text.upper().replace("É", "é")),
        (8, text + " more"),
    ]
    input_rows += [(3, other_text), (3, other_text), (5, None), (6, "")]
    docs_df = with_clashing_columns(documents(spark, input_rows), "copy")
    rows = records(simhash.drop_near_duplicates(docs_df))
    assert (
        sorted(row["doc_id"] for row in rows) == [3, 5, 8]
        and list(rows[0]) == docs_df.columns
    )
    assert_clashing_columns_survive(rows)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        [(doc["doc_id"], doc["text"]) for doc in stored(data_dir, "documents")]
    )
    rows = sorted(map(tuple, simhash_groups(spark, data_dir).collect()))
    assert rows == sorted(
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    )
