"""Tests for vector search against a brute-force scan."""

import math
from operator import mul

import numpy as np
import pytest

from macropanel.llm.queries import nearest_embeddings
from macropanel.llm.sql import NEAREST_EMBEDDINGS
from macropanel.llm.vector_search import (
    IndexPage,
    TopK,
    build_va_file,
    quantise,
    search,
)
from tests.llm.support import run_sql, with_clashing_columns


def brute_force_top_k(rows, queries, k):
    expected = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


def run_search(spark, rows, queries, k, dtype="long", **index_options):
    vectors_df, queries_df = (
        spark.createDataFrame(data, f"vec_id long, embedding array<{dtype}>")
        for data in (rows, queries)
    )
    va_file = build_va_file(
        with_clashing_columns(vectors_df, "vector"), **index_options
    )
    return sorted(
        map(
            tuple,
            search(
                va_file,
                with_clashing_columns(queries_df, "block"),
                k,
                block_queries=150,
            ).collect(),
        )
    )


@pytest.mark.parametrize("bits", [1, 6])
def test_handles_ties_and_duplicates_across_pages_and_blocks(spark, bits):
    vectors = np.random.default_rng(bits).integers(-4, 5, (900, 6))
    vectors[::3] = 4
    rows = list(enumerate(vectors.tolist()))
    assert run_search(
        spark, rows, rows[::2], 5, bits=bits, page_components=200
    ) == brute_force_top_k(rows, rows[::2], 5)


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(vec_id, [2**30, vec_id % 7]) for vec_id in range(20)]
    assert run_search(spark, rows, rows[1:2], 4) == brute_force_top_k(
        rows, rows[1:2], 4
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, [1.5, -2.0]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.5, 0.25, 8.0]),
        (4, [-1.0] * 5000),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    expected = brute_force_top_k(valid_rows, list(dict(valid_rows).items()), 10)
    assert (
        run_search(
            spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 10, "double"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(0, [1])]), ([(0, [1])], []), ([(0, [1])], [(0, [1])])]
)
def test_returns_no_rows_without_candidates_or_queries(spark, rows, queries):
    assert run_search(spark, rows, queries, 5) == []


def test_score_bounds_hold_and_prune_most_exact_reads():
    vectors = (np.random.default_rng(0).normal(size=(4000, 64)) * 32).astype(np.int64)
    boundaries, cells = quantise(vectors, bits=6)
    page = IndexPage(np.arange(4000), vectors, boundaries, cells.tobytes())
    top_k = TopK(np.arange(50), vectors[:50], k=5)
    lower, upper = page.bounds(vectors[:50])
    assert (
        (lower <= vectors[:50] @ vectors.T) & (vectors[:50] @ vectors.T <= upper)
    ).all()
    top_k.visit(page)
    assert top_k.exact_reads < 0.02 * 50 * 4000


def test_nearest_embeddings_query_matches_sql(spark, large_dir):
    assert sorted(nearest_embeddings(spark, large_dir).collect()) == sorted(
        run_sql(NEAREST_EMBEDDINGS, large_dir)
    )
