"""Tests for exact shard sizes and uniform shuffling."""

from collections import Counter

import numpy as np
import pytest

from macropanel.llm.queries import document_shards
from macropanel.llm.sharding import (
    CommunicationMatrix,
    draw_without_replacement,
    shard_rows,
    shard_table,
    write_shards,
)
from macropanel.llm.sql import DOCUMENT_SIZES
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    records,
    run_sql,
    unordered,
    with_clashing_columns,
)


def assert_round_robin_shards(rows, num_shards):
    assert sorted((row["slot"], row["shard"]) for row in rows) == [
        divmod(n, num_shards) for n in range(len(rows))
    ]


@pytest.mark.parametrize(("rows", "shards"), [(1, 1), (3, 8), (64, 8), (1000, 7)])
def test_matrix_sums_match_partition_and_shard_sizes(rows, shards):
    matrix = CommunicationMatrix(rows, shards, seed=3)
    offsets = range(0, rows, matrix.block_rows)
    counts = np.array([matrix.row(partition) for partition in range(len(offsets))])
    assert counts.sum(axis=1).tolist() == [
        min(matrix.block_rows, rows - offset) for offset in offsets
    ]
    shard_sizes = counts.sum(axis=0).reshape(shards, -1).sum(axis=1)
    assert shard_sizes.tolist() == [len(range(n, rows, shards)) for n in range(shards)]


def test_sampling_from_large_population_is_hypergeometric():
    rng = np.random.default_rng(0)
    population = np.array([10**10, 3 * 10**10])
    sample_size = 2 * 10**10
    draws = np.array(
        [draw_without_replacement(rng, population, sample_size) for _ in range(2000)]
    )
    std = (sample_size * 0.25 * 0.75 * 0.5) ** 0.5
    assert (draws.sum(axis=1) == sample_size).all()
    assert abs(draws[:, 0].mean() - sample_size / 4) < 0.1 * std and draws[
        :, 0
    ].std() == pytest.approx(std, rel=0.06)


def test_permutations_are_uniformly_distributed():
    permutation_counts = Counter()
    for seed in range(2400):
        matrix = CommunicationMatrix(rows=4, shards=2, seed=seed)
        cells, keys = np.hstack([matrix.deal(0), matrix.deal(1)])
        permutation_counts[tuple(np.lexsort((keys, cells)))] += 1
    chi_squared = sum((count - 100) ** 2 / 100 for count in permutation_counts.values())
    assert len(permutation_counts) == 24 and chi_squared < 50


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    sharded_df = shard_rows(
        with_clashing_columns(documents(spark, edge_case_rows()), "shard", "slot"), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = records(spark.read.parquet(str(tmp_path / "shards")))
    assert unordered((row["doc_id"], row["text"]) for row in rows) == unordered(
        edge_case_rows()
    )
    assert_round_robin_shards(rows, 3)
    assert_clashing_columns_survive(rows)


def test_empty_input_returns_no_rows(spark):
    assert shard_rows(documents(spark, []), 8).isEmpty()


def test_sharding_is_deterministic_per_seed_and_shuffles_once(spark, small_dir, capsys):
    first, same_seed, other_seed = (
        shard_table(spark, f"{small_dir}/documents.parquet", 4, seed)
        for seed in (1, 1, 2)
    )
    first.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert (
        unordered(records(first))
        == unordered(records(same_seed))
        != unordered(records(other_seed))
    )


def test_document_shards_are_balanced_complete_and_randomized(spark, data_dir):
    rows = records(document_shards(spark, data_dir))
    assert_round_robin_shards(rows, 8)
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        run_sql(DOCUMENT_SIZES, data_dir)
    )
    correlations = np.corrcoef(
        [(row["doc_id"], row["shard"], row["slot"]) for row in rows], rowvar=False
    )
    assert abs(correlations[0, 1:]).max() < 0.12
