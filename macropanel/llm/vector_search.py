"""Exact top-k inner product search with vector-approximation (VA) files (Weber, Schek and Blott, 1998).

The index is a table of pages. A page holds a few thousand vectors, quantile boundaries (marks) for each dimension, and
the grid cell of every component. Scanning the cells gives lower and upper bounds on each vector's score. Exact vectors
are then scored in descending order of upper bound (ascending lower bound on distance), until the k-th best score
exceeds every remaining bound.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import IntegralType

from macropanel.llm.batches import to_list_array, ranges, slice_by_size

PAGE_COMPONENTS = 1 << 18
_PAGES_PER_TASK = 16
_QUERIES_PER_SCAN = 128
# Bounds are computed in floating point and widened by this relative tolerance, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-10


def build_va_file(
    vectors: DataFrame, bits: int = 6, page_components: int = PAGE_COMPONENTS
) -> DataFrame:
    """Index (``vec_id``, ``embedding``) rows with ``2**bits`` cells per dimension, without shuffling or sampling.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are not deduplicated. The
    result is a regular DataFrame and can be written to storage.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number takes 1 to 8 bits")
    valid_df = _filter_valid_vectors(vectors)
    array_type = valid_df.schema["vector"].dataType.simpleString()

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_slice in slice_by_size(
                batch["vector"].value_lengths().to_numpy(), page_components
            ):
                matrix = _to_padded_matrix(batch["vector"][page_slice])
                marks, cells = quantise(matrix, bits)
                columns = {
                    "ids": batch["id"][page_slice].to_numpy(),
                    "marks": marks.ravel(),
                    "vectors": matrix.ravel(),
                }
                list_arrays = {
                    name: to_list_array([values]) for name, values in columns.items()
                }
                yield pa.record_batch({**list_arrays, "cells": [cells.tobytes()]})

    return valid_df.mapInArrow(
        build_pages,
        f"ids array<long>, marks {array_type}, vectors {array_type}, cells binary",
    )


def search(
    va_file: DataFrame, queries: DataFrame, k: int, block_queries: int = 8192
) -> DataFrame:
    """Return the top ``k`` inner products for each query as (``query_id``, ``rank``, ``vec_id``, ``score``).

    ``queries`` has columns (``vec_id``, ``embedding``). Vectors with the query's own id are excluded, and ties are
    broken by ascending id. Integer vectors get exact long scores, and shorter vectors are zero-padded. Invalid queries
    are dropped as in ``build_va_file``; queries that share an id are deduplicated by keeping the lexicographically
    greatest vector. Other columns are ignored, and the result is empty if either input is empty.

    Each task searches a few pages for one block of queries and emits at most ``k`` rows per query. Both inputs are
    read twice, so they should be materialized.
    """
    query_df = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    num_blocks = max(ceil(query_df.count() / block_queries), 1)
    num_pages = va_file.count()
    cores_per_block = va_file.sparkSession.sparkContext.defaultParallelism // num_blocks
    num_shards = max(
        ceil(num_pages / _PAGES_PER_TASK), min(num_pages, cores_per_block), 1
    )
    is_integral = all(
        _has_integral_elements(df, column)
        for df, column in ((query_df, "vector"), (va_file, "vectors"))
    )
    dtype, score_type = (np.int64, "long") if is_integral else (np.float64, "double")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        vectors = _to_padded_matrix(block["vector"].combine_chunks()).astype(dtype)
        starts = range(0, max(len(ids), 1), _QUERIES_PER_SCAN)
        collectors = [
            TopK(ids[i : i + _QUERIES_PER_SCAN], vectors[i : i + _QUERIES_PER_SCAN], k)
            for i in starts
        ]
        for row in shard.to_struct_array() if len(shard) else ():
            arrays = [
                row[name].values.to_numpy() for name in ("ids", "vectors", "marks")
            ]
            page = IndexPage(*arrays, row["cells"].as_py())
            for collector in collectors:
                collector.visit(page)
        return pa.concat_tables(collector.table() for collector in collectors)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    left = query_df.select(
        pmod(F.hash("id"), num_blocks).alias("block"),
        explode_range(num_shards).alias("lane"),
        "*",
    )
    right = va_file.select(
        explode_range(num_blocks).alias("block"),
        pmod(F.hash("ids"), num_shards).alias("lane"),
        "*",
    )
    cogrouped = left.groupBy("block", "lane").cogroup(right.groupBy("block", "lane"))
    candidates_df = cogrouped.applyInArrow(
        search_shard, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def quantise(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the equal-frequency cell boundaries for each dimension and the cell index of every component."""
    marks = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, 2**bits + 1).round().astype(int)
    ]
    cells = np.empty(vectors.shape, np.uint8)
    for dimension in range(vectors.shape[1]):
        cells[:, dimension] = np.searchsorted(
            marks[1:-1, dimension], vectors[:, dimension], side="right"
        )
    return marks, cells


class IndexPage:
    """An index page holding exact vectors and the centre and half-width of each vector's grid cell."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, marks: np.ndarray, cells: bytes
    ):
        self.ids = ids
        self.vectors = vectors.reshape(len(ids), -1)
        dims = self.vectors.shape[1]
        mark_idx = np.frombuffer(cells, np.uint8).reshape(self.vectors.shape).astype(
            np.intp
        ) * dims + np.arange(dims)
        low = marks.ravel()[mark_idx] / 2
        high = marks.ravel()[mark_idx + dims] / 2
        self.centres = high + low
        self.reaches = high - low + _ROUNDING_TOLERANCE * (abs(high) + abs(low))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's score against any point in each cell."""
        dims = queries.shape[1]
        estimate = queries @ self.centres[:, :dims].T
        margin = abs(queries) @ self.reaches[:, :dims].T
        return estimate - margin, estimate + margin


class TopK:
    """Running top-k results for a batch of queries, sorted by query, descending score and id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.query = np.empty(0, np.intp)
        self.found = np.empty(0, np.int64)
        self.score = np.empty(0, queries.dtype)
        self.kth_score = np.full(len(ids), -np.inf)
        self.exact_reads = 0

    def visit(self, page: IndexPage) -> None:
        dims = min(self.queries.shape[1], page.vectors.shape[1])
        query_idx, vec_idx, upper = self._candidates(page, dims)
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        limit = self.k
        while len(query_idx):
            batch = rank < limit
            scores = np.einsum(
                "ij,ij->i",
                self.queries[query_idx[batch], :dims],
                page.vectors[vec_idx[batch], :dims],
            )
            self._admit(query_idx[batch], page.ids[vec_idx[batch]], scores)
            pending = ~batch & (upper >= self.kth_score[query_idx])
            query_idx = query_idx[pending]
            vec_idx = vec_idx[pending]
            upper = upper[pending]
            rank = rank[pending]
            limit = 2 * limit

    def table(self) -> pa.Table:
        return pa.table(
            {
                "query_id": self.ids[self.query],
                "vec_id": self.found,
                "score": self.score,
            }
        )

    def _candidates(
        self, page: IndexPage, dims: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune by cell bounds and return (query index, vector index, upper bound), by query and descending bound."""
        lower, upper = page.bounds(self.queries[:, :dims].astype(np.float64))
        if (
            self.queries.dtype == np.int64
            and max(upper.max(initial=0), -lower.min(initial=0)) >= 2.0**63
        ):
            raise OverflowError(
                "these inner products may not fit a long; search the vectors as doubles"
            )
        eligible = self.ids[:, None] != page.ids
        cutoff = self.kth_score
        if len(page.ids) >= self.k and np.isinf(cutoff).any():
            cutoff = np.maximum(
                cutoff,
                np.partition(np.where(eligible, lower, -np.inf), -self.k, axis=1)[
                    :, -self.k
                ],
            )
        query_idx, vec_idx = np.nonzero(eligible & (upper >= cutoff[:, None]))
        candidate_upper = upper[query_idx, vec_idx]
        order = np.lexsort((-candidate_upper, query_idx))
        return query_idx[order], vec_idx[order], candidate_upper[order]

    def _admit(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.exact_reads += len(query_idx)
        query_idx = np.r_[self.query, query_idx]
        vec_ids = np.r_[self.found, vec_ids]
        scores = np.r_[self.score, scores]
        order = np.lexsort((vec_ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[rank == self.k - 1]
        top_idx = order[rank < self.k]
        self.kth_score[query_idx[kth_idx]] = scores[kth_idx]
        self.query, self.found, self.score = (
            query_idx[top_idx],
            vec_ids[top_idx],
            scores[top_idx],
        )


def _has_integral_elements(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType.elementType, IntegralType)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    array_type = (
        "array<long>"
        if _has_integral_elements(vectors, "embedding")
        else "array<double>"
    )
    df = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast(array_type).alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return df.where(isnotnull("id") & is_finite)


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[ranges(np.zeros_like(lengths), lengths)] = values
    return matrix
