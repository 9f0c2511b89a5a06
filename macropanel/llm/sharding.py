"""Shuffle rows uniformly into shards of exact sizes using a single exchange.

Based on Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). The stored rows form
partitions of about sqrt(n) rows, and shards are split into cells of that size so that no single task has to process a
whole shard. A matrix of partition-to-cell row counts is sampled from the multivariate hypergeometric distribution.
Each partition then permutes its rows and assigns them to cells according to its row of the matrix, and each cell
permutes the rows it receives. Every permutation of the rows is equally likely.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, floor, row_number, xxhash64

from macropanel.llm.batches import make_nondeterministic_udf
from macropanel.llm.rows import pack_rows, unpack_rows
from macropanel.llm.tables import materialize


def shard_table(
    spark: SparkSession, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Read the Parquet table at ``path`` and assign each row a random ``shard`` and a consecutive ``slot`` within it.

    The first ``row_count % num_shards`` shards get one extra row. Assignment depends on a row's position in the files,
    not its content, so nulls, long texts and duplicate rows need no special handling, and the same files and ``seed``
    give the same result. An empty table gives no rows; ``shard`` and ``slot`` overwrite columns of those names. Only
    one count per file is collected to the driver.
    """
    return _shuffle_into_shards(spark.read.parquet(path), num_shards, seed)


def shard_rows(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shard a DataFrame like ``shard_table``, materializing it first so that task retries see the same row order."""
    return _shuffle_into_shards(
        materialize(pack_rows(df), "unsharded").select("row.*"), num_shards, seed
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write each shard to ``output_dir/shard=N`` as files sorted by ``slot``, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def draw_without_replacement(
    rng: np.random.Generator, category_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items from ``category_counts`` without replacement and return the count per category.

    Each step adds or removes every eligible item with equal probability, so the sample is uniform among subsets of its
    size. Unlike numpy's multivariate hypergeometric sampler, this supports populations of a billion or more.
    """
    sampled = np.zeros_like(category_counts)
    while deficit := sample_size - sampled.sum():
        pool = category_counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class CommunicationMatrix:
    """Partition-to-cell counts for one seed. Any task can compute any row, so the full matrix is never materialized."""

    rows: int
    shards: int
    seed: int

    @property
    def block_rows(self) -> int:
        """The number of rows in a full partition or cell."""
        return max(isqrt(self.rows), 1)

    @property
    def cells_per_shard(self) -> int:
        return self.rows // (self.shards * self.block_rows) + 1

    def cell_sizes(self) -> np.ndarray:
        shard_sizes = (self.rows + np.arange(self.shards)[::-1]) // self.shards
        cell_offsets = self.block_rows * np.arange(self.cells_per_shard)
        return np.clip(shard_sizes[:, None] - cell_offsets, 0, self.block_rows).ravel()

    def row(self, partition: int) -> np.ndarray:
        """Return the number of rows ``partition`` sends to each cell, computed by bisecting the partition range."""
        low = 0
        high = -(-self.rows // self.block_rows)
        capacity = self.cell_sizes()
        while high - low > 1:
            middle = (low + high) // 2
            lower_counts = draw_without_replacement(
                self._random(low, high), capacity, (middle - low) * self.block_rows
            )
            low, high, capacity = (
                (low, middle, lower_counts)
                if partition < middle
                else (middle, high, capacity - lower_counts)
            )
        return capacity

    def deal(self, partition: int) -> np.ndarray:
        """Return the target cell and a random sort key within that cell for each row of ``partition``."""
        counts = self.row(partition)
        rng = self._random(partition, partition + 1)
        cells = rng.permutation(np.repeat(np.arange(len(counts)), counts))
        return np.stack([cells, rng.integers(2**63, size=len(cells))])

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, low, high])


def _shuffle_into_shards(table: DataFrame, num_shards: int, seed: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    metadata = table.metadataColumn("_metadata")
    rows = pack_rows(
        table, file=xxhash64(metadata["file_path"]), index=metadata["row_index"]
    )
    file_offsets, total_rows = {}, 0
    file_counts = (
        table.groupBy(metadata["file_path"].alias("path"))
        .count()
        .withColumn("file", xxhash64("path"))
    )
    for _, count, file_key in sorted(file_counts.collect()):
        file_offsets[file_key], total_rows = total_rows, total_rows + count
    matrix = CommunicationMatrix(total_rows, num_shards, seed)

    def assign_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_partition, cached_assignments = None, None
        for file_keys, row_indexes in batches:
            positions = (
                np.array([file_offsets[key] for key in file_keys.to_pylist()])
                + row_indexes.to_numpy()
            )
            partitions, offsets = np.divmod(positions, matrix.block_rows)
            assignments = np.empty((2, len(positions)), np.int64)
            for partition in np.unique(partitions).tolist():
                if partition != cached_partition:
                    cached_partition = partition
                    cached_assignments = matrix.deal(partition)
                mask = partitions == partition
                assignments[:, mask] = cached_assignments[:, offsets[mask]]
            yield pa.StructArray.from_arrays(list(assignments), ["cell", "order"])

    destination = make_nondeterministic_udf(assign_cells, "cell long, order long")(
        "file", "index"
    )
    assigned_rows = rows.select("row", destination.alias("to")).select("row", "to.*")
    index_in_cell = row_number().over(Window.partitionBy("cell").orderBy("order")) - 1
    return unpack_rows(
        assigned_rows.withColumn("place", index_in_cell),
        shard=floor(col("cell") / matrix.cells_per_shard).cast("int"),
        slot=col("cell") % matrix.cells_per_shard * matrix.block_rows + col("place"),
    )
