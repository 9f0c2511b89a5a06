"""Window functions over skewed groups that may be too large for one task.

A window sends a whole group to one task. ``OrderedRows`` instead range-partitions each skewed group into blocks, runs
the window within each block, and merges the result with a one-row summary of every other block. Without skewed groups
the plan is a plain window. The results are the same either way.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from macropanel.storage.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.macropanel.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Together these cap the broadcast size. A group outside the largest 10,000 holds under 0.01% of the rows.
MAX_SPLIT_GROUPS = 10_000
MAX_BLOCKS = 50_000

_SAMPLED_ROWS_PER_FULL_GROUP = 100
_BLOCKS_PER_FULL_GROUP = 2
_BLOCK = "_block"
_UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into three steps so that it can run block by block.

    ``over`` applies it to a window, ``summarize`` aggregates a block to one value, and ``merge`` combines the result
    from a row's own block with the result of ``over`` on the block summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    return Scan(
        value,
        lambda v, w: last(v, ignorenulls=True).over(_preceding_frame(w)),
        _last_value,
        coalesce,
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the next row's value. ``value`` must never be null."""
    return Scan(value, lambda v, w: lead(v).over(w), _first_value, coalesce)


def earliest(value: Column) -> Scan:
    """Build a scan for the first non-null value in the whole group."""
    return Scan(
        value,
        lambda v, w: first(v, ignorenulls=True).over(_unbounded_frame(w)),
        _first_value,
        _coalesce_group_value,
    )


def exclusive_running_sum(value: Column) -> Scan:
    """Build a scan for the sum over all preceding rows, which is 0 for the first row."""
    return Scan(
        value,
        lambda v, w: zeroifnull(F.sum(v).over(_preceding_frame(w))),
        lambda v, _: F.sum(v),
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def total(value: Column) -> Scan:
    """Build a scan for the sum over the whole group."""
    return Scan(
        value,
        lambda v, w: F.sum(v).over(_unbounded_frame(w)),
        lambda v, _: F.sum(v),
        _coalesce_group_value,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` and sorted by ``order`` within each group. Key and order columns must not be null."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _blocks: DataFrame | None = None

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Create an instance without skew handling, for groups known to be small, such as one row per year."""
        return cls(df, tuple(keys), tuple(order_by))

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ignores_copies: bool = False,
    ) -> Self:
        """Create an instance for groups of any size. Eagerly reads the key columns once to detect skewed groups.

        Rows that tie on ``order_by`` share a block. Set ``ignores_copies`` if duplicate rows don't affect the result:
        skewed groups are then deduplicated, so that heavy duplication cannot produce an oversized block.
        """
        spark, keys = df.sparkSession, list(keys)
        max_rows = get_max_group_rows(spark)
        skewed_groups = find_skewed_groups(df, keys, max_rows)
        if not skewed_groups.num_rows:
            return cls.bounded(df, keys, order_by)
        skewed_keys = broadcast(spark.createDataFrame(skewed_groups.select(keys)))
        block_count = math.ceil(
            sum(skewed_groups["size"].to_pylist()) * _BLOCKS_PER_FULL_GROUP / max_rows
        )
        skewed_rows = df.join(skewed_keys, keys, "left_semi")
        if ignores_copies:
            skewed_rows = skewed_rows.distinct()
        partitioned = skewed_rows.repartitionByRange(
            min(block_count, MAX_BLOCKS), *keys, *order_by
        )
        # Range boundaries are sampled, so materialize the block IDs before anything depends on them.
        # Pre-sorting the blocks on the order columns alone makes the later sorts by key and order cheap.
        blocks = materialize(
            partitioned.sortWithinPartitions(*order_by).withColumn(
                _BLOCK, spark_partition_id()
            ),
            "blocks",
        )
        unsplit_rows = df.join(skewed_keys, keys, "left_anti").select(
            *df.columns, lit(_UNSPLIT_BLOCK).alias(_BLOCK)
        )
        return cls(
            unsplit_rows.unionByName(blocks),
            tuple(keys),
            tuple(order_by),
            blocks.select(*keys, _BLOCK).distinct(),
        )

    @property
    def is_split(self) -> bool:
        return self._blocks is not None

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_BLOCK) if self.is_split else self._rows

    def with_columns(self, columns: dict[str, Column]) -> Self:
        return replace(self, _rows=self._rows.withColumns(columns))

    def where(self, condition: Column) -> Self:
        return replace(self, _rows=self._rows.where(condition))

    def with_group_row(self, group_df: DataFrame) -> Self:
        """Left join a table with one row per group, replicating that row to each block to avoid a skewed join."""
        if self.is_split:
            group_df = group_df.join(
                broadcast(self._blocks), list(self.keys), "left"
            ).fillna({_BLOCK: _UNSPLIT_BLOCK})
        return replace(self, _rows=self._rows.join(group_df, self._partition, "left"))

    def scan(self, **scans: Scan) -> Self:
        """Add one column per scan."""
        window = Window.partitionBy(*self._partition).orderBy(*self.order)
        df = self._rows.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        if self.is_split:
            merged = {
                name: scan.merge(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
            cross_block_results = broadcast(self._carried_between_blocks(scans))
            df = (
                df.join(cross_block_results, self._partition, "left")
                .withColumns(merged)
                .select(df.columns)
            )
        return replace(self, _rows=df)

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, _BLOCK] if self.is_split else list(self.keys)

    def _carried_between_blocks(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            self._rows.where(col(_BLOCK) != _UNSPLIT_BLOCK)
            .groupBy(*self._partition)
            .agg(
                *[
                    scan.summarize(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        cross_block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        cross_block_cols = [
            scan.over(col(name), cross_block_window).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(
            *self._partition, struct(*cross_block_cols).alias("_carried")
        )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def find_skewed_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> pa.Table:
    """Return the keys and estimated ``size`` of the largest groups with more than ``max_rows`` rows.

    Sizes are estimated from a sample. They only determine the plan, so estimation errors never change a result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_FULL_GROUP / max_rows)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("size"))
    )
    return (
        sizes.where(col("size") > max_rows)
        .orderBy(desc("size"))
        .limit(MAX_SPLIT_GROUPS)
        .toArrow()
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _first_value(value: Column, position: Column) -> Column:
    return min_by(value, when(value.isNotNull(), position))


def _last_value(value: Column, position: Column) -> Column:
    return max_by(value, when(value.isNotNull(), position))


def _coalesce_group_value(own_block: Column, whole_group: Column) -> Column:
    return coalesce(whole_group, own_block)
