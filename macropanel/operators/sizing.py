"""Scale a job's parallelism with its row count, so that a larger input produces more tasks instead of larger ones.

Spark starts every shuffle with a fixed number of partitions and sizes tasks by compressed bytes. Panel rows compress so
well that a task would get millions of them.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators.ordered import get_max_group_rows
from macropanel.session import default_settings

_COALESCED_PARTITION_SIZE = "8m"


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks needed to use every core and keep each task within ``get_max_group_rows`` rows."""
    return max(
        math.ceil(row_count / get_max_group_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )


def with_min_parallelism(
    spark: SparkSession, min_tasks: int
) -> AbstractContextManager[None]:
    """Run file scans and shuffles in this context with at least ``min_tasks`` partitions, coalescing only small ones.

    Unlike ``repartition``, this preserves map-side aggregation and lets Spark split skewed join partitions.
    Settings that the caller has configured are not overridden.
    """
    min_tasks = max(min_tasks, spark.sparkContext.defaultParallelism)
    num_partitions = max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.minPartitionNum": str(min_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _COALESCED_PARTITION_SIZE,
    }
    return default_settings(spark, settings)


def with_parallelism_for(table: DataFrame) -> AbstractContextManager[None]:
    """Return a ``with_min_parallelism`` context sized for the row count of ``table``, which should be materialized."""
    return with_min_parallelism(
        table.sparkSession, estimate_task_count(table.sparkSession, table.count())
    )
