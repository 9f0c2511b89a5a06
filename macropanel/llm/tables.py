"""Helpers for reading corpus tables and materializing corpus-sized intermediate results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from macropanel.storage.scratch import allocate_scratch_folder, scratch_scope

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table, including any extra columns in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, releasing upstream shuffle files immediately.

    A multi-step job then only needs disk space for its largest step rather than for all steps combined.
    """
    return _write_and_reload(df, allocate_scratch_folder(df.sparkSession, name))


def materialize_with_cleanup(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediate tables it materialized."""
    path = allocate_scratch_folder(spark, name)
    with scratch_scope():
        return _write_and_reload(compute(), path)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since per-document results grow with the corpus and far exceed their on-disk size."""
    return df.hint("merge")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _STAGING_CONF}
    try:
        for key, value in _STAGING_CONF.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)
