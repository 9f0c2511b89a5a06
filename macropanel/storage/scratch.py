"""Store intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from macropanel.storage.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process: true for a ``local`` master, but not for ``local-cluster``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single-process session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="macropanel-"))
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, deleted when the enclosing scope or the application exits."""
    parent = f"{get_shared_folder(spark)}/macropanel-{uuid.uuid4().hex}"
    folder = TemporaryFolder(spark, parent)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return f"{parent}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they don't accumulate in a long-running job."""
    created_folders: list[TemporaryFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage by writing it to the shared folder and reading it back.

    Unlike an RDD checkpoint, Parquet allows column pruning and gives the planner accurate size statistics for joins.
    """
    path = allocate_scratch_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
