"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a small JSON manifest, written last, lists the folders that make up each table.
A job that fails partway therefore leaves the old tables readable and needs no cleanup, and a job can read the table
that it is overwriting. A store supports only one writer at a time.

A table that is updated by key is hash-partitioned on its first key column. An update reads and rewrites only the
affected buckets, and reading any table is a single Parquet scan.

    <root>/_versions/0000000007.json
    <root>/<table>/7-<random>/[_bucket=3/]part-*.parquet
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from macropanel.storage.files import Location
from macropanel.storage.scratch import allocate_scratch_folder, materialize

BUCKETS_SETTING = "spark.macropanel.storeBuckets"
# Once a log table has this many appended parts, they are compacted into one folder.
MAX_ADDITIONS = 256

_BUCKET_COLUMN = "_bucket"
_MIN_DEFAULT_BUCKETS = 16


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the store during this write, so none of this job's changes were committed."""


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def run_in_parallel(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently, so one write's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(writes), 1)) as pool:
        for future in [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]:
            future.result()


class Snapshot:
    """The tables of a store as of one version."""

    def __init__(self, spark: SparkSession, root: str, version: int, tables: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables

    def folders(self, name: str) -> list[str]:
        """Return the table's data folders. Reading them together as plain Parquet yields the full table."""
        return [f"{self.root}/{part['rows']}" for part in self.tables[name]["parts"]]

    def read(self, name: str, empty_schema: str | None = None) -> DataFrame:
        """Read a table. If it doesn't exist and ``empty_schema`` is given, return an empty table with that schema."""
        if name not in self.tables:
            if empty_schema is None:
                raise KeyError(f"{self.root} holds no table {name}")
            return empty_table(self.spark, empty_schema)
        return self._scan(name, self.tables[name]["parts"])

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which must be materialized. Only the matching buckets are read."""
        return self._scan(name, self._parts_holding(name, keys_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def _parts_holding(self, name: str, keys_df: DataFrame) -> list[dict]:
        layout = self.tables[name]["layout"]
        parts = self.tables[name]["parts"]
        if not layout or layout["column"] not in keys_df.columns:
            return parts
        matching_buckets = {
            bucket
            for (bucket,) in keys_df.select(_bucket(**layout)).distinct().collect()
        }
        return [part for part in parts if part["bucket"] in matching_buckets]

    def _scan(self, name: str, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{part['rows']}" for part in parts]
        )


class Draft(Snapshot):
    """The next, uncommitted version. It reads its own writes, which are invisible to other readers until commit.

    DataFrames returned by the write methods are read back from storage, so downstream steps don't recompute them.
    """

    def __init__(self, base: Snapshot, batch: int | None):
        super().__init__(base.spark, base.root, base.version + 1, dict(base.tables))
        self._batch = batch

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table's schema and data. If ``key`` is given, bucket the table for updates by that key."""
        if key:
            self._write_buckets(name, df, key, self._new_layout(key), [])
        else:
            self._record(name, df, None, [{"rows": self._write(name, df)}])
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a log table. Replaying a batch ID replaces the rows previously written by that batch."""
        table = self._table_to_extend(name, df)
        if table["layout"]:
            raise ValueError(f"{name} is kept by key and is no log")
        retained_parts = [
            part
            for part in table["parts"]
            if self._batch is None or part.get("batch") != self._batch
        ]
        appended_parts = [part for part in retained_parts if "batch" in part]
        if len(appended_parts) >= MAX_ADDITIONS:
            compacted_folder = self._write(name, self._scan(name, appended_parts))
            retained_parts = [
                *[part for part in retained_parts if "batch" not in part],
                {"rows": compacted_folder},
            ]
        new_part = {"rows": self._write(name, df), "batch": self._batch}
        self._record(name, df, None, [*retained_parts, new_part])
        return self._scan(name, [new_part])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with a matching non-null key. This operation is idempotent."""
        if name not in self.tables:
            return self.replace(name, df, key)
        updates_df = materialize(df, name)
        self.replace_groups(name, updates_df, updates_df.select(*key))
        return updates_df

    def replace_groups(self, name: str, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace the groups in the materialized ``keys_df`` with ``df``. Groups with no new rows are deleted."""
        table = self._table_to_extend(name, df)
        if not table["parts"]:
            self.replace(name, df, keys_df.columns)
            return
        affected_parts = self._parts_holding(name, keys_df)
        unmatched_df = self._scan(name, affected_parts).join(
            keys_df, keys_df.columns, "left_anti"
        )
        retained_parts = [part for part in table["parts"] if part not in affected_parts]
        layout = table["layout"] or self._new_layout(keys_df.columns)
        self._write_buckets(
            name, df.unionByName(unmatched_df), keys_df.columns, layout, retained_parts
        )

    def _table_to_extend(self, name: str, df: DataFrame) -> dict:
        table = self.tables.get(name)
        if (
            table
            and StructType.fromJson(table["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"the columns of {name} can change only by replacing the whole table"
            )
        return table or {"layout": None, "parts": []}

    def _new_layout(self, key: Sequence[str]) -> dict:
        default_buckets = max(
            2 * self.spark.sparkContext.defaultParallelism, _MIN_DEFAULT_BUCKETS
        )
        return {
            "column": key[0],
            "buckets": int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets))),
        }

    def _write_buckets(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        layout: dict,
        retained_parts: list[dict],
    ) -> None:
        # Rebalancing produces one file per bucket, or several if the bucket is skewed by a hot key.
        bucketed_df = df.withColumn(_BUCKET_COLUMN, _bucket(**layout)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        folder = self._write(
            name, bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *key), _BUCKET_COLUMN
        )
        new_parts = [
            {"rows": f"{folder}/{child}", "bucket": int(child.partition("=")[2])}
            for child in Location(self.spark, f"{self.root}/{folder}").children()
            if child.startswith(_BUCKET_COLUMN)
        ]
        self._record(name, df, layout, [*retained_parts, *new_parts])

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{name}/{self.version}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        return folder

    def _record(
        self, name: str, df: DataFrame, layout: dict | None, parts: list[dict]
    ) -> None:
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "layout": layout,
            "parts": parts,
        }


class Store:
    """A set of versioned tables under one root folder, which is created on the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create a store in the session's shared scratch folder."""
        return cls(spark, allocate_scratch_folder(spark, cls.__name__.lower()))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of a committed version, by default the latest. Version 0 is the empty store."""
        version = self._latest_version() if version is None else version
        tables = json.loads(self._version_file(version).read_text()) if version else {}
        return Snapshot(self.spark, self.root, version, tables)

    def read(self, name: str, empty_schema: str | None = None) -> DataFrame:
        return self.snapshot().read(name, empty_schema)

    @contextmanager
    def change(self, batch: int | None = None) -> Iterator[Draft]:
        """Commit all writes in the block atomically as a new version. Nothing is committed if the block raises."""
        draft = Draft(self.snapshot(), batch)
        yield draft
        pending_manifest = self._at(f"_versions/{uuid.uuid4().hex}.pending")
        pending_manifest.write_text(json.dumps(draft.tables))
        if not pending_manifest.rename_to(self._version_file(draft.version)):
            raise ConcurrentWriteError(
                f"version {draft.version} of {self.root} was written by another job"
            )

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite a single table and return it, read back from storage."""
        with self.change() as draft:
            return draft.replace(name, df, key)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted jobs. Nothing is deleted; retention is up to the owner."""
        snapshot = self.snapshot()
        referenced = {
            part["rows"]
            for table in snapshot.tables.values()
            for part in table["parts"]
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        folders = [
            f"{name}/{child}"
            for name in snapshot.tables
            for child in self._at(name).children()
            if int(child.partition("-")[0]) <= snapshot.version
        ]
        buckets = [
            f"{folder}/{child}"
            for folder in referenced_parents.intersection(folders)
            for child in self._at(folder).children()
            if child.startswith(_BUCKET_COLUMN)
        ]
        return sorted(
            f"{self.root}/{folder}"
            for folder in {*folders, *buckets} - referenced - referenced_parents
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on version numbers being contiguous.

        This avoids listing a folder that may hold years of micro-batch manifests.
        """
        upper = 1
        while self._version_file(upper).exists():
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not self._version_file(n).exists(),
        )

    def _version_file(self, version: int) -> Location:
        return self._at(f"_versions/{version:010d}.json")

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.root}/{path}")


def _bucket(column: str, buckets: int) -> Column:
    return pmod(xxhash64(column), buckets)
