"""Tests for versioned tables and scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from macropanel.storage.scratch import scratch_scope, get_shared_folder, materialize
from macropanel.storage.store import ConcurrentWriteError, Store, run_in_parallel
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "not" / "there yet"))


@pytest.fixture
def table(spark):
    return lambda *rows: make_df(spark, "key string, x int", rows)


def test_reading_missing_table_requires_schema(store):
    assert store.read("t", "key string, x int").dtypes == [
        ("key", "string"),
        ("x", "int"),
    ]
    with pytest.raises(KeyError):
        store.read("t")


def test_replace_overwrites_schema_and_rows_with_snapshot_isolation(store, table):
    original_df = store.replace("t", table(("a", 1)))
    store.replace("t", store.read("t").selectExpr("x + 1 AS y"))
    assert store.read("t").columns == ["y"] and collect_sorted_rows(
        store.read("t")
    ) == [(2,)]
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(store.snapshot(1).read("t"))
        == [("a", 1)]
    )
    assert store.unused_folders() == store.snapshot(1).folders("t")


def test_failed_transaction_commits_nothing(store, table):
    store.replace("t", table(("a", 1)))
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.replace("t", table(("b", 2)))
        txn.replace("u", table(("b", 2)))
        raise InterruptedError
    assert list(store.snapshot().tables) == ["t"] and collect_sorted_rows(
        store.read("t")
    ) == [("a", 1)]


def test_concurrent_write_rejects_later_commit(store, table):
    with pytest.raises(ConcurrentWriteError), store.change() as txn:
        txn.replace("t", table(("slow", 1)))
        store.replace("t", table(("quick", 1)))
    assert collect_sorted_rows(store.read("t")) == [("quick", 1)]


@pytest.mark.parametrize(
    "key", [["key"], []], ids=["laid out at once", "laid out by the first update"]
)
def test_updates_rewrite_only_affected_buckets(store, table, key):
    store.replace("t", table(("a", 1), ("a", 2), ("b", 3), ("c", 4)), key)
    with store.change() as txn:
        txn.replace_groups(
            "t", table(("a", 5)), table(("a",), ("b",), ("b",)).select("key")
        )
    assert collect_sorted_rows(store.read("t")) == [("a", 5), ("c", 4)]
    with store.change() as txn:
        txn.upsert("t", table(("a", 6), ("b", 7)), ["key"])
    assert collect_sorted_rows(store.read("t")) == [("a", 6), ("b", 7), ("c", 4)]
    v1_folders, v2_folders, v3_folders = (
        set(store.snapshot(version).folders("t")) for version in (1, 2, 3)
    )
    assert len(v2_folders & v3_folders) == 1 and len(v1_folders & v3_folders) == len(
        key
    )
    unused = tuple(store.unused_folders())
    assert all(
        folder.startswith(unused) != (folder in v3_folders)
        for folder in v1_folders | v2_folders | v3_folders
    )


def test_read_uses_single_scan_after_many_upserts(store, table, capsys):
    expected = {}
    for i in range(19):
        with store.change() as txn:
            txn.upsert("t", table((f"k{i % 5}", i)), ["key"])
        expected[f"k{i % 5}"] = i
        assert store.snapshot().version == i + 1
    assert collect_sorted_rows(store.read("t")) == sorted(expected.items())
    assert len(store.snapshot().folders("t")) <= 5
    store.read("t").explain()
    assert re.findall("FileScan|Join|Exchange", capsys.readouterr().out) == ["FileScan"]


def test_hot_key_is_split_across_multiple_files(spark, store):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        store.replace(
            "t",
            spark.range(0, 100_000, numPartitions=8).selectExpr("'hot' AS key", "id"),
            ["key", "id"],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert (
        len(store.snapshot().folders("t")) == 1
        and len(store.read("t").inputFiles()) >= 4
    )


def test_append_is_idempotent_per_batch_id(store, table):
    for batch_id in (0, 1, 1, None, None):
        with store.change(batch_id) as txn:
            txn.append("log", table(("a", batch_id)))
    assert sorted(map(str, collect_sorted_rows(store.read("log"), "x"))) == [
        "(0,)",
        "(1,)",
        "(None,)",
        "(None,)",
    ]


def test_appends_are_compacted_without_duplicating_replayed_batches(
    store, table, monkeypatch
):
    monkeypatch.setattr("macropanel.storage.store.MAX_ADDITIONS", 3)
    for batch_id in sorted([*range(8)] * 2):
        with store.change(batch_id) as txn:
            txn.append("log", table(("a", batch_id)))
    assert collect_sorted_rows(store.read("log"), "x") == [
        (batch_id,) for batch_id in range(8)
    ]
    assert len(store.snapshot().folders("log")) == 4


def test_upsert_rejects_column_mismatch(store, table):
    store.replace("t", table(("a", 1)))
    with pytest.raises(ValueError, match="columns"), store.change() as txn:
        txn.upsert("t", table(("a", 1)).drop("x"), ["key"])


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark, table):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    unscoped = get_input_paths(materialize(table(("a", 1)), "kept"))
    with scratch_scope():
        scoped = get_input_paths(materialize(table(("a", 1)), "scoped"))
        run_in_parallel(
            spark,
            lambda: scoped.extend(
                get_input_paths(materialize(table(("a", 1)), "beside"))
            ),
        )
    assert all(
        path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        for path in unscoped + scoped
    )
    assert all(path.exists() for path in unscoped) and not any(
        path.exists() for path in scoped
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
