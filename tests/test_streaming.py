"""Tests that streaming jobs match batch results after incremental input, mid-batch failures and restarts."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macropanel.cli import STREAM_JOBS
from macropanel.revisions.cells import current_cells
from macropanel.sources.sql import PARSED
from macropanel.sources.tables import InputTables
from macropanel.storage.store import Store
from macropanel.storage.warehouse import CHANGES
from macropanel.streaming import responses, revisions, sql
from macropanel.streaming.runner import STATE_SETTINGS
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

FEEDS = ("api_responses", "indicator_revisions")

RESULTS = {
    "ingest-responses": (responses.ingested_values, sql.INGESTED_VALUES),
    "fetch-health": (
        lambda store: store.read(responses.FETCH_HEALTH),
        sql.FETCH_HEALTH,
    ),
    "current-values": (current_cells, sql.CURRENT_VALUES),
    "quality-routing": (revisions.routed_revisions, sql.ROUTED_REVISIONS),
    "daily-activity": (
        lambda store: store.read(revisions.DAILY_ACTIVITY),
        sql.DAILY_ACTIVITY,
    ),
    "band-alerts": (
        lambda store: store.read(revisions.BAND_ALERTS),
        sql.BAND_CHANGE_ALERTS,
    ),
    "release-sessions": (
        lambda store: store.read(revisions.SESSIONS),
        sql.RELEASE_SESSIONS,
    ),
    "yearly-changes": (lambda store: store.read(CHANGES), sql.REVISED_YEARLY_CHANGES),
}


class FailingStore(Store):
    """Store that fails just before or just after committing, always before Spark checkpoints the batch as complete."""

    def __init__(self, store, fail_after_commit):
        super().__init__(store.spark, store.root)
        self.after_publishing = fail_after_commit

    @contextmanager
    def change(self, batch_id=None):
        with super().change(batch_id) as txn:
            yield txn
            if not self.after_publishing:
                raise InterruptedError("stopped by the test")
        raise InterruptedError("stopped by the test")


@pytest.fixture
def inbox(spark, hostile_dir, tmp_path):
    """Create input tables with an empty directory for each of the two streaming sources."""
    for name in ("entities", "indicator_catalog"):
        shutil.copy(f"{hostile_dir}/{name}.parquet", tmp_path)
    for name in FEEDS:
        (tmp_path / f"{name}.parquet").mkdir()
    return InputTables(spark, str(tmp_path))


def write_input_chunk(hostile_dir, tables, chunk_index, num_chunks):
    """Write one chunk of each feed. Source rows are in random order, so chunks contain late and duplicate rows."""
    for name in FEEDS:
        table = pq.read_table(f"{hostile_dir}/{name}.parquet")
        pq.write_table(
            table[chunk_index::num_chunks],
            Path(tables.folder) / f"{name}.parquet" / f"{chunk_index}.parquet",
        )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_batch_result_after_failures_and_restarts(
    spark, hostile_dir, inbox, tmp_path, name
):
    job = STREAM_JOBS[name](inbox)
    store = Store(spark, str(tmp_path / "store"))
    read_result, expected_sql = RESULTS[name]
    assert read_result(job.catch_up(store)).isEmpty()
    write_input_chunk(hostile_dir, inbox, 0, 3)
    job.catch_up(store)
    for chunk_index, fail_after_commit in ((1, True), (2, False)):
        write_input_chunk(hostile_dir, inbox, chunk_index, 3)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(FailingStore(store, fail_after_commit))
        job.catch_up(store)
    assert_matches_sql(read_result(store), expected_sql, hostile_dir)


def test_invalid_responses_are_quarantined_unmodified(spark, hostile_dir, tmp_path):
    store = STREAM_JOBS["ingest-responses"](InputTables(spark, hostile_dir)).catch_up(
        Store(spark, str(tmp_path))
    )
    expected_sql = f"""WITH {PARSED} FROM api_responses SEMI JOIN indicator_catalog USING (code)
              WHERE response_id IN (SELECT response_id FROM responses WHERE bad)"""
    quarantined = store.read(responses.QUARANTINED_RESPONSES)
    assert (
        collect_sorted_rows(quarantined.drop("problem"))
        == collect_sorted_rows(run_sql(expected_sql, hostile_dir))
        != []
    )
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)
