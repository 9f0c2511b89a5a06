"""Run a streaming query with a store as its sink.

Both feeds have unbounded lateness, so no job sets a watermark or drops late rows. The Spark checkpoint is kept in the
store, and each micro-batch is committed as one version. A batch replayed after a restart replaces the rows that it
wrote before, so no rows are lost or duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macropanel.session import default_settings
from macropanel.storage.scratch import scratch_scope
from macropanel.storage.store import Draft, Store

# Without a watermark, state is never evicted, so keep it on disk, not on the heap. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame of updates and the function that applies each micro-batch to a store."""

    updates: DataFrame
    apply: Callable[[Draft, DataFrame], object]

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the store's checkpoint if there is one.

        ``interval`` is a trigger interval such as ``"5 minutes"``. If omitted, process all available input and stop.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), store.change(batch_id) as draft:
                self.apply(draft, batch_df)

        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            commit_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(self.updates.sparkSession, STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{store.root}/_stream")

    def catch_up(self, store: Store) -> Store:
        """Process all available input, then stop. If there is none, a new store is initialized with empty tables."""
        self.start(store).awaitTermination()
        if not store.snapshot().version:
            with store.change() as draft:
                self.apply(draft, store.spark.createDataFrame([], self.updates.schema))
        return store
