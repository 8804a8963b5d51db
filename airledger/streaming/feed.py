"""Stream files from a source folder into a warehouse with exactly-once semantics.

Spark replays the last micro-batch on restart. Each batch ID is committed together with its rows,
so a batch that was already written is detected and skipped.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airledger.schemas import Table
from airledger.scratch import materialize, new_scratch_path
from airledger.session import default_settings
from airledger.sources import Changeset, ParquetFolder, Warehouse

# Legs arrive weeks late and some are dated a year ahead, so a watermark can't safely evict state.
# RocksDB keeps state on disk instead of the heap, and changelog checkpointing uploads only each
# batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Output location and trigger settings for a stream.

    Attributes:
        into: Warehouse folder, which also holds the checkpoint. A stream restarted with the same
            folder resumes from that checkpoint. Defaults to a new shared scratch path.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the stream runs
            until stopped. By default it processes the available files and terminates.
        files_per_batch: Maximum files per micro-batch. The rest are deferred to later batches.
    """

    into: str | None = None
    interval: str | None = None
    files_per_batch: int = 10_000


DEFAULT_STREAM = StreamSettings()


class Feed:
    """Runs streaming queries from a source folder to a target warehouse."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: StreamSettings
    ) -> None:
        self.source = ParquetFolder(spark, folder)
        self.store = Warehouse(
            spark, settings.into or new_scratch_path(spark, "stream"), self.source
        )
        self.settings = settings

    def read(self, table: Table) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return self.source.read_stream(
            table, maxFilesPerTrigger=str(self.settings.files_per_batch)
        )

    def upsert(
        self, updates_df: DataFrame, table: Table, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into ``table`` by key and return the table.

        A key must always map to the same partition, as only the batch's partitions are rewritten.
        """

        def upsert_batch(changes: Changeset, batch_df: DataFrame) -> None:
            if self.store.has(table):
                batch_df = materialize(batch_df, table.name)
                changes.delete(table, batch_df.select(*key_columns), near=batch_df)
            changes.append(table, batch_df)

        return self.run(updates_df, table, upsert_batch)

    def run(
        self,
        stream_df: DataFrame,
        table: Table,
        process_batch: Callable[[Changeset, DataFrame], None],
    ) -> DataFrame:
        """Run ``process_batch`` on each micro-batch, commit its changes, and return ``table``."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.store.marks.get(table.name, -1):
                # Already committed, but the batch must still run to update the aggregation state.
                batch_df.write.format("noop").mode("append").save()
                return
            changes = Changeset(self.store)
            process_batch(changes, batch_df)
            changes.commit({table.name: batch_id})

        interval = self.settings.interval
        writer = (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/checkpoints/{table.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query snapshots the session config at startup and uses it for all its batches.
        with _START_LOCK, default_settings(stream_df.sparkSession, _STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.store.read(table)
