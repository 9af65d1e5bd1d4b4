"""Run streaming queries that write to warehouse tables."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.sinks.upserts import DELETED_COLUMN, UpsertTable
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import stream_table, resolve_table_path

# State with a row per customer, review or purchase outgrows the heap, so it is kept in RocksDB.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class SourceReplacedError(RuntimeError):
    """Raised when a stream cannot resume because a source table's path has changed."""


class Stream:
    """A named stream that checkpoints to a warehouse so it can resume after a restart."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        warehouse: Warehouse | None = None,
        files_per_batch: int | None = None,
        check_every: timedelta | None = None,
    ):
        self.warehouse = warehouse or Warehouse.temporary(spark)
        self.name = name
        self._spark = spark
        self._files_per_batch = files_per_batch
        self._check_every = check_every

    def follow(self, data_dir: str, table: str) -> DataFrame:
        """Read the table as a stream. Fail if its path has changed, to avoid double counting."""
        source_path = resolve_table_path(self._spark, data_dir, table)
        stream_df = stream_table(self._spark, data_dir, table, self._files_per_batch)
        source_marker = self.warehouse.root / f"_sources/{self.name}/{table}"
        if not source_marker.exists():
            source_marker.create(source_path)
        elif (previous_path := source_marker.read_text()) != source_path:
            raise SourceReplacedError(
                f"{self.name} has followed {previous_path}; give it a new warehouse to follow {source_path}"
            )
        return stream_df

    def run(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each batch's new or updated rows to `write_batch`, which must be idempotent."""

        def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope():
                write_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            write_batch_with_cleanup
        )
        if self._check_every:
            writer = writer.trigger(
                processingTime=f"{self._check_every.total_seconds()} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        checkpoint_dir = self.warehouse.folder(f"_checkpoints/{self.name}")
        with _start_lock, _apply_default_settings(self._spark, _ROCKSDB_STATE_SETTINGS):
            query = writer.start(checkpointLocation=checkpoint_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        initial_df: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregation into the stream's table and return the table's rows."""
        target_table = UpsertTable(
            self.warehouse,
            self.name,
            updates_df.drop(DELETED_COLUMN).schema,
            keys,
            initial_df,
        )
        self.run(updates_df, target_table.upsert)
        return target_table.read()
