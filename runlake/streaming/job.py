"""Base classes for streaming jobs, with checkpointing and available-now or processing-time triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlake.storage.versioned import VersionedTable

_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job checkpointed under ``folder``. Recreate it with the same folder to resume."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the source stream. Rows added or updated in each micro-batch are passed to ``apply``."""
        return source

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the tables from one micro-batch. Must be idempotent, since an interrupted batch is replayed."""

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, then return. Suitable for scheduled runs."""
        self._start(source, availableNow=True).awaitTermination()

    def follow(self, source: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Process new files at the given trigger interval until the returned query is stopped."""
        return self._start(source, processingTime=every)

    def _start(self, source: DataFrame, **trigger: bool | str) -> StreamingQuery:
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(lambda batch, _: self.apply(batch))
            .trigger(**trigger)
        )
        if self.spark.conf.get(_STATE_STORE_PROVIDER_SETTING, None):
            return writer.start()
        # Without a watermark, state is never evicted, so use RocksDB to keep it off the JVM heap.
        # The query copies the session config on start, so the setting can be unset afterwards.
        self.spark.conf.set(_STATE_STORE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_SETTING)


class LiveView(StreamJob):
    """A streaming job that materializes its result in the ``view`` table. Its other tables hold internal state."""

    view: VersionedTable

    def read(self) -> DataFrame:
        """Read the result as of the latest batch. Safe to call from another session while the stream is running."""
        return self.view.read()

    def _table(self, name: str, schema: str, *key: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)
