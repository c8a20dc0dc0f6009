"""Incremental sync of the three warehouse tables from the stream of ingested pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from runlake.plans.ingest.load import load_pages
from runlake.storage.warehouse import Warehouse
from runlake.streaming.job import StreamJob


class IncrementalSync(StreamJob):
    """Create any missing tables and load each micro-batch of ingested pages into them.

    No state store is needed. Every loaded row stores its record's position in fetch order and is only
    replaced by a later record, so late or duplicate pages cannot overwrite a row with stale data.
    """

    def __init__(
        self, warehouse: Warehouse, *, loaded_at: datetime | None = None
    ) -> None:
        super().__init__(warehouse.spark, f"{warehouse.folder}/sync")
        self.warehouse = warehouse
        self.loaded_at = loaded_at
        warehouse.create_tables()

    def apply(self, batch: DataFrame) -> None:
        load_pages(
            self.warehouse, batch, loaded_at=self.loaded_at, keep_later_fetches=True
        )
