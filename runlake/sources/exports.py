"""Input for the built-in queries: a directory of Parquet exports, each named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runlake.entities import ENTITIES, PIPELINE_RUNS, Entity
from runlake.session import new_scratch_path
from runlake.sources.landing import (
    JSON_LINES,
    PARQUET,
    read_landed_pages,
    stream_landed_pages,
)
from runlake.sources.recorded import RecordedService
from runlake.sources.scans import read_files, stream_files
from runlake.storage import files
from runlake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Exports:
    """Reader for the exports in ``folder``.

    The exports are ``pipeline_runs``, ``task_runs``, ``operations``, ``api_pages`` (landed pages), ``service_replies``
    (recorded API responses) and ``run_imports`` (manually imported runs); a query requires only those it reads.
    ``folder`` may also be a warehouse directory, which provides its three tables and its landed pages.
    """

    spark: SparkSession
    folder: str

    def table(self, entity: Entity, *, spread: bool = False) -> DataFrame:
        """Read an entity's table. ``spread`` repartitions a small export across all cores."""
        versioned_table = self._warehouse().table(entity)
        if versioned_table.versions.exists():
            return versioned_table.read()
        spread_by = "id" if spread else None
        return read_files(
            self.spark,
            self.location(entity.name),
            PARQUET,
            entity.schema,
            spread_by=spread_by,
        )

    def tables(self, *, spread: bool = False) -> dict[Entity, DataFrame]:
        return {entity: self.table(entity, spread=spread) for entity in ENTITIES}

    def table_stream(self, entity: Entity) -> DataFrame:
        """Read an entity's table as a stream that emits each row once."""
        versioned_table = self._warehouse().table(entity)
        if versioned_table.versions.exists():
            return versioned_table.read_stream()
        return stream_files(
            self.spark, self.location(entity.name), PARQUET, entity.schema
        )

    def pages(self) -> DataFrame:
        return read_landed_pages(self.spark, *self._landing())

    def page_stream(self) -> DataFrame:
        return stream_landed_pages(self.spark, *self._landing())

    def service(self) -> RecordedService:
        return RecordedService.from_parquet(
            self.spark, self.location("service_replies")
        )

    def run_imports(self) -> DataFrame:
        return read_files(
            self.spark, self.location("run_imports"), PARQUET, PIPELINE_RUNS.schema
        )

    def working_copy(self, *entities: Entity) -> Warehouse:
        """Create a scratch warehouse seeded with the exported rows of ``entities`` (all by default)."""
        tables = {
            entity: self.table(entity, spread=True) for entity in entities or ENTITIES
        }
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), origins=tables
        )

    def location(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(self.folder))

    def _landing(self) -> tuple[str, str]:
        landing_dir = self._warehouse().landing
        return (
            (landing_dir, JSON_LINES)
            if files.list_names(self.spark, landing_dir)
            else (self.location("api_pages"), PARQUET)
        )
