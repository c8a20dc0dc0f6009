"""The three entity tables, their SQL views, and the side tables for rejected records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from runlake.entities import ENTITIES, Entity
from runlake.functions.documents import parse_document, value_at
from runlake.session import run_concurrently
from runlake.storage import files
from runlake.storage.versioned import StagedWrite, VersionedTable

# Provenance columns for each loaded row: its position in fetch order, and the number of invalid values set to null.
FETCH_POSITION = "fetch_position"
BAD_VALUES = "bad_values"
_PROVENANCE_FIELDS = [
    StructField(
        FETCH_POSITION,
        StructType()
        .add("fetched_at", TimestampNTZType())
        .add("page", IntegerType())
        .add("response_id", LongType())
        .add("pos", IntegerType()),
    ),
    StructField(BAD_VALUES, IntegerType()),
]


class Warehouse:
    """The tables stored under ``folder``. If ``database`` is set, they are also exposed as SQL views.

    If ``origins`` is set instead, the warehouse is a copy-on-write working copy of those tables, which must
    have unique ids. No data is copied until a table's first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        *,
        origins: Mapping[Entity, DataFrame] | None = None,
    ) -> None:
        if database and origins:
            raise ValueError(
                "A working copy has no SQL names. Insert the rows into a named warehouse instead."
            )
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.database = database
        self.landing = f"{self.folder}/landing"
        self._tables = {
            entity: EntityTable(
                spark,
                f"{self.folder}/{entity.name}",
                entity,
                database,
                (origins or {}).get(entity),
            )
            for entity in ENTITIES
        }

    def create_tables(self, entities: Iterable[Entity] = ENTITIES) -> None:
        """Create any missing tables and register the SQL views for all of them. Existing data is not modified."""
        for entity in entities:
            self.table(entity).create()

    def table(self, entity: Entity) -> EntityTable:
        return self._tables[entity]

    def read(self, entity: Entity) -> DataFrame:
        return self.table(entity).read()

    def read_all(self) -> dict[Entity, DataFrame]:
        return {entity: self.read(entity) for entity in ENTITIES}

    def compact_if_due(self, entities: Iterable[Entity] = ENTITIES) -> None:
        tables = [self.table(entity).versions for entity in entities]
        list(run_concurrently(self.spark, VersionedTable.compact_if_due, tables))

    def side_table(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)


class EntityTable:
    """The table for one entity. Writes do not validate ids; the load and edit jobs do that upstream.

    DataFrames represent nested values as JSON strings. On disk, each is stored both as VARIANT, which can be
    queried by path without parsing, and as the original string. Serializing a VARIANT takes several times longer
    than reading the rest of the row, and would not preserve the original whitespace or invalid JSON.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entity: Entity,
        database: str | None,
        origin: DataFrame | None,
    ) -> None:
        self.entity = entity
        self._spark = spark
        self._database = database
        origin = None if origin is None else self._to_stored(origin)
        self.versions = VersionedTable(
            spark,
            folder,
            self._stored_schema(),
            ["id"],
            bucketed=True,
            origin=origin,
            on_publish=self._bind_names,
        )

    def create(self) -> None:
        if self.versions.exists():
            self._bind_names()
        else:
            self.versions.create()

    def read(
        self, *, provenance: bool = False, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. If ``near`` is given, rows whose id is not in it may be pruned."""
        provenance_columns = [FETCH_POSITION, BAD_VALUES] if provenance else []
        return self.versions.read(near).selectExpr(
            *self._columns_as_text(), *provenance_columns
        )

    def read_stream(self) -> DataFrame:
        return self.versions.read_stream().selectExpr(*self._columns_as_text())

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Upsert full rows by id and delete the ids in ``remove``."""
        self.versions.upsert(self._to_stored(df), remove)

    def stage_upsert(
        self, df: DataFrame, remove: DataFrame | None = None
    ) -> StagedWrite:
        return self.versions.stage_upsert(self._to_stored(df), remove)

    def _bind_names(self) -> None:
        """Point the ``<table>`` (nested values as VARIANT) and ``<table>_text`` views at the current version.

        Views are used so that SQL statements cannot write to the table and bypass key validation.
        """
        if self._database is None:
            return
        views = {self.entity.name: [f"`{column}`" for column in self.entity.columns]}
        if self.entity.json_columns:
            views[f"{self.entity.name}_text"] = self._columns_as_text()
        # The database holds only views, but Spark still creates a directory for it, on local disk by default.
        database_path = files.qualify_path(
            self._spark, f"{self.versions.folder}/../_database"
        )
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._database}` LOCATION {{unused}}",
            unused=database_path,
        )
        current_sql = self.versions.as_sql()
        for name, columns in views.items():
            view = f"`{self._database}`.`{name}`"
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM ({current_sql})"
            )

    def _stored_schema(self) -> StructType:
        json_columns = self.entity.json_columns
        fields = [
            StructField(f.name, VariantType()) if f.name in json_columns else f
            for f in self.entity.schema
        ]
        text_fields = [
            StructField(f"{column}_text", StringType()) for column in json_columns
        ]
        return StructType([*fields, *text_fields, *_PROVENANCE_FIELDS])

    def _to_stored(self, df: DataFrame) -> DataFrame:
        columns = {
            f.name: F.lit(None).cast(f.dataType)
            for f in _PROVENANCE_FIELDS
            if f.name not in df.columns
        }
        for column in self.entity.json_columns:
            columns |= {
                column: value_at(parse_document(column), "$", "variant"),
                f"{column}_text": F.col(column),
            }
        return df.withColumns(columns)

    def _columns_as_text(self) -> list[str]:
        json_columns = self.entity.json_columns
        return [
            f"{name}_text AS {name}" if name in json_columns else f"`{name}`"
            for name in self.entity.columns
        ]
