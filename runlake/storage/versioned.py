"""A versioned Parquet table that supports atomic overwrites and upserts with concurrent readers.

Plain Parquet has no MERGE, and an interrupted overwrite loses data. Each write therefore goes to a new
directory and is committed by creating an empty marker file with the same name::

    000000001-snapshot/    a full snapshot of the table
    000000002-changes/     upserts and deletes since the snapshot
    _published/            commit markers
    _latest                manifest of recent commits, so readers need not list the full history

The cost of an upsert scales with the changed rows, not the table size. Change sets are merged with the snapshot
on read, and compacted into a new snapshot once they grow large. Data files are never deleted or modified,
so a DataFrame stays pinned to the version it was read from. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from runlake.functions.measures import all_not_null
from runlake.operators.joins import null_safe_join, prefilter_by_keys
from runlake.operators.keys import union_all
from runlake.sources.scans import stream_files
from runlake.storage import buckets, files

_SNAPSHOT = "snapshot"
_EMPTY_SNAPSHOT = "empty-snapshot"
_CHANGES = "changes"
_MERGED_CHANGES = "merged-changes"
_CHANGE_FIELDS = [
    StructField("_removed", BooleanType()),
    StructField("_version", LongType()),
]
# Compact into a new snapshot when the change sets exceed this fraction of the snapshot's size in bytes.
_MOST_CHANGE_SHARE = 0.25
# Below that size threshold, merge the change sets into one when there are more than this many.
_MOST_CHANGE_SETS = 24
# Target uncompressed size per bucket. Each bucket is sorted and written by a single task.
_BUCKET_BYTES = 128 << 20
_BYTES_PER_FIELD = 8
# Spark's default limit.
_MAX_BUCKETS = 100_000
# Nested values have no fixed schema, so VARIANT shredding costs more than it saves.
_WRITE_OPTIONS = {"spark.sql.variant.inferShreddingSchema": "false"}


class ConcurrentWriteError(RuntimeError):
    """Raised when a write cannot be published because another job committed to the table first."""


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but uncommitted. They become visible to readers when ``publish`` is called."""

    rows: DataFrame
    publish: Callable[[], None]


class VersionedTable:
    """A versioned table stored in ``folder``. Upserts require a ``key``, which is compared null-safely.

    Before its first write, the table contains the rows of ``origin``, or is empty. ``on_publish`` is called after
    each commit. If the key is never null, set ``bucketed``: snapshots are then bucketed by key, so merge-on-read
    shuffles only the changes, regardless of their size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        *,
        partition_by: Sequence[str] = (),
        bucketed: bool = False,
        origin: DataFrame | None = None,
        on_publish: Callable[[], None] = lambda: None,
    ) -> None:
        if key and partition_by:
            raise ValueError(
                "A partitioned table can only be replaced, so it takes no key."
            )
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._bucketed = bucketed
        self._origin = origin
        self._on_publish = on_publish

    def exists(self) -> bool:
        return self._origin is not None or bool(self._current())

    def create(self) -> None:
        """Publish an empty initial version if the table does not exist."""
        if not self.exists():
            self._stage(self._empty(), _EMPTY_SNAPSHOT).publish()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version. If ``near`` is given, rows that cannot join to it on the key may be pruned."""

        def prefilter(rows: DataFrame) -> DataFrame:
            return rows if near is None else prefilter_by_keys(rows, near, self.key[0])

        snapshot, changes = self._parts()
        if not snapshot:
            base = self._unwritten()
        elif changes and (bucketed_table := self._bucket_table(snapshot)):
            base = self.spark.table(bucketed_table)
        else:
            base = self._scan([snapshot])
        if not changes:
            return prefilter(base)
        merge_sql = self._overlay("{base}", "{changed}", len(changes))
        return self.spark.sql(
            merge_sql, base=prefilter(base), changed=prefilter(self._scan(changes))
        )

    def read_stream(self) -> DataFrame:
        """Read the current version as a stream that emits each row once. The table must have been written."""
        snapshot, changes = self._parts()
        base = stream_files(
            self.spark, f"{self.folder}/{snapshot}", "parquet", self.schema
        )
        if not changes:
            return base
        latest_versions = (
            self._scan(changes)
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_version"))
        )
        changes_glob = f"{self.folder}/{{{','.join(changes)}}}"
        schema = StructType([*self.schema, *_CHANGE_FIELDS])
        changed = stream_files(self.spark, changes_glob, "parquet", schema).filter(
            ~F.col("_removed")
        )
        changed = null_safe_join(
            changed, latest_versions, [*self.key, "_version"], "left_semi"
        ).select(*base.columns)
        return null_safe_join(
            base, latest_versions.select(*self.key), self.key, "left_anti"
        ).union(changed)

    def as_sql(self) -> str:
        """Return a SELECT over the current version's directories, for use in a view definition."""
        snapshot, changes = self._parts()
        folder = files.qualify_path(self.spark, self.folder)
        base = self._bucket_table(snapshot) or f"parquet.`{folder}/{snapshot}`"
        changed = " UNION ALL ".join(
            f"SELECT * FROM parquet.`{folder}/{name}`" for name in changes
        )
        return (
            self._overlay(base, f"({changed})", len(changes))
            if changes
            else f"SELECT * FROM {base}"
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.stage_replace(rows).publish()

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> DataFrame:
        """Atomically upsert ``rows`` and delete the keys in ``remove``. Each key must appear at most once.

        Returns the upserted rows, read back from storage.
        """
        staged = self.stage_upsert(rows, remove)
        staged.publish()
        self.compact_if_due()
        return staged.rows

    def stage_replace(self, rows: DataFrame) -> StagedWrite:
        return self._stage(rows.select(*self.schema.fieldNames()), _SNAPSHOT)

    def stage_upsert(
        self, rows: DataFrame, remove: DataFrame | None = None
    ) -> StagedWrite:
        if not self.key:
            raise ValueError(f"The table in {self.folder} has no key to upsert by.")
        if self._origin is None and all(
            name.endswith(_EMPTY_SNAPSHOT) for name in self._current()
        ):
            return self.stage_replace(rows)
        changes = rows.select(*self.schema.fieldNames(), F.lit(False).alias("_removed"))
        if remove is not None:
            tombstones = remove.select(*self.key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._stage(changes, _CHANGES)

    def compact(self) -> None:
        """Compact pending changes into a new snapshot, so reads become a plain scan again."""
        snapshot, changes = self._parts()
        if changes and self._bucketed:
            # Merge base rows and changes within the new buckets. A join would first shuffle a table that is not
            # yet bucketed into the session's number of shuffle partitions, regardless of its size.
            all_rows = union_all(
                [
                    self._scan([snapshot]) if snapshot else self._unwritten(),
                    self._scan(changes),
                ]
            )
            count = self._bucket_count(all_rows)
            self._stage(
                self._folded(all_rows.repartition(count, *self.key), len(changes)),
                _SNAPSHOT,
                count,
            ).publish()
        elif changes:
            self._stage(self.read(), _SNAPSHOT).publish()

    def compact_if_due(self) -> None:
        """Compact if the changes are large relative to the snapshot, or if there is no snapshot yet.

        Otherwise, merge the change sets into one if there are too many.
        """
        snapshot, changes = self._parts()
        if snapshot is None or self._size(changes) > _MOST_CHANGE_SHARE * self._size(
            [snapshot]
        ):
            self.compact()
        elif len(changes) > _MOST_CHANGE_SETS:
            merged = self.spark.sql(
                self._newest("{changed}", len(changes)), changed=self._scan(changes)
            )
            self._stage(merged, _MERGED_CHANGES).publish()

    def superseded_folders(self) -> list[str]:
        """List directories superseded by later versions. They can be deleted once no reader needs them."""
        current = self._current()
        version_dirs = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name[0].isdigit()
        )
        older_dirs = (name for name in version_dirs if name < max(current, default=""))
        return [f"{self.folder}/{name}" for name in older_dirs if name not in current]

    def _overlay(self, base: str, changed: str, num_change_sets: int) -> str:
        columns = ", ".join(f"`{column}`" for column in self.schema.fieldNames())
        equality_op = "=" if self._bucketed else "<=>"
        join_condition = " AND ".join(
            f"stored.`{column}` {equality_op} newer.`{column}`" for column in self.key
        )
        return f"""
            SELECT {columns} FROM {base} AS stored LEFT ANTI JOIN {changed} AS newer ON {join_condition}
            UNION ALL
            SELECT {columns} FROM ({self._newest(changed, num_change_sets)}) WHERE NOT _removed
        """

    def _newest(self, changed: str, num_change_sets: int) -> str:
        """Return a SELECT for the latest change per key."""
        if num_change_sets == 1:
            return f"SELECT * FROM {changed}"
        key = ", ".join(f"`{column}`" for column in self.key)
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {key} ORDER BY _version DESC)"
        )
        return f"SELECT * EXCEPT (_age) FROM (SELECT *, {row_number_sql} AS _age FROM {changed}) WHERE _age = 1"

    def _folded(self, all_rows: DataFrame, num_change_sets: int) -> DataFrame:
        """Return a bucketed table's current rows from the union of its changes and base rows (null ``_version``)."""
        latest_first = Window.partitionBy(*self.key).orderBy(
            F.desc_nulls_last("_version")
        )
        is_unchanged = (F.rank().over(latest_first) == 1) | ~all_not_null(*self.key)
        is_last_change = (
            F.lit(True)
            if num_change_sets == 1
            else F.row_number().over(latest_first) == 1
        )
        is_current = F.when(F.col("_version").isNull(), is_unchanged).otherwise(
            is_last_change & ~F.col("_removed")
        )
        return (
            all_rows.withColumn("_is_current", is_current)
            .filter("_is_current")
            .select(*self.schema.fieldNames())
        )

    def _stage(
        self, rows: DataFrame, kind: str, bucket_count: int | None = None
    ) -> StagedWrite:
        base_dirs = self._current()
        # Skip directories left by interrupted writes, so a directory is never reused.
        version = int(base_dirs[-1].split("-")[0]) + 1 if base_dirs else 1
        while files.exists(self.spark, f"{self.folder}/{version:09d}-{kind}"):
            version += 1
        name = f"{version:09d}-{kind}"
        if kind == _CHANGES:
            rows = rows.withColumn("_version", F.lit(version).cast("long"))
        if kind == _SNAPSHOT and self._bucketed:
            count = bucket_count or self._bucket_count(rows)
            buckets.write_bucketed(
                rows, f"{self.folder}/{name}", self.key, count, _WRITE_OPTIONS
            )
        else:
            rows.write.options(**_WRITE_OPTIONS).partitionBy(
                *self._partition_by
            ).parquet(f"{self.folder}/{name}")

        def commit() -> None:
            if self._current() != base_dirs:
                raise ConcurrentWriteError(
                    f"Another job changed {self.folder} meanwhile. Run this one again."
                )
            # Write the manifest first, so it can be ahead of the commit markers but never behind them.
            files.write_text(
                self.spark, f"{self.folder}/_latest", " ".join([*base_dirs, name, "\n"])
            )
            files.create_marker(self.spark, f"{self.folder}/_published/{name}")
            self._on_publish()
            if kind == _SNAPSHOT and self._bucketed and base_dirs:
                buckets.unregister(self.spark, f"{self.folder}/{base_dirs[0]}")

        staged_rows = self._scan([name])
        if kind == _CHANGES:
            staged_rows = staged_rows.filter(~F.col("_removed")).drop(
                "_version", "_removed"
            )
        return StagedWrite(staged_rows, commit)

    def _bucket_count(self, rows: DataFrame) -> int:
        """Return a bucket count large enough to use every core and keep each bucket within the target size.

        The size is estimated from ``rows``, because the table's own files do not cover ``origin`` or a first write.
        """
        varlen_cols = (
            field.name
            for field in self.schema
            if isinstance(field.dataType, StringType | BinaryType)
        )
        fixed_bytes = F.lit(_BYTES_PER_FIELD * len(self.schema)).cast("long")
        (size,) = rows.agg(
            F.sum(
                sum(
                    (F.zeroifnull(F.octet_length(col)) for col in varlen_cols),
                    fixed_bytes,
                )
            )
        ).first()
        count = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil((size or 0) / _BUCKET_BYTES),
        )
        return min(count, _MAX_BUCKETS)

    def _bucket_table(self, snapshot: str) -> str | None:
        if not self._bucketed:
            return None
        return buckets.register(
            self.spark, f"{self.folder}/{snapshot}", self.schema, self.key
        )

    def _size(self, names: Sequence[str]) -> int:
        return sum(
            files.size_in_bytes(self.spark, f"{self.folder}/{name}") for name in names
        )

    def _current(self) -> list[str]:
        """List the current version's directories: the latest snapshot, followed by its active change sets."""
        current: list[str] = []
        for name in self._recently_published():
            if name.endswith(_SNAPSHOT):
                current = []
            elif name.endswith(_MERGED_CHANGES):
                current = current[:1]
            current.append(name)
        return current

    def _parts(self) -> tuple[str | None, list[str]]:
        names = self._current()
        return (
            (names[0], names[1:])
            if names and names[0].endswith(_SNAPSHOT)
            else (None, names)
        )

    def _recently_published(self) -> list[str]:
        """Read recent commits from the manifest if it is complete (ends in a newline); otherwise list all markers."""
        manifest = files.read_text(self.spark, f"{self.folder}/_latest")
        if not manifest.endswith("\n"):
            return files.list_names(self.spark, f"{self.folder}/_published")
        *earlier, last = manifest.split()
        return (
            [*earlier, last]
            if files.exists(self.spark, f"{self.folder}/_published/{last}")
            else earlier
        )

    def _scan(self, names: Sequence[str]) -> DataFrame:
        """Read the given directories, which must be all snapshots or all change sets."""
        schema = (
            StructType([*self.schema, *_CHANGE_FIELDS])
            if names[0].endswith(_CHANGES)
            else self.schema
        )
        rows = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in names)
        )
        return rows.select(*schema.fieldNames()) if self._partition_by else rows

    def _unwritten(self) -> DataFrame:
        """Return the base rows to use before the first snapshot: ``origin``, or an empty DataFrame."""
        return self._empty() if self._origin is None else self._origin

    def _empty(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)


def publish(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and return them, read back from storage."""
    table = VersionedTable(
        rows.sparkSession, folder, rows.schema, partition_by=partition_by
    )
    table.replace(rows)
    return table.read()
