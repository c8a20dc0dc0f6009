"""Validate landed pages, quarantine invalid data, and upsert the remaining records by id.

- A record replaces the whole stored row, so a null or missing field overwrites the stored value with null.
- The most recently fetched record wins, even if its own timestamps are older.
- Rows are never deleted, and ``loaded_at`` is updated on every upsert, even if the row is unchanged.
- Loads are idempotent, so an interrupted load can simply be rerun.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import ENTITIES, Entity
from runlake.functions.text import LOAD_MESSAGE
from runlake.functions.times import timestamp_ntz_literal, utc_now
from runlake.operators.keys import keep_last_per_key, union_all
from runlake.operators.records import (
    FETCH_ORDER,
    NULL_ID,
    PAGE_COLUMNS,
    validate_pages,
    deduplicate_pages,
    explode_records,
    parse_pages,
    filter_pages_by_entity,
)
from runlake.session import cached, reliable_checkpoint, run_concurrently
from runlake.sources.landing import PAGE_SCHEMA
from runlake.storage.versioned import StagedWrite, VersionedTable
from runlake.storage.warehouse import BAD_VALUES, FETCH_POSITION, EntityTable, Warehouse

logger = logging.getLogger(__name__)

# Maximum uncompressed page body bytes per task. The parsed records are cached as one block of about this size.
_MOST_BODY_BYTES = 128 << 20


class InvalidRecordPolicy(Enum):
    """How a load handles a record with a null id or an invalid value."""

    REJECT_PAGE = "reject-page"
    """Quarantine the record's whole page and load the other pages."""
    SALVAGE = "salvage"
    """Store invalid values as nulls, and quarantine only the records with a null id."""
    FAIL = "fail"
    """Fail without changing any entity table if any page has an invalid record or is an error page."""


class InvalidPagesError(ValueError):
    """Raised when an all-or-nothing load finds an error page or an invalid record. No entity table was changed."""


@dataclass(frozen=True)
class PageCounts:
    """Counts of distinct pages and of the records processed from them, including duplicate ids."""

    pages: int = 0
    error_pages: int = 0
    rejected_pages: int = 0
    processed: int = 0


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one entity. Its DataFrames are evaluated lazily."""

    entity: Entity
    counts: PageCounts
    ids_before: DataFrame
    ids_written: DataFrame

    @property
    def message(self) -> str:
        return LOAD_MESSAGE % (self.counts.processed, self.entity.label)


def load_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    *,
    loaded_at: datetime | None = None,
    on_fault: InvalidRecordPolicy = InvalidRecordPolicy.REJECT_PAGE,
    keep_later_fetches: bool = False,
) -> list[LoadResult]:
    """Load the landed pages of ``entities``. Pages are scanned twice, first to measure their size, but parsed once.

    Tables are published sequentially, in the given order, after all validation. If a write fails, earlier
    tables stay loaded and later tables are unchanged.

    By default this load overwrites rows from earlier loads. With ``keep_later_fetches``, a stored row is kept
    if it came from the same record or a later fetch, which makes late-arriving and duplicate pages safe to load.
    """
    loaded_at = loaded_at or utc_now()
    warehouse.create_tables(entities)
    rejected_body = F.when(F.col("rejected"), F.col("body")).alias("body")
    validation_columns = (
        "is_error",
        "record_count",
        "rejected",
        "faults",
        "records",
        rejected_body,
    )
    pages = _repartition_if_oversized(filter_pages_by_entity(pages, *entities))
    with cached(
        validate_pages(pages, entities).select(*PAGE_COLUMNS, *validation_columns)
    ) as validated_pages:
        pages_to_load = (
            _quarantine_null_id_records(warehouse, validated_pages)
            if on_fault is InvalidRecordPolicy.SALVAGE
            else validated_pages
        )
        counts = _count_pages(pages_to_load)
        if any(count.rejected_pages for count in counts.values()):
            _quarantine_pages(warehouse, validated_pages)
        if on_fault is InvalidRecordPolicy.FAIL and any(
            c.rejected_pages or c.error_pages for c in counts.values()
        ):
            raise InvalidPagesError(f"Nothing was loaded: {dict(counts)}")

        def stage_entity_upsert(entity: Entity) -> StagedWrite | None:
            if not counts[entity.name].processed:
                return None
            table = warehouse.table(entity)
            rows = _get_latest_records(pages_to_load, entity).withColumn(
                "loaded_at", timestamp_ntz_literal(loaded_at)
            )
            return table.stage_upsert(
                _filter_newer_than_stored(rows, table) if keep_later_fetches else rows
            )

        staged_writes = run_concurrently(warehouse.spark, stage_entity_upsert, entities)

    results, changed_entities = [], []
    for entity, staged_write in zip(entities, staged_writes):
        ids_before = warehouse.read(entity).select("id")
        if staged_write:
            staged_write.publish()
            changed_entities.append(entity)
        ids_written = (
            staged_write.rows.select("id") if staged_write else ids_before.limit(0)
        )
        results.append(LoadResult(entity, counts[entity.name], ids_before, ids_written))
        logger.info("%s; %s", results[-1].message, results[-1].counts)
    warehouse.compact_if_due(changed_entities)
    return results


def build_load_report(results: Sequence[LoadResult]) -> DataFrame:
    """Return one row per entity with its page counts, insert and update counts, table row count and load message."""
    return union_all(map(_build_report_row, results))


def rejected_pages(warehouse: Warehouse) -> VersionedTable:
    """Return the quarantine table for rejected pages, which stores each page's body and rejection reason."""
    return warehouse.side_table(
        "rejected_pages", f"{PAGE_SCHEMA}, reason string", PAGE_COLUMNS
    )


def rejected_records(warehouse: Warehouse) -> VersionedTable:
    """Return the quarantine table for null-id records skipped under the ``SALVAGE`` policy."""
    schema = "response_id bigint, pos int, entity string, reason string, record string"
    return warehouse.side_table("rejected_records", schema, ["response_id", "pos"])


def _repartition_if_oversized(pages: DataFrame) -> DataFrame:
    """Repartition the pages if the bodies in any partition exceed ``_MOST_BODY_BYTES``.

    Spark splits files by their size on disk, and bodies are highly compressible, so the uncompressed size is measured.
    """
    partition_sizes = pages.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("body")).alias("bytes")
    )
    max_bytes, total_bytes = partition_sizes.agg(F.max("bytes"), F.sum("bytes")).first()
    if (max_bytes or 0) <= _MOST_BODY_BYTES:
        return pages
    # Target half the limit per partition to leave headroom for skew from hash partitioning.
    return pages.repartition(
        math.ceil(2 * total_bytes / _MOST_BODY_BYTES), "response_id"
    )


def _count_pages(validated_pages: DataFrame) -> dict[str, PageCounts]:
    totals = (
        deduplicate_pages(validated_pages, "is_error", "rejected", "record_count")
        .groupBy("entity")
        .agg(
            F.count("*"),
            F.count_if("is_error"),
            F.count_if("rejected"),
            F.sum(F.when(F.col("rejected"), 0).otherwise(F.col("record_count"))),
        )
    )
    return defaultdict(
        PageCounts,
        {entity: PageCounts(*counts) for entity, *counts in totals.collect()},
    )


def _quarantine_pages(warehouse: Warehouse, validated_pages: DataFrame) -> None:
    def format_error(error: Column) -> Column:
        return F.format_string(
            "record %d: %s in %s", error["pos"], error["problem"], error["column_name"]
        )

    reason = F.array_join(F.transform("faults", format_error), "; ").alias("reason")
    rejected_pages(warehouse).upsert(
        deduplicate_pages(validated_pages.filter("rejected"), "body", reason)
    )


def _quarantine_null_id_records(
    warehouse: Warehouse, validated_pages: DataFrame
) -> DataFrame:
    """Quarantine null-id records, and return the pages with ``rejected`` cleared and ``record_count`` adjusted."""
    null_id_positions = F.filter("faults", lambda error: error["problem"] == NULL_ID)[
        "pos"
    ]
    affected_pages = deduplicate_pages(
        validated_pages.filter(F.size(null_id_positions) > 0),
        "body",
        null_id_positions.alias("positions"),
    )
    records = F.transform(
        "positions",
        lambda pos: F.struct(
            pos.alias("pos"), F.to_json(F.get("results", pos)).alias("record")
        ),
    )
    null_id_records = parse_pages(affected_pages, "variant").select(
        "response_id", "entity", F.inline(records)
    )
    rejected_records(warehouse).upsert(
        null_id_records.withColumn("reason", F.lit(NULL_ID))
    )
    return validated_pages.withColumns(
        {
            "rejected": F.lit(False),
            "record_count": F.col("record_count") - F.size(null_id_positions),
        }
    )


def _get_latest_records(validated_pages: DataFrame, entity: Entity) -> DataFrame:
    """Return the most recently fetched record for each id on the accepted pages, with its provenance columns."""

    def add_bad_value_count(record: Column, pos: Column) -> Column:
        return record.withField(
            BAD_VALUES, F.size(F.filter("faults", lambda error: error["pos"] == pos))
        )

    pages = filter_pages_by_entity(validated_pages, entity).withColumn(
        "records", F.transform("records", add_bad_value_count)
    )
    records = explode_records(
        pages, "fetched_at", "page", "response_id", only=~F.col("rejected")
    )
    columns = [field.column for field in entity.fields]
    rows = records.filter(F.col("id").isNotNull()).select(
        *columns, BAD_VALUES, *FETCH_ORDER
    )
    fetch_position = F.struct(*FETCH_ORDER).alias(FETCH_POSITION)
    return keep_last_per_key(rows, ["id"], FETCH_ORDER).select(
        *columns, BAD_VALUES, fetch_position
    )


def _filter_newer_than_stored(rows: DataFrame, table: EntityTable) -> DataFrame:
    """Keep the rows that have a new id or were fetched after the stored row."""
    rows = reliable_checkpoint(rows)
    stored_positions = table.read(provenance=True, near=rows).select(
        "id", F.col(FETCH_POSITION).alias("stored_position")
    )
    is_newer = F.col("stored_position").isNull() | (
        F.col(FETCH_POSITION) > F.col("stored_position")
    )
    return (
        rows.join(stored_positions.dropna(), "id", "left")
        .filter(is_newer)
        .drop("stored_position")
    )


def _build_report_row(result: LoadResult) -> DataFrame:
    def count_rows(rows: DataFrame) -> Column:
        return rows.agg(F.count("*")).scalar()

    row_counts = result.ids_before.agg(F.count("*").alias("before")).withColumns(
        {
            "written": count_rows(result.ids_written),
            "updated": count_rows(
                result.ids_before.join(result.ids_written, "id", "left_semi")
            ),
        }
    )
    inserted = F.col("written") - F.col("updated")
    return row_counts.select(
        F.lit(result.entity.name).alias("entity"),
        *(
            F.lit(count).cast("long").alias(name)
            for name, count in vars(result.counts).items()
        ),
        inserted.alias("inserted"),
        "updated",
        (F.col("before") + inserted).alias("table_rows"),
        F.lit(result.message).alias("message"),
    )
