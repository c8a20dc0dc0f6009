"""Preview the changes a load would make and reconcile the stored tables with the service, without writing to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import Entity, Field, FieldKind, distinct_fields
from runlake.functions.documents import canonical_json
from runlake.functions.times import seconds_between
from runlake.operators.joins import prefilter_by_keys
from runlake.operators.keys import keep_last_per_key, union_all
from runlake.operators.records import (
    FETCH_ORDER,
    extract_accepted_records,
    entity_has_field,
    filter_pages_by_entity,
    entity_status,
    parse_typed_pages,
)
from runlake.session import reliable_checkpoint

_RECORD_KEY = ["entity", "id"]


def merge_preview(pages_df: DataFrame, tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Classify each id that a load would upsert as 'insert', 'update' (with the changed columns) or 'unchanged'."""
    entities = list(tables)
    value_fields = sorted(
        (f for f in distinct_fields(entities) if f.column != "id"),
        key=lambda field: field.column,
    )
    incoming_df = reliable_checkpoint(
        keep_last_per_key(
            extract_accepted_records(pages_df, entities), _RECORD_KEY, FETCH_ORDER
        )
    )
    stored_df = prefilter_by_keys(
        _union_entity_tables(tables), incoming_df, "id"
    ).select(
        *_RECORD_KEY,
        F.struct(*(field.column for field in value_fields)).alias("stored"),
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(entity_has_field(f, entities) & _field_differs(f), f.column)
            for f in value_fields
        ),
    )
    is_stored = F.col("stored").isNotNull()
    action = (
        F.when(~is_stored, "insert")
        .when(F.col("changed_columns").isNull(), "unchanged")
        .otherwise("update")
    )
    return (
        incoming_df.join(stored_df, _RECORD_KEY, "left")
        .withColumn(
            "changed_columns", F.when(is_stored, F.nullif(changed_columns, F.lit("")))
        )
        .select(*_RECORD_KEY, action.alias("action"), "changed_columns", "response_id")
    )


def stale_overwrites(
    pages_df: DataFrame, tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Find the ids for which a load would keep a stale record.

    A load keeps the last fetched record, which is stale if another fetched or stored record with the same id
    has a later ``updated_at``.
    """
    entities = list(tables)
    records_df = extract_accepted_records(
        pages_df, entities, ["updated_at", *(e.status_column for e in entities)]
    )
    record_version = F.struct(
        "response_id",
        entity_status(entities).alias("kept_status"),
        F.col("updated_at").alias("kept_updated_at"),
    )
    latest_df = records_df.groupBy(*_RECORD_KEY).agg(
        F.max_by(record_version, F.struct(*FETCH_ORDER)).alias("kept"),
        F.max("updated_at").alias("newest_listed"),
    )
    return (
        latest_df.join(
            _union_entity_tables(tables).select(*_RECORD_KEY, "updated_at"),
            _RECORD_KEY,
            "left",
        )
        .select(
            *_RECORD_KEY,
            "kept.*",
            F.greatest("newest_listed", "updated_at").alias("newest_updated_at"),
        )
        .filter(F.col("kept_updated_at") < F.col("newest_updated_at"))
        .withColumn(
            "seconds_behind",
            seconds_between("kept_updated_at", "newest_updated_at").cast("double"),
        )
    )


def reconcile(fetched_df: DataFrame, tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the fetched ids that are missing or stored with a different status, per requesting account and entity."""
    entities = list(tables)
    fields = [Field("id"), *(Field(entity.status_column) for entity in entities)]
    # The outer explode keeps one row with a null id for a page without records, so failed pages can be counted.
    records_df = (
        parse_typed_pages(filter_pages_by_entity(fetched_df, *entities), fields)
        .select(
            "account_id",
            "entity",
            "page",
            "cause",
            F.posexplode_outer("records").alias("pos", "record"),
        )
        .select("*", "record.*")
    )
    latest_df = records_df.groupBy("account_id", *_RECORD_KEY).agg(
        F.max_by(entity_status(entities), F.struct("page", "pos")).alias(
            "listed_status"
        ),
        F.count("cause").alias("failed_pages"),
    )
    stored_df = _union_entity_tables(tables).select(
        *_RECORD_KEY, F.struct(entity_status(entities).alias("status")).alias("stored")
    )
    is_stored = F.col("stored").isNotNull()
    status_matches = F.col("listed_status").eqNullSafe(F.col("stored.status"))
    return (
        latest_df.join(stored_df, _RECORD_KEY, "left")
        .groupBy("account_id", "entity")
        .agg(
            F.sum("failed_pages").alias("failed_pages"),
            F.count("id").alias("listed"),
            F.count_if(F.col("id").isNotNull() & ~is_stored).alias("missing"),
            F.count_if(is_stored & status_matches).alias("same_status"),
            F.count_if(is_stored & ~status_matches).alias("other_status"),
        )
    )


def _union_entity_tables(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the tables, adding an ``entity`` column and filling missing columns with null."""
    return union_all(
        df.withColumn("entity", F.lit(entity.name)) for entity, df in tables.items()
    )


def _field_differs(field: Field) -> Column:
    incoming_value = F.col(field.column)
    stored_value = F.col("stored")[field.column]
    differs = ~incoming_value.eqNullSafe(stored_value)
    if field.kind is FieldKind.JSON:
        # Incoming JSON is already canonical, so stored JSON only needs parsing when the two strings differ.
        return differs & F.coalesce(
            canonical_json(f"stored.{field.column}") != incoming_value, F.lit(True)
        )
    return differs
