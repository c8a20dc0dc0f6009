"""Insert, update and delete operations. Each validates the primary key first and modifies its table atomically."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import (
    CANCELLED,
    OPERATIONS,
    PIPELINE_RUNS,
    TASK_RUNS,
    ACTIVE_STATUSES,
    Entity,
)
from runlake.functions.times import timestamp_ntz_literal, utc_now
from runlake.operators.joins import salted_join
from runlake.operators.keys import keep_last_per_key, require_unique_ids
from runlake.operators.records import NULL_ID
from runlake.session import reliable_checkpoint, run_concurrently
from runlake.storage.versioned import StagedWrite, VersionedTable
from runlake.storage.warehouse import Warehouse


def insert_all(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    *,
    loaded_at: datetime | None = None,
) -> None:
    """Insert all rows as given, or raise ``KeyViolationError`` and insert none.

    Columns missing from ``df`` are null, except ``loaded_at``, which defaults to the current time.
    """
    table = warehouse.table(entity)
    df = _conform_to_schema(
        df, entity, loaded_at=timestamp_ntz_literal(loaded_at or utc_now())
    )
    candidates_df = (
        existing_df if (existing_df := table.read()).isEmpty() else table.read(near=df)
    )
    require_unique_ids(candidates_df.select("id").union(df.select("id")))
    table.upsert(df)


def insert_rows(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Insert rows that satisfy the primary key, and write the rest to ``rejected_rows_table`` with a reason.

    Exact duplicates are deduplicated. Differing rows that share an id are all rejected, as there is no way to
    tell which is correct. A null ``loaded_at`` is set to the load time. Returns each distinct row's ``id`` and
    rejection ``reason``, which is null for inserted rows.
    """
    table = warehouse.table(entity)
    df = _conform_to_schema(df, entity)
    distinct_df = df.distinct()
    existing_ids = table.read(near=df).select("id", F.lit(True).alias("is_stored"))
    reason = (
        F.when(F.col("id").isNull(), NULL_ID)
        .when(F.col("is_stored"), "already_stored")
        .when(F.col("count") > 1, "conflicting_rows")
    )
    reasons_df = (
        distinct_df.groupBy("id")
        .count()
        .join(existing_ids, "id", "left")
        .select("id", reason.alias("reason"))
    )
    hashed_df = distinct_df.withColumn("fingerprint", _row_hash(entity))
    classified_df = reliable_checkpoint(
        salted_join(
            hashed_df,
            reasons_df,
            ["id"],
            spread_by="fingerprint",
            nulls_match=True,
            keys_from=df,
        )
    )
    rejected_rows_table(warehouse, entity).upsert(
        classified_df.filter(F.col("reason").isNotNull())
    )
    valid_df = classified_df.filter(F.col("reason").isNull())
    table.upsert(
        valid_df.withColumn(
            "loaded_at",
            F.coalesce("loaded_at", timestamp_ntz_literal(loaded_at or utc_now())),
        )
    )
    return classified_df.select("id", "reason")


def rejected_rows_table(warehouse: Warehouse, entity: Entity) -> VersionedTable:
    """Return the table of distinct rows rejected by ``insert_rows`` or ``merge_rows``."""
    schema = entity.schema.add("reason", "string").add("fingerprint", "string")
    return warehouse.side_table(f"refused_{entity.name}", schema, ["fingerprint"])


def merge_rows(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    prefer: Sequence[str] = (),
    *,
    loaded_at: datetime | None = None,
) -> None:
    """Upsert typed rows as a load does: fully replace existing ids, insert new ones, and set ``loaded_at``.

    Rows are deduplicated by id, keeping the greatest by the ``prefer`` columns, with the other columns as tiebreakers.
    Rows with a null id are written to ``rejected_rows_table``.
    """
    df = _conform_to_schema(df, entity)
    has_id = F.col("id").isNotNull()
    rejected_df = df.filter(~has_id).distinct()
    rejected_rows_table(warehouse, entity).upsert(
        rejected_df.withColumns(
            {"reason": F.lit(NULL_ID), "fingerprint": _row_hash(entity)}
        )
    )
    deduplicated_df = keep_last_per_key(
        df.filter(has_id), ["id"], list(dict.fromkeys([*prefer, *entity.columns]))
    )
    warehouse.table(entity).upsert(
        deduplicated_df.withColumn(
            "loaded_at", timestamp_ntz_literal(loaded_at or utc_now())
        )
    )


def update_rows(
    warehouse: Warehouse,
    entity: Entity,
    condition: Column,
    assignments: Mapping[str, Column],
) -> None:
    """Update the rows matching ``condition``. All expressions are evaluated against the pre-update row.

    Only the updated rows are written. Raises ``KeyViolationError`` if the update would produce a null or duplicate id.
    """
    _require_known_columns(assignments, entity)
    table = warehouse.table(entity)
    existing_df = table.read(provenance=True)
    values = {
        column: value.cast(entity.schema[column].dataType)
        for column, value in assignments.items()
    }
    updated_df = (
        existing_df.filter(condition)
        .withColumn("_old_id", F.col("id"))
        .withColumns(values)
    )
    if "id" not in assignments:
        table.upsert(updated_df)
        return
    # Checkpoint so that the validated ids are the ones written, even if the id expression is nondeterministic.
    updated_df = reliable_checkpoint(updated_df)
    old_ids = updated_df.select(F.col("_old_id").alias("id"))
    new_ids = updated_df.select("id")
    require_unique_ids(
        existing_df.select("id").join(old_ids, "id", "left_anti").union(new_ids)
    )
    table.upsert(updated_df, remove=old_ids.join(new_ids, "id", "left_anti"))


def delete_rows(warehouse: Warehouse, entity: Entity, condition: Column) -> None:
    """Delete the rows matching ``condition``. Rows for which it evaluates to null are kept."""
    table = warehouse.table(entity)
    existing_df = table.read()
    table.upsert(existing_df.limit(0), remove=existing_df.filter(condition))


def close_abandoned_task_runs(
    warehouse: Warehouse, untouched_since: datetime, now: datetime
) -> None:
    """Cancel stale queued or running task runs, setting ``completed_at`` to their last ``updated_at``."""
    is_abandoned = F.col("status").isin(*ACTIVE_STATUSES) & (
        F.col("updated_at") < timestamp_ntz_literal(untouched_since)
    )
    assignments = {
        "status": F.lit(CANCELLED),
        "completed_at": F.col("updated_at"),
        "updated_at": timestamp_ntz_literal(now),
    }
    update_rows(warehouse, TASK_RUNS, is_abandoned, assignments)


def apply_retention(warehouse: Warehouse, retain_from: datetime) -> None:
    """Delete runs that completed before ``retain_from``, cascading to their task runs and operations.

    Only the deleted ids are written. Child tables are published first, so if the job is interrupted, a rerun can
    still find the expired runs and finish the cleanup.
    """
    expired_ids = (
        warehouse.read(PIPELINE_RUNS)
        .filter(F.col("completed_at") < timestamp_ntz_literal(retain_from))
        .select("id")
    )
    if expired_ids.isEmpty():
        return

    def stage_deletes(entity: Entity) -> StagedWrite:
        df = warehouse.read(entity)
        deletes_df = expired_ids
        if entity is not PIPELINE_RUNS:
            join_keys = ["pipeline_run_id"]
            deletes_df = salted_join(
                df,
                expired_ids.toDF(*join_keys),
                join_keys,
                spread_by="id",
                how="left_semi",
            )
        return warehouse.table(entity).stage_upsert(df.limit(0), remove=deletes_df)

    for staged_write in run_concurrently(
        warehouse.spark, stage_deletes, [OPERATIONS, TASK_RUNS, PIPELINE_RUNS]
    ):
        staged_write.publish()
    warehouse.compact_if_due()


def _conform_to_schema(df: DataFrame, entity: Entity, **defaults: Column) -> DataFrame:
    """Cast ``df`` to the entity's schema, filling missing columns with their default or null."""
    _require_known_columns(df.columns, entity)
    values = defaults | {column: F.col(column) for column in df.columns}
    return df.select(
        *(
            values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in entity.schema
        )
    )


def _require_known_columns(columns: Iterable[str], entity: Entity) -> None:
    if unknown_columns := sorted(set(columns) - set(entity.columns)):
        raise ValueError(f"{entity.name} has no columns {unknown_columns}")


def _row_hash(entity: Entity) -> Column:
    """Hash all columns of a row. This is the only usable key for a rejected row."""
    return F.sha2(
        F.to_json(
            F.array(*(F.col(column).cast("string") for column in entity.columns))
        ),
        256,
    )
