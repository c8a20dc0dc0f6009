"""Integrity checks for the stored tables, which enforce no constraints other than the primary key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import (
    SUCCESS_OR_FAILED_STATUSES,
    OPERATIONS,
    PIPELINE_RUNS,
    TASK_RUNS,
    ACTIVE_STATUSES,
    Entity,
)
from runlake.functions.measures import is_finite, sum_or_zero
from runlake.functions.times import seconds_between
from runlake.operators.joins import salted_join
from runlake.operators.keys import union_all

_DURATION_TOLERANCE_SECONDS = 1


@dataclass(frozen=True)
class _ForeignKey:
    """A foreign key column, plus the shared columns that should match between child and parent."""

    child: Entity
    column: str
    parent: Entity
    shared: tuple[str, ...]


_FOREIGN_KEYS = (
    _ForeignKey(
        TASK_RUNS, "pipeline_run_id", PIPELINE_RUNS, ("account_id", "pipeline_id")
    ),
    _ForeignKey(OPERATIONS, "pipeline_run_id", PIPELINE_RUNS, ("account_id",)),
    _ForeignKey(
        OPERATIONS,
        "task_run_id",
        TASK_RUNS,
        ("account_id", "pipeline_run_id", "integration", "integration_job"),
    ),
)


def orphan_records(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per child record and foreign key that is null or has no matching parent."""
    return union_all(
        _join_parent(tables, foreign_key)
        .filter(F.col("has_parent").isNull())
        .select(
            F.lit(foreign_key.child.name).alias("entity"),
            "id",
            F.lit(foreign_key.column).alias("column_name"),
            "parent_id",
            F.when(F.col("parent_id").isNull(), "null")
            .otherwise("unknown")
            .alias("problem"),
        )
        for foreign_key in _FOREIGN_KEYS
    )


def hierarchy_conflicts(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per child, parent and shared column where the two values are non-null and differ."""

    def build_comparison(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            "parent_id",
            F.col(column).alias("child_value"),
            F.col(f"parent_{column}").alias("parent_value"),
        )

    comparisons_df = union_all(
        _join_parent(tables, foreign_key, "inner").select(
            F.lit(foreign_key.child.name).alias("entity"),
            "id",
            F.lit(foreign_key.parent.name).alias("parent_entity"),
            F.inline(F.array(*map(build_comparison, foreign_key.shared))),
        )
        for foreign_key in _FOREIGN_KEYS
    )
    return comparisons_df.filter(F.col("child_value") != F.col("parent_value"))


def lifecycle_violations(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per record and violated timestamp or status rule. Comparisons with null are not violations."""

    def evaluate_rules(entity: Entity) -> Column:
        return F.array(
            *(
                F.when(is_violated, rule)
                for rule, is_violated in _lifecycle_rules(entity).items()
            )
        )

    rule_results_df = union_all(
        df.select(
            F.lit(entity.name).alias("entity"),
            "id",
            F.explode(evaluate_rules(entity)).alias("rule"),
        )
        for entity, df in tables.items()
    )
    return rule_results_df.filter(F.col("rule").isNotNull())


def column_profile(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per column, scanning each table once."""
    columns = [(entity, name) for entity in tables for name in entity.columns]
    # Every cell goes through the groupBy, so use a column index, which is cheaper to hash than entity and column names.
    cells_df = union_all(
        _unpivot_columns(entity, df, columns.index((entity, "id")))
        for entity, df in tables.items()
    )
    has_value = F.greatest(
        *(F.col(name).isNotNull() for name in cells_df.columns if name != "number")
    )
    # One placeholder row per column keeps the columns of empty tables in the result without affecting the counts.
    placeholders_df = cells_df.sparkSession.range(len(columns), numPartitions=1).toDF(
        "number"
    )
    return (
        union_all([cells_df.groupBy(*cells_df.columns).count(), placeholders_df])
        .groupBy(
            F.lit([entity.name for entity, _ in columns])[F.col("number")].alias(
                "entity"
            ),
            F.lit([name for _, name in columns])[F.col("number")].alias("column_name"),
        )
        .agg(
            sum_or_zero("count").alias("table_rows"),
            sum_or_zero(F.when(~has_value, F.col("count"))).alias("null_values"),
            F.count_if(has_value).alias("distinct_values"),
            F.max(F.length("string")).alias("max_length"),
        )
    )


def _join_parent(
    tables: Mapping[Entity, DataFrame], foreign_key: _ForeignKey, how: str = "left"
) -> DataFrame:
    child_df = tables[foreign_key.child].withColumn(
        "parent_id", F.col(foreign_key.column)
    )
    parent_df = tables[foreign_key.parent].select(
        *(
            F.col(column).alias(f"parent_{column}")
            for column in ("id", *foreign_key.shared)
        ),
        F.lit(True).alias("has_parent"),
    )
    return salted_join(child_df, parent_df, ["parent_id"], spread_by="id", how=how)


def _lifecycle_rules(entity: Entity) -> dict[str, Column]:
    status = F.col(entity.status_column)
    started_at = F.col("started_at")
    completed_at = F.col("completed_at")
    rules = {
        "ends_before_start": completed_at < started_at,
        "finished_without_end": status.isin(*SUCCESS_OR_FAILED_STATUSES)
        & completed_at.isNull(),
        "open_with_end": status.isin(*ACTIVE_STATUSES) & completed_at.isNotNull(),
    }
    if "created_at" in entity.columns:
        rules["starts_before_creation"] = started_at < F.col("created_at")
    if "operation_duration" in entity.columns:
        reported_duration = F.col("operation_duration")
        duration_diff = F.abs(
            reported_duration - seconds_between(started_at, completed_at).cast("double")
        )
        rules["duration_mismatch"] = is_finite(reported_duration) & (
            duration_diff > _DURATION_TOLERANCE_SECONDS
        )
    return rules


def _unpivot_columns(entity: Entity, df: DataFrame, start_index: int) -> DataFrame:
    """Unpivot to one row per cell. Each value goes in a column named after its type, which avoids casting to string."""
    type_names = list(
        dict.fromkeys(field.dataType.typeName() for field in entity.schema)
    )
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    f"`{field.name}`" if t == field.dataType.typeName() else "NULL"
                    for t in type_names
                ),
            ]
        )
        for index, field in enumerate(entity.schema, start_index)
    )
    aliases = ", ".join(f"`{name}`" for name in ("number", *type_names))
    return df.selectExpr(f"stack({len(entity.schema)}, {stack_args}) AS ({aliases})")
