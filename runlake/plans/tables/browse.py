"""Common read-only queries over the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.entities import Entity
from runlake.functions.documents import json_type, parse_document, value_at
from runlake.functions.times import timestamp_ntz_literal
from runlake.operators.keys import union_all
from runlake.operators.ordered import in_order


def recent_runs(runs: DataFrame) -> DataFrame:
    """Return all runs newest first, numbered in ``row_no``. Null ``created_at`` values sort first for visibility."""
    age = timestamp_ntz_literal(datetime(1970, 1, 1)) - F.col("created_at")
    ordered = in_order(
        runs.withColumn("_age", age), [], ["_age", "id"]
    ).one_block_per_partition()
    # Partitions are ordered, so sorting within each gives a global sort. The window's sort is pruned if row_no is unused.
    return (
        ordered.numbered("row_no")
        .rows.sortWithinPartitions("_age", "id")
        .select("row_no", *runs.columns)
    )


def task_runs_by_status(task_runs: DataFrame, status: str) -> DataFrame:
    return task_runs.filter(F.col("status") == status)


def operations_for_run(operations: DataFrame, run_id: str) -> DataFrame:
    return operations.filter(F.col("pipeline_run_id") == run_id)


def extract_json_path(df: DataFrame, column: str, path: str) -> DataFrame:
    """Extract a path such as ``$.options.threads`` from a JSON column, returning its type and string value per id.

    Both are null if the path does not exist, which distinguishes a missing path from a JSON null.
    """
    extracted = F.col("found")
    return df.select(
        "id", value_at(parse_document(column), path, "variant").alias("found")
    ).select(
        "id",
        F.when(extracted.isNotNull(), json_type(extracted)).alias("json_type"),
        extracted.cast("string").alias("value"),
    )


def build_overview(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union several tables on their common columns."""
    common_columns = (
        "account_id",
        "message",
        "started_at",
        "completed_at",
        "loaded_at",
    )
    return union_all(
        df.select(
            F.lit(entity.name).alias("entity"),
            "id",
            F.col(entity.status_column).alias("status"),
            *common_columns,
        )
        for entity, df in tables.items()
    )
