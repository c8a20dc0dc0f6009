"""Reports that join runs, task runs and operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import FAILED
from runlake.functions.measures import valid_duration, valid_row_count
from runlake.functions.times import truncate_to_date
from runlake.operators.joins import salted_join
from runlake.storage.versioned import publish


def run_rollup(
    runs: DataFrame, task_runs: DataFrame, operations: DataFrame
) -> DataFrame:
    """Return each run with its task run and operation totals, aggregated before the join to avoid fan-out."""
    run_id = F.col("pipeline_run_id").alias("id")
    task_totals = task_runs.groupBy(run_id).agg(
        F.count("*").alias("task_runs"),
        F.count_if(F.col("status") == FAILED).alias("failed_task_runs"),
        F.count_distinct("integration").alias("integrations"),
    )
    operation_totals = operations.groupBy(run_id).agg(
        F.count("*").alias("operations"),
        F.count_if(F.col("operation_status") == FAILED).alias("failed_operations"),
        F.sum(valid_duration()).alias("operation_seconds"),
        F.sum(valid_row_count()).alias("rows_affected"),
    )
    metric_cols = [*task_totals.columns[1:], *operation_totals.columns[1:]]
    return (
        runs.select("id", "pipeline_id", "run_status")
        .join(task_totals, "id", "left")
        .join(operation_totals, "id", "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in metric_cols})
    )


def first_failure_per_run(
    runs: DataFrame, task_runs: DataFrame, operations: DataFrame
) -> DataFrame:
    """Return each failed run's first failed task run, its first failed operation and the most specific message."""
    first_failed_tasks = (
        task_runs.filter(F.col("status") == FAILED)
        .groupBy(F.col("pipeline_run_id").alias("run_id"))
        .agg(
            F.count("*").alias("failed_task_runs"),
            _earliest_completed("task_name", "integration").alias("task"),
        )
        .withColumn("task_run_id", F.col("task.id"))
    )
    first_failed_operations = (
        operations.filter(F.col("operation_status") == FAILED)
        .groupBy("task_run_id")
        .agg(_earliest_completed("operation_name").alias("operation"))
    )
    return (
        runs.filter(F.col("run_status") == FAILED)
        .withColumnRenamed("id", "run_id")
        .join(
            first_failed_tasks.join(first_failed_operations, "task_run_id", "left"),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            "pipeline_id",
            F.coalesce("failed_task_runs", F.lit(0)).alias("failed_task_runs"),
            "task_run_id",
            "task.task_name",
            "task.integration",
            F.col("operation.id").alias("operation_id"),
            "operation.operation_name",
            F.coalesce("operation.message", "task.message", "message").alias("message"),
        )
    )


def operation_facts(
    runs: DataFrame, task_runs: DataFrame, operations: DataFrame
) -> DataFrame:
    """Build a fact table with one row per operation, enriched with its day and its task run and run attributes."""
    facts = operations.select(
        "id",
        truncate_to_date(F.coalesce("started_at", "inserted_at")).alias("day"),
        "account_id",
        "pipeline_run_id",
        "task_run_id",
        "operation_name",
        "operation_type",
        "operation_status",
        "integration",
        "operation_duration",
        "rows_affected",
    )
    task_dim = task_runs.select(
        F.col("id").alias("task_run_id"),
        "task_name",
        F.col("status").alias("task_status"),
        "number_of_attempts",
    )
    run_dim = runs.select(
        F.col("id").alias("pipeline_run_id"),
        "pipeline_id",
        "pipeline_name",
        "env_name",
        "run_status",
        "branch",
    )
    with_task = salted_join(facts, task_dim, ["task_run_id"], spread_by="id")
    enriched = salted_join(
        with_task, run_dim, ["pipeline_run_id"], spread_by="id", keys_from=facts
    )
    return enriched.select(*facts.columns, *task_dim.columns[1:], *run_dim.columns[1:])


def export_by_day(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``facts``, partitioned by day, and read it back.

    The rebalance hint keeps the file count per day low while splitting skewed days across many tasks.
    """
    return publish(facts.hint("rebalance", "day"), path, partition_by=["day"])


def _earliest_completed(*columns: str) -> Column:
    """Aggregate to the id, message and ``columns`` of the row with the earliest ``completed_at``, nulls last."""
    sort_key = F.struct(F.col("completed_at").isNull(), "completed_at", "id")
    return F.min_by(F.struct("id", "message", *columns), sort_key)
