"""Usage and outlier reports on operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlake.entities import SUCCESS
from runlake.functions.measures import (
    all_not_null,
    sum_or_zero,
    valid_duration,
    valid_row_count,
)
from runlake.functions.times import truncate_to_date
from runlake.operators.joins import null_safe_join
from runlake.operators.keys import union_all
from runlake.operators.ordered import in_order


def usage_rollup(operations: DataFrame) -> DataFrame:
    """Roll up operations, runs, seconds and rows by account, integration and month, with subtotals.

    ``level`` is the number of active grouping columns, which distinguishes subtotal nulls from nulls in the data.
    """
    dimensions = ["account_id", "integration", "month"]
    # Pre-aggregate per run to reduce the input to the rollup's four grouping sets and its distinct count.
    per_run = (
        operations.withColumn("month", F.trunc(truncate_to_date("started_at"), "month"))
        .groupBy(*dimensions, "pipeline_run_id")
        .agg(
            F.count("*").alias("operations"),
            F.sum(valid_duration()).alias("operation_seconds"),
            F.sum(valid_row_count()).alias("rows_affected"),
        )
    )
    # A rollup of empty input has no grand total row, so add a placeholder row with a zero count.
    placeholder = operations.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("operations")
    )
    return (
        union_all([per_run, placeholder])
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("operations").alias("operations"),
            F.count_distinct("pipeline_run_id").alias("runs"),
            sum_or_zero("operation_seconds").alias("operation_seconds"),
            sum_or_zero("rows_affected").alias("rows_affected"),
        )
        .filter((F.col("operations") > 0) | (F.col("level") == 0))
        .select(
            "level",
            *dimensions,
            "operations",
            "runs",
            "operation_seconds",
            "rows_affected",
        )
    )


def slowest_operations(operations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest operations per account and integration, with their share of the group's duration.

    Spark applies the rank limit in each task before the shuffle, so even a skewed group shuffles few rows.
    """
    group_cols = ["account_id", "integration"]
    duration = F.col("operation_duration")
    valid_operations = operations.filter(valid_duration() > 0)
    rank = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(duration.desc(), "id"))
        .alias("place")
    )
    ranked = valid_operations.select(
        *group_cols, rank, "id", "operation_name", "pipeline_run_id", duration
    )
    totals = valid_operations.groupBy(*group_cols).agg(F.sum(duration).alias("total"))
    return (
        null_safe_join(ranked.filter(F.col("place") <= top_n), totals, group_cols)
        .withColumn("time_share", duration / F.col("total"))
        .drop("total")
    )


def row_volume_anomalies(
    operations: DataFrame, lookback: int = 7, factor: int = 5
) -> DataFrame:
    """Find successful operations whose row count is over ``factor`` times above or below the asset's rolling median."""
    asset_key = ["account_id", "operation_name"]
    row_count = F.col("rows_affected")
    baseline = F.col("baseline")
    series = operations.filter(
        (F.col("operation_status") == SUCCESS)
        & all_not_null(*asset_key, "started_at")
        & (row_count >= 0)
    ).select("id", *asset_key, "started_at", row_count)
    # try_multiply returns null on overflow, which is correct here: no row count can exceed such a product.
    anomaly_type = F.when(
        row_count > F.try_multiply(baseline, F.lit(factor)), "spike"
    ).when(baseline > F.try_multiply(row_count, F.lit(factor)), "drop")
    # Explode the median as a one-element array so the filter does not re-sort the history for each comparison.
    median = F.when(
        F.size("earlier") == lookback,
        F.slice(F.sort_array("earlier"), (lookback + 1) // 2, 1),
    )
    return (
        in_order(series, asset_key, ["started_at", "id"])
        .recent("earlier", "rows_affected", lookback)
        .rows.select(*series.columns, F.explode(median).alias("baseline"))
        .withColumn("kind", anomaly_type)
        .filter(F.col("kind").isNotNull())
    )
