"""Sketch-based reports, which shuffle a few kilobytes per group instead of the raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.entities import FAILED
from runlake.functions.measures import all_not_null, valid_duration
from runlake.functions.times import truncate_to_date

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
_MESSAGE_BUCKETS = 8192


def approx_duration_quantiles(
    operations: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate operation duration percentiles per integration and operation type."""
    quantiles = F.percentile_approx(
        "operation_duration", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        operations.filter(valid_duration().isNotNull())
        .groupBy("integration", "operation_type")
        .agg(
            F.count("*").alias("operations"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def approx_active_assets(operations: DataFrame) -> DataFrame:
    """Estimate rolling 7-day distinct assets and runs per integration by merging daily HyperLogLog sketches."""

    def build_sketch(*columns: str) -> Column:
        # Hash first so that a composite key counts as one value and empty strings are not ignored.
        return F.hll_sketch_agg(
            F.when(all_not_null(*columns), F.xxhash64(*columns)), _HLL_LOG_REGISTERS
        )

    # Each window partition has at most one row per day.
    window_7d = (
        Window.partitionBy("integration")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return (
        operations.filter(all_not_null("integration", "started_at"))
        .groupBy("integration", truncate_to_date("started_at").alias("day"))
        .agg(
            F.count("*").alias("operations"),
            build_sketch("account_id", "operation_name").alias("assets"),
            build_sketch("pipeline_run_id").alias("runs"),
        )
        .select(
            "integration",
            "day",
            F.sum("operations").over(window_7d).alias("operations_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("assets").over(window_7d)).alias(
                "assets_7d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("runs").over(window_7d)).alias(
                "runs_7d"
            ),
        )
    )


def frequent_failure_messages(
    task_runs: DataFrame, operations: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Return exact counts of the messages that make up at least ``1 / inverse_support`` of all failure messages.

    The first pass counts messages per hash bucket. A heavy hitter always falls in a frequent bucket, so the
    second pass groups only those buckets by message, and almost none of the long tail is shuffled.
    """
    messages = (
        task_runs.filter(F.col("status") == FAILED)
        .select("message")
        .union(operations.filter(F.col("operation_status") == FAILED).select("message"))
        .dropna()
    )
    bucket = F.pmod(F.xxhash64("message"), _MESSAGE_BUCKETS)
    bucket_sizes = dict(messages.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    return (
        messages.filter(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, size in bucket_sizes.items()
                    if size * inverse_support >= total
                ]
            )
        )
        .groupBy("message")
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") * inverse_support >= total)
        .withColumn("total", F.lit(total).cast("long"))
    )
