"""Task, integration and connection health reports based on task runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.entities import SUCCESS_OR_FAILED_STATUSES, FAILED, SUCCESS
from runlake.functions.measures import (
    all_not_null,
    exact_mean,
    null_if_negative,
    safe_divide,
)
from runlake.functions.text import message_signature
from runlake.functions.times import (
    truncate_to_date,
    truncate_to_hour,
    timestamp_ntz_literal,
    seconds_between,
)
from runlake.operators.intervals import sweep_line_events, with_merged_interval_start
from runlake.operators.joins import salted_join
from runlake.operators.ordered import in_order, last_non_null
from runlake.session import reliable_checkpoint

_HOUR = timedelta(hours=1)
# The slope is independent of the time origin; a recent origin only preserves floating-point precision.
_TREND_ORIGIN = datetime(2025, 1, 1)


def integration_scorecard(task_runs: DataFrame) -> DataFrame:
    """Summarize outcomes, retries and mean queue wait per integration and job type."""
    succeeded = F.count_if(_has_status(SUCCESS))
    failed = F.count_if(_has_status(FAILED))
    retried = F.count_if(_was_retried())
    return task_runs.groupBy("integration", "integration_job").agg(
        F.count("*").alias("task_runs"),
        F.count_distinct("account_id").alias("accounts"),
        succeeded.alias("succeeded"),
        failed.alias("failed"),
        (F.count("*") - succeeded - failed).alias("other"),
        retried.alias("retried"),
        safe_divide(F.count_if(_was_retried() & _has_status(SUCCESS)), retried).alias(
            "retry_success_rate"
        ),
        exact_mean(null_if_negative(seconds_between("created_at", "started_at"))).alias(
            "mean_wait_seconds"
        ),
    )


def flaky_tasks(task_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Find tasks whose outcome flipped between runs of the same commit, or that succeeded only after a retry."""
    completed = task_runs.filter(
        all_not_null("task_id", "created_at") & _has_status(*SUCCESS_OR_FAILED_STATUSES)
    )
    commits = runs.filter(all_not_null("commit")).select(
        F.col("id").alias("pipeline_run_id"), "commit"
    )
    outcomes = salted_join(
        completed, commits, ["pipeline_run_id"], spread_by="id", how="inner"
    ).select(
        "task_id",
        "commit",
        "created_at",
        "id",
        _has_status(SUCCESS).alias("passed"),
        _was_retried().alias("retried"),
    )
    passed = F.col("passed")
    return (
        in_order(
            reliable_checkpoint(outcomes), ["task_id", "commit"], ["created_at", "id"]
        )
        .before(passed_before=last_non_null(passed))
        .rows.groupBy("task_id")
        .agg(
            F.count("*").alias("task_runs"),
            F.count("passed_before").alias("pairs"),
            F.count_if(passed != F.col("passed_before")).alias("flips"),
            F.count_if(passed & F.col("retried")).alias("retried_successes"),
        )
        .filter(F.col("flips") + F.col("retried_successes") > 0)
        .withColumn("flip_rate", safe_divide(F.col("flips"), F.col("pairs")))
    )


def error_signatures(task_runs: DataFrame) -> DataFrame:
    """Group failed task runs by integration and normalized error message."""
    return (
        task_runs.filter(_has_status(FAILED))
        .groupBy("integration", message_signature(F.col("message")).alias("signature"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("task_id").alias("tasks"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.min("id").alias("example_id"),
        )
    )


def integration_outages(
    task_runs: DataFrame, min_failures: int = 2, min_failure_rate: float = 0.5
) -> DataFrame:
    """Find periods of consecutive hours in which an integration reached both ``min_failures`` and ``min_failure_rate``."""
    hourly_counts = (
        task_runs.filter(
            all_not_null("integration", "started_at")
            & _has_status(*SUCCESS_OR_FAILED_STATUSES)
        )
        .groupBy(
            "integration",
            truncate_to_hour("started_at").alias("hour"),
            F.when(_has_status(FAILED), F.col("account_id")).alias("failed_account"),
        )
        .agg(
            F.count("*").alias("task_runs"),
            F.count_if(_has_status(FAILED)).alias("failures"),
        )
    )
    hourly_counts = reliable_checkpoint(hourly_counts)
    totals = [F.sum(column).alias(column) for column in ("task_runs", "failures")]
    # At most one row per hour in each partition. Gaps and islands: consecutive hours share hour - row_number.
    row_number = F.row_number().over(Window.partitionBy("integration").orderBy("hour"))
    outage_hours = (
        hourly_counts.groupBy("integration", "hour")
        .agg(*totals)
        .filter(
            (F.col("failures") >= min_failures)
            & (F.col("failures") >= F.col("task_runs") * min_failure_rate)
        )
        .select(
            "integration",
            "hour",
            (F.col("hour") - F.lit(_HOUR) * row_number).alias("outage"),
        )
    )
    return (
        salted_join(
            hourly_counts,
            outage_hours,
            ["integration", "hour"],
            spread_by="failed_account",
            how="inner",
        )
        .groupBy("integration", "outage")
        .agg(
            F.min("hour").alias("began_at"),
            (F.max("hour") + _HOUR).alias("ended_at"),
            *totals,
            F.count_distinct("failed_account").alias("accounts"),
        )
        .drop("outage")
    )


def peak_concurrency(task_runs: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent task runs per account and day, and when it was first reached."""
    concurrency = F.col("starts") - F.col("ends")
    return (
        sweep_line_events(
            task_runs.filter(all_not_null("account_id") & _has_positive_duration()),
            ["account_id"],
        )
        .filter("is_start")
        .groupBy("account_id", truncate_to_date("at").alias("day"))
        .agg(
            F.count("*").alias("started"),
            F.max(concurrency).alias("peak"),
            F.min_by("at", F.struct(-concurrency, "at")).alias("peak_at"),
        )
    )


def connection_busy_time(task_runs: DataFrame) -> DataFrame:
    """Compute how long each connection was in use, merging overlapping task runs to avoid double counting."""
    intervals = task_runs.filter(
        all_not_null("connection_id") & _has_positive_duration()
    )
    merged_intervals = (
        with_merged_interval_start(
            intervals, ["connection_id"], "started_at", F.col("completed_at")
        )
        .groupBy("connection_id", "spell_start")
        .agg(
            F.count("*").alias("task_runs"),
            F.sum(seconds_between("started_at", "completed_at")).alias("task_seconds"),
            seconds_between("spell_start", F.max("completed_at")).alias("seconds"),
        )
    )
    return merged_intervals.groupBy("connection_id").agg(
        F.sum("task_runs").alias("task_runs"),
        F.sum("task_seconds").cast("double").alias("task_seconds"),
        F.count("*").alias("spells"),
        F.sum("seconds").cast("double").alias("busy_seconds"),
        F.max("seconds").cast("double").alias("longest_spell_seconds"),
    )


def task_duration_trend(task_runs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Fit a least-squares line to each task's successful run durations to detect tasks that are slowing down."""
    started_at = F.col("started_at")
    days = (
        seconds_between(timestamp_ntz_literal(_TREND_ORIGIN), started_at).cast("double")
        / timedelta(days=1).total_seconds()
    )
    exact_seconds = seconds_between(started_at, "completed_at")
    seconds = exact_seconds.cast("double")
    has_variance = F.min(seconds) < F.max(seconds)
    return (
        task_runs.filter(
            _has_status(SUCCESS)
            & all_not_null("task_id")
            & (started_at <= F.col("completed_at"))
        )
        .groupBy("task_id")
        .agg(
            F.count("*").alias("task_runs"),
            exact_mean(exact_seconds).alias("mean_seconds"),
            F.when(has_variance, F.regr_slope(seconds, days))
            .otherwise(0.0)
            .alias("seconds_per_day"),
            F.when(has_variance, F.regr_r2(seconds, days)).alias("r_squared"),
            (F.min(started_at) < F.max(started_at)).alias("spans_time"),
        )
        .filter((F.col("task_runs") >= min_runs) & F.col("spans_time"))
        .drop("spans_time")
    )


def _has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def _was_retried() -> Column:
    return F.col("number_of_attempts") > 1


def _has_positive_duration() -> Column:
    return F.col("started_at") < F.col("completed_at")
