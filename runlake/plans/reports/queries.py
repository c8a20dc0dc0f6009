"""Entry points that run each report on a directory of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlake.entities import OPERATIONS, PIPELINE_RUNS, TASK_RUNS
from runlake.plans.reports import (
    estimates,
    operations,
    parameters,
    rollups,
    runs,
    tasks,
)
from runlake.session import new_scratch_path
from runlake.sources.exports import Exports


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its task run and operation totals."""
    return rollups.run_rollup(*Exports(spark, data_dir).tables().values())


def first_failure_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed task run and operation of each failed run."""
    return rollups.first_failure_per_run(*Exports(spark, data_dir).tables().values())


def operation_facts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized operation fact table, partitioned by day, and return it."""
    facts = rollups.operation_facts(*Exports(spark, data_dir).tables().values())
    return rollups.export_by_day(facts, new_scratch_path(spark, "operation-facts"))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily run counts and success rates per pipeline and environment."""
    return runs.daily_run_health(Exports(spark, data_dir).table(PIPELINE_RUNS))


def latest_run_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run status per pipeline and environment."""
    return runs.latest_run_board(Exports(spark, data_dir).table(PIPELINE_RUNS))


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of queue wait and run duration."""
    return runs.run_duration_percentiles(Exports(spark, data_dir).table(PIPELINE_RUNS))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into incidents and compute the time to recovery."""
    return runs.failure_incidents(Exports(spark, data_dir).table(PIPELINE_RUNS))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped other runs of the same pipeline and environment."""
    return runs.overlapping_runs(Exports(spark, data_dir).table(PIPELINE_RUNS))


def version_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pipeline version with the previous version."""
    return runs.version_regressions(Exports(spark, data_dir).table(PIPELINE_RUNS))


def missed_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between runs that are much longer than the pipeline's median interval."""
    return runs.missed_schedules(Exports(spark, data_dir).table(PIPELINE_RUNS))


def commit_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from a commit's first non-production run to its first successful production run."""
    return runs.commit_lead_time(Exports(spark, data_dir).table(PIPELINE_RUNS))


def integration_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes, retries and queue wait per integration and job type."""
    return tasks.integration_scorecard(Exports(spark, data_dir).table(TASK_RUNS))


def flaky_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose outcome changes without a code change."""
    exports = Exports(spark, data_dir)
    return tasks.flaky_tasks(exports.table(TASK_RUNS), exports.table(PIPELINE_RUNS))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed task runs by normalized error message."""
    return tasks.error_signatures(Exports(spark, data_dir).table(TASK_RUNS))


def integration_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which at least half of an integration's task runs failed."""
    return tasks.integration_outages(Exports(spark, data_dir).table(TASK_RUNS))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent task runs per account and day."""
    return tasks.peak_concurrency(Exports(spark, data_dir).table(TASK_RUNS))


def connection_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wall-clock time each connection was in use."""
    return tasks.connection_busy_time(Exports(spark, data_dir).table(TASK_RUNS))


def task_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each task's duration."""
    return tasks.task_duration_trend(Exports(spark, data_dir).table(TASK_RUNS))


def parameter_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON parameter paths and types that tasks use, per integration."""
    return parameters.parameter_inventory(Exports(spark, data_dir).table(TASK_RUNS))


def parameter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters that changed between consecutive runs of a task."""
    return parameters.parameter_changes(Exports(spark, data_dir).table(TASK_RUNS))


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up operation duration and row counts by account, integration and month for cost chargeback."""
    return operations.usage_rollup(Exports(spark, data_dir).table(OPERATIONS))


def slowest_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest operations per account and integration."""
    return operations.slowest_operations(Exports(spark, data_dir).table(OPERATIONS))


def row_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations whose row count is far above or below their asset's rolling median."""
    return operations.row_volume_anomalies(Exports(spark, data_dir).table(OPERATIONS))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of operation duration."""
    return estimates.approx_duration_quantiles(
        Exports(spark, data_dir).table(OPERATIONS)
    )


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day distinct assets and runs per integration."""
    return estimates.approx_active_assets(Exports(spark, data_dir).table(OPERATIONS))


def frequent_failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that make up at least 1% of all failure messages."""
    exports = Exports(spark, data_dir)
    return estimates.frequent_failure_messages(
        exports.table(TASK_RUNS), exports.table(OPERATIONS)
    )
