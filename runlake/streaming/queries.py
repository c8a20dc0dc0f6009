"""Entry points that run each streaming job once over a directory of exports and return its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runlake.entities import OPERATIONS, PIPELINE_RUNS, TASK_RUNS
from runlake.plans.defaults import LOAD_TIME
from runlake.plans.tables.browse import build_overview
from runlake.session import new_scratch_path
from runlake.sources.exports import Exports
from runlake.streaming.bursts import FailureBursts
from runlake.streaming.counters import FetchHealth, OperationThroughput
from runlake.streaming.runs import FailureAlerts, RunProgress, StuckRuns
from runlake.streaming.sync import IncrementalSync


def incremental_sync(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Stream the landed pages into a working copy of the three tables, and return an overview of them."""
    exports = Exports(spark, data_dir)
    warehouse = exports.working_copy()
    IncrementalSync(warehouse, loaded_at=loaded_at).catch_up(exports.page_stream())
    return build_overview(warehouse.read_all())


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page, error and record counts per entity and hour."""
    job = FetchHealth(spark, new_scratch_path(spark, "fetch-health"))
    job.catch_up(Exports(spark, data_dir).page_stream())
    return job.read()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each newly failed run."""
    exports = Exports(spark, data_dir)
    job = FailureAlerts(
        spark,
        new_scratch_path(spark, "failure-alerts"),
        lambda: exports.table(PIPELINE_RUNS),
    )
    job.catch_up(exports.page_stream())
    return job.read()


def stream_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overdue runs whose latest status is queued or running."""
    job = StuckRuns(spark, new_scratch_path(spark, "stuck-runs"))
    job.catch_up(Exports(spark, data_dir).page_stream())
    return job.read()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and task run counts for each run."""
    job = RunProgress(spark, new_scratch_path(spark, "run-progress"))
    job.catch_up(Exports(spark, data_dir).page_stream())
    return job.read()


def stream_operation_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operation, failure and affected row counts per integration over a one-hour sliding window."""
    job = OperationThroughput(spark, new_scratch_path(spark, "operation-throughput"))
    job.catch_up(Exports(spark, data_dir).table_stream(OPERATIONS))
    return job.read()


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents formed by grouping closely spaced task failures on the same connection."""
    job = FailureBursts(spark, new_scratch_path(spark, "failure-bursts"))
    job.catch_up(Exports(spark, data_dir).table_stream(TASK_RUNS))
    return job.read()
