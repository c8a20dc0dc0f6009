"""Audit queries that run against a directory of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlake.entities import PIPELINE_RUNS, TASK_RUNS
from runlake.plans.audit import changes, history, integrity, pages
from runlake.session import new_scratch_path
from runlake.sources.exports import Exports
from runlake.sources.service import DEFAULT_PER_PAGE, fetch
from runlake.storage.versioned import publish


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate ids in each incoming batch."""
    return pages.key_violations(Exports(spark, data_dir).pages())


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field values that would cause a load to reject their page."""
    return pages.invalid_values(Exports(spark, data_dir).pages())


def lossy_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that a load would silently alter: dropped UTC offsets and truncated or rounded fractions."""
    return pages.lossy_conversions(Exports(spark, data_dir).pages())


def refresh_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each refresh passes the quality gate for an all-or-nothing load."""
    return pages.refresh_gate(Exports(spark, data_dir).pages())


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges in each refresh that have no usable response."""
    return pages.pages_to_refetch(Exports(spark, data_dir).pages())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types that the service sends, and whether each key is in the table schema."""
    return pages.schema_drift(Exports(spark, data_dir).pages())


def sync_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's data freshness and how long its fetches have been failing."""
    return pages.sync_freshness(Exports(spark, data_dir).pages())


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report the rows it would insert, update or match without changes."""
    exports = Exports(spark, data_dir)
    return changes.merge_preview(exports.pages(), exports.tables())


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs and task runs for which a load would keep an older state than one already seen."""
    exports = Exports(spark, data_dir)
    return changes.stale_overwrites(
        exports.pages(), {e: exports.table(e) for e in (PIPELINE_RUNS, TASK_RUNS)}
    )


def reconcile_with_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's missing or stale records, compared with the service's current listings."""
    exports = Exports(spark, data_dir)
    service = exports.service()
    return changes.reconcile(
        fetch(service, service.recorded_requests(DEFAULT_PER_PAGE)), exports.tables()
    )


def run_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status history of each run as a table, and return it."""
    status_intervals = history.run_status_history(Exports(spark, data_dir).pages())
    return publish(status_intervals, new_scratch_path(spark, "run-status-history"))


def task_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the task runs in each status at the end of each day."""
    exports = Exports(spark, data_dir)
    return history.task_status_snapshots(exports.pages(), exports.table(TASK_RUNS))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task runs and operations whose parent was never loaded."""
    return integrity.orphan_records(Exports(spark, data_dir).tables())


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child records that differ from their parent in a shared field."""
    return integrity.hierarchy_conflicts(Exports(spark, data_dir).tables())


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose timestamps and status are inconsistent."""
    return integrity.lifecycle_violations(Exports(spark, data_dir).tables())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored column: null count, distinct count and maximum string length."""
    return integrity.column_profile(Exports(spark, data_dir).tables(spread=True))
