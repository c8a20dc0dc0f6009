"""Pipeline health reports based on runs. A null environment is treated as a separate environment."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.entities import SUCCESS_OR_FAILED_STATUSES, FAILED, SUCCESS
from runlake.functions.measures import (
    all_not_null,
    exact_mean,
    null_if_negative,
    safe_divide,
)
from runlake.functions.times import truncate_to_date, seconds_between
from runlake.operators.intervals import sweep_line_events
from runlake.operators.joins import null_safe_join, salted_join
from runlake.operators.ordered import in_order, last_non_null
from runlake.session import reliable_checkpoint

_DEPLOYMENT_KEY = ["pipeline_id", "env_name"]
_CREATION_ORDER = ["created_at", "id"]


def daily_run_health(runs: DataFrame) -> DataFrame:
    """Compute run counts and the daily and rolling 7-day success rates per pipeline, environment and day."""
    # Each window partition has at most one row per day.
    window_7d = (
        Window.partitionBy(*_DEPLOYMENT_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    succeeded = F.col("succeeded")
    completed = F.col("succeeded") + F.col("failed")
    return (
        runs.filter(all_not_null("created_at"))
        .groupBy(*_DEPLOYMENT_KEY, truncate_to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(_has_status(SUCCESS)).alias("succeeded"),
            F.count_if(_has_status(FAILED)).alias("failed"),
        )
        .withColumns(
            {
                "success_rate": safe_divide(succeeded, completed),
                "success_rate_7d": safe_divide(
                    F.sum(succeeded).over(window_7d), F.sum(completed).over(window_7d)
                ),
            }
        )
    )


def latest_run_board(runs: DataFrame) -> DataFrame:
    """Return the latest run, the last success and the failure count since then, per pipeline and environment."""
    valid_runs = runs.filter(all_not_null("pipeline_id", "created_at"))
    sort_key = F.struct(*_CREATION_ORDER)
    run_details = F.struct(
        F.col("id").alias("run_id"), "pipeline_name", "run_status", "created_at"
    )
    latest_runs = valid_runs.groupBy(*_DEPLOYMENT_KEY).agg(
        F.max_by(run_details, sort_key).alias("latest"),
        F.max(F.when(_has_status(SUCCESS), sort_key)).alias("last_success"),
    )
    failed_runs = valid_runs.filter(_has_status(FAILED))
    failure_counts = (
        salted_join(
            failed_runs, latest_runs, _DEPLOYMENT_KEY, spread_by="id", nulls_match=True
        )
        .filter(F.col("last_success").isNull() | (sort_key > F.col("last_success")))
        .groupBy(*_DEPLOYMENT_KEY)
        .count()
    )
    return null_safe_join(latest_runs, failure_counts, _DEPLOYMENT_KEY, "left").select(
        *_DEPLOYMENT_KEY,
        "latest.*",
        F.col("last_success.created_at").alias("last_success_at"),
        F.coalesce("count", F.lit(0)).alias("failures_since"),
    )


def run_duration_percentiles(
    runs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of queue wait (all runs) and duration (successful runs)."""
    measures = runs.select(
        *_DEPLOYMENT_KEY,
        "id",
        seconds_between("created_at", "started_at").alias("wait"),
        F.when(
            _has_status(SUCCESS), seconds_between("started_at", "completed_at")
        ).alias("duration"),
    )
    unpivoted = measures.unpivot(
        [*_DEPLOYMENT_KEY, "id"], None, "measure", "seconds"
    ).filter(F.col("seconds") >= 0)
    group_cols = [*_DEPLOYMENT_KEY, "measure"]
    seconds = F.col("seconds").cast("double")
    return (
        in_order(unpivoted, group_cols, ["seconds", "id"])
        .sized("n")
        .numbered("place")
        .rows.groupBy(*group_cols)
        .agg(
            F.count("*").alias("runs"),
            *(
                _nearest_rank_percentile(seconds, percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ),
            F.max(seconds).alias("max_seconds"),
        )
    )


def failure_incidents(runs: DataFrame) -> DataFrame:
    """Return one row per streak of failed runs, with the successful run that ended it and the time to recovery."""
    completed_runs = runs.filter(
        all_not_null("pipeline_id", "created_at")
        & _has_status(*SUCCESS_OR_FAILED_STATUSES)
    )
    sort_key = F.struct(*_CREATION_ORDER)
    # An incident's failures and its recovery run share the same preceding success, so use that as the group key.
    return (
        in_order(completed_runs, _DEPLOYMENT_KEY, _CREATION_ORDER)
        .before(last_success=last_non_null(F.when(_has_status(SUCCESS), F.col("id"))))
        .rows.groupBy(*_DEPLOYMENT_KEY, "last_success")
        .agg(
            F.count_if(_has_status(FAILED)).alias("failed_runs"),
            F.min(sort_key).alias("first"),
            F.max(F.when(_has_status(SUCCESS), sort_key)).alias("recovery"),
        )
        .filter(F.col("failed_runs") > 0)
        .select(
            F.col("first.id").alias("first_run_id"),
            *_DEPLOYMENT_KEY,
            F.col("first.created_at").alias("began_at"),
            "failed_runs",
            F.col("recovery.id").alias("recovery_run_id"),
            F.col("recovery.created_at").alias("recovered_at"),
            seconds_between("first.created_at", "recovery.created_at")
            .cast("double")
            .alias("recovery_seconds"),
        )
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that overlapped other runs of the same pipeline and environment, with overlap counts.

    The count is the number of other runs that started before this run ended, minus those that had ended by its start.
    """
    intervals = runs.filter(
        all_not_null("pipeline_id") & (F.col("started_at") < F.col("completed_at"))
    )
    is_start = F.col("is_start")
    starts = F.col("starts")
    ends = F.col("ends")
    return (
        sweep_line_events(intervals, _DEPLOYMENT_KEY)
        .groupBy("id", *_DEPLOYMENT_KEY)
        .agg(
            F.min("at").alias("started_at"),
            (F.sum(F.when(is_start, -ends).otherwise(starts)) - 1).alias("overlapping"),
            F.max(F.when(is_start, starts - ends - 1)).alias("already_running"),
        )
        .filter(F.col("overlapping") > 0)
    )


def version_regressions(runs: DataFrame) -> DataFrame:
    """Compare each pipeline version's failure rate and mean duration with the previous version's."""
    version_col = "pipeline_version_number"
    duration = F.when(
        _has_status(SUCCESS),
        null_if_negative(seconds_between("started_at", "completed_at")),
    )
    version_stats = reliable_checkpoint(
        runs.filter(
            all_not_null("pipeline_id", version_col)
            & _has_status(*SUCCESS_OR_FAILED_STATUSES)
        )
        .groupBy(*_DEPLOYMENT_KEY, version_col)
        .agg(
            F.count("*").alias("runs"),
            safe_divide(F.count_if(_has_status(FAILED)), F.count("*")).alias(
                "failure_rate"
            ),
            exact_mean(duration).alias("mean_seconds"),
        )
    )
    return (
        in_order(version_stats, _DEPLOYMENT_KEY, [version_col])
        .before(
            previous=last_non_null(
                F.struct(version_col, "failure_rate", "mean_seconds")
            )
        )
        .rows.select(
            *version_stats.columns,
            F.col(f"previous.{version_col}").alias("previous_version"),
            F.col("previous.failure_rate").alias("previous_failure_rate"),
            safe_divide(F.col("mean_seconds"), F.col("previous.mean_seconds")).alias(
                "duration_ratio"
            ),
        )
    )


def missed_schedules(
    runs: DataFrame, factor: Decimal = Decimal("2.5"), min_gaps: int = 5
) -> DataFrame:
    """Find gaps between runs longer than ``factor`` times the median gap for the pipeline and environment."""
    gaps = reliable_checkpoint(
        in_order(
            runs.filter(all_not_null("pipeline_id", "created_at")),
            _DEPLOYMENT_KEY,
            _CREATION_ORDER,
        )
        .before(gap_start=last_non_null(F.col("created_at")))
        .rows.select(
            *_DEPLOYMENT_KEY, "gap_start", F.col("created_at").alias("gap_end")
        )
        .withColumn("gap", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap") > 0)
    )
    median_gaps = (
        in_order(gaps, _DEPLOYMENT_KEY, ["gap", "gap_start"])
        .sized("n")
        .numbered("place")
        .rows.filter(F.col("n") >= min_gaps)
        .groupBy(*_DEPLOYMENT_KEY)
        .agg(_nearest_rank_percentile(F.col("gap"), 50).alias("usual"))
    )
    return (
        salted_join(
            gaps,
            median_gaps,
            _DEPLOYMENT_KEY,
            spread_by="gap_start",
            how="inner",
            nulls_match=True,
        )
        .filter(F.col("gap") > F.col("usual") * factor)
        .select(
            *_DEPLOYMENT_KEY,
            "gap_start",
            "gap_end",
            F.col("gap").cast("double").alias("gap_seconds"),
            F.col("usual").cast("double").alias("usual_seconds"),
        )
    )


def commit_lead_time(runs: DataFrame, prod_env: str = "prod") -> DataFrame:
    """Compute the time from each commit's first non-production run to its next successful production run."""
    commit_key = ["pipeline_id", "commit"]
    valid_runs = runs.filter(all_not_null(*commit_key, "env_name", "created_at"))
    is_prod = F.col("env_name") == prod_env
    non_prod_stats = (
        valid_runs.filter(~is_prod)
        .groupBy(*commit_key)
        .agg(
            F.count("*").alias("trial_runs"),
            F.min("created_at").alias("first_tried_at"),
        )
    )
    releases = (
        salted_join(
            valid_runs.filter(is_prod & _has_status(SUCCESS)),
            non_prod_stats,
            commit_key,
            spread_by="id",
            how="inner",
        )
        .filter(F.col("created_at") >= F.col("first_tried_at"))
        .groupBy(*commit_key)
        .agg(F.min(F.struct(*_CREATION_ORDER)).alias("release"))
    )
    return non_prod_stats.join(releases, commit_key, "left").select(
        *non_prod_stats.columns,
        F.col("release.id").alias("prod_run_id"),
        F.col("release.created_at").alias("released_at"),
        seconds_between("first_tried_at", "release.created_at")
        .cast("double")
        .alias("lead_seconds"),
    )


def _has_status(*statuses: str) -> Column:
    return F.col("run_status").isin(*statuses)


def _nearest_rank_percentile(value: Column, percentile: int) -> Column:
    """Aggregate ``value`` to its nearest-rank percentile. Requires ``place`` (rank) and ``n`` (group size) columns."""
    return F.min(F.when(F.col("place") * 100 >= F.col("n") * percentile, value))
