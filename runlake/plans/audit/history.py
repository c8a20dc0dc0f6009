"""Reconstruct status history from the landed pages, since the stored tables keep only the current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlake.entities import PIPELINE_RUNS, TASK_RUNS
from runlake.functions.times import truncate_to_date
from runlake.operators.ordered import in_order, last_non_null, total
from runlake.operators.records import (
    FETCH_ORDER,
    extract_accepted_records,
    validate_pages,
    deduplicate_pages,
    explode_records,
    filter_pages_by_entity,
)
from runlake.session import reliable_checkpoint


def run_status_history(pages_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of run status.

    Each row covers consecutive observations of a run with the same status and is valid until the next change.
    """
    validated_df = deduplicate_pages(
        validate_pages(pages_df, [PIPELINE_RUNS], ["run_status"]), "rejected", "records"
    )
    observations_df = explode_records(
        validated_df, "fetched_at", "page", "response_id", only=~F.col("rejected")
    )
    state = F.struct("run_status")
    is_status_change = ~F.col("previous").eqNullSafe(state)
    versioned_df = (
        in_order(reliable_checkpoint(observations_df), ["id"], FETCH_ORDER)
        .before(previous=last_non_null(state))
        .through(stretch=total(is_status_change.cast("int")))
        .rows
    )
    # The first observation of each version is also assigned to the previous version to set its valid_to.
    closing_flags = F.when(
        is_status_change & (F.col("stretch") > 1), F.lit([False, True])
    ).otherwise(F.lit([False]))
    is_closing_row = F.col("closes")
    return (
        versioned_df.withColumn("closes", F.explode(closing_flags))
        .groupBy(
            "id",
            (F.col("stretch") - is_closing_row.cast("int")).cast("int").alias("seq"),
        )
        .agg(
            F.max(F.when(~is_closing_row, F.col("run_status"))).alias("run_status"),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(is_closing_row, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(~is_closing_row).alias("sightings"),
        )
    )


def task_status_snapshots(pages_df: DataFrame, task_runs_df: DataFrame) -> DataFrame:
    """Count the task runs in each status at the end of each day on which task run pages were fetched.

    Uses deltas to avoid replicating each task run per day. The stored table provides the initial counts,
    each observation decrements the previous status and increments the new one, and a running sum by day
    gives the totals.
    """
    end_of_day_df = (
        extract_accepted_records(pages_df, [TASK_RUNS], ["status"])
        .groupBy("id", truncate_to_date("fetched_at").alias("day"))
        .agg(F.max_by(F.struct("status"), F.struct(*FETCH_ORDER)).alias("new"))
    )
    stored_df = task_runs_df.select("id", F.struct("status").alias("stored"))
    # Each window partition has at most one row per day.
    id_window, status_window = (
        Window.partitionBy(key).orderBy("day") for key in ("id", "status")
    )
    increment = F.struct("new.status", F.lit(1).alias("change"))
    decrement = F.struct(
        "old.status", F.when(F.col("old").isNull(), 0).otherwise(-1).alias("change")
    )
    deltas_df = (
        end_of_day_df.join(stored_df, "id", "left")
        .withColumn("old", F.coalesce(F.lag("new").over(id_window), "stored"))
        .select("day", F.inline(F.array(increment, decrement)))
    )

    days_df = (
        filter_pages_by_entity(pages_df, TASK_RUNS)
        .select(truncate_to_date("fetched_at").alias("day"))
        .distinct()
    )
    first_day, last_day = (
        days_df.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    initial_df = task_runs_df.select(
        first_day.alias("day"), "status", F.lit(1).alias("change")
    )
    running_totals_df = (
        initial_df.unionByName(deltas_df)
        .groupBy("day", "status")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "task_runs": F.sum("change").over(status_window),
                "next_day": F.lead("day").over(status_window),
            }
        )
        .withColumn("until", F.coalesce(F.date_sub("next_day", 1), last_day))
        .filter(F.col("task_runs") > 0)
    )
    daily_df = running_totals_df.select(
        F.explode(F.sequence("day", "until")).alias("day"), "status", "task_runs"
    )
    return daily_df.join(days_df, "day", "left_semi")
