"""Interval overlap operators that use a sweep line instead of pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.operators.ordered import greatest, in_order, last_non_null, total


def sweep_line_events(intervals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Explode each interval (id, started_at, completed_at) into a start event and an end event.

    Each event has ``at``, ``is_start`` and its group's running counts of ``starts`` and ``ends``, including the
    current row. Ends sort before starts at the same timestamp, so intervals that only touch are never concurrent.
    """
    endpoints = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(True).alias("is_start")),
        F.struct(F.col("completed_at").alias("at"), F.lit(False).alias("is_start")),
    )
    events = intervals.select(*group_keys, "id", F.inline(endpoints))
    start_flag = F.col("is_start").cast("int")
    ordered = in_order(events, group_keys, ["at", "is_start", "id"])
    return ordered.through(starts=total(start_flag), ends=total(1 - start_flag)).rows


def with_merged_interval_start(
    intervals: DataFrame, group_keys: Sequence[str], start_column: str, end: Column
) -> DataFrame:
    """Add ``spell_start``, the earliest start among intervals that overlap or touch, directly or transitively."""
    starts_new_interval = F.col("_reach").isNull() | (
        F.col(start_column) > F.col("_reach")
    )
    return (
        in_order(intervals, group_keys, [start_column, "id"])
        .before(_reach=greatest(end))
        .through(
            spell_start=last_non_null(F.when(starts_new_interval, F.col(start_column)))
        )
        .rows.drop("_reach")
    )
