"""Sessionize task failures from a stream of task runs into incidents."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.entities import FAILED
from runlake.functions.measures import all_not_null
from runlake.functions.times import timestamp_ntz_literal
from runlake.operators.intervals import with_merged_interval_start
from runlake.operators.joins import salted_join
from runlake.operators.keys import keep_last_per_key
from runlake.session import reliable_checkpoint
from runlake.streaming.job import LiveView


class FailureBursts(LiveView):
    """Group each connection's failures into bursts, where consecutive failures are within ``gap`` of each other.

    Spark's session windows would either drop late rows or emit every burst in every batch. Instead, failures
    are stored in a table, and each batch recomputes only the bursts near its own failures. A late failure can thus
    extend a burst backwards or merge two bursts. A task run may be redelivered, but ``completed_at`` must not change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        failure_ddl = "id string, connection_id string, pipeline_id string, completed_at timestamp_ntz"
        burst_ddl = (
            "connection_id string, began_at timestamp_ntz, ended_at timestamp_ntz"
        )
        self.failures = self._table("failures", failure_ddl, "id")
        self.view = self._table(
            "view",
            f"{burst_ddl}, failures bigint, pipelines bigint",
            "connection_id",
            "began_at",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        failed = source.filter(
            (F.col("status") == FAILED) & all_not_null("connection_id", "completed_at")
        )
        return failed.select(*self.failures.schema.fieldNames())

    def apply(self, batch: DataFrame) -> None:
        upserted = self.failures.upsert(
            keep_last_per_key(batch, ["id"], ["completed_at"])
        )
        if not self.view.exists():
            self.view.replace(self._bundle(self.failures.read()))
            return
        ts = F.col("completed_at")
        windows = upserted.select(
            "connection_id",
            (ts - self.gap).alias("began_at"),
            (ts + self.gap).alias("ended_at"),
        )
        stale = reliable_checkpoint(
            _within(self.view.read(), windows, "began_at", "ended_at").select(
                *windows.columns
            )
        )
        affected_failures = _within(
            self.failures.read(), windows.union(stale), "completed_at", "completed_at"
        )
        recomputed = reliable_checkpoint(
            self._bundle(reliable_checkpoint(affected_failures))
        )
        self.view.upsert(
            recomputed, remove=stale.join(recomputed, self.view.key, "left_anti")
        )

    def _bundle(self, failures: DataFrame) -> DataFrame:
        return (
            with_merged_interval_start(
                failures,
                ["connection_id"],
                "completed_at",
                F.col("completed_at") + self.gap,
            )
            .groupBy("connection_id", F.col("spell_start").alias("began_at"))
            .agg(
                F.max("completed_at").alias("ended_at"),
                F.count("*").alias("failures"),
                F.count_distinct("pipeline_id").alias("pipelines"),
            )
        )


def _within(
    df: DataFrame, windows: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return rows that overlap the range from the earliest start to the latest end of their connection's windows."""
    bounds = windows.groupBy("connection_id").agg(
        F.min("began_at").alias("_from"), F.max("ended_at").alias("_to")
    )
    # Use a literal lower bound so predicate pushdown can skip files with older data.
    (min_start,) = windows.agg(F.min("began_at")).first()
    recent = df.filter(
        F.col(end_col) >= timestamp_ntz_literal(min_start or datetime.max)
    )
    return (
        salted_join(recent, bounds, ["connection_id"], spread_by=start_col, how="inner")
        .filter((F.col(end_col) >= F.col("_from")) & (F.col(start_col) <= F.col("_to")))
        .drop("_from", "_to")
    )
