"""Materialized views of pipeline runs, maintained from a stream of ingested pages."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.entities import FAILED, PIPELINE_RUNS, SUCCESS, TASK_RUNS, ACTIVE_STATUSES
from runlake.functions.measures import all_not_null
from runlake.functions.times import timestamp_ntz_literal, seconds_between
from runlake.operators.joins import prefilter_by_keys
from runlake.operators.keys import keep_last_per_key
from runlake.operators.records import (
    FETCH_ORDER,
    extract_accepted_records,
    validate_pages,
    explode_records,
    filter_pages_by_entity,
    entity_status,
    parse_typed_pages,
)
from runlake.session import reliable_checkpoint
from runlake.streaming.job import LiveView


class FailureAlerts(LiveView):
    """Emit exactly one alert for each run that is reported as failed but is not stored as failed.

    ``read_stored_runs`` is called once per micro-batch to get the current state of the table. The view
    is append-only and is also used to deduplicate alerts across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_stored_runs: Callable[[], DataFrame],
    ) -> None:
        super().__init__(spark, folder)
        self._stored_runs = read_stored_runs
        failure_fields = "pipeline_id string, message string, seen_at timestamp_ntz"
        schema = (
            f"run_id string, was_stored boolean, stored_status string, {failure_fields}"
        )
        self.view = self._table("view", schema, "run_id")

    def prepare(self, source: DataFrame) -> DataFrame:
        fields = PIPELINE_RUNS.pick("id", "run_status", "pipeline_id", "message")
        pages_df = parse_typed_pages(
            filter_pages_by_entity(source, PIPELINE_RUNS), fields
        )
        records_df = explode_records(pages_df, "fetched_at", "page", "response_id")
        return records_df.filter(
            all_not_null("id") & (F.col("run_status") == FAILED)
        ).withColumnRenamed("id", "run_id")

    def apply(self, batch: DataFrame) -> None:
        failed_df = reliable_checkpoint(
            keep_last_per_key(batch, ["run_id"], FETCH_ORDER)
        )
        stored_df = self._stored_runs().select(
            F.col("id").alias("run_id"),
            F.lit(True).alias("was_stored"),
            F.col("run_status").alias("stored_status"),
        )
        self.view.upsert(
            failed_df.join(
                prefilter_by_keys(self.view.read(), failed_df, "run_id"),
                "run_id",
                "left_anti",
            )
            .join(prefilter_by_keys(stored_df, failed_df, "run_id"), "run_id", "left")
            .filter(~F.col("stored_status").eqNullSafe(FAILED))
            .withColumns(
                {
                    "was_stored": F.col("was_stored").isNotNull(),
                    "seen_at": F.col("fetched_at"),
                }
            )
        )


class StuckRuns(LiveView):
    """Track runs last seen as queued or running that were created more than ``stuck_threshold`` ago.

    Age is measured in event time (the latest fetch of a run page), not wall-clock time. The state store holds
    each run's latest record and ``open_runs`` holds the active runs, so a batch never reads finished runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stuck_threshold: timedelta = timedelta(hours=6),
    ) -> None:
        super().__init__(spark, folder)
        self.patience = stuck_threshold
        run_schema = "id string, pipeline_id string, run_status string, created_at timestamp_ntz, last_seen_at timestamp_ntz"
        self.open_runs = self._table("open_runs", run_schema, "id")
        self.view = self._table("view", f"{run_schema}, open_seconds double")

    def prepare(self, source: DataFrame) -> DataFrame:
        # Add a null-id heartbeat record to every page, even a rejected one. The latest heartbeat sets the event time.
        accepted_records = F.when(~F.col("rejected"), F.col("records")).otherwise(
            F.array()
        )
        pages_df = validate_pages(
            source, [PIPELINE_RUNS], ["pipeline_id", "run_status", "created_at"]
        )
        with_heartbeat_df = pages_df.withColumn(
            "records", F.concat(accepted_records, F.array(F.lit(None)))
        )
        return keep_last_per_key(
            explode_records(with_heartbeat_df, "fetched_at", "page", "response_id"),
            ["id"],
            FETCH_ORDER,
        )

    def apply(self, batch: DataFrame) -> None:
        batch = reliable_checkpoint(
            batch.withColumnRenamed("fetched_at", "last_seen_at")
        )
        heartbeat = batch.filter(F.col("id").isNull()).first()
        if heartbeat is None:
            return
        runs_df = batch.filter(all_not_null("id"))
        is_open = F.coalesce(F.col("run_status").isin(*ACTIVE_STATUSES), F.lit(False))
        self.open_runs.upsert(runs_df.filter(is_open), remove=runs_df.filter(~is_open))
        event_time = timestamp_ntz_literal(heartbeat.last_seen_at)
        stuck_df = self.open_runs.read().filter(
            F.col("created_at") < event_time - self.patience
        )
        self.view.replace(
            stuck_df.withColumn(
                "open_seconds", seconds_between("created_at", event_time).cast("double")
            )
        )


class RunProgress(LiveView):
    """Track each run's status and task run counts, whether the run or its task runs arrive first.

    ``members`` holds the latest record of every run and task run. A batch re-aggregates only the
    affected runs, including the previous run of any task run that has been reassigned.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        fetch_order_fields = (
            "fetched_at timestamp_ntz, page int, response_id bigint, pos int"
        )
        member_schema = f"entity string, id string, run_id string, status string, {fetch_order_fields}"
        count_fields = (
            "task_runs bigint, succeeded bigint, failed bigint, unfinished bigint"
        )
        self.members = self._table("members", member_schema, "entity", "id")
        self.view = self._table(
            "view", f"run_id string, run_status string, {count_fields}", "run_id"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        entities = [PIPELINE_RUNS, TASK_RUNS]
        records_df = extract_accepted_records(
            source, entities, ["run_status", "status", "pipeline_run_id"]
        )
        run_id = F.when(F.col("entity") == PIPELINE_RUNS.name, F.col("id")).otherwise(
            F.col("pipeline_run_id")
        )
        members_df = records_df.withColumns(
            {"run_id": run_id, "status": entity_status(entities)}
        )
        return members_df.select(*self.members.schema.fieldNames())

    def apply(self, batch: DataFrame) -> None:
        key_cols = self.members.key
        stored_df = self.members.read()
        incoming_df = reliable_checkpoint(
            keep_last_per_key(batch, key_cols, FETCH_ORDER)
        )
        previous_df = prefilter_by_keys(stored_df, incoming_df, "id").join(
            incoming_df, key_cols, "left_semi"
        )
        versions_df = reliable_checkpoint(incoming_df.unionByName(previous_df))
        latest_df = keep_last_per_key(versions_df, key_cols, FETCH_ORDER)
        unchanged_df = prefilter_by_keys(stored_df, versions_df, "run_id").join(
            incoming_df, key_cols, "left_anti"
        )
        counts_df = self._count(unchanged_df.unionByName(latest_df))
        # Write the view first: once members is updated, a replay could not recover a task run's previous run_id.
        self.view.upsert(
            counts_df.join(
                versions_df.select("run_id").distinct(), "run_id", "left_semi"
            )
        )
        self.members.upsert(latest_df)

    @staticmethod
    def _count(members_df: DataFrame) -> DataFrame:
        is_run = F.col("entity") == PIPELINE_RUNS.name
        status = F.col("status")
        return (
            members_df.groupBy("run_id")
            .agg(
                F.bool_or(is_run).alias("has_arrived"),
                F.max(F.when(is_run, status)).alias("run_status"),
                F.count_if(~is_run).alias("task_runs"),
                F.count_if(~is_run & (status == SUCCESS)).alias("succeeded"),
                F.count_if(~is_run & (status == FAILED)).alias("failed"),
                F.count_if(~is_run & status.isin(*ACTIVE_STATUSES)).alias("unfinished"),
            )
            .filter("has_arrived")
        )
