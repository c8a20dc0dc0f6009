"""Streaming aggregations over time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.entities import FAILED
from runlake.functions.measures import (
    all_not_null,
    safe_divide,
    sum_or_zero,
    valid_row_count,
)
from runlake.functions.times import truncate_to_hour
from runlake.operators.joins import prefilter_by_keys
from runlake.operators.records import parse_pages
from runlake.streaming.job import LiveView


class FetchHealth(LiveView):
    """Count pages, error pages and records per entity and hour from a stream of landed pages.

    A duplicate page can arrive arbitrarily late, so deduplication has to track every response.
    ``responses`` stores a small row for each, and a batch re-aggregates only the hours it affects.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_ddl = "entity string, hour_start timestamp_ntz"
        response_ddl = (
            f"response_id bigint, {key_ddl}, is_error boolean, record_count int"
        )
        metrics_ddl = (
            "pages bigint, error_pages bigint, error_rate double, records bigint"
        )
        self.responses = self._table(
            "responses", response_ddl, "response_id", "entity", "hour_start"
        )
        self.view = self._table(
            "view", f"{key_ddl}, {metrics_ddl}", "entity", "hour_start"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        parsed = parse_pages(source).withColumn(
            "hour_start", truncate_to_hour("fetched_at")
        )
        return parsed.select(*self.responses.schema.fieldNames())

    def apply(self, batch: DataFrame) -> None:
        upserted = self.responses.upsert(batch.distinct())
        affected = prefilter_by_keys(
            self.responses.read(),
            upserted.select("hour_start").distinct(),
            "hour_start",
        )
        page_count = F.count("*")
        error_count = F.count_if("is_error")
        self.view.upsert(
            affected.groupBy(*self.view.key).agg(
                page_count.alias("pages"),
                error_count.alias("error_pages"),
                safe_divide(error_count, page_count).alias("error_rate"),
                F.sum("record_count").alias("records"),
            )
        )


class OperationThroughput(LiveView):
    """Count operations, failures and affected rows per integration in one-hour windows that slide every 15 minutes.

    The aggregates are kept in Spark's state store, and each batch upserts those that changed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        metrics_ddl = "operations bigint, failures bigint, rows_affected decimal(38,0)"
        schema = f"integration string, period_start timestamp_ntz, {metrics_ddl}"
        self.view = self._table("view", schema, "integration", "period_start")

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            source.filter(all_not_null("completed_at"))
            .groupBy("integration", F.window("completed_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("operations"),
                F.count_if(F.col("operation_status") == FAILED).alias("failures"),
                sum_or_zero(valid_row_count()).alias("rows_affected"),
            )
            .withColumn("period_start", F.col("window.start"))
        )

    def apply(self, batch: DataFrame) -> None:
        self.view.upsert(batch)
