"""Fetch and load queries that run against a directory of exports.

Recorded responses are replayed instead of making network calls, and jobs write to a working copy of the tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.entities import (
    ENTITIES,
    OPERATIONS,
    PIPELINE_RUNS,
    TASK_RUNS,
    Entity,
    Field,
    get_entity,
)
from runlake.operators.records import (
    explode_records,
    filter_pages_by_entity,
    parse_typed_pages,
)
from runlake.plans.defaults import LOAD_TIME
from runlake.plans.ingest import extract
from runlake.plans.ingest.gated import load_valid_refreshes
from runlake.plans.ingest.load import InvalidRecordPolicy, load_pages, build_load_report
from runlake.plans.ingest.refresh import backfill, refresh
from runlake.plans.ingest.sweep import Crawler
from runlake.plans.tables.browse import build_overview
from runlake.session import new_scratch_path
from runlake.sources.exports import Exports
from runlake.sources.pages import read_pages
from runlake.sources.service import (
    DEFAULT_PER_PAGE,
    fetch,
    build_page_requests,
    register_sql_fetchers,
    check_connection,
)
from runlake.storage.versioned import publish
from runlake.storage.warehouse import BAD_VALUES

RUN_FIELDS = (
    Field("pipeline_run_id", from_key="id"),
    Field("pipeline_id"),
    Field("status", from_key="runStatus"),
    *PIPELINE_RUNS.pick("started_at", "completed_at"),
)


def load_runs(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the landed pages of runs into the stored table, and return that table."""
    return _load_and_read_table(Exports(spark, data_dir), PIPELINE_RUNS, loaded_at)


def load_task_runs(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the landed pages of task runs, with both nested parameter values, and return the table."""
    return _load_and_read_table(Exports(spark, data_dir), TASK_RUNS, loaded_at)


def load_operations(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the landed pages of operations, with their nested dependencies, and return the table."""
    return _load_and_read_table(Exports(spark, data_dir), OPERATIONS, loaded_at)


def load_operations_lenient(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Load operations without rejecting any page; ``bad_values`` counts the invalid values stored as null."""
    exports = Exports(spark, data_dir)
    warehouse = exports.working_copy(OPERATIONS)
    load_pages(
        warehouse,
        exports.pages(),
        [OPERATIONS],
        loaded_at=loaded_at,
        on_fault=InvalidRecordPolicy.SALVAGE,
    )
    table = warehouse.table(OPERATIONS).read(provenance=True)
    return table.select(
        *OPERATIONS.columns, F.coalesce(BAD_VALUES, F.lit(0)).alias(BAD_VALUES)
    )


def load_all(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Load runs, task runs and operations from the landed pages, and return the load report."""
    exports = Exports(spark, data_dir)
    return build_load_report(
        load_pages(exports.working_copy(), exports.pages(), loaded_at=loaded_at)
    )


def load_passed_refreshes(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Load only the refreshes that pass the quality gate, and return an overview of the three tables."""
    exports = Exports(spark, data_dir)
    warehouse = exports.working_copy()
    load_valid_refreshes(warehouse, exports.pages(), loaded_at=loaded_at)
    return build_overview(warehouse.read_all())


def refresh_one_entity(
    spark: SparkSession,
    data_dir: str,
    *,
    entity: str = TASK_RUNS.name,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Fetch and load every account's default page of one entity, and return its table."""
    exports = Exports(spark, data_dir)
    selected_entity = get_entity(entity)
    warehouse = exports.working_copy(selected_entity)
    service = exports.service()
    refresh(
        warehouse,
        service,
        service.recorded_requests(),
        [selected_entity],
        loaded_at=loaded_at,
    )
    return warehouse.read(selected_entity)


def refresh_from_service(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Fetch and load every account's default page of each entity, and report per account and entity."""
    exports = Exports(spark, data_dir)
    service = exports.service()
    return refresh(
        exports.working_copy(),
        service,
        service.recorded_requests(),
        loaded_at=loaded_at,
    )


def backfill_from_service(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Fetch, land and load every available page, and return an overview of the three tables."""
    exports = Exports(spark, data_dir)
    warehouse = exports.working_copy()
    service = exports.service()
    requests = filter_pages_by_entity(
        service.recorded_requests(DEFAULT_PER_PAGE), *ENTITIES
    )
    backfill(
        warehouse,
        service,
        requests,
        new_scratch_path(spark, "landing"),
        loaded_at=loaded_at,
    )
    return build_overview(warehouse.read_all())


def crawl_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through every account's listings without a known page count, and report the length of each."""
    service = Exports(spark, data_dir).service()
    return Crawler(service, new_scratch_path(spark, "landing")).land_listings(
        build_page_requests(service.recorded_requests())
    )


def connection_test(
    spark: SparkSession, data_dir: str, *, account: str = ""
) -> DataFrame:
    """Check that each SQL fetcher works without arguments for ``account`` (default: the lowest recorded account id)."""
    service = Exports(spark, data_dir).service()
    account = account or service.recording.agg(F.min("account_id")).first()[0]
    return check_connection(spark, service, account or "").filter(
        F.lit(account is not None)
    )


def fetch_pages(
    spark: SparkSession, data_dir: str, *, per_page: int = DEFAULT_PER_PAGE
) -> DataFrame:
    """Fetch every available page at the given page size, and return each raw response body."""
    service = Exports(spark, data_dir).service()
    return extract.summarize_pages(fetch(service, service.recorded_requests(per_page)))


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each account's default page of runs as raw JSON, as a quick connectivity check."""
    return _summarize_default_pages(Exports(spark, data_dir), PIPELINE_RUNS)


def fetch_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each account's default page of task runs as raw JSON."""
    return _summarize_default_pages(Exports(spark, data_dir), TASK_RUNS)


def fetch_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each account's default page of operations as raw JSON."""
    return _summarize_default_pages(Exports(spark, data_dir), OPERATIONS)


def fetch_custom_page(
    spark: SparkSession, data_dir: str, *, page: int = 2, per_page: int = 50
) -> DataFrame:
    """Fetch the task runs on the given page, for each account that lists task runs at that page size."""
    exports = Exports(spark, data_dir)
    accounts = filter_pages_by_entity(
        exports.service().recorded_requests(per_page), TASK_RUNS
    )
    pages = read_pages(
        exports.location("service_replies"),
        accounts,
        [TASK_RUNS],
        first_page=page,
        per_page=per_page,
    )
    fields = TASK_RUNS.pick("id", "task_name", "status", "started_at")
    return explode_records(parse_typed_pages(pages, fields), "account_id")


def fetch_error_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded request, and return the error bodies of those that fail."""
    service = Exports(spark, data_dir).service()
    return extract.extract_error_bodies(fetch(service, service.recorded_requests()))


def sql_fetch_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the three fetchers from SQL for every account, with default pagination and for page 2."""
    service = Exports(spark, data_dir).service()
    register_sql_fetchers(spark, service)
    union_sql = " UNION ALL ".join(
        f"""SELECT account.account_id, '{entity.name}' AS entity, reply.page, reply.failed,
                   try_variant_get(reply.body, '$.results', 'array<struct<id: string>>').id AS ids
            FROM {{accounts}} AS account, LATERAL get_{entity.name}(account.account_id{page_arg}) AS reply"""
        for entity in ENTITIES
        for page_arg in ("", ", page => 2")
    )
    return spark.sql(
        f"""SELECT account_id, entity, page, failed,
                   coalesce(array_size(ids), 0) AS records, get(ids, 0) AS first_id
            FROM ({union_sql})""",
        accounts=service.recording.select("account_id").distinct(),
    )


def extract_run_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's id, pipeline, status and timestamps directly from the landed pages."""
    return extract.extract_fields(
        filter_pages_by_entity(Exports(spark, data_dir).pages(), PIPELINE_RUNS),
        RUN_FIELDS,
    )


def project_runs(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return every landed run record as a typed row, to inspect a load's input before deduplication by id."""
    return extract.project_records(
        Exports(spark, data_dir).pages(), PIPELINE_RUNS, loaded_at
    )


def project_task_runs(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return every landed task run record as a typed row."""
    return extract.project_records(
        Exports(spark, data_dir).pages(), TASK_RUNS, loaded_at
    )


def project_operations(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return every landed operation record as a typed row."""
    return extract.project_records(
        Exports(spark, data_dir).pages(), OPERATIONS, loaded_at
    )


def flatten_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all landed pages into an archive table of raw records, and return it."""
    return publish(
        extract.raw_records(Exports(spark, data_dir).pages()),
        new_scratch_path(spark, "archive"),
    )


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each landed response as a success, or as an error with its message."""
    return extract.response_status(Exports(spark, data_dir).pages())


def processed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record counts and load message for each landed response."""
    return extract.processed_count(Exports(spark, data_dir).pages())


def _summarize_default_pages(exports: Exports, entity: Entity) -> DataFrame:
    accounts = exports.service().recorded_requests()
    return extract.summarize_pages(
        read_pages(exports.location("service_replies"), accounts, [entity])
    )


def _load_and_read_table(
    exports: Exports, entity: Entity, loaded_at: datetime
) -> DataFrame:
    warehouse = exports.working_copy(entity)
    load_pages(warehouse, exports.pages(), [entity], loaded_at=loaded_at)
    return warehouse.read(entity)
