"""Fetch, load and query pipeline-execution metadata."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.catalog import discover_queries
from runlake.entities import (
    ENTITIES,
    ENTITY_NAMES,
    OPERATIONS,
    PIPELINE_RUNS,
    TASK_RUNS,
    Entity,
    get_entity,
)
from runlake.plans.ingest.gated import load_valid_refreshes
from runlake.plans.ingest.load import InvalidRecordPolicy, load_pages, build_load_report
from runlake.plans.ingest.refresh import load_crawled_pages, refresh
from runlake.plans.ingest.sweep import Crawler
from runlake.plans.tables.commands import (
    REPORT_SCHEMA,
    ROW_FORMATS,
    delete_where,
    insert_file,
    update_where,
)
from runlake.plans.tables.edit import apply_retention, insert_all
from runlake.session import build_session
from runlake.sources.exports import Exports
from runlake.sources.landing import (
    JSON_LINES,
    PARQUET,
    read_landed_pages,
    stream_landed_pages,
)
from runlake.sources.live import LiveService
from runlake.sources.pages import open_service
from runlake.sources.scans import stream_files
from runlake.sources.service import (
    DEFAULT_PER_PAGE,
    FIRST_PAGE,
    Service,
    build_page_requests,
    register_sql_fetchers,
    check_connection,
)
from runlake.storage.versioned import publish
from runlake.storage.warehouse import Warehouse
from runlake.streaming.bursts import FailureBursts
from runlake.streaming.counters import FetchHealth, OperationThroughput
from runlake.streaming.job import StreamJob
from runlake.streaming.runs import FailureAlerts, RunProgress, StuckRuns
from runlake.streaming.sync import IncrementalSync

logger = logging.getLogger(__name__)

# Monitor name -> (streaming job class, entity whose row files it reads). With no entity, the job reads landed pages.
_MONITORS = {
    "fetch-health": (FetchHealth, None),
    "failure-alerts": (FailureAlerts, None),
    "stuck-runs": (StuckRuns, None),
    "run-progress": (RunProgress, None),
    "operation-throughput": (OperationThroughput, OPERATIONS),
    "failure-bursts": (FailureBursts, TASK_RUNS),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("runlake").setLevel(logging.INFO)
    result_df = options.run(build_session(), options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=100)


def _create_tables(spark: SparkSession, options: Namespace) -> None:
    """Create any missing tables, and optionally populate them from Parquet exports."""
    warehouse = _warehouse(spark, options)
    warehouse.create_tables()
    if options.exports:
        for entity, export_df in Exports(spark, options.exports).tables().items():
            insert_all(warehouse, entity, export_df)


def _test_connection(spark: SparkSession, options: Namespace) -> DataFrame:
    """Test the connection by fetching one account's first page of every entity. Nothing is stored."""
    return check_connection(
        spark, _service_from_options(spark, options), options.account
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch and load each account's first page of the selected entities (all by default)."""
    service = _service_from_options(spark, options)
    accounts = _accounts(spark, options)
    return refresh(
        _warehouse(spark, options),
        service,
        accounts,
        _selected_entities(options),
        loaded_at=options.loaded_at,
    )


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch and load every page, or a range of pages. Run it again with the same landing folder to resume."""
    crawler = Crawler(
        _service_from_options(spark, options),
        options.landing,
        retry_failed=options.retry_failed,
    )
    warehouse, (first_page, last_page) = _warehouse(spark, options), options.pages or (
        FIRST_PAGE,
        None,
    )
    pagination = {
        "first_page": first_page,
        "last_page": last_page,
        "per_page": options.per_page,
    }
    requests = build_page_requests(
        _accounts(spark, options), _selected_entities(options), **pagination
    )
    if options.pages:
        crawler.land_missing(requests)
        return build_load_report(
            load_crawled_pages(
                warehouse, options.landing, loaded_at=options.loaded_at
            ).loads
        )

    incomplete_path = f"{warehouse.folder}/incomplete_listings"
    incomplete_df = publish(
        crawler.land_listings(requests).filter(~F.col("complete")), incomplete_path
    )
    if count := incomplete_df.count():
        logger.warning(
            "%d listings are incomplete. See %s, and run again with --retry-failed.",
            count,
            incomplete_path,
        )
    report_df = build_load_report(
        load_crawled_pages(
            warehouse, options.landing, loaded_at=options.loaded_at
        ).loads
    )
    counts_df = incomplete_df.groupBy("entity").agg(
        F.count("*").alias("incomplete_listings")
    )
    return report_df.join(counts_df, "entity", "left").fillna(0)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the pages in a landing folder."""
    warehouse = _warehouse(spark, options)
    pages = read_landed_pages(spark, options.landing, options.format)
    policy = InvalidRecordPolicy(options.on_fault)
    return build_load_report(
        load_pages(
            warehouse,
            pages,
            _selected_entities(options),
            loaded_at=options.loaded_at,
            on_fault=policy,
        )
    )


def _load_validated(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load only fully valid refreshes, and list the skipped ones in <warehouse>/held_back_refreshes."""
    pages = read_landed_pages(spark, options.landing, options.format)
    return build_load_report(
        load_valid_refreshes(
            _warehouse(spark, options), pages, loaded_at=options.loaded_at
        )
    )


def _insert(spark: SparkSession, options: Namespace) -> DataFrame:
    """Insert rows from a file. Rows that violate the primary key are written to <warehouse>/refused_<table>."""
    target = (_warehouse(spark, options), get_entity(options.table))
    report = insert_file(
        *target, options.file, options.format, loaded_at=options.loaded_at
    )
    return spark.createDataFrame([report], REPORT_SCHEMA)


def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the rows that match a condition, unless that would violate the primary key."""
    report = update_where(
        _warehouse(spark, options),
        get_entity(options.table),
        options.where,
        dict(options.set),
    )
    return spark.createDataFrame([report], REPORT_SCHEMA)


def _delete(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete the rows that match a condition."""
    report = delete_where(
        _warehouse(spark, options), get_entity(options.table), options.where
    )
    return spark.createDataFrame([report], REPORT_SCHEMA)


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load the files landed since the last sync, once or continuously."""
    job = IncrementalSync(_warehouse(spark, options), loaded_at=options.loaded_at)
    _run_streaming_job(
        job, stream_landed_pages(spark, options.landing, options.format), options.every
    )


def _monitor(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update a streaming view in <warehouse>/monitors and show it, or keep updating it continuously."""
    warehouse = _warehouse(spark, options)
    job_class, entity = _MONITORS[options.name]
    extra_args = (
        [lambda: warehouse.read(PIPELINE_RUNS)] if job_class is FailureAlerts else []
    )
    job = job_class(spark, f"{warehouse.folder}/monitors/{options.name}", *extra_args)
    if entity:
        _run_streaming_job(
            job,
            stream_files(spark, options.landing, options.format, entity.schema),
            options.every,
        )
    else:
        _run_streaming_job(
            job,
            stream_landed_pages(spark, options.landing, options.format),
            options.every,
        )
    return job.read()


def _run_streaming_job(
    job: StreamJob, source_df: DataFrame, trigger_interval: str | None
) -> None:
    if trigger_interval:
        job.follow(source_df, trigger_interval).awaitTermination()
    else:
        job.catch_up(source_df)


def _apply_retention(spark: SparkSession, options: Namespace) -> None:
    """Delete the runs that completed before a cutoff time, along with their task runs and operations."""
    apply_retention(_warehouse(spark, options), options.since)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact pending changes into the tables, and print the superseded folders."""
    warehouse = _warehouse(spark, options)
    for entity in ENTITIES:
        versions = warehouse.table(entity).versions
        versions.compact()
        for folder in versions.superseded_folders():
            print(folder)


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL against the warehouse tables. With --service, the get_<entity> functions are also available."""
    warehouse = _warehouse(spark, options)
    warehouse.create_tables()
    if options.service:
        register_sql_fetchers(
            spark, _service_from_options(spark, options), options.account
        )
    return spark.sql(options.statement)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query on a warehouse or on a folder of exports."""
    query = discover_queries()[options.name]
    defaults = query.__kwdefaults__ or {}
    parameters = {}
    for name, value in options.set:
        if name not in defaults:
            raise SystemExit(
                f"{options.name} has no parameter {name}; it has {sorted(defaults)}"
            )
        param_type = type(defaults[name])
        parameters[name] = (
            param_type.fromisoformat(value)
            if issubclass(param_type, date)
            else param_type(value)
        )
    return query(spark, options.data, **parameters)


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _service_from_options(spark: SparkSession, options: Namespace) -> Service:
    return open_service(
        spark,
        options.service,
        timeout_seconds=options.timeout,
        connections=options.connections,
    )


def _selected_entities(options: Namespace) -> list[Entity]:
    return [
        entity
        for entity in ENTITIES
        if not options.entity or entity.name in options.entity
    ]


def _accounts(spark: SparkSession, options: Namespace) -> DataFrame:
    accounts_df = spark.read.text(options.accounts).select(
        F.trim("value").alias("account_id")
    )
    return accounts_df.filter(F.col("account_id") != "")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="runlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    create = add_command("create", _create_tables, _add_target_options)
    create.add_argument("--exports", help="folder of <table>.parquet exports to insert")

    test = add_command("test-connection", _test_connection, _add_result_options)
    _add_service_options(test, required=True)
    test.add_argument("--account", required=True)

    add_command(
        "refresh",
        _refresh,
        _add_target_options,
        _add_fetch_options,
        _add_load_time_options,
        _add_result_options,
    )

    backfill = add_command(
        "backfill",
        _backfill,
        _add_target_options,
        _add_fetch_options,
        _add_load_time_options,
        _add_result_options,
    )
    backfill.add_argument(
        "--landing", required=True, help="folder in which this backfill lands its pages"
    )
    backfill.add_argument(
        "--pages",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="default: all there are",
    )
    backfill.add_argument("--per-page", type=int, default=DEFAULT_PER_PAGE)
    backfill.add_argument(
        "--retry-failed",
        action="store_true",
        help="repeat requests that have only failed",
    )

    load = add_command(
        "load",
        _load,
        _add_target_options,
        _add_landing_options,
        _add_entity_options,
        _add_load_time_options,
        _add_result_options,
    )
    load.add_argument(
        "--on-fault",
        choices=[policy.value for policy in InvalidRecordPolicy],
        default=InvalidRecordPolicy.REJECT_PAGE.value,
    )

    add_command(
        "load-passed",
        _load_validated,
        _add_target_options,
        _add_landing_options,
        _add_load_time_options,
        _add_result_options,
    )

    insert = add_command("insert", _insert, _add_edit_options, _add_load_time_options)
    insert.add_argument(
        "file", help="file or folder of rows, with some or all of the table's columns"
    )
    insert.add_argument("--format", choices=list(ROW_FORMATS), default=PARQUET)

    update = add_command("update", _update, _add_edit_options, _add_condition_options)
    update.add_argument(
        "--set",
        nargs=2,
        action="append",
        required=True,
        metavar=("COLUMN", "EXPRESSION"),
    )

    add_command("delete", _delete, _add_edit_options, _add_condition_options)

    add_command(
        "sync", _sync, _add_target_options, _add_stream_options, _add_load_time_options
    )

    monitor = add_command(
        "monitor",
        _monitor,
        _add_target_options,
        _add_stream_options,
        _add_result_options,
    )
    monitor.add_argument("name", choices=list(_MONITORS))

    retain = add_command("retain", _apply_retention, _add_target_options)
    retain.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="keep runs completed from then",
    )

    add_command("compact", _compact, _add_target_options)

    sql = add_command(
        "sql", _run_sql, _add_target_options, _add_service_options, _add_result_options
    )
    sql.add_argument("statement")
    sql.add_argument("--account", help="the account of fetcher calls that name none")

    query = add_command("query", _run_query, _add_result_options)
    query_names = sorted(discover_queries())
    query.add_argument(
        "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
    )
    query.add_argument(
        "--data",
        required=True,
        help="a warehouse, or a folder of <table>.parquet exports",
    )
    query.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
    )
    return parser


def _add_target_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--database",
        default="runlake",
        help="database for their SQL names (default: runlake)",
    )


def _add_service_options(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--service",
        required=required,
        help="https:// base address, or path of a Parquet recording",
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=LiveService.timeout_seconds,
        help="seconds per request",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=LiveService.connections,
        help="requests at once",
    )


def _add_fetch_options(parser: ArgumentParser) -> None:
    _add_service_options(parser, required=True)
    parser.add_argument(
        "--accounts", required=True, help="text file with one account id per line"
    )
    _add_entity_options(parser)


def _add_entity_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--entity",
        action="append",
        choices=ENTITY_NAMES,
        help="may be repeated (default: all)",
    )


def _add_edit_options(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=ENTITY_NAMES)
    _add_target_options(parser)
    _add_result_options(parser)


def _add_condition_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--where",
        required=True,
        help="Spark SQL condition; rows for which it is null are left alone",
    )


def _add_landing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder in which the input files land"
    )
    parser.add_argument("--format", choices=[JSON_LINES, PARQUET], default=JSON_LINES)


def _add_stream_options(parser: ArgumentParser) -> None:
    _add_landing_options(parser)
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at an interval such as '1 minute'",
    )


def _add_load_time_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="load time (default: now, in UTC)",
    )


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
