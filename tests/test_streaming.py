"""Tests for the streaming jobs under out-of-order arrival, restarts, and mid-batch failures."""

import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from unittest import mock

import pytest

from runlake.entities import ENTITIES, PIPELINE_RUNS
from runlake.plans.defaults import LOAD_TIME
from runlake.plans.ingest import load
from runlake.plans.ingest.queries import project_runs
from runlake.plans.statements import get_sql_statement
from runlake.plans.tables.browse import build_overview
from runlake.sources.exports import Exports
from runlake.sources.landing import PARQUET, land_pages, stream_landed_pages
from runlake.sources.scans import stream_files
from runlake.storage import versioned
from runlake.storage.warehouse import Warehouse
from runlake.streaming import queries
from runlake.streaming.bursts import FailureBursts
from runlake.streaming.counters import FetchHealth, OperationThroughput
from runlake.streaming.job import LiveView
from runlake.streaming.runs import FailureAlerts, RunProgress, StuckRuns
from runlake.streaming.sync import IncrementalSync
from tests.support.build import (
    timestamp_at,
    make_df,
    page,
    read_export,
    settings,
    write_rows,
)
from tests.support.compare import assert_matches_sql, connect, collect_sorted_tuples
from tests.support.faults import stopped_before_publishing
from tests.support.layout import count_rows_per_file, count_rows_per_partition


class FileStreamSource:
    """A streaming source for one table, backed by a directory that receives one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / "feed"
        self.table = table
        self.files = 0

    def land(self, rows):
        self.files += 1
        write_rows(self.folder / f"{self.files}.parquet", self.table, rows)
        return self.stream()

    def stream(self):
        if self.table == "api_pages":
            return stream_landed_pages(self.spark, str(self.folder), PARQUET)
        (entity,) = (entity for entity in ENTITIES if entity.name == self.table)
        return stream_files(self.spark, str(self.folder), PARQUET, entity.schema)


@dataclass
class StreamTestCase:
    query: Callable
    source: str
    job: Callable
    result: Callable
    last_written: str


def sync_job(spark, folder, exports_dir):
    return IncrementalSync(
        Warehouse(spark, folder, origins=Exports(spark, exports_dir).tables()),
        loaded_at=LOAD_TIME,
    )


CASES = [
    StreamTestCase(
        queries.incremental_sync,
        "api_pages",
        sync_job,
        lambda job: build_overview(job.warehouse.read_all()),
        "operations",
    ),
    StreamTestCase(
        queries.stream_fetch_health, "api_pages", FetchHealth, LiveView.read, "view"
    ),
    StreamTestCase(
        queries.stream_stuck_runs, "api_pages", StuckRuns, LiveView.read, "view"
    ),
    StreamTestCase(
        queries.stream_run_progress, "api_pages", RunProgress, LiveView.read, "members"
    ),
    StreamTestCase(
        queries.stream_operation_throughput,
        "operations",
        OperationThroughput,
        LiveView.read,
        "view",
    ),
    StreamTestCase(
        queries.stream_failure_bursts, "task_runs", FailureBursts, LiveView.read, "view"
    ),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.query.__name__)
def test_result_is_unaffected_by_arrival_order_failures_and_replays(
    spark, tmp_path, awkward_dir, case
):
    rows = read_export(awkward_dir, case.source)
    source = FileStreamSource(spark, tmp_path, case.source)
    random.Random(2).shuffle(rows)

    def create_job():
        return case.job(
            spark,
            str(tmp_path / "job"),
            *([awkward_dir] if case.job is sync_job else []),
        )

    create_job().catch_up(source.land(rows[0::3]))
    with stopped_before_publishing(case.last_written):
        create_job().catch_up(source.land(rows[1::3]))

    job = create_job()
    original_apply = job.apply

    def apply_then_fail(batch_df):
        original_apply(batch_df)
        raise OSError("stopped before the batch was recorded")

    job.apply = apply_then_fail
    with pytest.raises(Exception, match="before the batch was recorded"):
        job.catch_up(source.stream())

    job = create_job()
    job.catch_up(source.land(rows[2::3]))
    assert_matches_sql(case.result(job), get_sql_statement(case.query), awkward_dir)


def test_sync_ignores_stale_and_duplicate_records_and_skips_processed_files(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "api_pages")
    newer_page = page(2, [{"id": "a", "message": "newer"}])
    IncrementalSync(warehouse, loaded_at=timestamp_at(10)).catch_up(
        source.land([newer_page])
    )
    IncrementalSync(warehouse, loaded_at=timestamp_at(20)).catch_up(
        source.land([page(1, [{"id": "a"}, {"id": "b"}]), newer_page])
    )
    published_paths = sorted(tmp_path.glob("warehouse/*/_published/*"))
    IncrementalSync(warehouse, loaded_at=timestamp_at(30)).catch_up(source.stream())
    assert sorted(tmp_path.glob("warehouse/*/_published/*")) == published_paths
    stored_rows = collect_sorted_tuples(
        warehouse.read(PIPELINE_RUNS), "id", "message", "loaded_at"
    )
    assert stored_rows == [
        ("a", "newer", timestamp_at(10)),
        ("b", None, timestamp_at(20)),
    ]


def test_follow_ingests_new_json_lines_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = IncrementalSync(warehouse).follow(
        stream_landed_pages(spark, str(landing_dir)), every="100 milliseconds"
    )
    try:
        land_pages(
            make_df(spark, "api_pages", [page(1, [{"id": "a"}])]), str(landing_dir)
        )
        deadline = time.monotonic() + 60
        while warehouse.read(PIPELINE_RUNS).isEmpty() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.read(PIPELINE_RUNS), "id") == [("a",)]


def test_late_failure_merges_adjacent_bursts(spark, tmp_path):
    def make_failures(*minutes):
        common_fields = {"status": "FAILED", "connection_id": "c", "pipeline_id": "p"}
        return [
            common_fields | {"id": str(minute), "completed_at": timestamp_at(minute)}
            for minute in minutes
        ]

    source = FileStreamSource(spark, tmp_path, "task_runs")
    job = FailureBursts(spark, str(tmp_path / "job"))
    job.catch_up(source.land(make_failures(0, 25, 50, 110, 135, 166)))
    job.catch_up(source.land(make_failures(80)))
    assert collect_sorted_tuples(job.read()) == [
        ("c", timestamp_at(0), timestamp_at(135), 6, 1),
        ("c", timestamp_at(166), timestamp_at(166), 1, 1),
    ]


def test_run_progress_handles_late_parent_run_and_reassigned_task_run(spark, tmp_path):
    def make_task_page(response_id, run_id):
        return page(
            response_id,
            [{"id": "t", "pipelineRunId": run_id, "status": "RUNNING"}],
            entity="task_runs",
        )

    source = FileStreamSource(spark, tmp_path, "api_pages")
    job = RunProgress(spark, str(tmp_path / "job"))
    steps = [
        (make_task_page(1, "a"), []),
        (page(2, [{"id": "a"}, {"id": "b"}]), [("a", 1), ("b", 0)]),
        (make_task_page(3, "b"), [("a", 0), ("b", 1)]),
    ]
    for input_page, expected in steps:
        job.catch_up(source.land([input_page]))
        assert collect_sorted_tuples(job.read(), "run_id", "unfinished") == expected


def test_alerts_are_recorded_exactly_once_and_never_retracted(spark, tmp_path):
    def make_run_pages(response_id, status, *run_ids):
        return [
            page(
                response_id,
                [
                    {"id": run_id, "runStatus": status, "message": str(response_id)}
                    for run_id in run_ids
                ],
            )
        ]

    stored_df = make_df(
        spark, "pipeline_runs", [{"id": "known", "run_status": "FAILED"}, {"id": "b"}]
    )
    source = FileStreamSource(spark, tmp_path, "api_pages")
    job = FailureAlerts(spark, str(tmp_path / "job"), lambda: stored_df)
    job.catch_up(source.land(make_run_pages(1, "FAILED", "a", "a", "known", None)))
    with stopped_before_publishing("view"):
        job.catch_up(source.land(make_run_pages(2, "FAILED", "a", "b")))
    job.catch_up(source.land(make_run_pages(3, "SUCCESS", "a", "c")))
    assert collect_sorted_tuples(job.read(), "run_id", "was_stored", "message") == [
        ("a", False, "1"),
        ("b", True, "2"),
    ]


def test_first_sync_batch_writes_buckets_of_bounded_size(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_BUCKET_BYTES", 100_000)
    pages = [
        page(
            response_id,
            [
                {"id": f"{response_id}-{pos}", "message": "m" * 1000}
                for pos in range(300)
            ],
        )
        for response_id in range(spark.sparkContext.defaultParallelism)
    ]
    IncrementalSync(warehouse).catch_up(
        FileStreamSource(spark, tmp_path, "api_pages").land(pages)
    )
    rows_per_bucket = count_rows_per_file(warehouse, PIPELINE_RUNS)
    assert sum(rows_per_bucket) == 300 * len(pages) and max(rows_per_bucket) < 150


def test_highly_compressed_file_is_parsed_and_cached_in_bounded_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(load, "_MOST_BODY_BYTES", 100_000, raising=False)
    num_pages = 100 * spark.sparkContext.defaultParallelism
    pages = [
        page(response_id, [{"id": str(response_id), "message": "m" * 2000}])
        for response_id in range(num_pages)
    ]
    with mock.patch.object(load, "cached", wraps=load.cached) as cache_spy:
        IncrementalSync(warehouse).catch_up(
            FileStreamSource(spark, tmp_path, "api_pages").land(pages)
        )
    rows_per_partition = count_rows_per_partition(cache_spy.call_args.args[0])
    assert (
        sum(rows_per_partition) == warehouse.read(PIPELINE_RUNS).count() == num_pages
        and max(rows_per_partition) < 50
    )


@pytest.mark.usefixtures("as_if_large")
def test_sync_upserts_into_working_copy_in_bucket_sized_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_BUCKET_BYTES", 100_000)
    messages_by_id = {str(i): "m" * 1000 for i in range(2000)}
    stored_df = make_df(
        spark,
        "pipeline_runs",
        [
            {"id": run_id, "message": message}
            for run_id, message in messages_by_id.items()
        ],
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "copy"), origins={PIPELINE_RUNS: stored_df}
    )
    pages = [page(1, [{"id": "7", "message": "changed"}, {"id": "new"}])]
    write_patcher = mock.patch.object(
        versioned.buckets, "write_bucketed", wraps=versioned.buckets.write_bucketed
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ), write_patcher as write_spy:
        IncrementalSync(warehouse).catch_up(
            FileStreamSource(spark, tmp_path, "api_pages").land(pages)
        )
        assert max(count_rows_per_partition(write_spy.call_args.args[0])) < 150
    assert dict(
        collect_sorted_tuples(warehouse.read(PIPELINE_RUNS), "id", "message")
    ) == messages_by_id | {"7": "changed", "new": None}
