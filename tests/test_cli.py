"""End-to-end CLI tests, from an empty warehouse directory to report output."""

from datetime import datetime

import pytest

from runlake.cli import main
from runlake.entities import ENTITY_NAMES
from runlake.plans.ingest import queries as ingest
from runlake.plans.ingest.gated import skipped_refreshes_table
from runlake.plans.statements import get_sql_statement
from runlake.plans.tables.browse import build_overview
from runlake.storage.warehouse import Warehouse
from runlake.streaming import queries as streaming
from tests.support.build import page, reply, write_rows
from tests.support.compare import assert_matches_sql, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner for the test warehouse. It returns the result if given an ``output`` directory name."""

    def run_command(*args, output=None):
        warehouse_args = (
            ["--data"]
            if args[0] == "query"
            else ["--database", "cli_test", "--warehouse"]
        )
        output_args = ["--output", tmp_path / output] if output else []
        main(
            [
                str(arg)
                for arg in (
                    *args,
                    *warehouse_args,
                    tmp_path / "warehouse",
                    *output_args,
                )
            ]
        )
        return spark.read.parquet(str(tmp_path / output)) if output else None

    return run_command


def test_create_from_exports_then_load_sync_and_compact(
    spark, run, awkward_dir, tmp_path, capsys
):
    landing_args = (
        "--landing",
        f"{awkward_dir}/api_pages.parquet",
        "--format",
        "parquet",
    )
    run("create", "--exports", awkward_dir)
    report_df = run("load", *landing_args, "--loaded-at", "2025-03-09", output="report")
    assert_matches_sql(report_df, get_sql_statement(ingest.load_all), awkward_dir)

    failed_df = run(
        "query", "task_runs_by_status", "--set", "status", "FAILED", output="failed"
    )
    assert set(collect_sorted_tuples(failed_df, "status")) == {("FAILED",)}

    run("sync", *landing_args)
    run("compact")
    assert "operations/000000001-empty-snapshot" in capsys.readouterr().out
    tables = Warehouse(spark, str(tmp_path / "warehouse")).read_all()
    assert_matches_sql(
        build_overview(tables),
        get_sql_statement(streaming.incremental_sync),
        awkward_dir,
    )


def test_refresh_backfill_query_and_retention_with_recorded_service(run, tmp_path):
    def make_reply(n):
        day = f"2025-03-0{n}"
        return reply(n, [{"id": n, "createdAt": day, "completedAt": day}], page=n)

    write_rows(
        tmp_path / "recording.parquet",
        "service_replies",
        [*map(make_reply, (1, 2, 3)), reply(4, page=4)],
    )
    (tmp_path / "accounts.txt").write_text("acc\n\n")
    service_args = ("--service", tmp_path / "recording.parquet")
    fetch_args = (*service_args, "--accounts", tmp_path / "accounts.txt")

    assert ("pipeline_runs", "loaded") in collect_sorted_tuples(
        run("refresh", *fetch_args, output="a"), "entity", "outcome"
    )
    assert run("query", "response_status", output="statuses").count() == 3
    hourly_health_df = run(
        "monitor",
        "fetch-health",
        "--landing",
        tmp_path / "warehouse" / "landing",
        output="hours",
    )
    assert collect_sorted_tuples(hourly_health_df, "entity", "error_pages") == [
        ("operations", 1),
        ("pipeline_runs", 0),
        ("task_runs", 1),
    ]
    range_backfill_df = run(
        "backfill",
        *fetch_args,
        "--landing",
        tmp_path / "range",
        "--pages",
        1,
        2,
        output="b",
    )
    assert ("pipeline_runs", 1, 1) in collect_sorted_tuples(
        range_backfill_df, "entity", "inserted", "updated"
    )
    full_backfill_df = run(
        "backfill", *fetch_args, "--landing", tmp_path / "all", output="crawled"
    )
    incomplete_counts = collect_sorted_tuples(
        full_backfill_df, "entity", "incomplete_listings"
    )
    assert incomplete_counts == [
        ("operations", 1),
        ("pipeline_runs", 0),
        ("task_runs", 1),
    ]
    assert collect_sorted_tuples(
        run("refresh", *fetch_args, "--entity", "task_runs", output="one"), "entity"
    ) == [("task_runs",)]
    run("retain", "--since", datetime(2025, 3, 2))
    assert collect_sorted_tuples(
        run("query", "recent_runs", output="c"), "row_no", "id"
    ) == [(1, "3"), (2, "2")]
    statement = "SELECT count(*), (SELECT failed FROM get_pipeline_runs()) AS failed FROM cli_test.pipeline_runs"
    assert collect_sorted_tuples(
        run("sql", statement, *service_args, "--account", "acc", output="d")
    ) == [(2, False)]


def test_insert_update_and_delete_enforce_key_constraints(run, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "id,status,number_of_attempts\na,FAILED,1\nb,FAILED,2\nc,,3\n,FAILED,4\n"
    )
    failed_task_args = ("task_runs", "--where", "status = 'FAILED'")
    cases = [
        (
            ("insert", "task_runs", tmp_path / "rows.csv", "--format", "csv"),
            (3, 1, "1 null_id"),
        ),
        (
            ("update", *failed_task_args, "--set", "id", "'c'"),
            (0, 2, "Null or repeated ids, such as ['c']"),
        ),
        (
            (
                "update",
                *failed_task_args,
                "--set",
                "number_of_attempts",
                "number_of_attempts * 10",
            ),
            (2, 0, None),
        ),
        (
            (
                "delete",
                "task_runs",
                "--where",
                "status = 'FAILED' AND number_of_attempts > 10",
            ),
            (1, 0, None),
        ),
    ]
    for i, (args, expected_report) in enumerate(cases):
        assert collect_sorted_tuples(
            run(*args, output=f"report-{i}"), "affected", "refused", "reason"
        ) == [expected_report]
    stored_df = run(
        "sql", "SELECT id, number_of_attempts FROM cli_test.task_runs", output="stored"
    )
    assert collect_sorted_tuples(stored_df) == [("a", 10), ("c", 3)]


def test_gated_load_records_skipped_refreshes(spark, run, tmp_path):
    pages = [
        page(n, [{"id": n}], entity=name, refresh_id=n // 3)
        for n, name in enumerate(ENTITY_NAMES * 2)
    ]
    write_rows(
        tmp_path / "pages.parquet",
        "api_pages",
        [*pages[:5], page(9, [{}], refresh_id=1)],
    )
    report_df = run(
        "load-passed",
        "--landing",
        tmp_path / "pages.parquet",
        "--format",
        "parquet",
        output="report",
    )
    assert collect_sorted_tuples(report_df, "processed", "table_rows") == [(1, 1)] * 3
    assert collect_sorted_tuples(
        skipped_refreshes_table(Warehouse(spark, str(tmp_path / "warehouse"))).read()
    ) == [(1, 0, 1, 1)]
