"""Tests for fetching from the live and recorded services, and for the ingestion jobs that use them."""

import json
from unittest import mock

import pytest
from pyspark.sql import functions as F

from runlake.entities import ENTITIES, PIPELINE_RUNS, TASK_RUNS
from runlake.plans.ingest import queries, sweep
from runlake.plans.ingest.load import load_pages
from runlake.plans.ingest.refresh import backfill, refresh
from runlake.sources.landing import land_pages, read_landed_pages, stream_landed_pages
from runlake.sources.live import token_from_environment
from runlake.sources.pages import open_service
from runlake.sources.recorded import RecordedService
from runlake.sources.service import (
    fetch,
    build_page_requests,
    register_sql_fetchers,
    check_connection,
)
from runlake.streaming.sync import IncrementalSync
from tests.support.build import (
    START_TIME,
    make_df,
    page,
    read_export,
    reply,
    write_exports,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.fake_https import (
    LISTED_RECORD_COUNT,
    TOKEN_PREFIX,
    make_fake_service,
    read_logged_requests,
)


@pytest.fixture
def log(tmp_path):
    return tmp_path / "requests.log"


def accounts(spark, *account_ids):
    return spark.createDataFrame(
        [(account_id,) for account_id in account_ids], "account_id string"
    )


def test_requests_include_pagination_token_and_timeout(spark, log):
    requests_df = build_page_requests(
        accounts(spark, "a", "a"), [TASK_RUNS], first_page=2, last_page=4, per_page=2
    )
    pages_df = fetch(make_fake_service(log, timeout_seconds=5), requests_df)
    bodies = {row.page: json.loads(row.body) for row in pages_df.collect()}
    assert bodies[4] == {"results": [{"id": "a-6", "message": "é"}]}
    sent = read_logged_requests(log)
    assert sorted(request["target"] for request in sent) == [
        f"/v1/task_runs?page={n}&per_page=2" for n in (2, 3, 4)
    ]
    assert {
        (r["method"], r["Host"], r["Authorization"], r["Content-Type"], r["timeout"])
        for r in sent
    } == {
        (
            "GET",
            "service.example.invalid",
            f"Bearer {TOKEN_PREFIX}a",
            "application/json",
            5,
        )
    }


def test_failures_return_error_bodies_without_leaking_tokens_or_blocking_other_pages(
    spark, log
):
    causes = {"a": None, "hangs-up": None, "denied": "http", "html": "not_json"}
    causes |= dict.fromkeys(
        ["silent", "refused", "tokenless", "bad-token"], "transport"
    )
    pages_df = fetch(
        make_fake_service(log), build_page_requests(accounts(spark, *causes))
    )
    rows = pages_df.collect()
    assert sorted((row.account_id, row.cause) for row in rows) == sorted(
        [*causes.items()] * 3
    )
    for row in rows:
        if row.cause:
            assert json.loads(row.body) == {
                "error": mock.ANY,
                "error_code": "API_ERROR",
                row.entity: [],
            }
    assert TOKEN_PREFIX not in repr(rows)


def test_decompresses_responses_and_follows_only_same_origin_redirects(spark, log):
    causes = {"zipped": None, "moved": None}
    causes |= dict.fromkeys(
        ["moved-away", "moved-to-http", "moved-in-circles"], "transport"
    )
    pages = fetch(
        make_fake_service(log),
        build_page_requests(accounts(spark, *causes), [TASK_RUNS]),
    ).collect()
    assert {row.account_id: row.cause for row in pages} == causes
    assert all(
        len(json.loads(row.body)["results"]) == LISTED_RECORD_COUNT
        for row in pages
        if not row.cause
    )
    redirect_auth = {
        sent["Authorization"]
        for sent in read_logged_requests(log)
        if sent["target"].startswith("/v2/")
    }
    assert redirect_auth == {f"Bearer {TOKEN_PREFIX}moved"}


@pytest.mark.parametrize(
    ("account", "status", "expected_pauses"),
    [("busy", 200, [7, 2]), ("down", 503, [7, 2, 4])],
)
def test_retries_respect_retry_after_delay(log, account, status, expected_pauses):
    pauses = []
    service = make_fake_service(log, pause=pauses.append)
    assert service._send(service._open(), account, "task_runs", 1, 100)[0] == status
    assert pauses == expected_pauses


@pytest.mark.parametrize("exempt", ["other.invalid", ".example.invalid"])
def test_requests_use_https_proxy_unless_host_matches_no_proxy(
    log, monkeypatch, exempt
):
    # The proxy host and credentials are dummy values.
    monkeypatch.setenv("https_proxy", "http://user:p%40ss@proxy.invalid:3128")
    monkeypatch.setenv("no_proxy", exempt)
    service = make_fake_service(log)
    assert service._send(service._open(), "a", "task_runs", 1, 100)[0] == 200
    (sent,) = read_logged_requests(log)
    tunnel = [
        "service.example.invalid",
        443,
        {"Proxy-Authorization": "Basic dXNlcjpwQHNz"},
    ]
    expected = (
        ("proxy.invalid:3128", tunnel)
        if exempt == "other.invalid"
        else ("service.example.invalid", None)
    )
    assert (
        sent["connected_to"],
        sent.get("tunnel"),
    ) == expected and "Proxy-Authorization" not in sent


@pytest.mark.parametrize(
    "address", ["http://host/v1", "HTTP://host", "https:///v1", "https://user@host/v1"]
)
def test_live_service_rejects_insecure_or_invalid_urls(spark, address):
    with pytest.raises(ValueError):
        open_service(spark, address)


def test_token_is_read_from_per_account_env_var(monkeypatch):
    monkeypatch.setenv("RUNLAKE_TOKEN_ACC_1F", "made-up")
    assert (token_from_environment("acc-1f"), token_from_environment("acc-2")) == (
        "made-up",
        None,
    )


@pytest.mark.parametrize("is_live", [True, False])
def test_sql_fetchers_accept_default_named_and_lateral_arguments(spark, log, is_live):
    replies = [
        reply(
            reply_id,
            [{"id": f"a-{offset}"}],
            account_id="a",
            entity="task_runs",
            page=page_number,
            per_page=size,
        )
        for reply_id, (page_number, size, offset) in enumerate(
            [(1, 100, 0), (2, 3, 3), (3, 3, 6)]
        )
    ]
    service = (
        make_fake_service(log)
        if is_live
        else RecordedService(make_df(spark, "service_replies", replies))
    )
    register_sql_fetchers(spark, service)
    register_sql_fetchers(spark, service)

    def select_from(source):
        return collect_sorted_tuples(
            spark.sql(
                f"SELECT page, per_page, failed, body:results[0].id::string FROM {source}"
            )
        )

    assert select_from("get_task_runs('a')") == [(1, 100, False, "a-0")]
    assert select_from("get_task_runs('a', per_page => 3, page => 2)") == [
        (2, 3, False, "a-3")
    ]
    assert select_from("get_operations('denied')") == [(1, 100, True, None)]
    lateral_join = (
        "VALUES ('a', 1), ('a', 2) AS t(who, n), LATERAL get_task_runs(who, n + 1, 3)"
    )
    assert select_from(lateral_join) == [(2, 3, False, "a-3"), (3, 3, False, "a-6")]
    assert not is_live or len(read_logged_requests(log)) == 5


def test_default_account_allows_calling_fetchers_without_arguments(spark, log):
    denied_rows = check_connection(spark, make_fake_service(log), "denied").collect()
    assert {(row.ok, row.records) for row in denied_rows} == {
        (False, 0)
    } and TOKEN_PREFIX not in repr(denied_rows)
    success_df = check_connection(spark, make_fake_service(log), "o'brien")
    assert collect_sorted_tuples(success_df) == sorted(
        (e.name, "o'brien", True, None, LISTED_RECORD_COUNT, "o'brien-0")
        for e in ENTITIES
    )
    assert collect_sorted_tuples(
        spark.sql("SELECT body:results[0].id::string FROM get_operations('b')")
    ) == [("b-0",)]


def test_connection_test_uses_min_recorded_account_id(spark, tmp_path, empty_dir):
    replies = [
        reply(1, payload='{"results":[{"id":1e2},7]}'),
        reply(2, entity="task_runs", payload='{"error":"","results":[{}]}'),
        reply(3, account_id="other", entity="operations"),
    ]
    result_df = queries.connection_test(
        spark, write_exports(tmp_path, service_replies=replies)
    ).drop("error")
    expected = [
        ("operations", False, 0, None),
        ("pipeline_runs", True, 2, "100"),
        ("task_runs", False, 1, None),
    ]
    assert collect_sorted_tuples(result_df) == [
        (entity, "acc", *outcome) for entity, *outcome in expected
    ]
    assert queries.connection_test(spark, empty_dir).count() == 0


def test_refresh_loads_only_requested_entity(spark, warehouse, log):
    refresh(warehouse, make_fake_service(log), accounts(spark, "a"), [TASK_RUNS])
    assert [warehouse.table(entity).versions.exists() for entity in ENTITIES] == [
        False,
        True,
        False,
    ]
    assert [sent["target"] for sent in read_logged_requests(log)] == [
        "/v1/task_runs?page=1&per_page=100"
    ]


def test_refresh_streaming_and_batch_loads_deduplicate_consistently(spark, warehouse):
    replies = [
        reply(
            n,
            [{"id": record_id, "message": f"from {n:02d}"} for record_id in (n, n + 1)],
            account_id=f"acc-{n:02d}",
        )
        for n in range(20)
    ]
    service = RecordedService(make_df(spark, "service_replies", replies))
    expected = sorted((str(n), f"from {min(n, 19):02d}") for n in range(21))
    for load in (
        lambda: refresh(
            warehouse, service, service.recorded_requests(), [PIPELINE_RUNS]
        ),
        lambda: IncrementalSync(warehouse).catch_up(
            stream_landed_pages(spark, warehouse.landing)
        ),
        lambda: load_pages(warehouse, read_landed_pages(spark, warehouse.landing)),
    ):
        load()
        assert (
            collect_sorted_tuples(warehouse.read(PIPELINE_RUNS), "id", "message")
            == expected
        )


def test_refresh_sends_each_request_once(spark, warehouse, log):
    report_df = refresh(
        warehouse, make_fake_service(log), accounts(spark, "a", "denied")
    )
    expected = [("a", "loaded", LISTED_RECORD_COUNT, LISTED_RECORD_COUNT)] * 3 + [
        ("denied", "failed", 0, 0)
    ] * 3
    assert (
        collect_sorted_tuples(
            report_df, "account_id", "outcome", "processed", "new_ids"
        )
        == expected
    )
    assert [df.count() for df in warehouse.read_all().values()] == [
        LISTED_RECORD_COUNT
    ] * 3
    assert len(read_logged_requests(log)) == 6


def test_interrupted_backfill_resumes_without_refetching_landed_pages(
    spark, warehouse, log, tmp_path
):
    service = make_fake_service(log)
    landing_dir = str(tmp_path / "landing")
    requests_df = build_page_requests(
        accounts(spark, "a", "denied"), [PIPELINE_RUNS], last_page=6, per_page=2
    )
    fail_on_second_batch = mock.Mock(
        wraps=land_pages, side_effect=[mock.DEFAULT, OSError("stopped")]
    )
    with mock.patch.object(sweep, "land_pages", fail_on_second_batch), pytest.raises(
        OSError
    ):
        sweep.Crawler(service, landing_dir, pages_per_wave=4).land_missing(requests_df)
    assert 0 < len(read_logged_requests(log)) < 12

    result = backfill(warehouse, service, requests_df, landing_dir)
    assert len(read_logged_requests(log)) == 12
    assert warehouse.read(PIPELINE_RUNS).count() == LISTED_RECORD_COUNT
    assert (
        collect_sorted_tuples(
            result.failed_requests, "account_id", "cause", "status_code"
        )
        == [("denied", "http", 401)] * 6
    )


def test_interrupted_backfill_with_default_settings_loses_only_current_batch(
    spark, log, tmp_path
):
    def fetch_and_fail_on_page_100(pages_df, output_dir):
        pages_df = spark.createDataFrame(pages_df.toArrow(), pages_df.schema)
        if pages_df.filter("page = 100").count():
            raise OSError("stopped")
        land_pages(pages_df, output_dir)

    requests_df = build_page_requests(
        accounts(spark, "a"), [PIPELINE_RUNS], last_page=100_000
    )
    with mock.patch.object(
        sweep, "land_pages", fetch_and_fail_on_page_100
    ), pytest.raises(OSError):
        sweep.Crawler(make_fake_service(log), str(tmp_path / "landing")).land_missing(
            requests_df
        )
    landed_rows = (
        read_landed_pages(spark, str(tmp_path / "landing"))
        .orderBy("fetched_at", "response_id")
        .collect()
    )
    assert [row.page for row in landed_rows] == list(range(1, 97)) and len(
        read_logged_requests(log)
    ) == 128


def test_backfill_retries_failed_requests_only_when_enabled(spark, warehouse, tmp_path):
    unavailable = RecordedService(
        make_df(spark, "service_replies", [reply(1, status_code=503)])
    )
    recovered = RecordedService(
        make_df(spark, "service_replies", [reply(1, [{"id": "a"}])])
    )
    requests_df = unavailable.recorded_requests()
    landing_dir = str(tmp_path / "landing")
    for service, retry, failure_count in [
        (unavailable, False, 1),
        (recovered, False, 1),
        (recovered, True, 0),
    ]:
        assert (
            backfill(
                warehouse, service, requests_df, landing_dir, retry_failed=retry
            ).failed_requests.count()
            == failure_count
        )
    assert collect_sorted_tuples(warehouse.read(PIPELINE_RUNS), "id") == [("a",)]


def test_crawler_paginates_to_end_and_rerun_fetches_nothing(spark, log, tmp_path):
    landing_dir = str(tmp_path / "landing")
    listings_df = build_page_requests(accounts(spark, "a", "denied"), per_page=1)
    for _ in range(2):
        progress_df = sweep.Crawler(make_fake_service(log), landing_dir).land_listings(
            listings_df
        )
        assert len(read_logged_requests(log)) == 3 * (8 + 8)
    actual = set(
        collect_sorted_tuples(
            progress_df,
            "account_id",
            "records",
            "first_empty_page",
            "complete",
            "next_page",
        )
    )
    assert actual == {("a", 7, 8, True, None), ("denied", 0, None, False, 1)}


def test_only_empty_results_array_marks_end_of_pagination(spark, tmp_path):
    faults_by_account = {
        "outage": dict.fromkeys(range(5, 9), {"status_code": 503}),
        "blank": {2: {"payload": "{}"}},
        "endless": {13: {"status_code": 500}},
    }
    replies = [
        reply(
            n,
            [{"id": n}] if n < 13 else [],
            account_id=account_id,
            page=n,
            **faults_by_page.get(n, {}),
        )
        for account_id, faults_by_page in faults_by_account.items()
        for n in range(1, 14)
    ]
    service = RecordedService(make_df(spark, "service_replies", replies))
    progress_df = sweep.Crawler(service, str(tmp_path)).land_listings(
        service.recorded_requests()
    )
    assert collect_sorted_tuples(
        progress_df,
        "account_id",
        "records",
        "first_empty_page",
        "complete",
        "next_page",
    ) == [
        ("blank", 11, 13, False, 2),
        ("endless", 12, None, False, 13),
        ("outage", 8, 13, False, 5),
    ]
    assert (
        read_landed_pages(spark, str(tmp_path)).filter("status_code = 503").count()
        == 2 * 4
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("number_type", ["int", "bigint"])
def test_recorded_service_shuffles_only_requested_payloads(
    spark, tmp_path, number_type
):
    page_keys = [(account, number) for account in "abc" for number in (1, 2, 2, 3)]
    replies = [
        reply(n, account_id=account, page=number, payload=str(n))
        for n, (account, number) in enumerate(page_keys)
    ]
    recording_df = spark.read.parquet(
        f"{write_exports(tmp_path, service_replies=replies)}/service_replies.parquet"
    )
    guarded_payload = F.when(
        F.col("reply_id").isin(1, 2, 11), F.col("payload")
    ).otherwise(F.raise_error("not asked for"))
    requests = [
        (account, "pipeline_runs", number, 100)
        for account, number in [("a", 2), ("c", 3), ("b", 9)]
    ]
    schema = (
        f"account_id string, entity string, page {number_type}, per_page {number_type}"
    )
    responses_df = RecordedService(
        recording_df.withColumn("payload", guarded_payload)
    ).replies(spark.createDataFrame(requests, schema))
    assert collect_sorted_tuples(responses_df, "account_id", "page", "payload") == [
        ("a", 2, "2"),
        ("b", 9, None),
        ("c", 3, "11"),
    ]


def test_landed_pages_round_trip_as_json_lines(spark, tmp_path):
    bodies = ['{\n"results": ["é 😀"]}\r\n', "", None]
    rows = [
        page(n, body=body, fetched_at=START_TIME.replace(microsecond=n))
        for n, body in enumerate(bodies)
    ]
    pages_df = make_df(spark, "api_pages", rows)
    land_pages(pages_df, str(tmp_path))
    assert sum(file.read_bytes().count(b"\n") for file in tmp_path.rglob("*.json")) == 3
    assert collect_sorted_tuples(
        read_landed_pages(spark, str(tmp_path)), *pages_df.columns
    ) == collect_sorted_tuples(pages_df)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_recorded_service_returns_latest_response_per_request(spark, request, folder):
    folder = request.getfixturevalue(folder)
    replies = sorted(
        read_export(folder, "service_replies"), key=lambda row: row["reply_id"]
    )
    latest_responses = {
        (row["account_id"], row["entity"], row["page"], row["per_page"]): row
        for row in replies
    }
    expected_failures, expected_pages = [], []
    for request_key, response in latest_responses.items():
        cause = _get_failure_cause(response)
        content = None if cause else json.loads(response["payload"])
        results = content.get("results") if isinstance(content, dict) else None
        ids = (
            [_get_record_id(record) for record in results]
            if isinstance(results, list)
            else []
        )
        if cause:
            expected_failures.append(
                (*request_key, cause, response["status_code"], "API_ERROR")
            )
        if request_key[3] == 100:
            boundary_ids = (ids[0], ids[-1]) if ids else (None, None)
            expected_pages.append(
                (
                    *request_key[:3],
                    bool(cause),
                    len(ids),
                    *boundary_ids,
                    mock.ANY if cause else response["payload"],
                )
            )

    assert_same_rows(queries.fetch_pages(spark, folder).collect(), expected_pages)
    pages_by_key = {row[:3]: row for row in expected_pages}
    for entity, query in zip(
        ENTITIES,
        (queries.fetch_runs, queries.fetch_task_runs, queries.fetch_operations),
    ):
        first_page_keys = {
            (request_key[0], entity.name, 1) for request_key in latest_responses
        }
        expected = [
            pages_by_key.get(key, (*key, True, 0, None, None, mock.ANY))
            for key in first_page_keys
        ]
        assert_same_rows(query(spark, folder).collect(), expected)
    failed_rows = queries.fetch_error_body(spark, folder).collect()
    assert_same_rows([row[:-2] for row in failed_rows], expected_failures)
    for row in failed_rows:
        assert row.error and json.loads(row.body) == {
            "error": row.error,
            "error_code": "API_ERROR",
            row.entity: [],
        }


def _get_failure_cause(response):
    if response["status_code"] is None:
        return "transport"
    if 400 <= response["status_code"] <= 599:
        return "http"
    try:
        json.loads(response["payload"])
    except (TypeError, ValueError):
        return "not_json"
    return None


def _get_record_id(record):
    return (
        str(record["id"])
        if isinstance(record, dict) and record.get("id") is not None
        else None
    )
