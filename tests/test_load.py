"""Tests for load semantics, including table state after rejected pages and interrupted loads."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runlake.entities import ENTITIES, OPERATIONS, PIPELINE_RUNS
from runlake.functions.times import utc_now
from runlake.plans.ingest.load import (
    InvalidRecordPolicy,
    PageCounts,
    InvalidPagesError,
    load_pages,
    build_load_report,
    rejected_pages,
    rejected_records,
)
from runlake.storage import versioned
from runlake.storage.warehouse import Warehouse
from tests.support.build import timestamp_at, make_df, page
from tests.support.compare import collect_sorted_tuples
from tests.support.faults import stopped_before_publishing
from tests.support.layout import count_rows_per_file

FAILURE_BODY = '{"error":"HTTP 503","error_code":"API_ERROR","pipeline_runs":[]}'


def load(warehouse, pages, entities=(PIPELINE_RUNS,), **options):
    return load_pages(
        warehouse, make_df(warehouse.spark, "api_pages", pages), entities, **options
    )


def read_runs(warehouse, *columns):
    return collect_sorted_tuples(warehouse.read(PIPELINE_RUNS), "id", *columns)


def test_upsert_replaces_entire_row_even_with_older_record(warehouse):
    initial_records = [
        {"id": "a", "message": "first", "updatedAt": "2025-03-02"},
        {"id": "b", "message": "kept"},
    ]
    load(warehouse, [page(9, initial_records)], loaded_at=timestamp_at(10))
    results = load(
        warehouse,
        [page(1, [{"id": "a", "updatedAt": "2025-03-01"}, {"id": 12}])],
        loaded_at=timestamp_at(20),
    )
    assert read_runs(warehouse, "message", "updated_at", "loaded_at") == [
        ("12", None, None, timestamp_at(20)),
        ("a", None, timestamp_at(0), timestamp_at(20)),
        ("b", "kept", None, timestamp_at(10)),
    ]
    message = (
        "Successfully processed 2 pipeline runs (inserted new or updated existing)"
    )
    assert collect_sorted_tuples(build_load_report(results)) == [
        ("pipeline_runs", 1, 0, 0, 2, 1, 1, 3, message)
    ]


def test_reload_updates_only_loaded_at_which_defaults_to_now(warehouse):
    pages = [
        page(1, [{"id": "a", "message": "early"}, {"id": "a", "message": "late"}])
    ] * 2
    load(warehouse, pages, loaded_at=timestamp_at(0))
    before = utc_now()
    (result,) = load(warehouse, pages)
    ((_, message, loaded_at),) = read_runs(warehouse, "message", "loaded_at")
    assert message == "late" and before <= loaded_at <= utc_now()
    assert result.counts == PageCounts(pages=1, processed=2)


def test_empty_and_error_pages_are_counted_but_load_no_rows(warehouse):
    (result,) = load(warehouse, [page(1), page(2, body=FAILURE_BODY)])
    assert result.counts == PageCounts(pages=2, error_pages=1)
    assert (
        result.message
        == "Successfully processed 0 pipeline runs (inserted new or updated existing)"
    )
    assert read_runs(warehouse) == []


def test_invalid_page_is_quarantined_in_full_exactly_once(warehouse):
    invalid_page = page(
        2, [{"id": "a", "message": "lost"}, {"id": "b", "startedAt": ""}, {}]
    )
    for _ in range(2):
        load(warehouse, [page(1, [{"id": "a"}]), invalid_page, invalid_page])
    assert read_runs(warehouse, "message") == [("a", None)]
    assert collect_sorted_tuples(
        rejected_pages(warehouse).read(), "response_id", "body", "reason"
    ) == [
        (
            2,
            invalid_page["body"],
            "record 1: bad_value in started_at; record 2: null_id in id",
        )
    ]


def test_salvage_policy_nulls_invalid_values_and_quarantines_only_records_without_id(
    warehouse,
):
    records = [
        {"id": "a", "rowsAffected": 1},
        {"message": "x"},
        {"id": "a", "rowsAffected": "n/a"},
        None,
    ]
    (result,) = load(
        warehouse,
        [page(1, records, entity="operations")] * 2,
        [OPERATIONS],
        on_fault=InvalidRecordPolicy.SALVAGE,
    )
    stored_df = warehouse.table(OPERATIONS).read(provenance=True)
    assert collect_sorted_tuples(stored_df, "id", "rows_affected", "bad_values") == [
        ("a", None, 1)
    ]
    assert result.counts == PageCounts(pages=1, processed=2)
    assert collect_sorted_tuples(
        rejected_records(warehouse).read(), "response_id", "pos", "record"
    ) == [
        (1, 1, '{"message":"x"}'),
        (1, 3, "null"),
    ]


@pytest.mark.parametrize(
    "unsound",
    [page(2, [{}], entity="operations"), page(2, body=None, entity="operations")],
)
def test_fail_policy_leaves_tables_unchanged_on_invalid_page(warehouse, unsound):
    with pytest.raises(InvalidPagesError):
        load(
            warehouse,
            [page(1, [{"id": "a"}]), unsound],
            ENTITIES,
            on_fault=InvalidRecordPolicy.FAIL,
        )
    assert read_runs(warehouse) == []


def test_interrupted_load_keeps_committed_tables_and_completes_on_rerun(warehouse):
    pages = [
        page(response_id, [{"id": "a"}], entity=entity.name)
        for response_id, entity in enumerate(ENTITIES)
    ]
    warehouse.create_tables()
    with stopped_before_publishing("task_runs"):
        load(warehouse, pages, ENTITIES)
    assert [df.count() for df in warehouse.read_all().values()] == [1, 0, 0]
    load(warehouse, pages, ENTITIES)
    assert [df.count() for df in warehouse.read_all().values()] == [1, 1, 1]


_RECORDS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {"id": st.sampled_from([*"aaAbbcc", None])},
        optional={"message": st.text(max_size=3)},
    ),
    max_size=4,
)
_PAGES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 1), st.integers(1, 2), _RECORDS_STRATEGY),
    min_size=1,
    max_size=5,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(_PAGES_STRATEGY, min_size=2, max_size=3))
def test_load_sequence_matches_in_memory_reference(spark, tmp_path_factory, loads):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loads")))
    expected = {}
    for pages in loads:
        responses = [
            (timestamp_at(minute), page_num, rid, records)
            for rid, (minute, page_num, records) in enumerate(pages)
        ]
        load(
            warehouse,
            [
                page(rid, records, fetched_at=fetched_at, page=page_num)
                for fetched_at, page_num, rid, records in responses
            ],
        )
        for *_, records in sorted(responses):
            if all(record["id"] for record in records):
                expected |= {record["id"]: record.get("message") for record in records}
    assert read_runs(warehouse, "message") == sorted(expected.items())


def test_small_load_into_large_working_copy_bounds_bucket_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_BUCKET_BYTES", 100_000)
    num_rows = 300 * spark.sparkContext.defaultParallelism
    stored_df = make_df(
        spark,
        "pipeline_runs",
        [{"id": str(i), "message": "m" * 1000} for i in range(num_rows)],
    )
    warehouse = Warehouse(spark, str(tmp_path), origins={PIPELINE_RUNS: stored_df})
    load(warehouse, [page(1, [{"id": "0"}, {"id": "new"}])])
    bucket_row_counts = count_rows_per_file(warehouse, PIPELINE_RUNS)
    assert sum(bucket_row_counts) == num_rows + 1 and max(bucket_row_counts) < 150
