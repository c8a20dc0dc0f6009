"""Tests that physical plans retain the properties that matter at scale."""

import contextlib
import io
import re

import pytest

from runlake.catalog import discover_queries
from runlake.entities import ENTITIES, OPERATIONS
from runlake.operators.records import extract_accepted_records
from runlake.plans.ingest.extract import raw_records
from runlake.plans.ingest.load import load_pages
from runlake.plans.tables import browse, edit
from runlake.sources.exports import Exports
from runlake.storage.warehouse import Warehouse
from tests.support.build import make_df, page, settings

QUERIES = discover_queries()
BATCH_REPORTS = [
    name
    for name, query in QUERIES.items()
    if re.search(r"\.(audit|reports)\.", query.__module__)
]


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_plan_nodes(plan, node_type):
    """Return the descriptions of all plan nodes of the given type."""
    return re.findall(
        rf"^\(\d+\) {node_type}\b.*?(?=\n\n)", plan, re.DOTALL | re.MULTILINE
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", [*BATCH_REPORTS, "fetch_pages", "fetch_custom_page", "sql_fetch_functions"]
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward_dir, name):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("task_runs_by_status", "EqualTo(status,SUCCESS)"),
        ("operations_for_run", "EqualTo(pipeline_run_id,"),
    ],
)
def test_lookups_push_down_filters_without_shuffle(spark, sample_dir, name, pushed):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert pushed in plan and not find_plan_nodes(plan, "Exchange")


def test_reports_prune_unused_columns(spark, sample_dir):
    for scan in find_plan_nodes(
        get_query_plan(QUERIES["peak_concurrency"](spark, sample_dir)), "Scan parquet"
    ):
        assert (
            "struct<id:string,account_id:string,completed_at:timestamp_ntz,started_at:timestamp_ntz>"
            in scan
        )


def test_pages_are_parsed_once_and_validated_without_shuffle(spark, sample_dir):
    records_df = extract_accepted_records(
        spark.read.parquet(f"{sample_dir}/api_pages.parquet"), ENTITIES
    )
    plan = get_query_plan(records_df.where("id IS NOT NULL"))
    assert plan.count("parseJson") == 1 and not find_plan_nodes(plan, "Exchange")


def test_slowest_operations_applies_partial_limit_before_shuffle(spark, sample_dir):
    limits = find_plan_nodes(
        get_query_plan(QUERIES["slowest_operations"](spark, sample_dir)),
        "WindowGroupLimit",
    )
    assert any("Partial" in limit for limit in limits)


@pytest.mark.usefixtures("as_if_large")
def test_global_row_numbering_shuffles_full_rows_once(spark, awkward_dir):
    exchanges = find_plan_nodes(
        get_query_plan(QUERIES["recent_runs"](spark, awkward_dir)), "Exchange"
    )
    assert sum("message" in exchange for exchange in exchanges) == 1


def test_small_load_does_not_rewrite_or_shuffle_table(spark, sample_dir):
    warehouse = Exports(spark, sample_dir).working_copy(OPERATIONS)
    pages_df = make_df(
        spark, "api_pages", [page(1, [{"id": "new"}], entity="operations")]
    )
    load_pages(warehouse, pages_df, [OPERATIONS])
    superseded = warehouse.table(OPERATIONS).versions.superseded_folders()
    load_pages(warehouse, pages_df, [OPERATIONS])
    assert warehouse.table(OPERATIONS).versions.superseded_folders() == superseded
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        plan = get_query_plan(
            browse.operations_for_run(warehouse.read(OPERATIONS), "run")
        )
    assert "EqualTo(pipeline_run_id,run)" in plan and not find_plan_nodes(
        plan, "Exchange"
    )


@pytest.mark.usefixtures("as_if_large")
def test_merge_on_read_does_not_shuffle_snapshot_when_changes_are_too_large_to_broadcast(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), database="plan_test")
    edit.insert_all(warehouse, OPERATIONS, Exports(spark, sample_dir).table(OPERATIONS))
    load_pages(
        warehouse,
        make_df(spark, "api_pages", [page(1, [{"id": "new"}], entity="operations")]),
        [OPERATIONS],
    )
    for df in (warehouse.read(OPERATIONS), spark.table("plan_test.operations")):
        plan = get_query_plan(df)
        (exchange,) = find_plan_nodes(plan, "Exchange")
        assert "Bucketed: true" in plan and "Input [1]: [id" in exchange


def test_raw_records_compares_bodies_only_for_duplicate_pages(spark, sample_dir):
    plan = get_query_plan(
        raw_records(spark.read.parquet(f"{sample_dir}/api_pages.parquet"))
    )
    assert len(find_plan_nodes(plan, "Exchange")) == 1 and re.search(
        r"Exchange \(\d+\)[^:]*?LeftSemi", plan
    )
