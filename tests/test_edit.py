"""Tests for table inserts, upserts, updates, deletes and listing queries."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runlake.entities import OPERATIONS, PIPELINE_RUNS, TASK_RUNS
from runlake.functions.times import utc_now
from runlake.operators.keys import KeyViolationError
from runlake.plans.statements import get_sql_statement
from runlake.plans.tables import edit, queries
from tests.support.build import timestamp_at, make_df
from tests.support.compare import connect, collect_sorted_tuples
from tests.support.faults import stopped_before_publishing

STORED_RUNS = [("a", "x"), ("b", None)]


@pytest.fixture
def stocked(spark, warehouse):
    rows = [{"id": "a", "message": "x", "completed_at": timestamp_at(0)}, {"id": "b"}]
    edit.insert_all(warehouse, PIPELINE_RUNS, make_df(spark, "pipeline_runs", rows))
    return warehouse


def make_runs_df(spark, *rows):
    return spark.createDataFrame(rows, "id string, message string")


def read_runs(warehouse):
    return collect_sorted_tuples(warehouse.read(PIPELINE_RUNS), "id", "message")


def test_loaded_at_defaults_to_now_only_when_column_is_missing(spark, stocked):
    before = utc_now()
    edit.insert_all(stocked, PIPELINE_RUNS, make_runs_df(spark, ("c", None)))
    loaded_at_by_id = dict(
        collect_sorted_tuples(stocked.read(PIPELINE_RUNS), "id", "loaded_at")
    )
    assert loaded_at_by_id["a"] is None and before <= loaded_at_by_id["c"] <= utc_now()


@pytest.mark.parametrize("second_id", [None, "a", "c"])
def test_insert_all_rejects_batch_with_null_existing_or_duplicate_id(
    spark, stocked, second_id
):
    with pytest.raises(KeyViolationError):
        edit.insert_all(
            stocked, PIPELINE_RUNS, make_runs_df(spark, ("c", None), (second_id, None))
        )
    assert read_runs(stocked) == STORED_RUNS


def test_unknown_columns_are_rejected(spark, stocked):
    with pytest.raises(ValueError, match="mesage"):
        edit.insert_all(
            stocked, PIPELINE_RUNS, make_runs_df(spark, ("c", "x")).toDF("id", "mesage")
        )
    with pytest.raises(ValueError, match="mesage"):
        edit.update_rows(stocked, PIPELINE_RUNS, F.lit(True), {"mesage": F.lit("x")})


def test_insert_rows_quarantines_rejected_rows_and_inserts_nothing_on_rerun(
    spark, stocked
):
    runs_df = make_runs_df(
        spark, ("a", "y"), ("c", None), ("c", None), ("d", ""), ("d", None), (None, "z")
    )
    edit.insert_rows(stocked, PIPELINE_RUNS, runs_df, loaded_at=timestamp_at(0))
    assert collect_sorted_tuples(
        edit.rejected_rows_table(stocked, PIPELINE_RUNS).read(),
        "id",
        "message",
        "reason",
    ) == [
        (None, "z", "null_id"),
        ("a", "y", "already_stored"),
        ("d", None, "conflicting_rows"),
        ("d", "", "conflicting_rows"),
    ]
    edit.insert_rows(stocked, PIPELINE_RUNS, runs_df, loaded_at=timestamp_at(1))
    assert read_runs(stocked) == [*STORED_RUNS, ("c", None)]
    assert edit.rejected_rows_table(stocked, PIPELINE_RUNS).read().count() == 5


def test_merge_upserts_rows_and_quarantines_null_ids(spark, stocked):
    runs_df = make_runs_df(spark, ("a", None), ("c", "2"), ("c", "1"), (None, "z"))
    edit.merge_rows(stocked, PIPELINE_RUNS, runs_df, prefer=["message"])
    assert read_runs(stocked) == [("a", None), ("b", None), ("c", "2")]
    assert collect_sorted_tuples(
        edit.rejected_rows_table(stocked, PIPELINE_RUNS).read(), "message", "reason"
    ) == [("z", "null_id")]


def test_update_uses_original_values_and_skips_rows_with_null_condition(stocked):
    assignments = {"message": F.col("id"), "id": F.col("message")}
    edit.update_rows(stocked, PIPELINE_RUNS, F.col("message") != "", assignments)
    assert read_runs(stocked) == [("b", None), ("x", "a")]


def test_update_can_swap_ids(stocked):
    edit.update_rows(
        stocked, PIPELINE_RUNS, F.lit(True), {"id": F.translate("id", "ab", "ba")}
    )
    assert read_runs(stocked) == [("a", None), ("b", "x")]


@pytest.mark.parametrize("new_id", [None, "b"])
def test_update_rejects_primary_key_violation(stocked, new_id):
    with pytest.raises(KeyViolationError):
        edit.update_rows(
            stocked, PIPELINE_RUNS, F.col("id") == "a", {"id": F.lit(new_id)}
        )
    assert read_runs(stocked) == STORED_RUNS


def test_interrupted_update_leaves_table_unchanged(stocked):
    with stopped_before_publishing("pipeline_runs"):
        edit.update_rows(stocked, PIPELINE_RUNS, F.lit(True), {"message": F.lit("new")})
    assert read_runs(stocked) == STORED_RUNS


def test_delete_keeps_rows_whose_condition_is_null(stocked):
    edit.delete_rows(stocked, PIPELINE_RUNS, F.col("message") != "")
    assert read_runs(stocked) == [("b", None)]


@pytest.mark.parametrize("stop_at", ["operations", "task_runs", "pipeline_runs"])
def test_retention_rerun_after_interruption_deletes_children_of_expired_runs(
    spark, stocked, stop_at
):
    child_rows = [
        {"id": f"of-{run_id}", "pipeline_run_id": run_id}
        for run_id in ("a", "b", "unknown", None)
    ]
    for entity in (TASK_RUNS, OPERATIONS):
        edit.insert_all(stocked, entity, make_df(spark, entity.name, child_rows))
    with stopped_before_publishing(stop_at):
        edit.apply_retention(stocked, timestamp_at(1))
    edit.apply_retention(stocked, timestamp_at(1))
    retained_ids = [("of-None",), ("of-b",), ("of-unknown",)]
    assert [collect_sorted_tuples(df, "id") for df in stocked.read_all().values()] == [
        [("b",)],
        retained_ids,
        retained_ids,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_recent_runs_are_sorted_across_partitions(spark, awkward_dir):
    recent_df = queries.recent_runs(spark, awkward_dir)
    assert recent_df.rdd.getNumPartitions() > 10
    assert (
        list(map(tuple, recent_df.collect()))
        == connect(awkward_dir).sql(get_sql_statement(queries.recent_runs)).fetchall()
    )
    assert recent_df.select("id").limit(25).collect() == [
        (row.id,) for row in recent_df.take(25)
    ]


def test_retention_writes_no_files_when_no_rows_expire(stocked):
    paths_before = sorted(Path(stocked.folder).rglob("*"))
    edit.apply_retention(stocked, timestamp_at(-(10**6)))
    assert sorted(Path(stocked.folder).rglob("*")) == paths_before
