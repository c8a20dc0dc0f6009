"""Tests for versioned tables and the warehouse."""

import random
import uuid
from collections import Counter
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from runlake.entities import ENTITIES, TASK_RUNS
from runlake.plans.reports.rollups import export_by_day
from runlake.plans.tables.edit import delete_rows, insert_all, update_rows
from runlake.plans.tables.queries import create_and_scan_tables
from runlake.sources.exports import Exports
from runlake.storage import files, versioned
from runlake.storage.versioned import ConcurrentWriteError, VersionedTable
from runlake.storage.warehouse import Warehouse
from tests.support.build import make_df
from tests.support.compare import collect_sorted_tuples
from tests.support.faults import stopped_before_publishing

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    """Create a table large enough that a few small upserts stay below the compaction threshold."""
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    table.replace(
        spark.range(30_000).select(
            F.col("id").alias("key"), F.xxhash64("id").alias("value")
        )
    )
    return table


@pytest.fixture
def named(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "named warehouse"), database=f"test_{uuid.uuid4().hex}"
    )
    warehouse.create_tables()
    return warehouse


def list_published_snapshots(tmp_path):
    return [
        marker.name.split("-", 1)[1]
        for marker in sorted((tmp_path / "table" / "_published").glob("0*"))
    ]


def test_small_upserts_match_dict_semantics_without_rewriting_snapshot(
    spark, table, tmp_path
):
    rng, expected = random.Random(1), dict(table.read().collect())
    for step in range(4):
        keys = rng.sample([None, *range(-4, 5)], 6)
        upserts, deletes = [(key, step) for key in keys[:4]], [
            (key,) for key in keys[4:]
        ]
        table.upsert(
            spark.createDataFrame(upserts, SCHEMA),
            spark.createDataFrame(deletes, "key bigint"),
        )
        expected = {
            key: value
            for key, value in (expected | dict(upserts)).items()
            if key not in keys[4:]
        }
    assert list_published_snapshots(tmp_path) == ["snapshot"] + ["changes"] * 4
    for df in (table.read(), spark.sql(table.as_sql())):
        assert df.count() == len(expected) and dict(df.collect()) == expected

    table.compact()
    assert dict(table.read().collect()) == expected
    assert len(table.superseded_folders()) == 5


def test_many_small_upserts_are_merged_without_rewriting_snapshot(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_MOST_CHANGE_SETS", 2)
    for step in range(4):
        table.upsert(
            spark.createDataFrame([(-1, step)], SCHEMA),
            spark.createDataFrame([(step,)], "key bigint"),
        )
    assert list_published_snapshots(tmp_path) == [
        "snapshot",
        *["changes"] * 3,
        "merged-changes",
        "changes",
    ]
    assert len(table.superseded_folders()) == 3
    for df in (table.read(), spark.sql(table.as_sql())):
        assert (
            collect_sorted_tuples(df.filter("key < 4")) == [(-1, 3)]
            and df.count() == 29_997
        )


def test_large_upsert_triggers_compaction(table, tmp_path):
    table.upsert(table.read().withColumn("key", F.col("key") + 15_000))
    assert list_published_snapshots(tmp_path) == ["snapshot", "changes", "snapshot"]
    assert table.read().count() == 45_000


def test_commits_and_reads_skip_directory_listing_unless_latest_pointer_is_corrupt(
    spark, table, tmp_path
):
    with mock.patch.object(
        files, "list_names", side_effect=AssertionError("listed a folder")
    ):
        table.upsert(spark.createDataFrame([(-1, 1)], SCHEMA))
        assert table.read().count() == 30_001
    (tmp_path / "table" / "_latest").write_text("000000001-snapshot 0000")
    assert table.read().count() == 30_001


def test_reads_have_snapshot_isolation(table):
    original_df = table.read()
    table.replace(original_df.filter("key < 10"))
    assert (original_df.count(), table.read().count()) == (30_000, 10)


def test_failed_writes_are_not_visible_and_do_not_block_later_writes(spark, table):
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn(
                "value", F.when(F.col("key") == 9, F.raise_error("lost")).otherwise(1)
            )
        )
    with stopped_before_publishing("table"):
        table.upsert(spark.createDataFrame([(-1, 1)], SCHEMA))
    table.upsert(spark.createDataFrame([(-2, 2)], SCHEMA))
    assert collect_sorted_tuples(table.read().filter("key < 0")) == [(-2, 2)]
    assert table.read().count() == 30_001


def test_stale_commit_raises_concurrent_write_error(spark, table):
    stale_write = table.stage_replace(table.read().filter("key < 10"))
    table.upsert(spark.createDataFrame([(-1, 1)], SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        stale_write.publish()
    assert table.read().count() == 30_001


def test_export_by_day_overwrites_all_partitions_and_keeps_null_dates(spark, tmp_path):
    first = [("a", date(2025, 1, 1)), ("b", None)]
    second = [("b", None), ("c", date(2025, 1, 2))]
    for rows in (first, second, second):
        assert (
            collect_sorted_tuples(
                export_by_day(
                    spark.createDataFrame(rows, "id string, day date"), str(tmp_path)
                )
            )
            == rows
        )
    assert list(tmp_path.glob("*/day=2025-01-02/*.parquet"))


def test_new_tables_are_empty_with_expected_schema(spark, named):
    for entity in ENTITIES:
        df = spark.table(f"{named.database}.{entity.name}")
        assert df.columns == entity.columns and df.isEmpty()
        assert [
            name for name, dtype in df.dtypes if dtype == "variant"
        ] == entity.json_columns


def test_json_columns_support_path_queries_and_round_trip_unchanged(spark, named):
    payloads = [
        '{"options":{"threads":4}}',
        '{ "z": 1.0, "options": {"threads": 8} }',
        "null",
        "{not json",
        "",
        None,
    ]
    payloads.append('{"options":{"threads":16}} and then junk')
    rows = [
        {"id": str(i), "task_parameters": payload} for i, payload in enumerate(payloads)
    ]
    insert_all(named, TASK_RUNS, make_df(spark, "task_runs", rows))
    threads_df = spark.sql(
        f"SELECT sum(task_parameters:options.threads::int) FROM {named.database}.task_runs"
    )
    assert collect_sorted_tuples(threads_df) == [(12,)]
    for stored_df in (
        named.read(TASK_RUNS),
        spark.table(f"{named.database}.task_runs_text"),
    ):
        assert collect_sorted_tuples(stored_df, "id", "task_parameters") == [
            tuple(row.values()) for row in rows
        ]


def test_catalog_tables_reflect_writes_and_can_be_reregistered_in_empty_catalog(
    spark, named
):
    insert_all(named, TASK_RUNS, make_df(spark, "task_runs", [{"id": "a"}]))
    update_rows(named, TASK_RUNS, F.lit(True), {"status": F.lit("FAILED")})
    statement = f"SELECT id, status FROM {named.database}.task_runs"
    assert collect_sorted_tuples(spark.newSession().sql(statement)) == [("a", "FAILED")]

    spark.sql(f"DROP DATABASE {named.database} CASCADE")
    new_session = spark.newSession()
    Warehouse(new_session, named.folder, named.database).create_tables()
    assert collect_sorted_tuples(new_session.sql(statement)) == [("a", "FAILED")]


def test_created_tables_are_readable_by_path_and_catalog_name(
    spark, awkward_dir, tmp_path
):
    row_count = create_and_scan_tables(
        spark, awkward_dir, folder=str(tmp_path), database="kept_for_later"
    ).count()
    assert spark.newSession().table("kept_for_later.task_runs").count() == row_count > 0
    assert Warehouse(spark, str(tmp_path)).read(TASK_RUNS).count() == row_count


def test_table_with_uncompacted_changes_streams_each_current_row_once(
    spark, named, sample_dir, monkeypatch
):
    monkeypatch.setattr(versioned, "_MOST_CHANGE_SHARE", 100)
    insert_all(named, TASK_RUNS, Exports(spark, sample_dir).table(TASK_RUNS))
    for message in ("first", "second"):
        update_rows(
            named, TASK_RUNS, F.col("status") != "SUCCESS", {"message": F.lit(message)}
        )
    delete_rows(named, TASK_RUNS, F.col("status") == "SKIPPED")
    writer = (
        Exports(spark, named.folder)
        .table_stream(TASK_RUNS)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        f"{named.folder}-rows", checkpointLocation=f"{named.folder}-progress"
    ).awaitTermination()
    assert collect_sorted_tuples(
        spark.read.parquet(f"{named.folder}-rows")
    ) == collect_sorted_tuples(named.read(TASK_RUNS))


def test_table_stays_in_catalog_after_deleting_all_rows(spark, named):
    insert_all(named, TASK_RUNS, make_df(spark, "task_runs", [{"id": "a"}]))
    delete_rows(named, TASK_RUNS, F.lit(True))
    assert (
        spark.table(f"{named.database}.task_runs").isEmpty()
        and named.read(TASK_RUNS).isEmpty()
    )


def test_sql_insert_cannot_bypass_key_constraints(spark, named):
    with pytest.raises(AnalysisException):
        spark.sql(f"INSERT INTO {named.database}.pipeline_runs (id) VALUES (NULL)")


@pytest.mark.parametrize("change_sets", [1, 3])
def test_bucketed_compaction_preserves_rows_with_null_and_duplicate_keys(
    spark, tmp_path, change_sets
):
    def make_key_value_df(keys, value):
        return spark.createDataFrame([(key, value) for key in keys], SCHEMA)

    base_df = make_key_value_df([1, 1, 2, 2, 3, 4, 5, None, None], 0)
    table = VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], bucketed=True, origin=base_df
    )
    changes = [([2, 6, 6, None], [3, 9]), ([3, 4, None], [2]), ([4], [5])]
    for value, (upsert_keys, delete_keys) in enumerate(changes[:change_sets], 1):
        table.stage_upsert(
            make_key_value_df(upsert_keys, value), make_key_value_df(delete_keys, value)
        ).publish()
    expected = Counter(table.read().collect())
    table.compact()
    assert (
        len(table.superseded_folders()) == change_sets
        and Counter(table.read().collect()) == expected
    )
