"""Browse and edit queries over a directory of exports. Edits are applied to a working copy of the tables."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.entities import ENTITIES, OPERATIONS, PIPELINE_RUNS, SUCCESS, TASK_RUNS
from runlake.operators.keys import union_all
from runlake.plans.defaults import ABANDONED_BEFORE, LOAD_TIME, RETAIN_FROM, RUN_ID
from runlake.plans.tables import browse, commands, edit
from runlake.session import new_scratch_path, run_concurrently
from runlake.sources.exports import Exports
from runlake.storage.warehouse import Warehouse


def create_and_scan_tables(
    spark: SparkSession, data_dir: str, *, folder: str = "", database: str = ""
) -> DataFrame:
    """Create the three catalog tables, load the exported rows, and read the task runs back through the catalog.

    Pass ``folder`` and ``database`` to access the tables later. Both default to generated unique names.
    """
    folder = folder or new_scratch_path(spark, "warehouse")
    database = database or f"runlake_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, folder, database)
    warehouse.create_tables()
    tables = Exports(spark, data_dir).tables(spread=True)
    list(
        run_concurrently(
            spark,
            lambda entity: edit.insert_all(warehouse, entity, tables[entity]),
            ENTITIES,
        )
    )
    warehouse.create_tables()
    return spark.table(f"{warehouse.database}.task_runs_text")


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored runs, newest first."""
    return browse.recent_runs(Exports(spark, data_dir).table(PIPELINE_RUNS))


def task_runs_by_status(
    spark: SparkSession, data_dir: str, *, status: str = SUCCESS
) -> DataFrame:
    """Return the stored task runs whose status equals ``status``."""
    return browse.task_runs_by_status(Exports(spark, data_dir).table(TASK_RUNS), status)


def operations_for_run(
    spark: SparkSession, data_dir: str, *, run_id: str = RUN_ID
) -> DataFrame:
    """Return the stored operations for the given run."""
    return browse.operations_for_run(Exports(spark, data_dir).table(OPERATIONS), run_id)


def variant_path(
    spark: SparkSession, data_dir: str, *, path: str = "$.options.threads"
) -> DataFrame:
    """Extract the task parameter at the given JSON path from every stored task run."""
    return browse.extract_json_path(
        Exports(spark, data_dir).table(TASK_RUNS), "task_parameters", path
    )


def insert_rows(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Insert the manually imported runs that satisfy the primary key, and return the updated table."""
    exports = Exports(spark, data_dir)
    warehouse = exports.working_copy(PIPELINE_RUNS)
    edit.insert_rows(
        warehouse, PIPELINE_RUNS, exports.run_imports(), loaded_at=loaded_at
    )
    return warehouse.read(PIPELINE_RUNS)


def merge_upsert(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the manually imported runs, and return the updated table."""
    exports = Exports(spark, data_dir)
    warehouse = exports.working_copy(PIPELINE_RUNS)
    edit.merge_rows(
        warehouse,
        PIPELINE_RUNS,
        exports.run_imports(),
        prefer=["updated_at"],
        loaded_at=loaded_at,
    )
    return warehouse.read(PIPELINE_RUNS)


def update_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    untouched_since: datetime = ABANDONED_BEFORE,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Cancel abandoned task runs, and return the updated table."""
    warehouse = Exports(spark, data_dir).working_copy(TASK_RUNS)
    edit.close_abandoned_task_runs(warehouse, untouched_since, now)
    return warehouse.read(TASK_RUNS)


def delete_rows(
    spark: SparkSession, data_dir: str, *, retain_from: datetime = RETAIN_FROM
) -> DataFrame:
    """Delete expired runs with their task runs and operations, and return the remaining rows of all three tables."""
    warehouse = Exports(spark, data_dir).working_copy()
    edit.apply_retention(warehouse, retain_from)
    return union_all(
        df.select(
            F.lit(entity.name).alias("entity"),
            "id",
            F.col("id" if entity is PIPELINE_RUNS else "pipeline_run_id").alias(
                "pipeline_run_id"
            ),
            "completed_at",
            "loaded_at",
        )
        for entity, df in warehouse.read_all().items()
    )


def edit_by_command(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Apply five edits using the CLI's edit commands, and return an overview of the three tables.

    The edits insert the manually imported runs, flag missing commits, set the id of successful operations to their
    run id (normally rejected as a key violation), swap reversed timestamps, and delete skipped task runs.
    """
    exports = Exports(spark, data_dir)
    warehouse = exports.working_copy()
    swap_assignments = {"started_at": "completed_at", "completed_at": "started_at"}
    commands.insert_file(
        warehouse, PIPELINE_RUNS, exports.location("run_imports"), loaded_at=loaded_at
    )
    commands.update_where(
        warehouse,
        PIPELINE_RUNS,
        "`commit` IS NULL",
        {"message": "'No commit recorded'"},
    )
    commands.update_where(
        warehouse, OPERATIONS, "operation_status = 'SUCCESS'", {"id": "pipeline_run_id"}
    )
    commands.update_where(
        warehouse, OPERATIONS, "completed_at < started_at", swap_assignments
    )
    commands.delete_where(warehouse, TASK_RUNS, "status = 'SKIPPED'")
    return browse.build_overview(warehouse.read_all())
