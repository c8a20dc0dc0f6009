"""Reports on the nested JSON parameters of task runs, which have no fixed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.entities import TASK_RUNS
from runlake.functions.documents import (
    is_valid,
    json_leaves,
    json_text,
    parse_document,
    value_at,
)
from runlake.functions.measures import all_not_null
from runlake.operators.ordered import in_order, last_non_null
from runlake.operators.records import explode_with_position


def parameter_inventory(task_runs: DataFrame) -> DataFrame:
    """Count every JSON leaf path and type in the two parameter columns, at any depth, per integration.

    Parameters repeat across runs, so each distinct JSON string is traversed once and weighted by its count.
    """
    group_cols = ["integration", "column_name"]
    documents = (
        task_runs.unpivot("integration", TASK_RUNS.json_columns, "column_name", "text")
        .groupBy(*group_cols, "text")
        .agg(F.count("*").alias("copies"))
        .withColumn("leaves", F.sort_array(json_leaves("text")))
    )

    def flag_first_occurrence(leaf: Column, index: Column) -> Column:
        return leaf.withField("is_first", ~leaf.eqNullSafe(F.get("leaves", index - 1)))

    return (
        explode_with_position(
            documents,
            F.transform("leaves", flag_first_occurrence),
            *group_cols,
            "copies",
        )
        .groupBy(*group_cols, "record.path", "record.json_type")
        .agg(
            F.sum("copies").alias("leaves"),
            F.sum(F.when(F.col("record.is_first"), F.col("copies"))).alias("task_runs"),
        )
    )


def parameter_changes(task_runs: DataFrame) -> DataFrame:
    """Return the top-level task parameters that were added, removed or changed since the task's previous run."""
    valid_task_runs = task_runs.filter(
        all_not_null("task_id", "created_at", "task_parameters")
    )
    is_object = F.col("task_parameters").rlike(r"\A\s*\{") & is_valid(
        parse_document("task_parameters")
    )
    # Identical JSON strings have identical values, so only diff the pairs whose strings differ.
    changed_pairs = (
        in_order(valid_task_runs, ["task_id"], ["created_at", "id"])
        .before(
            previous=last_non_null(F.when(is_object, F.struct("id", "task_parameters")))
        )
        .rows.filter(F.col("previous.task_parameters") != F.col("task_parameters"))
    )
    values_by_key = F.map_zip_with(
        _parse_json_map("previous.task_parameters"),
        _parse_json_map("task_parameters"),
        lambda _, old, new: F.struct(
            json_text(old).alias("old_value"), json_text(new).alias("new_value")
        ),
    )
    old = F.col("values.old_value")
    new = F.col("values.new_value")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        changed_pairs.select(
            "id",
            "task_id",
            "previous",
            F.explode(values_by_key).alias("json_key", "values"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "id",
            "json_key",
            "task_id",
            F.col("previous.id").alias("previous_id"),
            change_type.alias("kind"),
            old,
            new,
        )
    )


def _parse_json_map(column: str) -> Column:
    """Parse a JSON object column into a map, returning null for any other input."""
    return value_at(parse_document(column), "$", "map<string,variant>")
