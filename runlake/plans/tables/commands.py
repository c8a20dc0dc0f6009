"""Edit commands that take file or string input and report key violations instead of raising.

Conditions and values are Spark SQL expressions over the table's columns.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import functions as F

from runlake.entities import Entity
from runlake.operators.keys import KeyViolationError
from runlake.plans.tables import edit
from runlake.sources.scans import read_files
from runlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Reader options per input format. Text formats are read as strings and then cast to the column types.
ROW_FORMATS = {
    "parquet": {},
    "csv": {"header": "true", "multiLine": "true", "escape": '"', "mode": "FAILFAST"},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}
REPORT_SCHEMA = (
    "action string, entity string, affected bigint, refused bigint, reason string"
)


class EditReport(NamedTuple):
    """Affected and rejected row counts for an edit, with the rejection reason."""

    action: str
    entity: str
    affected: int
    refused: int = 0
    reason: str | None = None


def insert_file(
    warehouse: Warehouse,
    entity: Entity,
    location: str,
    file_format: str = "parquet",
    *,
    loaded_at: datetime | None = None,
) -> EditReport:
    """Insert the rows from a file or directory using ``insert_rows``."""
    df = read_files(warehouse.spark, location, file_format, **ROW_FORMATS[file_format])
    counts = dict(
        edit.insert_rows(warehouse, entity, df, loaded_at=loaded_at)
        .groupBy("reason")
        .count()
        .collect()
    )
    inserted_count = counts.pop(None, 0)
    reasons = ", ".join(f"{count} {reason}" for reason, count in sorted(counts.items()))
    return _log_report(
        EditReport(
            "insert", entity.name, inserted_count, sum(counts.values()), reasons or None
        )
    )


def update_where(
    warehouse: Warehouse, entity: Entity, condition: str, assignments: Mapping[str, str]
) -> EditReport:
    """Update the rows matching the condition. Nothing changes if the update would produce a null or duplicate id."""
    matched_count = warehouse.read(entity).filter(condition).count()
    values = {column: F.expr(value) for column, value in assignments.items()}
    try:
        edit.update_rows(warehouse, entity, F.expr(condition), values)
    except KeyViolationError as exc:
        return _log_report(
            EditReport("update", entity.name, 0, matched_count, str(exc))
        )
    return _log_report(EditReport("update", entity.name, matched_count))


def delete_where(warehouse: Warehouse, entity: Entity, condition: str) -> EditReport:
    """Delete the rows matching the condition. Deletes do not cascade to referencing rows in other tables."""
    matched_count = warehouse.read(entity).filter(condition).count()
    if matched_count:
        edit.delete_rows(warehouse, entity, F.expr(condition))
    return _log_report(EditReport("delete", entity.name, matched_count))


def _log_report(report: EditReport) -> EditReport:
    logger.info("%s", report)
    return report
