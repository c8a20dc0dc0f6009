"""A quality-gated load that either loads each refresh in full or skips it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.operators.joins import adaptive_join
from runlake.plans.audit.pages import refresh_gate
from runlake.plans.ingest.load import LoadResult, load_pages
from runlake.session import reliable_checkpoint
from runlake.storage.versioned import VersionedTable
from runlake.storage.warehouse import Warehouse


def load_valid_refreshes(
    warehouse: Warehouse, pages: DataFrame, *, loaded_at: datetime | None = None
) -> list[LoadResult]:
    """Load the refreshes that pass ``refresh_gate``, and record the others in ``skipped_refreshes_table``.

    All refreshes are validated before anything is published. If the job stops between tables, a rerun completes it.
    """
    gate_results = reliable_checkpoint(refresh_gate(pages))
    skipped_refreshes_table(warehouse).replace(gate_results.filter(~F.col("passed")))
    valid_refresh_ids = gate_results.filter("passed").select("refresh_id")
    valid_pages = adaptive_join(
        pages,
        valid_refresh_ids,
        ["refresh_id"],
        row_bytes=8,
        spread_by="response_id",
        how="left_semi",
    )
    return load_pages(warehouse, valid_pages, loaded_at=loaded_at)


def skipped_refreshes_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of refreshes skipped by the last gated load, with their failure counts."""
    schema = "refresh_id bigint, error_pages bigint, rejected_pages bigint, missing_entities int"
    return warehouse.side_table("held_back_refreshes", schema, ["refresh_id"])
