"""End-to-end ingestion jobs: the routine refresh and the resumable backfill.

Both write responses to a landing directory before processing them, so each request is made once and the
merge and the report read the same response.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.entities import ENTITIES, Entity
from runlake.functions.text import load_message
from runlake.operators.joins import prefilter_by_keys
from runlake.operators.keys import union_all
from runlake.operators.records import validate_pages
from runlake.plans.ingest.load import LoadResult, load_pages
from runlake.plans.ingest.sweep import Crawler, failed_requests
from runlake.session import reliable_checkpoint
from runlake.sources.landing import read_landed_pages
from runlake.sources.service import Service, build_page_requests
from runlake.storage.versioned import publish
from runlake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class BackfillResult:
    loads: list[LoadResult]
    failed_requests: DataFrame


def refresh(
    warehouse: Warehouse,
    service: Service,
    accounts: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Fetch and load each account's default page of ``entities``. Other entity tables are not modified.

    Returns one row per account and entity with the outcome ('loaded', 'rejected' or 'failed'), the number of
    records processed, the number of new ids, and the load message.
    """
    landing_dir = f"{warehouse.landing}/refresh-{uuid.uuid4().hex}"
    Crawler(service, landing_dir).land(build_page_requests(accounts, entities))
    pages = read_landed_pages(warehouse.spark, landing_dir)
    return _build_refresh_report(
        pages, load_pages(warehouse, pages, entities, loaded_at=loaded_at)
    )


def backfill(
    warehouse: Warehouse,
    service: Service,
    requests: DataFrame,
    landing_dir: str,
    *,
    loaded_at: datetime | None = None,
    retry_failed: bool = False,
) -> BackfillResult:
    """Fetch the requests that have no response in ``landing_dir`` yet, then load every page in that directory.

    Rerun with the same directory to resume after an interruption. Set ``retry_failed`` to retry the
    requests for which every attempt has failed.
    """
    Crawler(service, landing_dir, retry_failed=retry_failed).land_missing(requests)
    return load_crawled_pages(warehouse, landing_dir, loaded_at=loaded_at)


def load_crawled_pages(
    warehouse: Warehouse, landing_dir: str, *, loaded_at: datetime | None = None
) -> BackfillResult:
    """Load the pages landed by a crawl, and record its failures in the warehouse's ``failed_requests`` table."""
    pages = read_landed_pages(warehouse.spark, landing_dir)
    failures = publish(failed_requests(pages), f"{warehouse.folder}/failed_requests")
    return BackfillResult(load_pages(warehouse, pages, loaded_at=loaded_at), failures)


def _build_refresh_report(
    pages: DataFrame, load_results: list[LoadResult]
) -> DataFrame:
    outcome = (
        F.when(F.col("cause").isNotNull(), "failed")
        .when(F.col("rejected"), "rejected")
        .otherwise("loaded")
    )
    validated_pages = validate_pages(pages, ENTITIES, columns=()).withColumn(
        "outcome", outcome
    )
    is_loaded = F.col("outcome") == "loaded"
    processed = (
        F.when(is_loaded, F.col("record_count"))
        .otherwise(0)
        .cast("long")
        .alias("processed")
    )
    ids = F.explode_outer(F.when(is_loaded, F.array_distinct("records.id"))).alias("id")
    incoming_ids = reliable_checkpoint(
        validated_pages.select("account_id", "entity", "outcome", processed, ids)
    )
    existing_ids = union_all(
        result.ids_before.withColumns(
            {"entity": F.lit(result.entity.name), "was_stored": F.lit(True)}
        )
        for result in load_results
    )
    message = F.when(
        F.col("outcome") != "rejected",
        load_message(F.col("processed"), F.col("entity")),
    )
    return (
        incoming_ids.join(
            prefilter_by_keys(existing_ids, incoming_ids, "id"),
            ["entity", "id"],
            "left",
        )
        .groupBy("account_id", "entity", "outcome", "processed")
        .agg(
            F.count_if(F.col("id").isNotNull() & F.col("was_stored").isNull()).alias(
                "new_ids"
            )
        )
        .withColumn("message", message)
    )
