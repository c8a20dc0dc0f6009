"""Page reader for all three entities, using the live or recorded service depending on the address."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from runlake.entities import ENTITIES, Entity
from runlake.sources.live import LiveService
from runlake.sources.recorded import RecordedService
from runlake.sources.service import (
    DEFAULT_PER_PAGE,
    FIRST_PAGE,
    Service,
    fetch,
    build_page_requests,
)


def open_service(spark: SparkSession, address: str, **live_options: Any) -> Service:
    """Return the live service for a web URL (HTTPS required); otherwise open the Parquet recording at ``address``."""
    if address.lower().startswith(("http:", "https:")):
        return LiveService(address, **live_options)
    return RecordedService.from_parquet(spark, address)


def read_pages(
    address: str,
    accounts: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    *,
    first_page: int = FIRST_PAGE,
    last_page: int | None = None,
    per_page: int = DEFAULT_PER_PAGE,
    **live_options: Any,
) -> DataFrame:
    """Fetch a range of pages for each entity and ``account_id``. See ``fetch`` for the output schema."""
    requests = build_page_requests(
        accounts,
        entities,
        first_page=first_page,
        last_page=last_page,
        per_page=per_page,
    )
    return fetch(open_service(accounts.sparkSession, address, **live_options), requests)
