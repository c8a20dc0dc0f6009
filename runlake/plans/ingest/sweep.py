"""Resumable ingestion of paginated API responses into a landing folder."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.functions.times import timestamp_ntz_literal, utc_now
from runlake.operators.ordered import in_order
from runlake.operators.records import parse_pages
from runlake.session import reliable_checkpoint
from runlake.sources.landing import land_pages, read_landed_pages
from runlake.sources.service import FIRST_PAGE, REQUEST_COLUMNS, Service, fetch
from runlake.storage import files

_LISTING_KEY = ("account_id", "entity", "per_page")
_REQUEST_ORDER = ("page", "account_id", "entity", "per_page")
_FIRST_RANGE_PAGES = 4
# Give up on a listing whose end has not been found after this many consecutive page ranges with no records.
_MAX_UNPRODUCTIVE_RANGES = 2
# Maximum number of splits per request DataFrame, since each split scans the whole DataFrame.
_MAX_PARTS = 64


@dataclass(frozen=True)
class Crawler:
    """A single crawl of the service. Progress is tracked only through the pages landed in ``folder``.

    Pages are written in batches of ``pages_per_wave`` (default: the service's setting), so an interruption loses at
    most one batch. A landed request is not repeated unless it failed and ``retry_failed`` is set.

    Requests are sent and numbered by page, then by account. This also defines the fetch order of the landed
    pages, so every load path selects the same record for a given id.
    """

    service: Service
    folder: str
    retry_failed: bool = False
    pages_per_wave: int | None = None

    def land(self, requests: DataFrame, subfolder: str = "") -> None:
        """Send each distinct request and append its response or error body to the folder or its ``subfolder``."""
        requests = reliable_checkpoint(requests.select(*REQUEST_COLUMNS).distinct())
        numbered_requests = (
            in_order(requests, [], _REQUEST_ORDER, spread=False).numbered("place").rows
        )
        batch_size = self.pages_per_wave or self.service.pages_per_wave
        # Offset by the current time so that ids from separate crawls do not collide.
        id_columns = {
            "response_id": F.col("place") + time.time_ns(),
            "refresh_id": F.xxhash64(F.lit(self.folder), "account_id"),
        }
        for batch in _iter_request_batches(
            numbered_requests, range(1, requests.count() + 1), batch_size
        ):
            pages = fetch(self.service, batch).withColumns(
                id_columns | {"fetched_at": timestamp_ntz_literal(utc_now())}
            )
            land_pages(pages, f"{self.folder}/{subfolder}")

    def land_missing(self, requests: DataFrame, subfolder: str = "") -> None:
        """Like ``land``, but send only the requests that are still pending."""
        spark = requests.sparkSession
        folder = f"{self.folder}/{subfolder}"
        if files.exists(spark, folder):
            landed_pages = read_landed_pages(spark, folder)
            completed = (
                landed_pages.filter(F.col("cause").isNull())
                if self.retry_failed
                else landed_pages
            )
            requests = requests.join(
                completed.select(*REQUEST_COLUMNS), list(REQUEST_COLUMNS), "left_anti"
            )
        self.land(requests, subfolder)

    def land_listings(self, listings: DataFrame) -> DataFrame:
        """Land every page of the listings (``account_id``, ``entity``, ``per_page``); return ``summarize_listings``.

        The service does not report a page count, so page ranges are fetched for all listings at once, with each
        range doubling the total pages requested. Requests that fail with a transient error are retried once.
        Only an empty ``results`` array ends a listing. After a range with no records, one more range is tried; if
        that also has none, the listing is abandoned and is not marked ``complete``.
        """
        spark = listings.sparkSession
        key_columns = list(_LISTING_KEY)
        listings = (
            listings.select(*key_columns)
            .distinct()
            .withColumn("barren_ranges", F.lit(0))
        )
        is_permanent_error = (
            (F.col("cause") == "http")
            & (F.col("status_code") < 500)
            & ~F.col("status_code").isin(408, 429)
        )
        start_page = FIRST_PAGE
        end_page = _FIRST_RANGE_PAGES
        while start_page == FIRST_PAGE or not listings.isEmpty():
            subfolder = f"pages-{start_page}-{end_page}"
            requests = listings.withColumn(
                "page", F.explode(F.sequence(F.lit(start_page), F.lit(end_page)))
            )
            self.land_missing(requests, f"{subfolder}/first")
            failed = failed_requests(
                read_landed_pages(spark, f"{self.folder}/{subfolder}")
            )
            self.land_missing(failed.filter(~is_permanent_error), f"{subfolder}/again")

            unproductive_ranges = F.when(F.col("records") > 0, 0).otherwise(
                F.col("barren_ranges") + 1
            )
            range_summary = summarize_listings(
                read_landed_pages(spark, f"{self.folder}/{subfolder}")
            )
            unfinished = listings.join(
                range_summary.filter(F.col("first_empty_page").isNull()), key_columns
            )
            unfinished = unfinished.select(
                *key_columns, unproductive_ranges.alias("barren_ranges")
            )
            listings = reliable_checkpoint(
                unfinished.filter(F.col("barren_ranges") < _MAX_UNPRODUCTIVE_RANGES)
            )
            start_page, end_page = end_page + 1, 2 * end_page
        return summarize_listings(read_landed_pages(spark, self.folder))


def summarize_listings(landed_pages: DataFrame) -> DataFrame:
    """Return each listing's record count, non-empty page count and first empty page, which marks its end.

    A listing is ``complete`` if its end was found and every earlier page returned results. Otherwise
    ``next_page`` is the first missing page.
    """
    has_records = F.col("record_count") > 0
    page = F.col("page")
    first_empty_page = F.min(F.when(F.col("is_listed") & ~has_records, page))
    first_missing_page = F.coalesce(
        F.min(F.when(~F.col("is_listed"), page)), F.max(page) + 1
    )
    is_complete = F.coalesce(first_empty_page < first_missing_page, F.lit(False))
    return (
        parse_pages(landed_pages)
        .groupBy(*REQUEST_COLUMNS)
        .agg(
            F.max("record_count").alias("record_count"),
            F.bool_or(F.col("has_results") & ~F.col("is_error")).alias("is_listed"),
        )
        .groupBy(*_LISTING_KEY)
        .agg(
            F.sum("record_count").alias("records"),
            F.count_if(has_records).alias("filled_pages"),
            F.max(F.when(has_records, page)).alias("last_filled_page"),
            first_empty_page.alias("first_empty_page"),
            is_complete.alias("complete"),
            F.when(~is_complete, first_missing_page).alias("next_page"),
        )
    )


def failed_requests(landed_pages: DataFrame) -> DataFrame:
    """Return the requests that failed on every attempt, with the last attempt's cause and status code."""
    last_attempt = F.max_by(F.struct("cause", "status_code"), "fetched_at")
    return (
        landed_pages.groupBy(*REQUEST_COLUMNS)
        .agg(
            F.count("*").alias("attempts"),
            F.count("cause").alias("failures"),
            last_attempt.alias("last"),
        )
        .filter(F.col("failures") == F.col("attempts"))
        .select(*REQUEST_COLUMNS, "last.*", "attempts")
    )


def _iter_request_batches(
    requests: DataFrame, row_numbers: range, size: int
) -> Iterator[DataFrame]:
    """Yield the requests at ``row_numbers`` in order, in batches of at most ``size``."""
    if len(row_numbers) <= size:
        yield requests
        return
    requests = reliable_checkpoint(requests)
    split_size = size * math.ceil(len(row_numbers) / size / _MAX_PARTS)
    for start in range(0, len(row_numbers), split_size):
        split = row_numbers[start : start + split_size]
        yield from _iter_request_batches(
            requests.filter(F.col("place").between(split[0], split[-1])), split, size
        )
