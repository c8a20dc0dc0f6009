"""Landing zone for API pages: one row per response, with the raw body unmodified."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runlake.functions.times import utc_now
from runlake.sources.scans import read_files, stream_files

PAGE_SCHEMA = (
    "response_id bigint, refresh_id bigint, account_id string, entity string, page int, per_page int, "
    "fetched_at timestamp_ntz, body string"
)
# Pages landed by this library also record the cause of a failed request.
LANDED_SCHEMA = f"{PAGE_SCHEMA}, status_code int, cause string"

JSON_LINES, PARQUET = "json", "parquet"
# By default, Spark truncates timestamps to milliseconds and reads a malformed line as a row of nulls.
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_READ_OPTIONS = _JSON_TIMESTAMP_OPTIONS | {
    "mode": "FAILFAST",
    "recursiveFileLookup": "true",
}


def land_pages(pages: DataFrame, folder: str) -> None:
    """Write pages as JSON Lines to a new subdirectory of ``folder``. Files become visible only once complete."""
    output_dir = (
        f"{folder.rstrip('/')}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    pages.to(StructType.fromDDL(LANDED_SCHEMA)).write.options(
        **_JSON_TIMESTAMP_OPTIONS
    ).json(output_dir)


def read_landed_pages(
    spark: SparkSession, location: str, file_format: str = JSON_LINES
) -> DataFrame:
    """Read landed pages from a file, or recursively from a directory."""
    return read_files(
        spark,
        location,
        file_format,
        LANDED_SCHEMA,
        spread_by="response_id",
        **_READ_OPTIONS,
    )


def stream_landed_pages(
    spark: SparkSession,
    location: str,
    file_format: str = JSON_LINES,
    **rate_limits: int | str,
) -> DataFrame:
    """Read landed pages as a stream. ``rate_limits`` are Spark options that cap the micro-batch size."""
    options = _READ_OPTIONS | rate_limits
    return stream_files(
        spark, location, file_format, LANDED_SCHEMA, spread_by="response_id", **options
    )
