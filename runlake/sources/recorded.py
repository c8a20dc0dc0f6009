"""Service backed by recorded HTTP responses, for replays and offline use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.operators.joins import prefilter_by_keys
from runlake.operators.keys import keep_last_per_key
from runlake.session import get_shuffle_partitions
from runlake.sources.service import REQUEST_COLUMNS

RECORDING_SCHEMA = (
    "reply_id bigint, account_id string, entity string, page int, per_page int, "
    "status_code int, reason string, payload string"
)


class RecordedService:
    """Joins each request to its latest recorded response. Unmatched requests get null response columns."""

    pages_per_wave = 1_000_000

    def __init__(self, recording: DataFrame) -> None:
        self.recording = recording
        self._view = f"recorded_replies_{uuid.uuid4().hex}"

    @classmethod
    def from_parquet(cls, spark: SparkSession, location: str) -> RecordedService:
        return cls(spark.read.schema(RECORDING_SCHEMA).parquet(location))

    def recorded_requests(self, per_page: int | None = None) -> DataFrame:
        """Return the distinct requests in the recording, optionally filtered by page size."""
        df = (
            self.recording
            if per_page is None
            else self.recording.filter(F.col("per_page") == per_page)
        )
        return df.select(*REQUEST_COLUMNS).distinct()

    def replies(self, requests: DataFrame) -> DataFrame:
        # Responses are small when compressed but slow to parse, so their partitions must not be coalesced.
        num_partitions = get_shuffle_partitions(requests.sparkSession)
        repartitioned_df = requests.repartition(num_partitions, *REQUEST_COLUMNS)
        # Pagination makes many calls for a few pages each, so prefilter to shuffle only the requested payloads.
        request_keys = requests.select(
            *(
                F.col(c).try_cast(self.recording.schema[c].dataType)
                for c in REQUEST_COLUMNS
            )
        )
        prefiltered_df = prefilter_by_keys(
            self.recording, request_keys, *REQUEST_COLUMNS
        )
        return repartitioned_df.join(
            _get_latest_responses(prefiltered_df), list(REQUEST_COLUMNS), "left"
        )

    def replies_sql(self, spark: SparkSession, requests_sql: str) -> str:
        _get_latest_responses(self.recording).createOrReplaceTempView(self._view)
        return f"SELECT * FROM ({requests_sql}) LEFT JOIN {self._view} USING ({', '.join(REQUEST_COLUMNS)})"


def _get_latest_responses(recording: DataFrame) -> DataFrame:
    """Return the latest response per request, hinted to avoid a broadcast: payloads are far larger in memory than on disk."""
    return (
        keep_last_per_key(recording, REQUEST_COLUMNS, ["reply_id"])
        .drop("reply_id")
        .hint("merge")
    )
