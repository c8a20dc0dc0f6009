"""Paginated API source: maps a DataFrame of requests to a DataFrame of response pages.

Failed requests do not raise. They produce an error body instead, so outages are recorded as data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.entities import ENTITIES, ENTITY_NAMES, Entity
from runlake.functions.documents import is_valid_sql, expand_exponents_sql

REQUEST_COLUMNS = ("account_id", "entity", "page", "per_page")

# Pagination defaults, and the error code set in the body of a failed request.
FIRST_PAGE = 1
DEFAULT_PER_PAGE = 100
ERROR_CODE = "API_ERROR"

# Defined as SQL strings so the SQL table functions can reuse them.
_CAUSE_SQL = f"""
    CASE WHEN status_code IS NULL THEN 'transport'
         WHEN status_code BETWEEN 400 AND 599 THEN 'http'
         WHEN NOT {is_valid_sql("payload")} THEN 'not_json'
    END"""
_ERROR_SQL = """
    CASE cause WHEN 'transport' THEN concat_ws(': ', 'No reply', reason)
               WHEN 'http' THEN concat_ws(' ', 'HTTP', CAST(status_code AS STRING), reason)
               ELSE 'The reply is not valid JSON'
    END"""
_BODY_SQL = f"""
    CASE WHEN cause IS NULL THEN payload
         ELSE to_json(map('error', CAST({_ERROR_SQL} AS VARIANT),
                          'error_code', CAST('{ERROR_CODE}' AS VARIANT),
                          entity, parse_json('[]')))
    END"""


class Service(Protocol):
    """Interface for fetching API responses, from either the live service or a recording."""

    @property
    def pages_per_wave(self) -> int:
        """Number of requests to send before landing their responses. Should be small enough to retry cheaply."""

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return each request row with ``status_code`` (null if there was no response), ``reason`` and ``payload``."""

    def replies_sql(self, spark: SparkSession, requests: str) -> str:
        """Return the SQL equivalent of ``replies``, given a SQL query that selects the requests."""


def build_page_requests(
    accounts: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    *,
    first_page: int = FIRST_PAGE,
    last_page: int | None = None,
    per_page: int = DEFAULT_PER_PAGE,
) -> DataFrame:
    """Build one request per distinct ``account_id``, entity and page in the range (a single page by default)."""
    last_page = first_page if last_page is None else last_page
    if last_page < first_page:
        raise ValueError(f"The page range {first_page} to {last_page} runs backwards.")
    names = [F.lit(entity.name) for entity in entities]
    first, last = F.lit(first_page), F.lit(last_page)
    # Keep single values as literals so Spark can push them down into the scan of recorded responses.
    return (
        accounts.select("account_id")
        .distinct()
        .withColumn(
            "entity", names[0] if len(names) == 1 else F.explode(F.array(*names))
        )
        .withColumn(
            "page",
            first if first_page == last_page else F.explode(F.sequence(first, last)),
        )
        .withColumn("per_page", F.lit(per_page))
    )


def fetch(service: Service, requests: DataFrame) -> DataFrame:
    """Fetch one page per request, returning the request columns plus ``status_code``, ``cause`` and ``body``.

    On success, ``cause`` is null and ``body`` is the raw response. On failure, ``cause`` is 'transport',
    'http' or 'not_json'. The result is lazy and every action repeats the requests, so write the pages to
    the landing area before using them more than once.
    """
    responses = service.replies(requests).withColumn("cause", F.expr(_CAUSE_SQL))
    return responses.select(
        *requests.columns, "status_code", "cause", F.expr(_BODY_SQL).alias("body")
    )


def register_sql_fetchers(
    spark: SparkSession, service: Service, default_account: str | None = None
) -> None:
    """Create or replace ``get_<entity>(account_id, page => 1, per_page => 100)`` for each entity.

    Each is a table function that returns one row: ``page``, ``per_page``, ``failed`` and a VARIANT ``body``.
    Call it with ``LATERAL`` to take the arguments from the rows of another table. If ``default_account`` is
    set, it can be called without arguments.
    """
    default = (
        ""
        if default_account is None
        else f"DEFAULT CAST(X'{default_account.encode().hex()}' AS STRING)"
    )
    for entity in ENTITIES:
        request_sql = f"SELECT account_id, '{entity.name}' AS entity, page, per_page"
        response_sql = f"SELECT *, {_CAUSE_SQL} AS cause FROM ({service.replies_sql(spark, request_sql)})"
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION get_{entity.name}(
                account_id STRING {default}, page INT DEFAULT {FIRST_PAGE}, per_page INT DEFAULT {DEFAULT_PER_PAGE})
            RETURNS TABLE (page INT, per_page INT, failed BOOLEAN, body VARIANT)
            RETURN SELECT reply.page, reply.per_page, cause IS NOT NULL, parse_json({expand_exponents_sql("text")})
                   FROM (SELECT *, {_BODY_SQL} AS text FROM ({response_sql})) AS reply
        """)


def check_connection(spark: SparkSession, service: Service, account: str) -> DataFrame:
    """Set ``account`` as the default, call each SQL fetcher without arguments, and report the result per entity.

    ``ok`` is false if the request fails or the service returns an error, in which case ``error`` holds the message.
    """
    register_sql_fetchers(spark, service, account)
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS entity, body FROM get_{name}()" for name in ENTITY_NAMES
    )
    error = F.concat(F.lit("Error: "), F.try_variant_get("body", "$.error", "string"))
    ids = F.try_variant_get("body", "$.results", "array<struct<id: string>>")["id"]
    return spark.sql(query).select(
        "entity",
        F.lit(account).alias("account_id"),
        error.isNull().alias("ok"),
        error.alias("error"),
        F.zeroifnull(F.array_size(ids)).alias("records"),
        F.get(ids, 0).alias("first_id"),
    )
