"""Client for the live API, called over HTTPS from the executors."""

from __future__ import annotations

import os
import re
import time
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from http.client import HTTPException, HTTPSConnection
from urllib.parse import quote, urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.sources.https import Host
from runlake.sources.service import REQUEST_COLUMNS

_RESPONSE_SCHEMA = "status_code int, reason string, payload string"
_RESPONSE_FIELDS = [
    ("status_code", pa.int32()),
    ("reason", pa.string()),
    ("payload", pa.string()),
]
_RESPONSES_PER_BATCH = 64
_REQUESTS_PER_TASK = 16

RequestOutcome = tuple[int | None, str, str | None]


def token_from_environment(account_id: str) -> str | None:
    """Read an account's token from the executor's environment, e.g. ``RUNLAKE_TOKEN_ACC_1F`` for ``acc-1f``."""
    return os.environ.get(
        "RUNLAKE_TOKEN_" + re.sub(r"[^A-Z0-9]", "_", account_id.upper())
    )


@dataclass(frozen=True)
class LiveService:
    """Sends ``GET <base_url>/<entity>?page=&per_page=`` with the account's bearer token.

    ``tokens`` resolves a token inside the task, so tokens never appear in plans, options, logs or results.
    ``connections`` limits concurrent requests: each task uses a single persistent connection.
    Retryable statuses get up to ``attempts`` attempts, honoring ``Retry-After``. Only same-origin redirects are
    followed, so tokens never leak to another host. Proxy settings are read from the executors' environment.
    """

    base_url: str
    tokens: Callable[[str], str | None] = field(
        default=token_from_environment, repr=False
    )
    timeout_seconds: float = 30.0
    connections: int = 32
    attempts: int = 4
    connect: Callable[..., HTTPSConnection] = field(default=HTTPSConnection, repr=False)
    pause: Callable[[float], None] = field(default=time.sleep, repr=False)

    def __post_init__(self) -> None:
        parsed_url = urlsplit(self.base_url)
        if parsed_url.scheme != "https" or not parsed_url.hostname:
            raise ValueError(
                "The service address must start with https:// and name a host."
            )
        if parsed_url.username or parsed_url.password or parsed_url.query:
            raise ValueError(
                "The service address must hold no credentials and no query."
            )
        if self.timeout_seconds <= 0:
            raise ValueError("Every request needs a positive time limit.")

    @property
    def pages_per_wave(self) -> int:
        return self.connections * _REQUESTS_PER_TASK

    def replies(self, requests: DataFrame) -> DataFrame:
        repartitioned_df = requests.repartition(self.connections, *REQUEST_COLUMNS)
        return repartitioned_df.mapInArrow(
            self._answer_batches,
            f"{repartitioned_df.schema.toNullable().toDDL()}, {_RESPONSE_SCHEMA}",
        )

    def replies_sql(self, spark: SparkSession, requests_sql: str) -> str:
        service = self

        class SendRequestUDTF:
            def __init__(self) -> None:
                self.host = service._open()

            def eval(
                self, account_id: str, entity: str, page: int, per_page: int
            ) -> Iterator[RequestOutcome]:
                yield service._send(self.host, account_id, entity, page, per_page)

            def cleanup(self) -> None:
                self.host.close()

        udtf_name = f"send_request_{uuid.uuid4().hex}"
        # Spark allows only deterministic functions in a LATERAL call. GET is idempotent, so re-evaluation is safe.
        spark.udtf.register(
            udtf_name,
            F.udtf(SendRequestUDTF, returnType=_RESPONSE_SCHEMA).asDeterministic(),
        )
        arguments = ", ".join(f"request.{column}" for column in REQUEST_COLUMNS)
        return f"SELECT * FROM ({requests_sql}) AS request, LATERAL {udtf_name}({arguments})"

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send the requests and yield responses in small batches to limit the bodies a task holds in memory."""
        with closing(self._open()) as host:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                    outcomes = [
                        self._send(host, **request)
                        for request in chunk.select(REQUEST_COLUMNS).to_pylist()
                    ]
                    for (name, arrow_type), values in zip(
                        _RESPONSE_FIELDS, zip(*outcomes)
                    ):
                        chunk = chunk.append_column(name, pa.array(values, arrow_type))
                    yield chunk

    def _open(self) -> Host:
        return Host(
            self.base_url, self.timeout_seconds, self.attempts, self.connect, self.pause
        )

    def _send(
        self, host: Host, account_id: str, entity: str, page: int, per_page: int
    ) -> RequestOutcome:
        token = self.tokens(account_id) if account_id else None
        if not token:
            return None, "the account has no token", None
        query_string = urlencode({"page": page, "per_page": per_page})
        target = f"{urlsplit(self.base_url).path.rstrip('/')}/{quote(entity, safe='')}?{query_string}"
        try:
            response = host.get(
                target,
                {
                    "Authorization": f"Bearer {token}",
                    "Content-Type": "application/json",
                },
            )
        except (OSError, HTTPException, ValueError, zlib.error) as exc:
            # Record only the exception type, since the message could leak a header value.
            host.close()
            return None, type(exc).__name__, None
        return response.status, response.reason.replace(token, "[token]"), response.text
