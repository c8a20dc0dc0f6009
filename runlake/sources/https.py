"""GET requests to one HTTPS host over one reused connection, as a task makes them."""

from __future__ import annotations

import time
import zlib
from base64 import b64encode
from collections.abc import Callable, Mapping
from contextlib import closing, suppress
from email.message import Message
from email.utils import parsedate_to_datetime
from http.client import HTTPException, HTTPResponse, HTTPSConnection
from typing import NamedTuple
from urllib.parse import unquote, urljoin, urlsplit, urlunsplit
from urllib.request import getproxies_environment, proxy_bypass_environment

_READ_CHUNK_BYTES = 1 << 16
_REDIRECT_STATUS_CODES = {301, 302, 303, 307, 308}
_MAX_REDIRECTS = 5
# The statuses by which a server says that it is busy or briefly away.
_RETRYABLE_STATUS_CODES = {429, 502, 503, 504}
_FIRST_PAUSE_SECONDS = 1.0
_LONGEST_PAUSE_SECONDS = 120.0
# Lets zlib tell gzip from deflate by the header.
_GZIP_OR_ZLIB_WBITS = zlib.MAX_WBITS | 32


class RedirectError(HTTPException):
    """A redirect led to another host, away from HTTPS, or on and on."""


class HttpResponse(NamedTuple):
    status: int
    reason: str
    headers: Message
    text: str


class Host:
    """The host of ``base_url``, reached through the proxy in ``https_proxy`` unless ``no_proxy`` exempts it."""

    def __init__(
        self,
        base_url: str,
        timeout_seconds: float,
        attempts: int,
        connect: Callable[..., HTTPSConnection],
        pause: Callable[[float], None],
    ) -> None:
        self._base_url = base_url
        self._timeout = timeout_seconds
        self._attempts = attempts
        self._pause = pause
        host = urlsplit(base_url)
        proxy = getproxies_environment().get("https")
        if not proxy or proxy_bypass_environment(host.netloc):
            self._connection = connect(host.netloc, timeout=timeout_seconds)
            return
        proxy = urlsplit(proxy if "://" in proxy else f"http://{proxy}")
        headers = {}
        if proxy.username:
            credentials = f"{unquote(proxy.username)}:{unquote(proxy.password or '')}"
            headers["Proxy-Authorization"] = (
                f"Basic {b64encode(credentials.encode()).decode()}"
            )
        address = proxy.netloc.rpartition("@")[2]
        self._connection = connect(
            address if proxy.port else f"{address}:80", timeout=timeout_seconds
        )
        self._connection.set_tunnel(host.hostname, host.port or 443, headers)

    def get(self, target: str, headers: Mapping[str, str]) -> HttpResponse:
        """The reply, decompressed. While the server asks to try later, that is done after ever longer pauses."""
        for attempt in range(1, self._attempts):
            reply = self._follow(target, headers)
            seconds = max(
                _parse_retry_after(reply), _FIRST_PAUSE_SECONDS * 2 ** (attempt - 1)
            )
            if (
                reply.status not in _RETRYABLE_STATUS_CODES
                or seconds > _LONGEST_PAUSE_SECONDS
            ):
                return reply
            self._pause(seconds)
        return self._follow(target, headers)

    def close(self) -> None:
        """Hang up. The next request connects again."""
        self._connection.close()

    def _follow(self, target: str, headers: Mapping[str, str]) -> HttpResponse:
        """Redirects are followed on this host only, so that the headers reach no other."""
        for _ in range(_MAX_REDIRECTS + 1):
            deadline = time.monotonic() + self._timeout
            response = self._request(
                target, {**headers, "Accept-Encoding": "gzip, deflate"}
            )
            reply = HttpResponse(
                response.status,
                response.reason,
                response.headers,
                _read_text(response, deadline),
            )
            if (
                reply.status not in _REDIRECT_STATUS_CODES
                or "Location" not in reply.headers
            ):
                return reply
            moved = urljoin(urljoin(self._base_url, target), reply.headers["Location"])
            if _origin(moved) != _origin(self._base_url):
                break
            target = urlunsplit(
                urlsplit(moved)._replace(scheme="", netloc="", fragment="")
            )
        raise RedirectError

    def _request(self, target: str, headers: Mapping[str, str]) -> HTTPResponse:
        """A server may hang up on an idle connection. That is no outage, so the request is sent on a new one."""
        was_reused = self._connection.sock is not None
        try:
            self._connection.request("GET", target, headers=headers)
            return self._connection.getresponse()
        except ConnectionError:
            if not was_reused:
                raise
            self.close()
            return self._request(target, headers)


def _origin(url: str) -> tuple[str, str | None, int]:
    address = urlsplit(url)
    return address.scheme, address.hostname, address.port or 443


def _parse_retry_after(reply: HttpResponse) -> float:
    """The seconds that ``Retry-After`` asks for, as a number or a date; 0 without either."""
    asked = reply.headers.get("Retry-After", "").strip()
    with suppress(ValueError):
        return (
            int(asked)
            if asked.isdigit()
            else parsedate_to_datetime(asked).timestamp() - time.time()
        )
    return 0.0


def _read_text(response: HTTPResponse, deadline: float) -> str:
    """Read a reply by a deadline. The socket's own limit would let a slow trickle go on for ever."""
    chunks = []
    with closing(response):
        while chunk := response.read1(_READ_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError
            chunks.append(chunk)
    content = b"".join(chunks)
    if content and response.headers.get("Content-Encoding", "").lower() in (
        "gzip",
        "deflate",
    ):
        content = zlib.decompress(content, _GZIP_OR_ZLIB_WBITS)
    return content.decode("utf-8-sig", errors="replace")
