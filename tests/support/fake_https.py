"""A fake HTTPS connection with scripted socket responses, so the real HTTP client runs without a network.

The host and tokens are fictitious.
"""

import gzip
import io
import json
from functools import partial
from http.client import HTTPConnection
from urllib.parse import parse_qs, urlsplit

from runlake.sources.live import LiveService

BASE_URL = "https://service.example.invalid/v1/"
TOKEN_PREFIX = "made-up-token-"
LISTED_RECORD_COUNT = 7
_REDIRECT_LOCATIONS = {
    "moved": "/v2/",
    "moved-away": "https://elsewhere.example.invalid/v2/",
    "moved-to-http": "http://service.example.invalid/v2/",
    "moved-in-circles": "/v1/",
}


def make_fake_service(log_file, **options):
    """Create a ``LiveService`` that logs each request to ``log_file``. The account ID selects the test scenario."""
    return LiveService(
        BASE_URL,
        tokens=_get_token,
        connect=partial(_FakeConnection, str(log_file)),
        connections=2,
        **options,
    )


def read_logged_requests(log_file):
    return [json.loads(line) for line in log_file.read_text().splitlines()]


def _get_token(account_id):
    return {"tokenless": None, "bad-token": TOKEN_PREFIX + "with\nnewline"}.get(
        account_id, TOKEN_PREFIX + account_id
    )


class _FakeConnection(HTTPConnection):
    def __init__(self, log_file, host, timeout):
        super().__init__(host, timeout=timeout)
        self.log_file = log_file
        self.route = {"connected_to": host, "timeout": timeout}

    def set_tunnel(self, host, port=None, headers=None):
        super().set_tunnel(host, port, headers)
        self.route["tunnel"] = [host, port, headers]

    def connect(self):
        self.sock = _FakeSocket(self.log_file, self.route)


class _FakeSocket:
    def __init__(self, log_file, route):
        self.log_file = log_file
        self.route = route
        self.answer = b""
        self.targets = []

    def sendall(self, data):
        request_line, *header_lines = data.decode().strip().split("\r\n")
        method, target, _ = request_line.split()
        headers = dict(line.split(": ", 1) for line in header_lines)
        with open(self.log_file, "a") as log:
            print(
                json.dumps({"method": method, "target": target} | self.route | headers),
                file=log,
            )
        account_id = headers["Authorization"].removeprefix(f"Bearer {TOKEN_PREFIX}")
        if account_id == "refused" or (account_id == "hangs-up" and self.answer):
            raise ConnectionResetError
        self.targets.append(target)
        self.answer = _build_http_response(
            account_id, target, attempt=self.targets.count(target)
        )

    def makefile(self, mode):
        return io.BytesIO(self.answer)

    def close(self):
        pass


def _build_http_response(account_id, target, attempt):
    pagination = {
        name: int(value) for name, (value,) in parse_qs(urlsplit(target).query).items()
    }
    record_indices = range(LISTED_RECORD_COUNT)[
        (pagination["page"] - 1) * pagination["per_page"] :
    ][: pagination["per_page"]]
    status = "200 OK"
    body = json.dumps(
        {
            "results": [
                {"id": f"{account_id}-{n}", "message": "é"} for n in record_indices
            ]
        }
    )
    if account_id == "silent":
        raise TimeoutError(f"timed out with {TOKEN_PREFIX}{account_id}")
    if account_id == "denied":
        status = f"401 Unknown token {TOKEN_PREFIX}{account_id}"
    if account_id == "html":
        body = "<html>Sign in</html>"
    content, header = body.encode(), "Server: script"
    if account_id == "zipped":
        content = gzip.compress(content)
        header = "Content-Encoding: gzip"
    if account_id == "down" or (account_id == "busy" and attempt < 3):
        status, header = (
            ("429 Slow down", "Retry-After: 7")
            if attempt == 1
            else ("503 Away", header)
        )
    if account_id in _REDIRECT_LOCATIONS and not target.startswith("/v2/"):
        status = "307 Moved"
        header = (
            f"Location: {_REDIRECT_LOCATIONS[account_id]}{target.removeprefix('/v1/')}"
        )
    return (
        f"HTTP/1.1 {status}\r\n{header}\r\nContent-Length: {len(content)}\r\n\r\n".encode()
        + content
    )
