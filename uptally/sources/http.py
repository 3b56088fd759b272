"""Send a DataFrame of HTTP requests from the executors, with retries and a shared rate limit."""

import base64
import re
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 50
_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)
_ANSWER = pyarrow.schema(
    {
        "fetched_at": pyarrow.timestamp("us", "UTC"),
        "status": pyarrow.int32(),
        "link_header": pyarrow.string(),
        "body": pyarrow.string(),
    }
)


class HttpResponse(NamedTuple):
    """An HTTP response with lowercase header names."""

    status: int
    headers: Mapping[str, str]
    body: str


HeadersProvider = Callable[[], Mapping[str, str]]
Transport = Callable[[str, str | None, Mapping[str, str]], HttpResponse]


def bearer_token(token: str) -> HeadersProvider:
    """Return a headers provider for a static bearer token."""
    return api_key("Authorization", f"Bearer {token}")


def basic_auth(user: str, password: str) -> HeadersProvider:
    """Return a headers provider for HTTP Basic authentication."""
    return api_key(
        "Authorization",
        "Basic " + base64.b64encode(f"{user}:{password}".encode()).decode(),
    )


def api_key(header: str, key: str) -> HeadersProvider:
    """Return a headers provider that sets an API key in the given header."""
    return lambda: {header: key}


def send(
    url: str, payload: str | None, headers: Mapping[str, str], timeout: float = 60
) -> HttpResponse:
    """GET ``url``, or POST a JSON payload to it. ``headers`` are not forwarded on redirects."""
    request = Request(
        url, payload and payload.encode(), {"Content-Type": "application/json"}
    )
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        response_headers = {
            name.lower(): value for name, value in response.headers.items()
        }
        return HttpResponse(
            response.status, response_headers, response.read().decode(errors="replace")
        )


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client for a single service, usable as a crawl's fetcher.

    ``workers`` tasks share ``requests_per_second`` evenly. ``headers`` is called on the executors
    before each request, so it can read a secret or refresh a token there. Links in responses are
    untrusted, so URLs with a different origin than ``base_url`` are skipped. A retried task resends
    its requests, so they must be idempotent.
    """

    base_url: str
    headers: HeadersProvider = field(default=dict, repr=False)
    workers: int = 8
    requests_per_second: float = 10
    attempts: int = 5
    backoff_seconds: float = 1
    transport: Transport = send

    def __call__(self, requests_df: DataFrame, _listing: object = None) -> DataFrame:
        """Add ``fetched_at``, ``status``, ``link_header`` and ``body`` to rows with a ``url``.

        Rows with a ``payload`` are POSTed. The new columns are null if there was no response. Each
        evaluation of the result sends the requests, so write it to storage before reusing it.
        """
        schema = StructType([*requests_df.schema, *from_arrow_schema(_ANSWER)])
        return requests_df.repartition(self.workers).mapInArrow(
            self._answer_batches, schema
        )

    def answer(self, url: str, payload: str | None = None) -> HttpResponse | None:
        """Send a request and return the first non-retryable response, or the last attempt's result."""
        if _parse_origin(url) != _parse_origin(self.base_url):
            return None
        response, delay = None, 0.0
        for attempt in range(self.attempts):
            time.sleep(delay)
            response = self._paced_attempt(url, payload)
            retry_after = _get_retry_after_seconds(response) if response else None
            if (
                response
                and retry_after is None
                and response.status not in _TRANSIENT_STATUSES
            ):
                break
            delay = max(self.backoff_seconds * 2**attempt, retry_after or 0)
        return response

    def _paced_attempt(self, url: str, payload: str | None) -> HttpResponse | None:
        next_request_at = time.monotonic() + self.workers / self.requests_per_second
        try:
            return self.transport(url, payload, self.headers())
        except (OSError, HTTPException):
            return None
        finally:
            time.sleep(max(next_request_at - time.monotonic(), 0))

    def _answer_batches(
        self, batches: Iterator[pyarrow.RecordBatch]
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
                request_batch = batch.slice(offset, _ROWS_PER_BATCH)
                rows = [
                    self._answer_row(request) for request in request_batch.to_pylist()
                ]
                response_batch = pyarrow.RecordBatch.from_pylist(rows, _ANSWER)
                column_names = request_batch.schema.names + response_batch.schema.names
                yield pyarrow.record_batch(
                    request_batch.columns + response_batch.columns, column_names
                )

    def _answer_row(self, request: dict) -> dict:
        response = self.answer(request["url"], request.get("payload"))
        if response is None:
            return {}
        values = (
            datetime.now(UTC),
            response.status,
            response.headers.get("link"),
            response.body,
        )
        return dict(zip(_ANSWER.names, values))


def _parse_origin(url: str) -> list[str]:
    """Return the URL's scheme and host without normalizing them."""
    return re.split("[/?#]", url)[:3]


def _get_retry_after_seconds(response: HttpResponse) -> float | None:
    """Return the retry delay in seconds from an error response's headers, if they specify one."""
    if response.status < 400:
        return None
    if response.headers.get("retry-after", "").isdigit():
        return float(response.headers["retry-after"])
    reset_at = response.headers.get("x-ratelimit-reset", "")
    if response.headers.get("x-ratelimit-remaining") == "0" and reset_at.isdigit():
        return max(float(reset_at) - time.time(), 0)
    return None
