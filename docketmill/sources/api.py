"""Client for the docket web API, called from Spark tasks.

The client only records responses: it returns one row per HTTP attempt, following the ``docket_pages`` schema.
The same replay job parses both live and historical responses into dockets.
"""

from __future__ import annotations

import json
import logging
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from itertools import batched
from typing import NamedTuple
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.operators.pagination import (
    FIRST_BACK_OFF,
    LONGEST_BACK_OFF,
    MAX_ATTEMPTS,
    PAGE_SIZE,
)
from docketmill.runtime import register_pickle_by_value
from docketmill.schemas import to_ddl

logger = logging.getLogger(__name__)

TOO_MANY_REQUESTS = 429
TIMEOUT_SECONDS = 60.0
ATTEMPT_SCHEMA = {
    "url": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
    "wait_seconds": "double",
}

_RESPONSES_PER_BATCH = 64

register_pickle_by_value(__name__)


class Response(NamedTuple):
    """An HTTP response. The status is ``None`` after a timeout or a connection error.

    On a retryable failure, the client sets ``wait`` to the computed retry delay in seconds.
    """

    status: int | None
    body: str | None = None
    retry_after: str | None = None
    wait: float | None = None

    @property
    def is_answer(self) -> bool:
        """Whether the response is final: either a success or a non-retryable error."""
        return (
            self.status is not None
            and self.status < 500
            and self.status != TOO_MANY_REQUESTS
        )

    def next_url(self) -> str | None:
        """Return the next page's URL, or ``None`` if this is the last page or not a results page."""
        try:
            page = json.loads(self.body) if self.is_answer else None
        except (TypeError, ValueError):
            return None
        has_results = isinstance(page, dict) and isinstance(page.get("results"), list)
        return (
            page["next"] if has_results and isinstance(page.get("next"), str) else None
        )

    def requested_wait(self) -> float:
        """Return the ``Retry-After`` delay in seconds. The header contains either a number or a date."""
        if not self.retry_after:
            return 0.0
        try:
            return float(self.retry_after)
        except ValueError:
            try:
                return parsedate_to_datetime(self.retry_after).timestamp() - time.time()
            except ValueError:
                return 0.0


Transport = Callable[[str, dict[str, str]], Response]


def http_get(url: str, headers: dict[str, str]) -> Response:
    """Send a single GET request. The headers are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Response(
                response.status,
                response.read().decode("utf-8", "replace"),
                response.headers.get("Retry-After"),
            )
    except (OSError, HTTPException):
        return Response(None)


@dataclass(frozen=True)
class ApiClient:
    """Client for the API at base URL ``root``, with pagination and retries.

    The request rate is controlled by ``connections``, the number of concurrent tasks, and ``pause``, the number
    of seconds each task sleeps after a page.
    """

    root: str
    token: str | None = field(default=None, repr=False)
    connections: int = 1
    pause: float = 1.0
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def walk(self, url: str | None) -> Iterator[tuple[str, Response]]:
        """Follow pagination links from ``url`` and yield ``(url, response)`` for every HTTP attempt."""
        visited = set()
        while url and url not in visited:
            visited.add(url)
            for response in self._attempts(url):
                yield url, response
            url = response.next_url()
            self.sleep(self.pause)

    def _attempts(self, url: str) -> Iterator[Response]:
        # Pagination URLs come from the responses. Never request a cross-origin URL, as it would leak the token.
        if urlsplit(url)[:2] != urlsplit(self.root)[:2]:
            logger.warning("The link %s leaves the API and is not followed.", url)
            yield Response(None, wait=0.0)
            return
        headers = {"Authorization": f"Token {self.token}"} if self.token else {}
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if (response := self.transport(url, headers)).is_answer:
                yield response
                return
            backoff = min(
                FIRST_BACK_OFF * 2 ** (attempt - 1) + random.random(), LONGEST_BACK_OFF
            )
            wait_seconds = max(backoff, response.requested_wait())
            should_retry = attempt < MAX_ATTEMPTS
            failure_reason = (
                f"status {response.status}" if response.status else "no response"
            )
            next_action = (
                f"waiting {wait_seconds:.1f} s" if should_retry else "giving up"
            )
            logger.warning(
                "Attempt %d of %d at %s got %s; %s.",
                attempt,
                MAX_ATTEMPTS,
                url,
                failure_reason,
                next_action,
            )
            yield response._replace(wait=wait_seconds)
            if should_retry:
                self.sleep(wait_seconds)


def fetch_court_pages(spark: SparkSession, client: ApiClient) -> DataFrame:
    """Fetch the federal district court listing, one row per HTTP attempt. Materialize the result before reusing it."""
    first_url = (
        f"{client.root.rstrip('/')}/courts/?jurisdiction=FD&page_size={PAGE_SIZE}"
    )

    def fetch_batches(_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        attempts = (
            (
                url,
                datetime.now(timezone.utc),
                response.status,
                response.body,
                response.wait,
            )
            for url, response in client.walk(first_url)
        )
        for rows in batched(attempts, _RESPONSES_PER_BATCH):
            yield pd.DataFrame(rows, columns=list(ATTEMPT_SCHEMA)).astype(
                {"http_status": "Int32", "wait_seconds": "Float64"}
            )

    attempts = spark.range(0, 1, 1, 1).mapInPandas(
        fetch_batches, to_ddl(ATTEMPT_SCHEMA)
    )
    return attempts.withColumn("response_id", F.monotonically_increasing_id())
