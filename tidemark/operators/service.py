"""Calling a remote key-to-record service from Spark tasks.

Each task opens one client and keeps at most ``max_in_flight`` requests
running at once on a small thread pool, so the total load on the service is
the number of concurrent tasks times ``max_in_flight``.  Every request has a
deadline; a failure or a reply slower than the deadline yields a row with a
NULL status and body, which downstream code turns into default values.  Rows
stream through in Arrow batches and are never gathered on the driver.

Task retries repeat requests, so the service call must be idempotent: asking
twice for the same key must give the same answer.
"""

from __future__ import annotations

import http.client
import threading
import time
import urllib.parse
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# A fetch function takes the request text and a timeout in seconds and returns
# (HTTP status, body); a factory builds one per task.
Fetch = Callable[[str, float], tuple[int, str]]
FetchFactory = Callable[[], Fetch]

# Default limits: 10 requests in flight per task, 3000 ms each.
MAX_IN_FLIGHT = 10
TIMEOUT_MS = 3000


def _read_reply(connection: http.client.HTTPConnection, target: str, deadline: float) -> tuple[int, str]:
    """Send a GET request and read its whole reply before ``deadline``."""

    def wait() -> float:
        left = deadline - time.monotonic()
        if left <= 0:
            raise TimeoutError(f"no complete reply to {target}")
        if connection.sock:
            connection.sock.settimeout(left)
        return left

    connection.timeout = wait()
    connection.request("GET", target)
    wait()
    reply, parts = connection.getresponse(), []
    while part := reply.read1(65536):
        parts.append(part)
        wait()
    return reply.status, b"".join(parts).decode("utf-8", errors="replace")


def http_fetcher(url_template: str) -> FetchFactory:
    """A factory of GET fetchers; ``url_template`` holds ``{query}``, replaced by the URL-encoded request.

    Each thread of a task keeps one connection open for all its requests.  The timeout is a deadline for the whole
    request, however slowly the reply trickles in.  Redirects are not followed; their status is returned.
    """

    def factory() -> Fetch:
        own = threading.local()

        def fetch(query: str, timeout_s: float) -> tuple[int, str]:
            deadline = time.monotonic() + timeout_s
            url = urllib.parse.urlsplit(url_template.format(query=urllib.parse.quote(query or "", safe="")))
            target = urllib.parse.urlunsplit(("", "", url.path or "/", url.query, ""))
            server = (url.scheme, url.netloc)
            kept = getattr(own, "kept", {})
            own.kept = {}  # kept again only after a complete reply
            if server in kept:
                try:
                    reply = _read_reply(kept[server], target, deadline)
                    own.kept = kept
                    return reply
                except TimeoutError:
                    kept[server].close()
                    raise
                except (http.client.HTTPException, OSError):
                    kept[server].close()  # the server had closed it in the meantime; ask again on a new one
            kind = http.client.HTTPSConnection if url.scheme == "https" else http.client.HTTPConnection
            connection = kind(url.netloc)
            try:
                reply = _read_reply(connection, target, deadline)
            except Exception:
                connection.close()
                raise
            own.kept = {server: connection}
            return reply

        return fetch

    return factory


def _timed(fetch: Fetch, query: str, timeout_ms: int) -> tuple[int | None, str | None, int]:
    start = time.monotonic()
    try:
        status, body = fetch(query, timeout_ms / 1000.0)
    except Exception:
        return None, None, timeout_ms
    elapsed = int((time.monotonic() - start) * 1000)
    if elapsed > timeout_ms:
        return None, None, timeout_ms
    return int(status), body, elapsed


def call_service(df: DataFrame, request_col: str, factory: FetchFactory, max_in_flight: int = MAX_IN_FLIGHT,
                 timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """``df`` plus ``http_status``, ``body`` and ``elapsed_ms`` from one request per row.

    A request that fails or exceeds ``timeout_ms`` gives a NULL status and body
    and ``elapsed_ms`` equal to the timeout.
    """
    out_schema = StructType(df.schema.fields + [
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("elapsed_ms", IntegerType()),
    ])

    def run(batches: Iterator) -> Iterator:
        fetch = factory()
        with ThreadPoolExecutor(max_workers=max_in_flight) as pool:
            for pdf in batches:
                futures = [pool.submit(_timed, fetch, q, timeout_ms) for q in pdf[request_col].tolist()]
                results = [f.result() for f in futures]
                pdf = pdf.copy()
                pdf["http_status"] = [r[0] for r in results]
                pdf["body"] = [r[1] for r in results]
                pdf["elapsed_ms"] = [r[2] for r in results]
                pdf["http_status"] = pdf["http_status"].astype("Int32")
                pdf["elapsed_ms"] = pdf["elapsed_ms"].astype("Int32")
                yield pdf

    return df.mapInPandas(run, out_schema)
