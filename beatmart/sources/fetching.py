"""Distributed HTTP requests with retries and a global rate limit."""

import http.client
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_encode,
)
from pyspark.sql.types import StructType

from beatmart.session import ship_module_by_value
from beatmart.storage.scratch import materialize_as_table

ship_module_by_value(__name__)

# Takes a URL and a timeout in seconds; returns the status and body, or raises OSError.
Transport = Callable[[str, float], tuple[int, str]]
# Splits a response body into chunks to store, or raises ValueError if it is invalid.
BodyReader = Callable[[str], list[str]]

THROTTLE_STATUS_CODES = (429, 503)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and rate limit settings for a service. Durations are in seconds.

    ``pace`` is the interval between requests across all ``workers``. Exponential backoff starts at
    ``first_wait`` and doubles after each failure, varying by up to the ``jitter`` fraction. If
    ``throttled_wait`` is set, it replaces the backoff for throttled responses (429 or 503).
    """

    attempts: int = 5
    first_wait: float = 2.0
    jitter: float = 0.0
    throttled_wait: float | None = None
    timeout: float = 30.0
    pace: float = 0.1
    workers: int = 8

    def wait_after(self, attempt: int, status: int | None) -> float:
        """Return the backoff delay after a failed ``attempt`` (1-based)."""
        if self.throttled_wait is not None and status in THROTTLE_STATUS_CODES:
            return self.throttled_wait
        jitter_factor = random.uniform(1 - self.jitter, 1 + self.jitter)
        return self.first_wait * 2 ** (attempt - 1) * jitter_factor


def open_url(url: str, timeout: float) -> tuple[int, str]:
    """Fetch an ``http``, ``https`` or ``file`` URL. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode()
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode(errors="replace")
    except (http.client.HTTPException, ValueError) as exc:
        raise OSError(f"No readable response from {url}") from exc


def fetch_with_retries(
    url: str, transport: Transport, reader: BodyReader, policy: RetryPolicy
) -> Iterator[tuple[int, int | None, list[str | None]]]:
    """Fetch a URL with retries, yielding each attempt's number, status and body chunks."""
    for attempt in range(1, policy.attempts + 1):
        time.sleep(policy.pace * policy.workers)
        status = body = chunks = None
        try:
            status, body = transport(url, policy.timeout)
            chunks = reader(body) if status == 200 else None
        except (OSError, ValueError):
            pass
        if chunks is not None:
            yield attempt, status, chunks
            return
        yield attempt, status, [body]
        time.sleep(policy.wait_after(attempt, status))


def render_url_template(template: str, **values: Column) -> Column:
    """Replace a template's ``{name}`` placeholders with URL-encoded column values."""
    url = lit(template)
    for name, value in values.items():
        url = replace(url, lit(f"{{{name}}}"), url_encode(value.cast("string")))
    return url


def fetch_all(
    requests: DataFrame, transport: Transport, reader: BodyReader, policy: RetryPolicy
) -> DataFrame:
    """Fetch each row's ``url`` until ``reader`` accepts the body or retries are exhausted.

    Each attempt produces one row per chunk, with ``attempt``, ``http_status`` (null if there was no
    response), ``body``, ``attempt_id`` and ``piece_id``. A failed request does not stop the others.
    Results are materialized to shared storage, so later executor loss does not repeat requests.
    """
    result_schema = StructType.fromDDL(
        "attempt int, http_status int, piece int, body string"
    )
    schema = StructType(requests.schema.fields + result_schema.fields)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                for attempt, status, chunks in fetch_with_retries(
                    request.url, transport, reader, policy
                ):
                    rows = [
                        (*request, attempt, status, *chunk)
                        for chunk in enumerate(chunks)
                    ]
                    yield pd.DataFrame(rows, columns=schema.names, dtype=object)

    fetched = requests.repartition(policy.workers).mapInPandas(fetch_partition, schema)
    stored = materialize_as_table(
        fetched.withColumn("piece_id", monotonically_increasing_id())
    )
    # A single task writes an attempt's chunks sequentially, so their ids are consecutive.
    return stored.withColumn("attempt_id", col("piece_id") - col("piece")).drop("piece")
