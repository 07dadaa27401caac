"""HTTP client for the compatibility service. Executors fetch pages to scale to large listings."""

import sys
import time
from collections.abc import Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, make_valid_utf8, xxhash64

from gearlake.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONNECTIONS = 16
TIMEOUT_SECONDS = 60

# Backoff schedule: the delay before each attempt to fetch a page.
PAUSE_SECONDS = (0, 1, 4)

# HTTP statuses that indicate a transient failure. None means no response was received.
_RETRYABLE_STATUSES = {None, 408, 429, 500, 502, 503, 504}


def _request(url: str) -> tuple[int | None, bytes | None]:
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def fetch_page(url: str) -> tuple[int | None, bytes | None]:
    """Fetch a page's status and body, retrying transient errors. The body is None on failure."""
    for delay in PAUSE_SECONDS:
        time.sleep(delay)
        status, body = _request(url)
        if body is not None or status not in _RETRYABLE_STATUSES:
            break
    return status, body


def _fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, url in enumerate(batch["url"].to_pylist()):
            status, body = fetch_page(url)
            page = batch.slice(index, 1).append_column(
                "status", pa.array([status], pa.int32())
            )
            yield page.append_column("body", pa.array([body], pa.binary()))


def fetch_responses(urls: DataFrame, connections: int = CONNECTIONS) -> DataFrame:
    """Fetch a single-column DataFrame of URLs as one pull, with the ``api_responses`` schema.

    At most ``connections`` requests run concurrently. Responses are materialized immediately so
    downstream actions never repeat a request. URLs may contain tokens, so only their hashes are
    stored, as ``response_id``.
    """
    unique_urls = (
        urls.toDF("url").filter("trim(url) <> ''").distinct().repartition(connections)
    )
    responses = unique_urls.mapInArrow(
        _fetch_batches, "url string, status int, body binary"
    )
    return materialize(
        responses.select(
            xxhash64("url").alias("response_id"),
            current_timestamp().alias("fetched_at"),
            col("status").alias("http_status"),
            make_valid_utf8(col("body").cast("string")).alias("body"),
        )
    )
