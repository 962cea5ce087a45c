"""Fetch daily series for a table of requests, in parallel, and return the raw responses.

Requests are spread over ``partitions`` tasks and each task fetches its
share one request at a time, so ``partitions`` caps the number of requests
in flight against the quote service. A fetch has side effects (quota), and
Spark may rerun a task, so callers should write the result once and parse
the saved copy, never the live fetch.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.schema import RESPONSE_SCHEMA

# A transport takes a URL and a timeout in seconds and returns (status, body text or None).
Transport = Callable[[str, float], tuple[int, str | None]]

DAILY_FUNCTION = "TIME_SERIES_DAILY"
#: Responses held at once by a task.
ROWS_PER_BATCH = 100
#: The response columns; a request without any answer has a null status.
FETCHED_SCHEMA = T.StructType([T.StructField(f.name, f.dataType) for f in RESPONSE_SCHEMA.fields])
FETCHED_TYPES = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.timestamp("us", "UTC"))


def http_transport(url: str, timeout: float) -> tuple[int, str | None]:
    """GET ``url`` and return its status and decoded body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as failure:
        body = failure.read().decode("utf-8", errors="replace") if failure.fp else None
        return failure.code, body or None


def request_url(base_url: str, symbol: str, api_key: str) -> str:
    query = urllib.parse.urlencode({"function": DAILY_FUNCTION, "symbol": symbol, "apikey": api_key})
    return f"{base_url}?{query}"


def fetch_quotes(
    requests: DataFrame,
    base_url: str,
    api_key: str,
    partitions: int | None = 8,
    transport: Transport | None = None,
    timeout: float = 30.0,
    retries: int = 2,
    retry_pause: float = 1.0,
    connect: Callable[[dict], Transport] | None = None,
) -> DataFrame:
    """One response row per request: request_seq, symbol, http_status, body, fetched_at.

    Statuses 429 and 5xx are retried ``retries`` times with a growing pause;
    a transport failure gives status 599 and a null body. The API key is
    only placed in the URL and never appears in the output. ``connect`` gives each request, a dict of
    all columns of ``requests``, a transport of its own. With ``partitions`` null, requests stay in the tasks that they are in.
    """
    send_any = transport or http_transport

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = []
                for request in batch.slice(low, ROWS_PER_BATCH).to_pylist():
                    send = connect(request) if connect else send_any
                    url = request_url(base_url, request["symbol"], api_key)
                    for attempt in range(retries + 1):
                        try:
                            status, body = send(url, timeout)
                        except OSError:
                            status, body = 599, None
                        if status not in (429, 500, 502, 503, 504, 599) or attempt == retries:
                            break
                        time.sleep(retry_pause * (attempt + 1))
                    rows.append((request["request_seq"], request["symbol"], status, body, datetime.now(timezone.utc)))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), FETCHED_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in RESPONSE_SCHEMA.fields])

    asked = requests if connect else requests.select("request_seq", "symbol")
    spread = asked.repartition(partitions, "request_seq") if partitions else asked
    return spread.mapInArrow(fetch_batches, FETCHED_SCHEMA)


def replay(request: dict) -> Transport:
    """A transport that answers with the response saved for this very request, or with null status and body."""
    return lambda url, timeout: (request["saved_status"], request["saved_body"])


def with_saved_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``requests`` with the status and body that ``replay`` answers with. Copies of a response count once."""
    saved = responses.select("request_seq", F.col("http_status").alias("saved_status"), F.col("body").alias("saved_body"))
    return requests.select("request_seq", "symbol").join(saved.dropDuplicates(["request_seq"]), "request_seq", "left")


def fetch_once(requests: DataFrame, path: str, **options) -> DataFrame:
    """Fetch every request that has no response saved at ``path`` yet, and return all saved ones.

    A fetch costs quota, so its rows are written before anything reads them. After a stop, the next call asks only for what is missing.
    ``options`` are those of ``fetch_quotes``.
    """
    spark, missing = requests.sparkSession, requests
    try:
        missing = requests.join(spark.read.schema(FETCHED_SCHEMA).parquet(path).select("request_seq"), "request_seq", "left_anti")
    except AnalysisException:
        pass  # nothing saved yet
    fetch_quotes(missing, **options).write.mode("append").parquet(path)
    return spark.read.schema(FETCHED_SCHEMA).parquet(path)
