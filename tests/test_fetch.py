"""The parallel fetcher, driven by a fake quote service (made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

from barworks.operators import payloads
from barworks.schema import REQUEST_SCHEMA
from barworks.sources.fetch import fetch_quotes

FAKE_KEY = "made-up-key"


def test_fetch_then_clean(spark):
    # The service is defined inside the test so that it ships to the tasks by value.
    def fake_service(url: str, timeout: float):
        symbol = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["symbol"][0]
        if symbol == "DOWN":
            return 503, None
        if symbol == "BOOM":
            raise OSError("connection reset")
        if symbol == "NOPE":
            return 200, json.dumps({"Error Message": "unknown symbol"})
        series = {"2024-07-01": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}}
        return 200, json.dumps({"Meta Data": {"ticker": symbol.lower()}, "Time Series (Daily)": series})

    at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(1, "AAA", at), (2, "DOWN", at), (3, "BOOM", at), (4, "NOPE", at), (5, "BBB", at)], REQUEST_SCHEMA
    )
    fetched = fetch_quotes(requests, "https://quotes.example", FAKE_KEY, partitions=3, transport=fake_service, retry_pause=0)
    rows = {r.request_seq: r for r in fetched.collect()}
    assert {k: r.http_status for k, r in rows.items()} == {1: 200, 2: 503, 3: 599, 4: 200, 5: 200}
    assert all(FAKE_KEY not in (r.body or "") for r in rows.values())
    kinds = {r.request_seq: r.error_kind for r in payloads.classify_payloads(fetched).collect()}
    assert kinds == {1: None, 2: "http", 3: "http", 4: "error_message", 5: None}
    clean = payloads.clean_bars(fetched).collect()
    assert sorted((r.symbol, r.close) for r in clean) == [("AAA", 1.5), ("BBB", 1.5)]
