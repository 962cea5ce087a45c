"""Strict modes fail the job; parameters are bound values, never query text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from barworks.operators import quality
from barworks.plans import ingest as ingest_plan
from barworks.plans.store import BarStore
from barworks.schema import REQUEST_SCHEMA, RESPONSE_SCHEMA, STORED_BAR_SCHEMA
from barworks.sources.tables import scan_symbol
from barworks.storage import run_folder

AT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _bars(spark, rows):
    return spark.createDataFrame(rows, STORED_BAR_SCHEMA)


def test_strict_stored_bar_check(spark):
    price = Decimal("1.0000")
    good = [(1, "AAA", dt.date(2024, 1, 2), price, price, price, price, 5)]
    assert quality.check_stored_bars(_bars(spark, good), strict=True).count() == 0
    # A made-up bar whose symbol is longer than the stored column allows.
    bad = good + [(2, "TOO.LONG.SYMBOL", dt.date(2024, 1, 3), price, price, price, price, 5)]
    with pytest.raises(Exception, match="bar contract"):
        quality.check_stored_bars(_bars(spark, bad), strict=True).collect()


def test_strict_ingest_stops_before_storing(spark):
    # A made-up response with one unparsable price.
    body = '{"Time Series (Daily)": {"2024-07-01": {"1. open": "abc", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "9"}}}'
    requests = spark.createDataFrame([(1, "AAA", AT)], REQUEST_SCHEMA)
    responses = spark.createDataFrame([(1, "AAA", 200, body, AT)], RESPONSE_SCHEMA)
    work = run_folder(spark, "test-strict")
    store = BarStore.create(spark, f"{work}/store", _bars(spark, []))
    with pytest.raises(ValueError, match="bad_price"):
        ingest_plan.ingest(spark, requests, responses, store, f"{work}/runs", "run-1", strict=True)
    assert store.read().count() == 0


def test_symbol_parameter_is_a_bound_value(spark):
    price = Decimal("1.0000")
    tricky = "X' OR '1'='1"
    rows = [
        (1, "AAA", dt.date(2024, 1, 2), price, price, price, price, 5),
        (2, tricky, dt.date(2024, 1, 2), price, price, price, price, 5),
        (3, "aaa", dt.date(2024, 1, 2), price, price, price, price, 5),
    ]
    path = f"{run_folder(spark, 'test-scan')}/bars"
    _bars(spark, rows).write.parquet(path)
    assert [r.id for r in scan_symbol(spark, path, tricky).collect()] == [2]
    assert [r.id for r in scan_symbol(spark, path, "AAA").collect()] == [1]
    assert scan_symbol(spark, path, "ZZZ").count() == 0
