"""Cleaning of saved responses: hand-made cases and a row-by-row model over the test tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import payload_model as model
from barworks.operators import payloads, quality
from barworks.schema import RESPONSE_SCHEMA
from barworks.sources.tables import read_responses

FETCHED = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)


def entry(o="10.0000", h="11.0000", lo="9.0000", c="10.5000", v="1000", **extra):
    fields = {"1. open": o, "2. high": h, "3. low": lo, "4. close": c, "5. volume": v}
    fields = {k: val for k, val in fields.items() if val is not ...}
    fields.update(extra)
    return fields


def body(series, **top):
    doc = {"Meta Data": {"ticker": "made up"}, **top}
    if series is not None:
        doc["Time Series (Daily)"] = series
    return json.dumps(doc)


def responses(spark, rows):
    return spark.createDataFrame(
        [(seq, sym, status, text, FETCHED) for seq, sym, status, text in rows], RESPONSE_SCHEMA
    )


def test_classification_cases(spark):
    # Made-up responses, one per failure mode.
    rows = [
        (1, "AAA", 503, None),
        (2, "AAA", 200, '{"Error Message": "bad symbol", "Information": "quota"}'),
        (3, "AAA", 200, '{"Information": "quota"}'),
        (4, "AAA", 200, '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1"'),
        (5, "AAA", 200, "<html>gateway</html>"),
        (6, "AAA", 200, '{"Time Series (Daily)": {}}'),
        (7, "AAA", 200, '{"Meta Data": {}}'),
        (8, "AAA", 200, None),
        (9, "AAA", 200, body({"2024-01-02": entry()})),
        (9, "AAA", 200, body({"2024-01-02": entry()})),
        (10, "AAA", 200, '{"Time Series (Daily)": "abc"}'),
        (11, "AAA", 200, "[1, 2]"),
    ]
    got = {r.request_seq: (r.error_kind, r.error) for r in payloads.classify_payloads(responses(spark, rows)).collect()}
    assert got[1] == ("http", "HTTP error 503")
    assert got[2] == ("error_message", "bad symbol")
    assert got[3] == ("information", "quota")
    assert got[4][0] == "invalid_json" and got[4][1]
    assert got[5][0] == "invalid_json"
    assert got[6][0] == "no_series" and got[6][1]
    assert got[7][0] == "no_series"
    assert got[8][0] == "invalid_json"
    assert got[9] == (None, None)
    assert got[10][0] == "no_series"
    assert got[11][0] == "invalid_json"
    assert payloads.classify_payloads(responses(spark, rows)).count() == 11


def test_entry_verdicts(spark):
    # Made-up series exercising each rule of the bar contract.
    series = {
        "2024-01-02": entry(c="1.23455"),
        "2024-01-03": entry(c=...),
        "2024-01-04": entry(c="NaN"),
        "2024-01-05": entry(o="abc"),
        "2024-01-08": entry(h="1000000"),
        "2024-01-09": entry(v="1.5"),
        "2024-01-10": entry(v="0"),
        "2024-02-30": entry(),
        "2024-1-11": entry(),
        "2024-01-12 16:00:00": entry(),
        "2024-01-16": entry(o="0", h="1", lo="2", extra="x"),
        "2024-01-17": entry(o=""),
        "2024-01-18": entry(v="-5"),
        "2024-01-19": entry(lo="999999.99995"),
    }
    text = body(series)
    # A repeated key in one body: the later member wins.
    text = text[:-2] + ', "2024-01-02": ' + json.dumps(entry(c="2.5000")) + "}}"
    df = responses(spark, [(1, "AAA", 200, text), (2, "TOO.LONG.SYM", 200, body({"2024-01-02": entry()}))])
    reasons = {(r.request_seq, r.date_key, r.pos): r.reason for r in payloads.check_bar_contract(df).collect()}
    by_key = {(seq, key): reason for (seq, key, pos), reason in reasons.items() if (seq, key, pos) != (1, "2024-01-02", 0)}
    assert reasons[(1, "2024-01-02", 0)] == "superseded"
    assert by_key[(1, "2024-01-02")] is None
    assert by_key[(1, "2024-01-03")] == "missing_value"
    assert by_key[(1, "2024-01-04")] == "missing_value"
    assert by_key[(1, "2024-01-05")] == "bad_price"
    assert by_key[(1, "2024-01-08")] == "price_out_of_range"
    assert by_key[(1, "2024-01-09")] == "bad_volume"
    assert by_key[(1, "2024-01-10")] == "non_positive_volume"
    assert by_key[(1, "2024-02-30")] == "bad_date"
    assert by_key[(1, "2024-1-11")] == "bad_date"
    assert by_key[(1, "2024-01-12 16:00:00")] == "bad_date"
    assert by_key[(1, "2024-01-16")] is None
    assert by_key[(1, "2024-01-17")] == "bad_price"
    assert by_key[(1, "2024-01-18")] == "non_positive_volume"
    assert by_key[(1, "2024-01-19")] == "price_out_of_range"
    assert by_key[(2, "2024-01-02")] == "symbol_too_long"

    clean = {(r.request_seq, r.date): r for r in payloads.clean_bars(df).collect()}
    assert set(clean) == {(1, dt.date(2024, 1, 2)), (1, dt.date(2024, 1, 16))}
    assert clean[(1, dt.date(2024, 1, 2))].close == Decimal("2.5000")
    cast = {r.pos: r for r in payloads.cast_bars(df).where("request_seq = 1").collect()}
    assert cast[0].close == Decimal("1.2346")
    with pytest.raises(Exception, match="bar contract broken"):
        payloads.check_bar_contract(df, strict=True).collect()


def test_preview_and_edges(spark):
    series = {f"2024-01-{d:02d}": entry() for d in (10, 9, 8, 5, 4, 3, 2)}
    df = responses(spark, [(1, "AAA", 200, body(series))])
    preview = quality.preview_payload(df, 5).collect()
    assert sorted(r.pos for r in preview) == [0, 1, 2, 3, 4]
    edges = {r.edge: r.date for r in quality.edge_rows(payloads.clean_bars(df)).collect()}
    assert edges == {"newest": dt.date(2024, 1, 10), "oldest": dt.date(2024, 1, 2)}
    ranks = {r.date: r.row_index for r in quality.newest_first(payloads.clean_bars(df)).collect()}
    assert ranks[dt.date(2024, 1, 10)] == 0 and ranks[dt.date(2024, 1, 2)] == 6
    with pytest.raises(ValueError):
        quality.preview_payload(df, 0)


def _model_entries(spark, folder):
    rows = read_responses(spark, f"{folder}/quote_responses.parquet").collect()
    out = []
    for r in model.distinct_responses([row.asDict() for row in rows]):
        out.extend(model.entries(r["request_seq"], r["symbol"], r["http_status"], r["body"]))
    return rows, out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_matches_row_model(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows, expected = _model_entries(spark, folder)
    df = read_responses(spark, f"{folder}/quote_responses.parquet")

    kinds = Counter(
        (r["request_seq"], model.classify(r["http_status"], r["body"])[0])
        for r in model.distinct_responses([row.asDict() for row in rows])
    )
    got_kinds = Counter((r.request_seq, r.error_kind) for r in payloads.classify_payloads(df).collect())
    assert got_kinds == kinds

    want_reasons = Counter((e[0], e[1], e[3], e[6]) for e in expected)
    got_reasons = Counter(
        (r.request_seq, r.pos, r.date_key, r.reason) for r in payloads.check_bar_contract(df).collect()
    )
    assert got_reasons == want_reasons

    want_clean = Counter(
        (e[0], e[2], e[5]["date"], e[5]["open"], e[5]["high"], e[5]["low"], e[5]["close"], e[5]["volume"])
        for e in expected
        if e[6] is None
    )
    got_clean = Counter(tuple(r) for r in payloads.clean_bars(df).collect())
    assert got_clean == want_clean

    want_raw = Counter((e[0], e[1], e[3], *[e[4][c] for c in model.FIELDS]) for e in expected)
    got_raw = Counter(tuple(r) for r in payloads.rename_fields(df).collect())
    assert got_raw == want_raw

    rejected = payloads.rejected_rows(df)
    superseded = sum(1 for e in expected if e[6] == "superseded")
    assert rejected.count() + sum(want_clean.values()) + superseded == len(expected)
    assert rejected.where(F.col("reason").isNull() | (F.col("reason") == "superseded")).count() == 0
