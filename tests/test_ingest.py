"""Insert-if-absent, ingest runs, restarts, day-by-day scheduling and incremental analysis."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import payload_model as model
from barworks.operators import indicators, payloads, store
from barworks.plans import analysis as analysis_plan
from barworks.plans import ingest as ingest_plan
from barworks.plans.store import BarStore
from barworks.schema import REQUEST_SCHEMA, RESPONSE_SCHEMA, STORED_BAR_SCHEMA
from barworks.sources.tables import read_requests, read_responses, scan_table
from barworks.storage import run_folder
from compare import rows_of


def _inputs(spark, folder):
    return (
        read_requests(spark, f"{folder}/quote_requests.parquet"),
        read_responses(spark, f"{folder}/quote_responses.parquet"),
        scan_table(spark, f"{folder}/price_bars.parquet"),
    )


def _model_new_bars(spark, folder):
    _, responses, bars = _inputs(spark, folder)
    stored = {(r.symbol, r.date) for r in bars.select("symbol", "date").collect()}
    best = {}
    for r in model.distinct_responses([row.asDict() for row in responses.collect()]):
        for seq, _, sym, _, _, typed, reason in model.entries(r["request_seq"], r["symbol"], r["http_status"], r["body"]):
            key = (sym, typed["date"])
            if reason is None and key not in stored and (key not in best or seq < best[key][0]):
                best[key] = (seq, typed)
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_bars_and_report_match_model(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    requests, responses, bars = _inputs(spark, folder)
    best = _model_new_bars(spark, folder)
    want = Counter(
        (sym, d, t["open"], t["high"], t["low"], t["close"], t["volume"], seq) for (sym, d), (seq, t) in best.items()
    )
    got = rows_of(store.new_bars(payloads.accepted_entries(responses), bars).collect())
    assert got == rows_of(want.elements())

    report = {r.request_seq: r for r in ingest_plan.ingest_report(requests, responses, bars).collect()}
    verdict = {
        r["request_seq"]: model.classify(r["http_status"], r["body"])
        for r in model.distinct_responses([row.asDict() for row in responses.collect()])
    }
    saved = Counter(seq for seq, _ in best.values())
    for req in requests.collect():
        row = report[req.request_seq]
        kind = verdict.get(req.request_seq, ("none", None, None))[0]
        assert row.symbol == req.symbol
        assert row.status == ("success" if kind is None else "failed")
        assert row.rows_saved == (saved[req.request_seq] if kind is None else 0)
        assert (row.error is None) == (kind is None)
    assert len(report) == requests.count()


def _store_rows(bar_store):
    return rows_of(bar_store.with_sources().collect())


def test_ingest_twice_and_restart_after_every_step(spark, data_root):
    folder = f"{data_root}/sf0.001"
    requests, responses, bars = _inputs(spark, folder)
    work = run_folder(spark, "test-ingest")

    whole = BarStore.create(spark, f"{work}/whole", bars)
    first = ingest_plan.ingest(spark, requests, responses, whole, f"{work}/whole-runs", "run-1")
    added = spark.read.parquet(first.report).agg(F.sum("rows_saved")).first()[0]
    assert added == len(_model_new_bars(spark, folder)) > 0
    after_one = _store_rows(whole)
    assert len(list(after_one.elements())) == bars.count() + added

    second = ingest_plan.ingest(spark, requests, responses, whole, f"{work}/whole-runs", "run-2")
    assert spark.read.parquet(second.report).agg(F.sum("rows_saved")).first()[0] == 0
    assert _store_rows(whole) == after_one
    keys = whole.keys().groupBy("symbol", "date").count()
    assert keys.where("count > 1").count() == 0

    for step in ["entries", "quarantine", "append"]:
        resumed = BarStore.create(spark, f"{work}/stopped-{step}", bars)
        runs = f"{work}/stopped-{step}-runs"
        ingest_plan.ingest(spark, requests, responses, resumed, runs, "run-1", stop_after=step)
        ingest_plan.ingest(spark, requests, responses, resumed, runs, "run-1")
        assert _store_rows(resumed) == after_one, step


def test_append_new_bars_counts_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, responses, bars = _inputs(spark, folder)
    work = run_folder(spark, "test-append")
    bar_store = BarStore.create(spark, f"{work}/store", bars)
    offers = payloads.accepted_entries(responses)
    first = ingest_plan.append_new_bars(spark, bar_store, offers, f"{work}/runs", "a").first()[0]
    second = ingest_plan.append_new_bars(spark, bar_store, offers, f"{work}/runs", "b").first()[0]
    assert first == len(_model_new_bars(spark, folder)) and second == 0
    stored = {r.id: r for r in bar_store.bars().collect()}
    for r in bars.collect():
        assert stored[r.id] == r


def test_audit_and_backfill(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, responses, bars = _inputs(spark, folder)
    new = store.new_bars(payloads.accepted_entries(responses), bars)
    stamp = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    audited = store.audit_columns(new, bars, stamp).collect()
    top = bars.agg(F.max("id")).first()[0]
    ids = [r.id for r in audited]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert {r.processed_at.replace(tzinfo=dt.timezone.utc) for r in audited} == {stamp}
    latest = {r.symbol: r.d for r in bars.groupBy("symbol").agg(F.max("date").alias("d")).collect()}
    want = {(r.symbol, r.date) for r in new.collect() if r.symbol in latest and r.date < latest[r.symbol]}
    got = {(r.symbol, r.date) for r in store.backfill_late_bars(new, bars).collect()}
    assert got == want


def _day_inputs(spark):
    """Made-up requests over three days with overlapping and repeated offers."""

    def body(days, close):
        series = {
            d: {"1. open": "1.0000", "2. high": "2.0000", "3. low": "0.5000", "4. close": close, "5. volume": "10"}
            for d in days
        }
        return json.dumps({"Time Series (Daily)": series})

    def at(day, hour):
        return dt.datetime(2024, 7, day, hour, tzinfo=dt.timezone.utc)

    requests = [(1, "AAA", at(1, 9)), (2, "AAA", at(1, 23)), (3, "BBB", at(2, 1)), (4, "AAA", at(2, 5)), (5, "AAA", at(3, 8))]
    responses = [
        (1, "AAA", 200, body(["2024-06-27", "2024-06-28"], "1.1000"), at(1, 9)),
        (2, "AAA", 200, body(["2024-06-28", "2024-07-01"], "1.2000"), at(2, 2)),
        (3, "BBB", 200, body(["2024-07-01"], "5.0000"), at(2, 1)),
        (4, "AAA", 200, body(["2024-07-01", "2024-07-02"], "1.3000"), at(2, 5)),
        (5, "AAA", 503, None, at(3, 8)),
        (6, "AAA", 200, body(["2024-07-03"], "9.0000"), at(3, 9)),
    ]
    stored = [(100, "AAA", dt.date(2024, 6, 27), *(Decimal("1.0000"),) * 4, 7)]
    return (
        spark.createDataFrame(requests, REQUEST_SCHEMA),
        spark.createDataFrame(responses, RESPONSE_SCHEMA),
        spark.createDataFrame(stored, STORED_BAR_SCHEMA),
    )


def test_day_by_day_equals_one_pass(spark):
    requests, responses, bars = _day_inputs(spark)
    work = run_folder(spark, "test-days")
    daily = BarStore.create(spark, f"{work}/daily", bars)
    for day in ["2024-07-01", "2024-07-02", "2024-07-03"]:
        ingest_plan.ingest_day(spark, requests, responses, daily, f"{work}/daily-runs", day)
    one_pass = BarStore.create(spark, f"{work}/one-pass", bars)
    ingest_plan.ingest_all_days(spark, requests, responses, one_pass, f"{work}/one-pass-runs")
    assert _store_rows(daily) == _store_rows(one_pass)
    sources = {(r.symbol, str(r.date)): r.request_seq for r in one_pass.with_sources().collect()}
    assert sources == {
        ("AAA", "2024-06-27"): None,
        ("AAA", "2024-06-28"): 1,
        ("AAA", "2024-07-01"): 2,
        ("BBB", "2024-07-01"): 3,
        ("AAA", "2024-07-02"): 4,
    }
    before = _store_rows(daily)
    ingest_plan.ingest_day(spark, requests, responses, daily, f"{work}/daily-runs", "2024-07-01")
    assert _store_rows(daily) == before


def test_incremental_changes_upsert_to_full_recompute(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, responses, bars = _inputs(spark, folder)
    new = store.new_bars(payloads.accepted_entries(responses), bars)
    old = indicators.analyze(bars)
    changes = analysis_plan.incremental_changes(old, bars, new)
    full = indicators.analyze(analysis_plan.stored_bar_rows(bars).unionByName(analysis_plan.stored_bar_rows(new)))
    merged = old.join(changes.select("symbol", "date"), ["symbol", "date"], "left_anti").unionByName(changes)
    assert rows_of(merged.collect()) == rows_of(full.collect())
    assert changes.count() < full.count()

    work = run_folder(spark, "test-merge")
    path = f"{work}/analysis"
    analysis_plan.write_analysis(old, path)
    changes.write.parquet(f"{work}/changes")
    analysis_plan.merge_analysis(spark, path, f"{work}/changes", f"{work}/staging")
    assert rows_of(analysis_plan.read_analysis(spark, path).collect()) == rows_of(full.collect())


def test_overwrite_replaces_earlier_content(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, _, bars = _inputs(spark, folder)
    path = f"{run_folder(spark, 'test-overwrite')}/analysis"
    stale = indicators.analyze(bars).withColumn("symbol", F.concat(F.col("symbol"), F.lit("-OLD")))
    analysis_plan.write_analysis(stale, path)
    fresh = analysis_plan.overwrite_analysis(spark, bars, path)
    assert rows_of(fresh.collect()) == rows_of(indicators.analyze(bars).collect())
    assert fresh.where(F.col("symbol").endswith("-OLD")).count() == 0


def test_reset_tables_leaves_empty_typed_tables(spark, data_root):
    from barworks.plans.store import STORE_SCHEMA, reset_tables

    folder = f"{data_root}/sf0.001"
    _, _, bars = _inputs(spark, folder)
    work = run_folder(spark, "test-reset")
    bar_store = BarStore.create(spark, f"{work}/store", bars)
    analysis_plan.overwrite_analysis(spark, bar_store.bars(), f"{work}/analysis")
    reset_tables(spark, f"{work}/store", f"{work}/analysis")
    assert bar_store.read().count() == 0
    assert [(f.name, f.dataType) for f in bar_store.read().schema] == [(f.name, f.dataType) for f in STORE_SCHEMA]
    analysis = analysis_plan.read_analysis(spark, f"{work}/analysis")
    assert analysis.count() == 0 and analysis.columns[-1] == "macd"
