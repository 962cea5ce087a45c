"""Revisions of bars, longer periods, risk, alerts, saved fetches and compaction, against row-by-row versions."""

from __future__ import annotations

import json
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from barworks.jobs import bar_jobs, ingest_jobs, payload_jobs, tables
from barworks.operators import indicators, payloads, store, versions
from barworks.plans import analysis as analysis_plan
from barworks.plans.ingest import ingest
from barworks.plans.store import BarStore
from barworks.schema import BAR_COLUMNS
from barworks.sources.fetch import fetch_once
from barworks.storage import run_folder
from compare import rows_of

VALUES = ["open", "high", "low", "close", "volume"]
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def offers(spark, folder):
    return payloads.accepted_entries(tables.responses(spark, folder)).distinct().collect()


@pytest.fixture(scope="module")
def bars(spark, folder):
    return tables.bars(spark, folder).orderBy("symbol", "date", "id").collect()


def values(row) -> tuple:
    return tuple(row[c] for c in VALUES)


def average_signal(closes) -> str:
    """The signal of the last of ``closes``, from averages rounded as decimals: to 8 places, then to 4."""
    def mean(rows):
        exact = Decimal(sum(rows)) / len(rows)
        return exact.quantize(Decimal("1e-8"), ROUND_HALF_UP).quantize(Decimal("1e-4"), ROUND_HALF_UP)

    short, long = mean(closes[-5:]), mean(closes[-20:])
    return "BUY" if short > long else "SELL" if short < long else "HOLD"


def expected_signals(found):
    """Signals then and now of every bar, from all versions of its symbol that hold at either time."""
    symbols = defaultdict(list)
    for v in sorted(found, key=lambda v: v.date):
        symbols[v.symbol].append(v)
    for rows in symbols.values():
        for first in (v for v in rows if v.version == 1):
            at, past = first.valid_from, [v for v in rows if v.date <= first.date]
            then = [v.close for v in past if v.valid_from <= at and (v.valid_to is None or v.valid_to > at)]
            now = [v.close for v in past if v.valid_to is None]
            yield first.symbol, first.date, at, then[-1], average_signal(then), now[-1], average_signal(now)


def test_a_filled_gap_and_a_correction_change_only_the_signal_of_today(spark):
    # Made-up arrivals: two days at once, then a gap between them and a new value for the first, and two values at one moment.
    def offer(day, close, hour, seq, symbol="AAA"):
        price = Decimal(close)
        return (symbol, date(2024, 7, day), price, price, price, price, 10, datetime(2024, 7, 9, hour), seq)

    rows = [offer(1, 10, 1, 1), offer(3, 12, 1, 1), offer(1, 20, 2, 2), offer(2, 30, 2, 2), offer(1, 5, 1, 3, "aaa"), offer(1, 6, 1, 4, "aaa")]
    prices = ", ".join(f"{c} decimal(10,4)" for c in VALUES[:4])
    made = versions.bar_versions(spark.createDataFrame(rows, f"symbol string, date date, {prices}, volume long, fetched_at timestamp, request_seq long"))
    got = {(r.symbol, r.date.day): (r.close_then, r.close_now) for r in versions.signals_as_known(made).collect()}
    assert got == {("AAA", 1): (10, 20), ("AAA", 2): (30, 30), ("AAA", 3): (12, 12), ("aaa", 1): (6, 6)}
    assert rows_of(versions.signals_as_known(made).collect()) == rows_of(expected_signals(made.collect()))
    assert versions.signals_as_known(made.limit(0)).count() == 0


def test_restated_bars_are_corrected_once(spark, folder, offers, bars):
    newest = {}
    for r in offers:
        if (r.symbol, r.date) not in newest or newest[r.symbol, r.date].request_seq < r.request_seq:
            newest[r.symbol, r.date] = r
    changed = {b.id: newest[b.symbol, b.date] for b in bars if (b.symbol, b.date) in newest and values(newest[b.symbol, b.date]) != values(b)}
    expected = [(b.id, b.symbol, b.date, *values(b), *values(changed[b.id]), changed[b.id].request_seq) for b in bars if b.id in changed]
    work = run_folder(spark, "test-restate")
    bar_store = BarStore.create(spark, f"{work}/store", tables.bars(spark, folder))
    accepted = payloads.accepted_entries(tables.responses(spark, folder))
    for _ in range(2):  # the second call repeats the stopped or finished first one
        log = analysis_plan.restate_bars(spark, bar_store, accepted, f"{work}/analysis", f"{work}/log")
        assert rows_of(log.collect()) == rows_of(expected)
        assert rows_of(bar_store.bars().collect()) == rows_of((b.id, b.symbol, b.date, *values(changed.get(b.id, b))) for b in bars)
    assert versions.restated_bars(bar_store.bars(), accepted).count() == 0
    assert rows_of(analysis_plan.read_analysis(spark, f"{work}/analysis").collect()) == rows_of(indicators.analyze(bar_store.bars()).collect())
    assert rows_of(ingest_jobs.restate_bars(spark, folder).collect()) == rows_of(expected)


def test_alerts_tell_changed_signals_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    bars = tables.bars(spark, folder)
    new = store.new_bars(payloads.accepted_entries(tables.responses(spark, folder)), bars)
    history = lambda rows: {s: list(own) for s, own in groupby(indicators.analyze(rows).orderBy("symbol", "date").collect(), key=lambda r: r.symbol)}
    before, after = history(bars), history(bars.select(BAR_COLUMNS).union(new.select(BAR_COLUMNS)))
    expected = []
    for symbol, rows in after.items():
        last, old = rows[-1], before[symbol][-1] if symbol in before else None
        if old is None or old.signal != last.signal:
            run = next(list(r) for _, r in groupby(reversed(rows), key=lambda r: r.signal))
            expected.append((symbol, last.date, last.close, last.signal, old and old.date, old and old.signal, run[-1].date))
    assert expected and rows_of(ingest_jobs.signal_alerts(spark, folder).collect()) == rows_of(expected)


def test_every_request_is_fetched_and_saved(spark, folder):
    answers = {r.request_seq: (r.http_status, r.body) for r in tables.responses(spark, folder).collect()}
    expected = [(r.request_seq, r.symbol, *answers.get(r.request_seq, (None, None))) for r in tables.requests(spark, folder).collect()]
    assert rows_of(ingest_jobs.fetch_quotes_replay(spark, folder).collect()) == rows_of(expected)


def test_a_saved_response_is_not_fetched_again(spark):
    calls = spark.sparkContext.accumulator(0)

    def service(url: str, timeout: float):  # a made-up quote service that counts its calls
        calls.add(1)
        return 200, "{}"

    requests = spark.createDataFrame([(k, "AAA") for k in range(5)], "request_seq long, symbol string")
    path = f"{run_folder(spark, 'test-fetch')}/responses"
    options = {"base_url": "https://quotes.example", "api_key": "made-up-key", "transport": service}
    assert fetch_once(requests.where("request_seq < 3"), path, **options).count() == 3
    assert fetch_once(requests, path, **options).count() == 5
    assert calls.value == 5


def test_compaction_keeps_bars_and_bounds_files(spark, data_root):
    folder = f"{data_root}/sf0.001"
    bar_store = ingest_jobs._daily_store(spark, folder)
    before, files = rows_of(bar_store.bars().collect()), len(bar_store.read().inputFiles())
    bar_store.compact()
    again = BarStore(spark, bar_store.path)
    assert again.generation == 1 and rows_of(again.bars().collect()) == before
    months = again.bars().select(F.trunc("date", "month")).distinct().count()
    assert len(again.read().inputFiles()) <= 2 * months < files
    work = run_folder(spark, "test-compact")
    ingest(spark, tables.requests(spark, folder), tables.responses(spark, folder), again, work, "later")
    assert again.run_bars("later").count() == 0 and rows_of(again.bars().collect()) == before


def test_ids_stay_distinct_after_a_stopped_write(spark, data_root):
    bars = tables.bars(spark, f"{data_root}/sf0.001")
    bar_store = BarStore.create(spark, f"{run_folder(spark, 'test-ids')}/store", bars)
    top = bars.agg(F.max("id")).first()[0]
    assert bar_store.last_id() == top
    run = bars.limit(3).withColumns({"id": F.col("id") + 10 * top, "request_seq": F.lit(1)})
    bar_store._log([("stopped", None)])  # as left by a run that was stopped after its rows were written
    bar_store._write(run.withColumns({"ingest_run": F.lit("stopped"), "month": F.lit("any")}))
    assert bar_store.last_id() == bar_store.run_bars("stopped").agg(F.max("id")).first()[0]


def test_old_bars_are_not_read_for_new_ones(spark, data_root):
    bars = tables.bars(spark, f"{data_root}/sf0.001")
    symbol = bars.groupBy("symbol").count().orderBy(F.desc("count")).first()[0]
    last = bars.where(F.col("symbol") == symbol).agg(F.max("date")).first()[0]
    first = spark.createDataFrame([(symbol, last)], "symbol string, first date")
    needed = analysis_plan.rows_to_recompute(bars, first)
    dates = sorted((r.date for r in needed.collect()), reverse=True)
    stored = sorted((r.date for r in bars.where(F.col("symbol") == symbol).collect()), reverse=True)
    assert dates == stored[: analysis_plan.HALO_ROWS + 1]
    since = last - timedelta(days=analysis_plan.HALO_DAYS)
    plan = needed._jdf.queryExecution().toString()
    assert plan.count("FileScan") == plan.count(f"GreaterThanOrEqual(date,{since})") > 0


def test_series_entries_keep_their_order_and_fields(spark):
    series = {f"2024-07-{d:02}": {"1. open": f"{d}.5", "x": "kept"} for d in (3, 1, 2)}
    body = json.dumps({"Time Series (Daily)": series})
    rows = spark.createDataFrame([(1, "AAA", 200, body, None), (1, "AAA", 200, body, None), (2, "BBB", 500, body, None)], "request_seq long, symbol string, http_status int, body string, fetched_at timestamp")
    got = payloads.explode_series(rows).orderBy("pos").collect()
    assert [(r.request_seq, r.symbol, r.pos, r.date_key, r.fields) for r in got] == [(1, "AAA", k, d, f) for k, (d, f) in enumerate(series.items())]


def test_estimated_symbols_are_near_the_exact_number(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = tables.requests(spark, folder).select("symbol").distinct().count()
    assert bar_jobs.approx_symbol_count(spark, folder).first()[0] == pytest.approx(exact, rel=0.05)


def test_clean_bars_leave_a_quarantine(spark, data_root, monkeypatch):
    folder, work = f"{data_root}/sf0.001", run_folder(spark, "test-clean")
    monkeypatch.setattr(payload_jobs, "run_folder", lambda *_: work)
    payload_jobs.clean_bars(spark, folder)
    refused = payloads.rejected_rows(tables.responses(spark, folder))
    assert rows_of(spark.read.parquet(f"{work}/quarantine").collect()) == rows_of(refused.collect())
