"""Repeats, interrupted replacements, odd bodies and tables of several files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from barworks.jobs import bar_jobs, stream_jobs, tables
from barworks.operators import payloads
from barworks.plans import analysis as analysis_plan
from barworks.plans import ingest as ingest_plan
from barworks.plans.store import BarStore
from barworks.schema import RESPONSE_SCHEMA
from barworks.storage import run_folder
from compare import rows_of

GOOD = '"2024-01-02": {"1. open": "1.0", "2. high": "2.0", "3. low": "1.0", "4. close": "1.5", "5. volume": "10"}'


def test_a_repeated_append_inserts_nothing(spark, data_root):
    folder, work = f"{data_root}/sf0.001", run_folder(spark, "test-append")
    store = BarStore.create(spark, f"{work}/store", tables.bars(spark, folder))
    offers = payloads.accepted_entries(tables.responses(spark, folder))
    first = ingest_plan.append_new_bars(spark, store, offers, f"{work}/runs", "a").first()[0]
    ids = rows_of(store.bars().collect())
    assert first > 0
    assert ingest_plan.append_new_bars(spark, store, offers, f"{work}/runs", "a").first()[0] == 0
    assert rows_of(store.bars().collect()) == ids


def test_a_second_daily_ingest_reports_the_same(spark, data_root):
    folder, work = f"{data_root}/sf0.001", run_folder(spark, "test-daily")
    store = BarStore.create(spark, f"{work}/store", tables.bars(spark, folder))
    days = tables.requests(spark, folder), tables.responses(spark, folder)
    runs = []
    for _ in range(2):
        report = ingest_plan.ingest_all_days(spark, *days, store, f"{work}/runs")
        runs.append((rows_of(report.collect()), rows_of(store.bars().collect())))
    assert runs[0] == runs[1]
    assert spark.read.parquet(f"{work}/runs/all-days/quarantine").where("day is null").count() == 0


def test_odd_bodies(spark):
    """Made-up bodies: text after the object, single quotes, and a member that is no object."""
    series = '{"Time Series (Daily)": {%s}}'
    bodies = [series % GOOD + " trailing", series % GOOD + "{}", series % GOOD + ",{}", "{'Error Message': 'x'}", series % (GOOD + ', "b": 5')]
    rows = [(k, "AAAA", 200, body, datetime(2024, 1, 3)) for k, body in enumerate(bodies)]
    responses = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    kinds = {r["request_seq"]: r["error_kind"] for r in payloads.classify_payloads(responses).collect()}
    assert kinds == {0: "invalid_json", 1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: None}
    assert [r["request_seq"] for r in payloads.clean_bars(responses).collect()] == [4]


def test_streams_read_a_table_of_several_files(spark, data_root):
    folder, work = f"{data_root}/sf0.001", run_folder(spark, "test-files")
    tables.responses(spark, folder).repartition(3).write.parquet(f"{work}/quote_responses.parquet")
    tables.bars(spark, folder).write.parquet(f"{work}/price_bars.parquet")
    assert rows_of(stream_jobs.stream_ingest(spark, work).collect()) == rows_of(stream_jobs.stream_ingest(spark, folder).collect())


def test_an_interrupted_merge_is_repeated_from_its_staged_copy(spark, data_root):
    folder, work = f"{data_root}/sf0.001", run_folder(spark, "test-merge")
    path = f"{work}/analysis"
    whole = analysis_plan.overwrite_analysis(spark, tables.bars(spark, folder), path)
    changes = whole.where("symbol = 'QZX'").withColumn("signal", F.lit("HOLD"))
    changes.write.parquet(f"{work}/changes")
    analysis_plan.merge_analysis(spark, path, f"{work}/changes", f"{work}/merged")
    merged = rows_of(analysis_plan.read_analysis(spark, path).collect())
    # As after a stop: the table has lost its rows, the staged copy is complete.
    analysis_plan.write_analysis(spark.read.parquet(f"{work}/merged").limit(1), path)
    analysis_plan.merge_analysis(spark, path, f"{work}/changes", f"{work}/merged")
    assert rows_of(analysis_plan.read_analysis(spark, path).collect()) == merged


def test_wide_closes_and_the_default_symbol(spark, data_root):
    folder = f"{data_root}/sf0.001"
    bars = {(r["date"], r["symbol"]): r["close"] for r in tables.bars(spark, folder).collect()}
    wide = bar_jobs.close_comparison_wide(spark, folder).collect()
    assert {(r["date"], s): c for r in wide for s, c in r["closes"].items()} == bars
    assert {r["symbol"] for r in bar_jobs.filter_symbol(spark, folder).collect()} == {min(s for _, s in bars)}
