"""Streaming load: batch sizes, stops and restarts do not change the final tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barworks.operators import indicators, payloads, reports, store
from barworks.plans import analysis as analysis_plan
from barworks.plans.store import BarStore
from barworks.sources.tables import read_responses, scan_table, stream_responses
from barworks.storage import run_folder
from barworks.streaming import ingest as stream
from barworks.streaming.ingest import StreamIngest, StreamTables
from compare import rows_of

BAR = ["symbol", "date", "open", "high", "low", "close", "volume"]


def _arrivals(spark, folder, target, parts):
    """Split the saved responses into ``parts`` files in arrival order, oldest first."""
    responses = read_responses(spark, f"{folder}/quote_responses.parquet")
    arrival = Window.orderBy("fetched_at", "request_seq")
    ranked = responses.withColumn("part", F.ntile(parts).over(arrival))
    for i in range(1, parts + 1):
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{target}/part-{i:03d}")
    return [f"{target}/part-{i:03d}" for i in range(1, parts + 1)]


def _expected_store(spark, folder):
    responses = read_responses(spark, f"{folder}/quote_responses.parquet")
    bars = scan_table(spark, f"{folder}/price_bars.parquet")
    new = store.new_bars(payloads.accepted_entries(responses), bars, ["fetched_at", "request_seq"])
    return bars.select(*BAR).unionByName(new.select(*BAR))


def test_stream_independent_of_batches_and_restarts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    work = run_folder(spark, "test-stream")
    parts = _arrivals(spark, folder, f"{work}/arrivals", 4)
    bars = scan_table(spark, f"{folder}/price_bars.parquet")
    expected = rows_of(_expected_store(spark, folder).collect())

    # One file per micro-batch, stopped after two files and restarted on the rest.
    inbox = f"{work}/inbox"
    job_dir = f"{work}/job"
    bar_store = BarStore.create(spark, f"{job_dir}/store", bars)
    job = StreamIngest(spark, bar_store, StreamTables(job_dir), keep_analysis=True)
    job.start_tables()
    for i, part in enumerate(parts[:2]):
        spark.read.parquet(part).write.parquet(f"{inbox}/p{i}")
    job.run(stream_responses(spark, f"{inbox}/*", files_per_batch=1)).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        spark.read.parquet(part).write.parquet(f"{inbox}/p{i}")
    restarted = StreamIngest(spark, bar_store, StreamTables(job_dir), keep_analysis=True)
    restarted.run(stream_responses(spark, f"{inbox}/*", files_per_batch=1)).awaitTermination()
    assert rows_of(bar_store.read().select(*BAR).collect()) == expected
    assert bar_store.keys().groupBy("symbol", "date").count().where("count > 1").count() == 0

    final_analysis = analysis_plan.read_analysis(spark, job.tables.analysis)
    full = indicators.analyze(bar_store.bars())
    assert rows_of(final_analysis.collect()) == rows_of(full.collect())
    snapshot = spark.read.parquet(job.tables.snapshot)
    assert rows_of(snapshot.collect()) == rows_of(reports.latest_per_symbol(full).collect())

    report = restarted.final_report()
    saved = report.agg(F.sum("rows_saved")).first()[0]
    assert saved == bar_store.read().where(F.col("request_seq").isNotNull()).count()
    assert report.count() == read_responses(spark, f"{folder}/quote_responses.parquet").select("request_seq").distinct().count()

    # All files in a single micro-batch give the same store.
    single_dir = f"{work}/single"
    single_store = BarStore.create(spark, f"{single_dir}/store", bars)
    single = StreamIngest(spark, single_store, StreamTables(single_dir))
    single.run(stream_responses(spark, f"{inbox}/*")).awaitTermination()
    assert rows_of(single_store.read().select(*BAR).collect()) == expected


def test_a_replay_completes_a_snapshot_whose_replacement_was_stopped(spark, data_root, monkeypatch):
    folder, work = f"{data_root}/sf0.001", run_folder(spark, "test-stopped")
    responses = read_responses(spark, f"{folder}/quote_responses.parquet")
    bar_store = BarStore.create(spark, f"{work}/store", scan_table(spark, f"{folder}/price_bars.parquet"))
    job = StreamIngest(spark, bar_store, StreamTables(work), keep_analysis=True)
    job.start_tables()
    finish = stream.mark_finished

    def finish_and_stop(session, step):
        finish(session, step)
        raise InterruptedError(step)

    monkeypatch.setattr(stream, "mark_finished", finish_and_stop)
    with pytest.raises(InterruptedError, match="snapshot"):
        job.process(responses, 0)
    monkeypatch.undo()
    # An overwrite that stops has removed the old rows and written no new ones.
    snapshot = spark.read.parquet(job.tables.snapshot).schema
    spark.createDataFrame([], snapshot).write.mode("overwrite").parquet(job.tables.snapshot)
    job.process(responses, 0)
    analysis = indicators.analyze(bar_store.bars())
    assert rows_of(spark.read.parquet(job.tables.snapshot).collect()) == rows_of(reports.latest_per_symbol(analysis).collect())
    assert rows_of(bar_store.read().select(*BAR).collect()) == rows_of(_expected_store(spark, folder).collect())
