"""Streaming jobs: load a data folder's saved responses as a stream into a copy of the bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.jobs import tables
from barworks.plans import analysis as analysis_plan
from barworks.plans.store import BarStore
from barworks.sources.tables import stream_responses
from barworks.storage import run_folder
from barworks.streaming.ingest import StreamIngest, StreamTables


def run_stream(spark: SparkSession, data_dir: str, keep_analysis: bool) -> StreamIngest:
    """Stream the folder's responses through the ingest until the input is drained."""
    folder = run_folder(spark, "stream")
    store = BarStore.create(spark, f"{folder}/price_bars", tables.bars(spark, data_dir))
    job = StreamIngest(spark, store, StreamTables(folder), keep_analysis=keep_analysis)
    job.start_tables()
    # A stream refuses the plain path of a single file. As a pattern, the same path
    # takes the table in either form: one file, or a folder that more files arrive in.
    path = tables.table_path(data_dir, tables.RESPONSES)
    source = stream_responses(spark, f"{path[:-1]}[{path[-1]}]")
    job.run(source).awaitTermination()
    return job


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar store after streaming every saved response."""
    job = run_stream(spark, data_dir, keep_analysis=False)
    return job.store.read().select("symbol", "date", "open", "high", "low", "close", "volume")


def stream_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running per-request report of the streaming load, after the whole stream."""
    return run_stream(spark, data_dir, keep_analysis=False).final_report()


def stream_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table kept current by the stream, after the whole stream."""
    job = run_stream(spark, data_dir, keep_analysis=True)
    return analysis_plan.read_analysis(spark, job.tables.analysis)


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-symbol snapshot kept current by the stream, after the whole stream."""
    job = run_stream(spark, data_dir, keep_analysis=True)
    return spark.read.parquet(job.tables.snapshot)
