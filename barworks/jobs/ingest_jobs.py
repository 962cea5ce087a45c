"""Jobs that move saved responses into a bar store and keep the analysis current.

Each job copies the folder's ``price_bars`` into a fresh store under the
session's work folder, so the input tables are never modified, and returns
what it wrote as read back from the files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.jobs import tables
from barworks.operators import payloads, quality, store, studies
from barworks.plans import analysis as analysis_plan
from barworks.plans import ingest as ingest_plan
from barworks.plans.store import BarStore
from barworks.sources import fetch
from barworks.storage import run_folder

# Processing time stamped on new bars by the audit_columns job.
AUDIT_RUN_TIME = datetime(2025, 1, 2, 0, 0, 0, tzinfo=timezone.utc)

#: Where a replay would ask; nothing is sent there.
REPLAY_URL = "https://quotes.invalid"


def _fresh_store(spark: SparkSession, data_dir: str, folder: str) -> BarStore:
    return BarStore.create(spark, f"{folder}/price_bars", tables.bars(spark, data_dir))


def _new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = payloads.accepted_entries(tables.responses(spark, data_dir))
    return store.new_bars(offers, tables.bars(spark, data_dir))


def new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars whose symbol and date are not stored, the first request winning."""
    return _new_bars(spark, data_dir)


def backfill_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """New bars that fill gaps before their symbol's newest stored bar."""
    return store.backfill_late_bars(_new_bars(spark, data_dir), tables.bars(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """New bars with row ids past the stored ones and a fixed processing time."""
    audited = store.audit_columns(_new_bars(spark, data_dir), tables.bars(spark, data_dir), AUDIT_RUN_TIME)
    return audited.select("symbol", "date", "id", "processed_at")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and date pairs held more than once in the stored bars or the clean offers."""
    clean = payloads.clean_bars(tables.responses(spark, data_dir))
    return quality.duplicate_keys(tables.bars(spark, data_dir), clean)


def append_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new bars into a copy of the bar store; one row with the number inserted."""
    folder = run_folder(spark, "append")
    bar_store = _fresh_store(spark, data_dir, folder)
    offers = payloads.accepted_entries(tables.responses(spark, data_dir))
    return ingest_plan.append_new_bars(spark, bar_store, offers, f"{folder}/runs", "append-1")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the bars it would add and whether it failed, without writing anything."""
    return ingest_plan.ingest_report(
        tables.requests(spark, data_dir), tables.responses(spark, data_dir), tables.bars(spark, data_dir)
    )


def ingest_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bars saved by one ingest."""
    return ingest_report(spark, data_dir).agg(
        F.coalesce(F.sum("rows_saved"), F.lit(0)).cast("bigint").alias("total_rows_saved")
    )


def ingest_summary_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested symbol: requests, failures and bars added."""
    return ingest_report(spark, data_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == F.lit("failed")).alias("failed"),
        F.coalesce(F.sum("rows_saved"), F.lit(0)).cast("bigint").alias("rows_saved"),
    )


def _ingest(spark: SparkSession, data_dir: str, folder: str, bar_store: BarStore, run_id: str) -> ingest_plan.IngestRun:
    return ingest_plan.ingest(
        spark,
        tables.requests(spark, data_dir),
        tables.responses(spark, data_dir),
        bar_store,
        f"{folder}/runs",
        run_id,
    )


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved responses into a copy of the bar store and return the report."""
    folder = run_folder(spark, "ingest")
    run = _ingest(spark, data_dir, folder, _fresh_store(spark, data_dir, folder), "run-1")
    return spark.read.parquet(run.report)


def ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the same saved responses twice; the second report adds nothing."""
    folder = run_folder(spark, "ingest")
    bar_store = _fresh_store(spark, data_dir, folder)
    _ingest(spark, data_dir, folder, bar_store, "run-1")
    second = _ingest(spark, data_dir, folder, bar_store, "run-2")
    return spark.read.parquet(second.report).select("request_seq", "symbol", "rows_saved", "status")


def ingest_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then recompute the analysis over the updated store, as one scheduled job."""
    folder = run_folder(spark, "ingest")
    bar_store = _fresh_store(spark, data_dir, folder)
    _ingest(spark, data_dir, folder, bar_store, "run-1")
    path = f"{folder}/{analysis_plan.ANALYSIS_TABLE}"
    return analysis_plan.overwrite_analysis(spark, bar_store.bars(), path)


def incremental_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """After an ingest, the analysis rows that are new or changed, merged into the table."""
    folder = run_folder(spark, "ingest")
    bar_store = _fresh_store(spark, data_dir, folder)
    path = f"{folder}/{analysis_plan.ANALYSIS_TABLE}"
    analysis_plan.overwrite_analysis(spark, bar_store.bars(), path)
    run = _ingest(spark, data_dir, folder, bar_store, "run-1")
    changes = analysis_plan.incremental_changes(
        analysis_plan.read_analysis(spark, path),
        bar_store.bars(exclude_run=run.run_id),
        bar_store.run_bars(run.run_id),
    )
    changes_path = f"{folder}/changes/{run.run_id}"
    changes.write.mode("overwrite").parquet(changes_path)
    analysis_plan.merge_analysis(spark, path, changes_path, f"{folder}/merge/{run.run_id}")
    return spark.read.parquet(changes_path)


def fetch_quotes_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every request through a transport that replays its saved response, and return the newly saved copy."""
    asked = fetch.with_saved_responses(tables.requests(spark, data_dir), tables.responses(spark, data_dir))
    path = f"{run_folder(spark, 'fetch')}/responses"
    saved = fetch.fetch_once(asked, path, base_url=REPLAY_URL, api_key="", partitions=None, retries=0, connect=fetch.replay)
    return saved.select("request_seq", "symbol", "http_status", "body")


def restate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored bars that were revised since, and return the correction log; the analysis follows the corrected store."""
    folder = run_folder(spark, "restate")
    bar_store = _fresh_store(spark, data_dir, folder)
    return analysis_plan.restate_bars(
        spark, bar_store, payloads.accepted_entries(tables.responses(spark, data_dir)), f"{folder}/{analysis_plan.ANALYSIS_TABLE}", f"{folder}/restated/run-1"
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files that daily ingests left in the bar store, and return its bars as read back."""
    bar_store = _daily_store(spark, data_dir)
    bar_store.compact()
    return bar_store.bars()


def signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the new bars, and return an alert for every symbol whose newest signal changed."""
    folder = run_folder(spark, "alerts")
    bar_store = _fresh_store(spark, data_dir, folder)
    run = _ingest(spark, data_dir, folder, bar_store, "run-1")
    # Alerts compare the store with and without the run's own bars, so a restarted run writes the same ones again.
    before, after = (analysis_plan.analyze(bars) for bars in (bar_store.bars(exclude_run=run.run_id), bar_store.bars()))
    path = f"{folder}/alerts/{run.run_id}"
    studies.signal_alerts(before, after).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _daily_store(spark: SparkSession, data_dir: str) -> BarStore:
    folder = run_folder(spark, "daily")
    bar_store = _fresh_store(spark, data_dir, folder)
    ingest_plan.ingest_all_days(
        spark, tables.requests(spark, data_dir), tables.responses(spark, data_dir), bar_store, f"{folder}/runs"
    )
    return bar_store


def scheduled_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each UTC day of requests in day order; the final store with each bar's source request."""
    return _daily_store(spark, data_dir).with_sources()
