"""Continuous ingest of saved responses with Structured Streaming.

Responses are read as a file stream and every micro-batch runs the batch
ingest steps inside ``foreachBatch``:

* the batch's offers are reduced to the earliest-arriving offer per
  (symbol, date), by ``fetched_at`` then ``request_seq``, and only keys not
  stored yet are appended, as the batch's own store partition;
* the batch's report rows are written to the batch's report partition;
* optionally, the analysis rows that the new bars change are merged into
  the analysis table, and the per-symbol snapshot is refreshed for the
  symbols that received bars.

Progress lives in the query's checkpoint. A batch that is replayed after a
stop carries the same batch id and the same files; it ignores its own store
partition when choosing new keys and overwrites its own partitions, so the
replay stores and reports exactly what the first attempt did.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.payloads import accepted, refused, typed_entries, verdicts
from barworks.operators.reports import latest_per_symbol
from barworks.operators.store import first_offers
from barworks.plans import analysis as analysis_plan
from barworks.plans.ingest import assemble_report, with_stored_ids
from barworks.plans.store import BarStore
from barworks.storage import is_finished, mark_finished

ARRIVAL_ORDER = ["fetched_at", "request_seq"]


@dataclass
class StreamTables:
    """Tables maintained by the stream, all under one folder."""

    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def reports(self) -> str:
        return f"{self.folder}/reports"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def analysis(self) -> str:
        return f"{self.folder}/{analysis_plan.ANALYSIS_TABLE}"

    @property
    def snapshot(self) -> str:
        return f"{self.folder}/snapshot"

    def staging(self, run_id: str, step: str) -> str:
        return f"{self.folder}/staging/{run_id}/{step}"


def batch_run_id(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


class StreamIngest:
    """The per-micro-batch work of the streaming load."""

    def __init__(self, spark: SparkSession, store: BarStore, tables: StreamTables, keep_analysis: bool = False):
        self.spark = spark
        self.store = store
        self.tables = tables
        self.keep_analysis = keep_analysis

    def start_tables(self) -> None:
        """Create the analysis table and the snapshot from the initial store."""
        if self.keep_analysis:
            analysis_plan.write_analysis(analysis_plan.analyze(self.store.bars()), self.tables.analysis)
            analysis = analysis_plan.read_analysis(self.spark, self.tables.analysis)
            latest_per_symbol(analysis).write.mode("overwrite").parquet(self.tables.snapshot)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, tables = self.spark, self.tables
        run_id = batch_run_id(batch_id)

        entries_path = tables.staging(run_id, "entries")
        typed_entries(batch, keep_failed=True).write.mode("overwrite").parquet(entries_path)
        entries = spark.read.parquet(entries_path)
        (
            refused(entries)
            .distinct()
            .withColumn("batch", F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(tables.quarantine)
        )

        offers = accepted(entries)
        winners = first_offers(offers, ARRIVAL_ORDER)
        earliest = offers.agg(F.min("date")).first()[0]
        fresh = winners.join(self.store.keys(exclude_run=run_id, since=earliest), ["symbol", "date"], "left_anti")
        self.store.write_run(with_stored_ids(fresh, self.store, [run_id]), run_id)
        fresh = self.store.run_bars(run_id)

        responses = verdicts(entries)
        (
            assemble_report(responses.select("request_seq", "symbol"), responses, fresh)
            .withColumn("batch", F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(tables.reports)
        )

        if self.keep_analysis:
            self._refresh_analysis(run_id, fresh)

    def _refresh_analysis(self, run_id: str, fresh: DataFrame) -> None:
        """Merge the changes of one batch into the analysis and the snapshot.

        Each new state is staged in full before it replaces a table. A replay after a stop
        finds the finished staged files and only repeats the replacement.
        """
        spark, tables = self.spark, self.tables
        changes_path, merged = tables.staging(run_id, "changes"), tables.staging(run_id, "merged")
        if not is_finished(spark, merged):
            analysis_plan.incremental_changes(
                analysis_plan.read_analysis(spark, tables.analysis), self.store.bars(exclude_run=run_id), fresh
            ).write.mode("overwrite").parquet(changes_path)
        analysis_plan.merge_analysis(spark, tables.analysis, changes_path, merged)

        snapshot = tables.staging(run_id, "snapshot")
        if not is_finished(spark, snapshot):
            touched = fresh.select("symbol").distinct()
            analysis = analysis_plan.read_analysis(spark, tables.analysis)
            latest = latest_per_symbol(analysis.join(touched, "symbol", "left_semi"))
            kept = spark.read.parquet(tables.snapshot).join(touched, "symbol", "left_anti")
            kept.unionByName(latest).write.mode("overwrite").parquet(snapshot)
            mark_finished(spark, snapshot)
        spark.read.parquet(snapshot).write.mode("overwrite").parquet(tables.snapshot)

    def run(self, source: DataFrame, available_now: bool = True):
        """Start the stream over ``source``; with ``available_now`` it ends when the input is drained."""
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.tables.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def final_report(self) -> DataFrame:
        """One row per response seen: request_seq, symbol, rows_saved, status."""
        reports = self.spark.read.parquet(self.tables.reports)
        return reports.groupBy("request_seq").agg(
            F.first("symbol").alias("symbol"),
            F.sum("rows_saved").cast("bigint").alias("rows_saved"),
            F.when(F.max(F.col("status") == F.lit("failed")), F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        )
