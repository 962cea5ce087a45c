"""The ingest job: saved responses to new stored bars, a quarantine and a report.

Steps of one run, each a written table, so that counts are read from files rather than
recomputed. A restart repeats all steps and replaces what the stopped run wrote:

1. parse every body once and stage all typed entries with their verdicts;
2. write the quarantine of refused entries;
3. choose the first offer of every (symbol, date), keep the keys not stored
   yet (ignoring this run's own partition, so a restart recomputes the same
   set) and append them to the store in one write, as this run's partition;
4. write the per-request report, counting the bars in the run's partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.payloads import (
    accepted,
    refused,
    typed_entries,
    verdicts,
)
from barworks.operators.store import first_offers, new_bars, next_ids
from barworks.ordering import staged
from barworks.plans.store import RUN_COLUMN, BarStore
from barworks.storage import is_finished, mark_finished


def assemble_report(requests: DataFrame, verdict: DataFrame, saved: DataFrame) -> DataFrame:
    """One row per request: request_seq, symbol as requested, rows_saved, status, error.

    ``verdict`` holds one row per response (request_seq, error_kind, error);
    ``saved`` holds the new bars with the request_seq that won them.
    """
    counts = saved.groupBy("request_seq").agg(F.count(F.lit(1)).alias("_saved"))
    answered = verdict.select("request_seq", "error_kind", "error", F.lit(True).alias("_answered"))
    joined = requests.select("request_seq", "symbol").join(answered, "request_seq", "left").join(
        counts, "request_seq", "left"
    )
    failed = F.col("_answered").isNull() | F.col("error_kind").isNotNull()
    return joined.select(
        "request_seq",
        "symbol",
        F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("_saved"), F.lit(0))).cast("bigint").alias("rows_saved"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        F.when(F.col("_answered").isNull(), F.lit("no response"))
        .when(F.col("error_kind").isNotNull(), F.col("error"))
        .alias("error"),
    )


def ingest_report(requests: DataFrame, responses: DataFrame, stored: DataFrame) -> DataFrame:
    """The report of an ingest over ``stored``, which stays as it is. Bodies are parsed once, into a scratch table."""
    entries = staged(typed_entries(responses, keep_failed=True), "report")
    return assemble_report(requests, verdicts(entries), new_bars(accepted(entries), stored))


@dataclass
class IngestRun:
    """Paths written by one ingest run."""

    run_id: str
    entries: str
    quarantine: str
    report: str


def run_paths(folder: str, run_id: str) -> IngestRun:
    base = f"{folder}/{run_id}"
    return IngestRun(
        run_id=run_id,
        entries=f"{base}/entries",
        quarantine=f"{base}/quarantine",
        report=f"{base}/report",
    )


def ingest(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    store: BarStore,
    folder: str,
    run_id: str,
    strict: bool = False,
    stop_after: str | None = None,
) -> IngestRun:
    """Run one ingest of ``responses`` into ``store``; files go under ``folder/run_id``.

    Rerunning with the same ``run_id`` resumes or repeats the run without
    storing anything twice; a run with a new id over the same responses adds
    nothing. ``stop_after`` ends the run after the named step, which is how a
    stopped run is reproduced.
    """
    paths = run_paths(folder, run_id)

    typed_entries(responses, keep_failed=True).write.mode("overwrite").parquet(paths.entries)
    entries = spark.read.parquet(paths.entries)
    if strict:
        breaking = refused(entries).limit(1).collect()
        if breaking:
            raise ValueError(f"bar contract broken: {breaking[0]['reason']} in request {breaking[0]['request_seq']}")
    if stop_after == "entries":
        return paths

    refused(entries).distinct().write.mode("overwrite").parquet(paths.quarantine)
    if stop_after == "quarantine":
        return paths

    offers = accepted(entries)
    winners = first_offers(offers)
    # Offers cover recent dates; stored keys before the earliest offer cannot clash.
    earliest = offers.agg(F.min("date")).first()[0]
    fresh = winners.join(store.keys(exclude_run=run_id, since=earliest), ["symbol", "date"], "left_anti")
    store.write_run(with_stored_ids(fresh, store, [run_id]), run_id)
    if stop_after == "append":
        return paths

    # The run's own store partition holds exactly the bars it added, read from files.
    saved = store.run_bars(run_id)
    assemble_report(requests, verdicts(entries), saved).write.mode("overwrite").parquet(paths.report)
    return paths


def with_stored_ids(new: DataFrame, store: BarStore, runs: list[str]) -> DataFrame:
    """``new`` with the ids that an earlier attempt of ``runs`` gave its bars, or else new ids.

    Only the runs' own partitions are read, which hold nothing at a first attempt.
    """
    earlier = store.read().where(F.col(RUN_COLUMN).isin(runs)).select("symbol", "date", F.col("id").alias("_stored_id"))
    known = new.join(earlier, ["symbol", "date"], "left")
    return known.withColumn("id", F.coalesce("_stored_id", next_ids(known, store.last_id()))).drop("_stored_id")


def append_new_bars(
    spark: SparkSession, store: BarStore, candidates: DataFrame, folder: str, run_id: str
) -> DataFrame:
    """Insert the not-yet-stored first offers of ``candidates`` in one write; one row ``rows_inserted``.

    The new bars are staged before the append, so the count is read from the
    staged files and does not change once the store holds them. Restarting an unfinished
    run gives its full count; repeating a finished one compares with all stored bars, its own
    included, and inserts only what was offered since.
    """
    step, attempt = f"{folder}/{run_id}/new_bars", 1
    while is_finished(spark, f"{step}-{attempt}"):
        attempt += 1
    step, run = f"{step}-{attempt}", run_id if attempt == 1 else f"{run_id}-{attempt}"
    new_bars(candidates, store.keys(exclude_run=run)).write.mode("overwrite").parquet(step)
    offered = spark.read.parquet(step)
    store.write_run(with_stored_ids(offered, store, [run]), run)
    mark_finished(spark, step)
    return offered.agg(F.count(F.lit(1)).alias("rows_inserted"))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def day_run_id(day: object) -> str:
    return f"day-{day}"


def ingest_day(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    store: BarStore,
    folder: str,
    day: str,
) -> IngestRun:
    """The scheduled ingest of one UTC day of requests against the current store.

    Only responses to that day's requests are taken. The run id is derived
    from the day, so rerunning a finished day replaces its partition with the
    same bars and adds nothing.
    """
    todays = requests.where(utc_day("requested_at") == F.lit(day).cast("date"))
    answered = responses.join(todays.select("request_seq"), "request_seq", "left_semi")
    return ingest(spark, todays, answered, store, folder, day_run_id(day))


def ingest_all_days(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    store: BarStore,
    folder: str,
) -> DataFrame:
    """Catch up every day of requests in one pass, as if each day had run in order.

    A new key goes to the earliest day that offers it and, within that day,
    to the smallest request number, which is exactly what day-by-day runs
    store. Each day has its own partition of the store, of the quarantine and of the
    reports. The days at hand are compared with the bars of all other runs, so a rerun
    writes and reports the same again. Returns the reports of all days with a ``day`` column.
    """
    base = f"{folder}/all-days"
    days = requests.select("request_seq", utc_day("requested_at").alias("day"))
    typed_entries(responses, keep_failed=True).write.mode("overwrite").parquet(f"{base}/entries")
    # Responses without a request row belong to no day and are never taken.
    entries = spark.read.parquet(f"{base}/entries")
    write_days(refused(entries).distinct().join(days, "request_seq"), f"{base}/quarantine")

    runs = [day_run_id(r.day) for r in days.select("day").distinct().collect()]  # one per calendar day
    offers = accepted(entries).join(days, "request_seq")
    earliest = offers.agg(F.min("date")).first()[0]
    winners = first_offers(offers, ["day", "request_seq"])
    stored = store.keys(exclude_run=runs, since=earliest)
    winners.join(stored, ["symbol", "date"], "left_anti").write.mode("overwrite").parquet(f"{base}/new_bars")
    fresh = spark.read.parquet(f"{base}/new_bars")
    run_of_day = F.concat(F.lit(day_run_id("")), F.col("day").cast("string"))
    store.write_runs(with_stored_ids(fresh, store, runs).withColumn(RUN_COLUMN, run_of_day), runs)

    report = assemble_report(requests, verdicts(entries), fresh).join(days, "request_seq")
    write_days(report, f"{base}/reports")
    return spark.read.parquet(f"{base}/reports")


def write_days(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the days in ``rows``. Spark splits large days among tasks and joins small ones."""
    (
        rows.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
