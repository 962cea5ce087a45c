"""The bar store: a Parquet table of runs, with a small log of their highest ids.

Each ingest run writes its new bars into its own partition ``ingest_run=<run id>`` with dynamic
partition overwrite. Writing a run again replaces only that partition with the same rows, so a
restarted or repeated run never stores a bar twice, and stored bars are never rewritten.

The bars that a store starts with are also split by month, so that a run reads only the months its
offers fall in, besides the few rows of other runs. ``compact`` merges all runs into that form. It writes a new
generation of the table beside the old one and then makes it the current one, so a stop at any
point leaves the old table in force.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.schema import BAR_COLUMNS, STORED_BAR_COLUMNS, STORED_BAR_SCHEMA
from barworks.storage import is_finished, mark_finished

RUN_COLUMN = "ingest_run"
INITIAL_RUN = "initial"

STORE_SCHEMA = T.StructType(
    STORED_BAR_SCHEMA.fields
    + [
        T.StructField("request_seq", T.LongType(), True),
        T.StructField(RUN_COLUMN, T.StringType(), False),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

#: The month partition, such as ``2024-07``. Rows of later runs are few and stay together, in a month that sorts after all others.
MONTH_COLUMN = "month"
ANY_MONTH = "any"
FILE_SCHEMA = T.StructType(STORE_SCHEMA.fields + [T.StructField(MONTH_COLUMN, T.StringType(), False)])
#: A row without ``last_id`` when a run begins to write, and one with it when it has written.
LOG_SCHEMA = "run string, last_id long"
CORRECTED_COLUMNS = ["open", "high", "low", "close", "volume", "request_seq"]


def month(date: str | F.Column) -> F.Column:
    """The month partition of a date."""
    return F.date_format(date, "yyyy-MM")


def reset_tables(spark: SparkSession, store_path: str, analysis_path: str) -> None:
    """Replace the bar store and the analysis table with empty tables of their declared types."""
    from barworks.plans.analysis import write_analysis
    from barworks.schema import ANALYSIS_SCHEMA

    BarStore(spark, store_path).write_empty()
    write_analysis(spark.createDataFrame([], ANALYSIS_SCHEMA), analysis_path)


class BarStore:
    """A bar table under ``path`` that receives new keys, and changes stored bars only by ``correct``.

    One process writes at a time. After another process compacted the store, open it again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.generation = self._rows_or_none("generations", "generation int", F.max("generation")) or 0

    @classmethod
    def create(cls, spark: SparkSession, path: str, bars: DataFrame) -> BarStore:
        """A new store at ``path`` holding ``bars`` (with their ids) as the initial run."""
        store = cls(spark, path)
        initial = bars.select(*STORED_BAR_COLUMNS).withColumn("request_seq", F.lit(None).cast("bigint"))
        store._write(initial.withColumns({RUN_COLUMN: F.lit(INITIAL_RUN), MONTH_COLUMN: month("date")}))
        store._log_finished([INITIAL_RUN])
        return store

    @property
    def files(self) -> str:
        """The folder of the current generation's bars."""
        return f"{self.path}/bars-{self.generation}"

    def _rows_or_none(self, name: str, schema: str, value: F.Column) -> object:
        """One aggregate over a small table of the store, or null if nothing was written to it yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").agg(value).first()[0]
        except AnalysisException:
            return None

    def write_empty(self) -> None:
        """Make the store hold no bars at all: every run partition is replaced by nothing."""
        empty = self.spark.createDataFrame([], FILE_SCHEMA)
        empty.write.mode("overwrite").partitionBy(RUN_COLUMN, MONTH_COLUMN).parquet(self.files)

    def _files(self) -> DataFrame:
        return self.spark.read.schema(FILE_SCHEMA).parquet(self.files)

    def read(self, exclude_run: str | None = None) -> DataFrame:
        """All stored rows with their source request and run; optionally without one run."""
        rows = self._files().select(*STORE_COLUMNS)
        if exclude_run is not None:
            rows = rows.where(F.col(RUN_COLUMN) != F.lit(exclude_run))
        return rows

    def bars(self, exclude_run: str | None = None) -> DataFrame:
        """The stored bars with their ids, as in the bar table."""
        return self.read(exclude_run).select(*STORED_BAR_COLUMNS)

    def keys(self, exclude_run: str | list[str] | None = None, since: object = None) -> DataFrame:
        """The stored (symbol, date) keys; only these two columns are read.

        ``since`` keeps keys dated on or after it. Months before it are not read.
        """
        rows = self._files()
        if exclude_run is not None:
            runs = [exclude_run] if isinstance(exclude_run, str) else exclude_run
            rows = rows.where(~F.col(RUN_COLUMN).isin(runs))
        if since is not None:
            first = F.lit(since).cast("date")
            rows = rows.where((F.col(MONTH_COLUMN) >= month(first)) & (F.col("date") >= first))
        return rows.select("symbol", "date")

    def last_id(self) -> int:
        """The highest id in use, from the log. Only runs that were stopped while writing are read themselves."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log-{self.generation}")
            runs = log.groupBy("run").agg(F.max("last_id").alias("last_id"), (2 * F.count("last_id") < F.count("*")).alias("stopped")).collect()
        except AnalysisException:
            runs = []
        stopped = [r.run for r in runs if r.stopped]
        found = self._highest(stopped).values() if stopped else []
        return max([0, *(r.last_id or 0 for r in runs), *found])

    def _highest(self, runs: list[str]) -> dict[str, int]:
        rows = self.read().where(F.col(RUN_COLUMN).isin(runs)).groupBy(RUN_COLUMN).agg(F.max("id").alias("last_id"))
        return {r[RUN_COLUMN]: r.last_id for r in rows.collect()}

    def _log(self, entries: list[tuple[str, int | None]]) -> None:
        rows = self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1)
        rows.write.mode("append").parquet(f"{self.path}/log-{self.generation}")

    def _log_finished(self, runs: list[str]) -> None:
        highest = self._highest(runs)
        self._log([(run, highest.get(run, 0)) for run in runs])

    def _write(self, rows: DataFrame, to: str | None = None) -> None:
        """Replace the partitions in ``rows``. Spark splits large ones among tasks and gives small ones to one task."""
        (
            rows.select(*[f.name for f in FILE_SCHEMA.fields])
            .hint("rebalance", RUN_COLUMN, MONTH_COLUMN)
            .sortWithinPartitions(RUN_COLUMN, MONTH_COLUMN, "symbol", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN_COLUMN, MONTH_COLUMN)
            .parquet(to or self.files)
        )

    def write_runs(self, rows: DataFrame, runs: list[str]) -> None:
        """Store ``rows``, each with its ``ingest_run``, in one write, replacing earlier attempts of these runs."""
        self._log([(run, None) for run in runs])
        self._write(rows.withColumn(MONTH_COLUMN, F.lit(ANY_MONTH)))
        self._log_finished(runs)

    def write_run(self, rows: DataFrame, run_id: str) -> None:
        """Store ``rows`` as run ``run_id`` in one write, replacing an earlier attempt of that run."""
        self.write_runs(rows.withColumn(RUN_COLUMN, F.lit(run_id)), [run_id])

    def run_bars(self, run_id: str) -> DataFrame:
        """The bars stored by run ``run_id``."""
        return self.read().where(F.col(RUN_COLUMN) == F.lit(run_id))

    def with_sources(self) -> DataFrame:
        """Bar columns and the request that supplied each bar (null for initial bars)."""
        return self.read().select(*BAR_COLUMNS, "request_seq")

    def compact(self) -> None:
        """Merge the files of all runs into one set per month. Ids, keys and values stay as they are.

        Finish stopped runs first: afterwards a run is no longer told apart from the bars before it. The
        old generation's files stay, for readers that still use them.
        """
        merged = BarStore(self.spark, self.path)
        merged.generation = self.generation + 1
        rows = self.read().withColumns({RUN_COLUMN: F.lit(INITIAL_RUN), MONTH_COLUMN: month("date")})
        merged._write(rows)
        merged._log([(INITIAL_RUN, self.last_id())])
        current = self.spark.createDataFrame([(merged.generation,)], "generation int").coalesce(1)
        current.write.mode("append").parquet(f"{self.path}/generations")
        self.generation = merged.generation

    def correct(self, corrections: DataFrame, staging: str) -> None:
        """Give stored bars the values of ``corrections``, found by ``id``, and rewrite only the partitions that hold them.

        ``corrections`` is a stored table with id, date, the five values and request_seq. The new partitions are staged in full before they
        replace the old ones. Calling it again with the same ``staging`` repeats a replacement that was stopped.
        """
        if not is_finished(self.spark, staging):
            touched = self._files().join(corrections.select("id"), "id", "left_semi")
            partitions = touched.select(RUN_COLUMN, MONTH_COLUMN).distinct()
            new = corrections.select("id", *[F.col(c).alias(f"_{c}") for c in CORRECTED_COLUMNS])
            # one row per touched partition: Spark prunes the others while it reads
            rows = self._files().join(F.broadcast(partitions), [RUN_COLUMN, MONTH_COLUMN]).join(new, "id", "left")
            values = {c: F.coalesce(f"_{c}", c) for c in CORRECTED_COLUMNS}
            rows.withColumns(values).select(*[f.name for f in FILE_SCHEMA.fields]).write.mode("overwrite").parquet(staging)
            mark_finished(self.spark, staging)
        self._write(self.spark.read.schema(FILE_SCHEMA).parquet(staging))
