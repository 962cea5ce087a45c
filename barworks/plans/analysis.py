"""The analysis job: indicators over the whole bar store into the analysis table.

The analysis table is Parquet partitioned by the year of the bar. A full
recompute overwrites it; an incremental run computes only the symbols that
received new bars, keeps the rows that differ from the stored analysis and
rewrites just the years those rows fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.operators.indicators import LONG_AVERAGE, MACD_LONG, MACD_SHORT, RSI_PERIOD, SHORT_AVERAGE, analyze, reach
from barworks.operators.versions import restated_bars
from barworks.plans.store import BarStore
from barworks.schema import ANALYSIS_COLUMNS, ANALYSIS_SCHEMA, STORED_BAR_COLUMNS
from barworks.storage import is_finished, mark_finished

YEAR_COLUMN = "year"
ANALYSIS_TABLE = "bar_analysis"
#: Rows before a bar that its indicators read, and days that hold as many of them in a history without gaps.
HALO_ROWS = reach(SHORT_AVERAGE, LONG_AVERAGE, RSI_PERIOD, MACD_SHORT, MACD_LONG)
HALO_DAYS = 2 * HALO_ROWS


def read_analysis(spark: SparkSession, path: str) -> DataFrame:
    """The analysis table's 14 columns, read with their declared types."""
    schema = T.StructType(ANALYSIS_SCHEMA.fields + [T.StructField(YEAR_COLUMN, T.IntegerType())])
    return spark.read.schema(schema).parquet(path).select(*ANALYSIS_COLUMNS)


def stored_bar_rows(bars: DataFrame) -> DataFrame:
    """Bars with the stored columns; a missing ``id`` becomes null."""
    columns = [F.col(c) if c in bars.columns else F.lit(None).cast("bigint").alias(c) for c in STORED_BAR_COLUMNS]
    return bars.select(*columns)


def write_analysis(rows: DataFrame, path: str, years_only: bool = False) -> None:
    """Write analysis rows partitioned by year; ``years_only`` replaces just the years present."""
    writer = (
        rows.select(*ANALYSIS_COLUMNS)
        .withColumn(YEAR_COLUMN, F.year("date"))
        .sortWithinPartitions("symbol", "date")
        .write.mode("overwrite")
    )
    if years_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(YEAR_COLUMN).parquet(path)


def overwrite_analysis(spark: SparkSession, bars: DataFrame, path: str) -> DataFrame:
    """Recompute every indicator over ``bars``, replace the table at ``path`` and read it back."""
    write_analysis(analyze(bars), path)
    return read_analysis(spark, path)


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` whose key is absent from ``old`` or whose values differ (null equals null)."""
    condition = [new[c].eqNullSafe(old[c]) for c in ANALYSIS_COLUMNS]
    return new.join(old, condition, "left_anti")


def rows_to_recompute(bars: DataFrame, first: DataFrame) -> DataFrame:
    """Stored ``bars`` from each symbol's ``first`` new date on, and as many before it as the widest indicator frame reads.

    ``first`` has symbol and first, the date. Bars long before the earliest of these dates are only read for symbols
    that lack enough rows since then.
    """
    earliest = first.agg(F.min("first")).first()[0]
    since = F.lit(earliest).cast("date") - HALO_DAYS
    before = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("id"))

    def halo(rows: DataFrame) -> DataFrame:
        earlier = rows.join(first, "symbol").where(F.col("date") < F.col("first"))
        return earlier.withColumn("_place", F.row_number().over(before)).where(F.col("_place") <= HALO_ROWS).select(*bars.columns)

    recent = bars.where(F.col("date") >= since)
    enough = halo(recent).groupBy("symbol").count().where(F.col("count") >= HALO_ROWS)
    lacking = first.join(enough, "symbol", "left_anti").select("symbol")
    near = recent if lacking.isEmpty() else recent.union(bars.where(F.col("date") < since).join(lacking, "symbol", "left_semi").select(*bars.columns))
    later = recent.join(first, "symbol").where(F.col("date") >= F.col("first")).select(*bars.columns)
    return halo(near).union(later)


def incremental_changes(old_analysis: DataFrame, bars: DataFrame, new: DataFrame) -> DataFrame:
    """Analysis rows that change when ``new`` bars join the stored ``bars``.

    Indicators look back only, so nothing changes before a symbol's first new bar. They are
    recomputed from there on and compared with the stored rows.
    """
    first = new.groupBy("symbol").agg(F.min("date").alias("first"))
    combined = rows_to_recompute(stored_bar_rows(bars), first).unionByName(stored_bar_rows(new))
    from_first = lambda rows: rows.join(first, "symbol").where(F.col("date") >= F.col("first")).select(*ANALYSIS_COLUMNS)
    return changed_rows(from_first(old_analysis), from_first(analyze(combined)))


def restate_bars(spark: SparkSession, store: BarStore, offers: DataFrame, analysis_path: str, log: str) -> DataFrame:
    """Give stored bars the values of their newest offers, write each correction to ``log`` and recompute the analysis.

    Returns the log as read back. After a stop, a call with the same ``log`` ends the same corrections.
    """
    if not is_finished(spark, log):
        restated_bars(store.bars(), offers).write.mode("overwrite").parquet(log)
        mark_finished(spark, log)
    corrections = spark.read.parquet(log)
    store.correct(corrections, f"{log}-partitions")
    overwrite_analysis(spark, store.bars(), analysis_path)
    return corrections


def merge_analysis(spark: SparkSession, path: str, changes_path: str, staging: str) -> None:
    """Upsert the staged changes at ``changes_path`` into the analysis table by (symbol, date).

    The years touched by the changes are read, merged and staged, then the
    staged copy replaces exactly those year partitions; other years are not
    rewritten. If a stop interrupts the replacement, the next attempt repeats it from the
    finished staged copy and does not read the damaged table.
    """
    if is_finished(spark, staging):
        write_analysis(spark.read.parquet(staging), path, years_only=True)
        return
    changes = spark.read.parquet(changes_path)
    years = [r[0] for r in changes.select(F.year("date")).distinct().collect()]
    if not years:
        return
    current = read_analysis(spark, path).where(F.year("date").isin(years))
    kept = current.join(changes.select("symbol", "date"), ["symbol", "date"], "left_anti")
    kept.unionByName(changes.select(*ANALYSIS_COLUMNS)).write.mode("overwrite").parquet(staging)
    mark_finished(spark, staging)
    write_analysis(spark.read.parquet(staging), path, years_only=True)
