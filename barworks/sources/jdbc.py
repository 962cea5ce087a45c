"""Bars from and analysis to a relational database through Spark's JDBC source.

The bar scan is split into ``partitions`` range queries on ``date``, so a
large table is read by many tasks. A symbol filter is passed as a column
predicate, which Spark pushes into the SQL it sends; the symbol is never
pasted into query text.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.schema import ANALYSIS_COLUMNS, STORED_BAR_COLUMNS

ANALYSIS_COLUMN_TYPES = (
    "symbol VARCHAR(10), date DATE, open DECIMAL(10,4), high DECIMAL(10,4), low DECIMAL(10,4), "
    "close DECIMAL(10,4), volume BIGINT, sma_5 DECIMAL(11,4), sma_20 DECIMAL(11,4), "
    "daily_return DECIMAL(20,4), daily_range DECIMAL(12,4), signal VARCHAR(4), "
    "rsi_14 DECIMAL(22,4), macd DECIMAL(12,4)"
)


def read_bars(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    table: str,
    first_date: date | str,
    last_date: date | str,
    partitions: int = 16,
) -> DataFrame:
    """The stored bar table read in ``partitions`` parallel date ranges.

    ``first_date`` and ``last_date`` are those of the table, so that each range holds its share of the rows.
    """
    frame = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "date")
        .option("lowerBound", str(first_date))
        .option("upperBound", str(last_date))
        .option("numPartitions", partitions)
        .options(**properties)
        .load()
    )
    return frame.select(*STORED_BAR_COLUMNS)


def read_symbol(spark: SparkSession, url: str, properties: dict[str, str], symbol: str, **scan) -> DataFrame:
    """One symbol's bars; the equality is pushed into the database query as a bound filter."""
    return read_bars(spark, url, properties, **scan).where(F.col("symbol") == F.lit(symbol))


def write_analysis(analysis: DataFrame, url: str, properties: dict[str, str], table: str) -> None:
    """Replace the analysis table, keeping its definition (truncate, then batched inserts)."""
    (
        analysis.select(*ANALYSIS_COLUMNS)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", 10000)
        .option("createTableColumnTypes", ANALYSIS_COLUMN_TYPES)
        .options(**properties)
        .mode("overwrite")
        .save()
    )
