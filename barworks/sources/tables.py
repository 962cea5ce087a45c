"""Readers of the request log, the saved responses and the bar store.

Every reader declares its schema, so a scan never samples files to infer
types, and Catalyst can prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.schema import REQUEST_SCHEMA, RESPONSE_SCHEMA, STORED_BAR_SCHEMA


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The request log: request_seq, symbol, requested_at."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved responses: request_seq, symbol, http_status, body, fetched_at."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Saved responses as a stream of the Parquet files that arrive at ``path``.

    ``path`` may be a folder of files or a pattern. ``files_per_batch`` caps the files of one micro-batch.
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored bar table with its declared schema; nothing is filtered or fixed."""
    return spark.read.schema(STORED_BAR_SCHEMA).parquet(path)


def scan_symbol(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """One symbol's stored bars. The symbol is a bound literal, never query text,
    and the equality is pushed into the Parquet scan."""
    return scan_table(spark, path).where(F.col("symbol") == F.lit(symbol))
