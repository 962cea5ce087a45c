"""Locations of the input tables inside a data folder.

A data folder holds one Parquet table per name: ``quote_requests``,
``quote_responses`` and ``price_bars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.sources.tables import read_requests, read_responses, scan_table

REQUESTS = "quote_requests"
RESPONSES = "quote_responses"
BARS = "price_bars"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, REQUESTS))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, table_path(data_dir, RESPONSES))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, BARS))
