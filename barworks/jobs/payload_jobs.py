"""Jobs over the saved quote responses of a data folder: classification and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.jobs import tables
from barworks.operators import payloads, quality
from barworks.schema import CLEAN_BAR_COLUMNS
from barworks.storage import run_folder


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct response, usable or failed, with the first error that applies."""
    return payloads.classify_payloads(tables.responses(spark, data_dir))


def explode_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dated entry of every usable response body, in body order."""
    return payloads.explode_series(tables.responses(spark, data_dir))


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series entries with plain field names and their raw texts."""
    return payloads.rename_fields(tables.responses(spark, data_dir))


def cast_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series entries typed as date, decimal prices and integer volume; null where unparsable."""
    return payloads.cast_bars(tables.responses(spark, data_dir))


def tag_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested symbol of every series entry."""
    return payloads.tag_symbol(tables.responses(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed series entries without a missing or unparsable value."""
    return payloads.drop_incomplete(tables.responses(spark, data_dir))


def positive_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete series entries that traded."""
    return payloads.positive_volume(tables.responses(spark, data_dir))


def check_bar_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of every series entry: accepted, or the first broken rule."""
    return payloads.check_bar_contract(tables.responses(spark, data_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, valid daily bars, one per request and date. Refused entries are written to a quarantine with their reason.

    Bodies are parsed once, into a table of all entries that both are read from.
    """
    folder = run_folder(spark, "clean")
    payloads.typed_entries(tables.responses(spark, data_dir)).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    payloads.refused(entries).distinct().write.parquet(f"{folder}/quarantine")
    return payloads.accepted(entries).select(*CLEAN_BAR_COLUMNS).distinct()


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of refused series entries and return it as read back."""
    path = f"{run_folder(spark, 'quarantine')}/rejected_rows"
    payloads.rejected_rows(tables.responses(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused entries and affected requests per reason."""
    return quality.rejection_counts(payloads.rejected_rows(tables.responses(spark, data_dir)))


def preview_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw entries of every usable response, uncleaned."""
    return quality.preview_payload(tables.responses(spark, data_dir), 5)


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars numbered from the newest date of their request."""
    return quality.newest_first(payloads.clean_bars(tables.responses(spark, data_dir)))


def edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest and the oldest clean bar of every request."""
    return quality.edge_rows(payloads.clean_bars(tables.responses(spark, data_dir)))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types, null counts and sizes of the clean bars."""
    return quality.profile_columns(payloads.clean_bars(tables.responses(spark, data_dir)))
