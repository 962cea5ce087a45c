"""How bars changed between responses: versions over time, and stored bars that have since been revised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.indicators import LONG_AVERAGE, SHORT_AVERAGE, series_window, signal_expr, trade_signal
from barworks.operators.store import VALUE_COLUMNS

ARRIVAL = ["fetched_at", "request_seq"]


def _differs_from_last(*group: str) -> Column:
    """Whether a row's values differ from those that arrived just before it in its group."""
    last = F.lag("_values").over(Window.partitionBy(*group).orderBy(*ARRIVAL))
    return last.isNull() | (last != F.col("_values"))


def bar_versions(offers: DataFrame) -> DataFrame:
    """Every value that a bar was ever given, with the time it held.

    ``offers`` are accepted bars with ``fetched_at`` and ``request_seq``. Rows that repeat the value before them are dropped within each
    day of arrival first, so that a symbol requested very often does not bring all its offers into one task.
    """
    rows = offers.select(
        "symbol", "date", *ARRIVAL, F.struct(*VALUE_COLUMNS).alias("_values"), F.to_date("fetched_at").alias("_day")
    )
    for group in (["symbol", "date", "_day"], ["symbol", "date"]):
        rows = rows.withColumn("_new", _differs_from_last(*group)).where("_new")
    history = Window.partitionBy("symbol", "date").orderBy(*ARRIVAL)
    return rows.select(
        "symbol",
        "date",
        F.row_number().over(history).alias("version"),
        "_values.*",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(history).alias("valid_to"),
    )


def restated_bars(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Stored bars that differ from their newest offer, with the present values as ``old_*`` and the new ones.

    The newest offer is the one with the largest ``request_seq``. Bars that were never offered give no row.
    """
    newest = offers.groupBy("symbol", "date").agg(F.max(F.struct("request_seq", *VALUE_COLUMNS)).alias("_new"))
    differs = F.lit(False)
    for c in VALUE_COLUMNS:
        differs = differs | (F.col(c) != F.col(f"_new.{c}"))
    return stored.join(newest, ["symbol", "date"]).where(differs).select(
        "id",
        "symbol",
        "date",
        *[F.col(c).alias(f"old_{c}") for c in VALUE_COLUMNS],
        *[F.col(f"_new.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("_new.request_seq").alias("request_seq"),
    )


def signals_as_known(versions: DataFrame) -> DataFrame:
    """Each bar's close and signal as they stood when the bar first arrived (``known_at``), beside those of today.

    ``versions`` is the result of ``bar_versions``, read from a written table, since each part below reads it. A bar that arrived later
    than another one, such as a filled gap, counts in the other's signal of today only. The list of earlier days has one entry per
    trading day of a symbol, however often the symbol was requested.
    """
    today = trade_signal(versions.where("valid_to is null")).select(
        "symbol", "date", F.col("close").alias("close_now"), F.col("signal").alias("signal_now")
    )
    until_here = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = versions.where("version = 1").select("symbol", "date", F.col("valid_from").alias("known_at"))
    days = bars.withColumn("_days", F.collect_list(F.struct("date", "known_at")).over(until_here))
    known = F.filter("_days", lambda day: day["known_at"] <= F.col("known_at"))
    averaged = days.select(
        "symbol", F.col("date").alias("_bar"), F.col("known_at").alias("_at"), F.posexplode(F.slice(F.reverse(known), 1, LONG_AVERAGE))
    ).select("symbol", F.col("col.date").alias("date"), "_at", "_bar", "pos")

    # Each day that an average reads takes the last value served by then: versions and readings in one order of time.
    served = versions.select("symbol", "date", F.col("valid_from").alias("_at"), "version", "close")
    timeline = Window.partitionBy("symbol", "date").orderBy("_at", F.asc_nulls_last("version"))
    last_served = F.last("close", ignorenulls=True).over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    readings = served.unionByName(averaged, allowMissingColumns=True).withColumn("close", last_served).where("_bar is not null")
    short = F.round(F.avg(F.when(F.col("pos") < SHORT_AVERAGE, F.col("close"))), 4)
    then = readings.groupBy("symbol", F.col("_bar").alias("date")).agg(
        F.max("_at").alias("known_at"),
        F.max(F.when(F.col("pos") == 0, F.col("close"))).alias("close_then"),
        signal_expr(short, F.round(F.avg("close"), 4)).alias("signal_then"),
    )
    return then.join(today, ["symbol", "date"])
