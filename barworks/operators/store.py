"""Insert-if-absent logic of the bar store, as DataFrame operators.

The store never updates a bar. A key offered more than once goes to its
first offer, by a caller-chosen order (the request number for a batch
ingest, the arrival time for a stream). The choice is an aggregation with a
map-side combine, so a symbol requested in a large share of all requests
is reduced to one row per key before it is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.schema import BAR_COLUMNS

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def first_offers(candidates: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per (symbol, date): the offer that sorts first by ``order``.

    ``order`` defaults to ``["request_seq"]``; the columns in ``order`` are
    kept in the output.
    """
    order = order or ["request_seq"]
    offer = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in VALUE_COLUMNS])
    return (
        candidates.groupBy("symbol", "date")
        .agg(F.min(offer).alias("_first"))
        .select("symbol", "date", *[F.col(f"_first.{c}").alias(c) for c in VALUE_COLUMNS + order])
    )


def absent_from(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``bars`` whose (symbol, date) is not in ``stored``; symbols compare exactly."""
    return bars.join(stored.select("symbol", "date"), ["symbol", "date"], "left_anti")


def new_bars(candidates: DataFrame, stored: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Offered bars whose key is not stored yet, the first offer winning per key.

    Offers of a key that is already stored are dropped whatever their values.
    Copies of the same offer collapse in the aggregation.
    """
    order = order or ["request_seq"]
    winners = first_offers(candidates, order)
    return absent_from(winners, stored).select(*BAR_COLUMNS, *order)


def backfill_late_bars(new: DataFrame, stored: DataFrame) -> DataFrame:
    """New bars dated before their symbol's newest stored bar, that is, gap fills.

    Symbols without stored bars give no rows. The per-symbol newest date is a
    table of one row per symbol.
    """
    latest = stored.groupBy("symbol").agg(F.max("date").alias("_latest"))
    return new.join(latest, "symbol").where(F.col("date") < F.col("_latest")).drop("_latest")


def next_ids(new: DataFrame, start_after: int | Column) -> Column:
    """Row ids above ``start_after``, distinct across ``new``; gaps are allowed."""
    return (F.lit(start_after) if isinstance(start_after, int) else start_after) + 1 + F.monotonically_increasing_id()


def max_id(stored: DataFrame) -> int:
    """The largest stored row id, or 0 for an empty store (one scalar)."""
    value = stored.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def audit_columns(new: DataFrame, stored: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Give new bars an ``id`` past every stored id and a ``processed_at`` time.

    ``run_time`` fixes the processing time, so a rerun stamps the same value;
    without it the current time is used.
    """
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    return new.withColumn("id", next_ids(new, max_id(stored))).withColumn("processed_at", stamp)
