"""Report datasets of the dashboard, over the analysis table.

Each report is a lazy DataFrame. A filter on a given ``symbol`` is pushed below the
per-symbol windows by Catalyst. For the default symbol, filter the bars before their
analysis, since a join is not pushed. Date filters are applied after the indicators, as the
indicators of a kept row depend on earlier bars.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.labels import (
    price_label,
    return_direction,
    return_label,
    signal_marker,
    volume_label,
)
from barworks.ordering import with_total_before

SNAPSHOT_COLUMNS = ["symbol", "date", "close", "daily_return", "volume", "signal"]
HISTORY_COLUMNS = [
    "symbol",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "sma_5",
    "sma_20",
    "daily_return",
    "daily_range",
    "signal",
]
DETAIL_COLUMNS = ["date", "close", "sma_5", "sma_20", "daily_return", "daily_range", "signal", "volume"]


def latest_per_symbol(analysis: DataFrame) -> DataFrame:
    """Each symbol's newest row: symbol, date, close, daily_return, volume, signal.

    A top-1 per symbol, which Spark plans as a window group limit; over the
    output of the indicators it reuses their partitioning by symbol.
    """
    newest = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("close"), F.desc("volume"))
    return (
        analysis.select(*SNAPSHOT_COLUMNS)
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def symbol_offsets(df: DataFrame) -> DataFrame:
    """Per symbol, the number of rows of all smaller symbols (code-point order).

    One row per symbol is summed up over range-partitioned rows, so no task sees all symbols.
    """
    counts = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    return with_total_before(counts, [], ["symbol"], F.col("_n"), "_offset").select("symbol", "_offset")


def history(analysis: DataFrame) -> DataFrame:
    """The analysis without RSI and MACD, with ``position``: the rank by symbol, then date.

    Positions are the symbol's offset plus the row's rank within its symbol,
    so no step orders the whole table in one task.
    """
    within = Window.partitionBy("symbol").orderBy("date", "close", "volume")
    ranked = analysis.select(*HISTORY_COLUMNS).withColumn("_within", F.row_number().over(within) - 1)
    return (
        ranked.join(symbol_offsets(analysis), "symbol")
        .withColumn("position", (F.col("_offset") + F.col("_within")).cast("bigint"))
        .select(*HISTORY_COLUMNS, "position")
    )


def default_symbol(df: DataFrame) -> DataFrame:
    """A one-row frame holding the smallest symbol in code-point order."""
    return df.agg(F.min("symbol").alias("symbol"))


def filter_symbol(analysis: DataFrame, symbol: str | None = None) -> DataFrame:
    """Rows of one symbol, matched exactly; by default the smallest symbol."""
    if symbol is not None:
        return analysis.where(F.col("symbol") == F.lit(symbol))
    # The default is a single row, so broadcasting it is bounded by construction.
    return analysis.join(F.broadcast(default_symbol(analysis)), "symbol", "left_semi")


def filter_dates(analysis: DataFrame, start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included; no filter unless both ends are given."""
    if start is None or end is None:
        return analysis
    return analysis.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def selection(
    analysis: DataFrame, symbol: str | None = None, start: date | str | None = None, end: date | str | None = None
) -> DataFrame:
    """The dashboard selection: one symbol and a date range, after the indicators."""
    return filter_dates(filter_symbol(analysis, symbol), start, end)


def detail_table(selected: DataFrame) -> DataFrame:
    """The detail table, newest first, with ``position`` 0 for the newest bar."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("close"))
    return selected.withColumn("position", F.row_number().over(newest_first) - 1).select(
        *DETAIL_COLUMNS, "position"
    )


def price_series(selected: DataFrame) -> DataFrame:
    """Close and both moving averages of the selection."""
    return selected.select("date", "close", "sma_5", "sma_20")


def volume_series(selected: DataFrame) -> DataFrame:
    """Volume and up or down direction of the selection; bars without a return count as up."""
    return selected.select("date", "volume", return_direction("daily_return").alias("direction"))


def return_series(selected: DataFrame) -> DataFrame:
    """Daily return and direction of the selection, without bars that have no return."""
    return selected.where(F.col("daily_return").isNotNull()).select(
        "date", "daily_return", return_direction("daily_return").alias("direction")
    )


def close_comparison(bars: DataFrame) -> DataFrame:
    """Raw closes of all symbols and dates: no filter, no rebasing, no filling."""
    return bars.select("symbol", "date", "close")


def close_comparison_wide(bars: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """One row per date with the closes of all symbols side by side, for the comparison chart.

    With ``symbols``, each of them is a column. Without, ``closes`` maps every symbol
    to its close, since a table cannot have a column for each symbol of a market.
    """
    if symbols is not None:
        return bars.groupBy("date").pivot("symbol", symbols).agg(F.max("close"))
    closes = bars.where(F.col("symbol").isNotNull()).groupBy("date", "symbol").agg(F.max("close").alias("close"))
    return closes.groupBy("date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("symbol", "close")))).alias("closes")
    )


def quote_labels(analysis: DataFrame) -> DataFrame:
    """Close as a dollar price and return as a signed percent, per analysed bar."""
    return analysis.select(
        "symbol", "date", price_label("close").alias("price_label"), return_label("daily_return").alias("return_label")
    )


def volume_labels(bars: DataFrame) -> DataFrame:
    """Volume as a short label in millions, thousands or digits, per bar."""
    return bars.select("symbol", "date", "volume", volume_label("volume").alias("volume_label"))


def signal_markers(analysis: DataFrame) -> DataFrame:
    """Coloured marker of each analysed bar's signal."""
    return analysis.select("symbol", "date", "signal", signal_marker("signal").alias("marker"))


def return_directions(analysis: DataFrame) -> DataFrame:
    """Up or down day of each analysed bar."""
    return analysis.select("symbol", "date", "daily_return", return_direction("daily_return").alias("direction"))


def snapshot_cards(analysis: DataFrame) -> DataFrame:
    """Per-symbol cards of the newest bar: marker, price, return and volume labels, signal."""
    return latest_per_symbol(analysis).select(
        "symbol",
        signal_marker("signal").alias("marker"),
        price_label("close").alias("price_label"),
        return_label("daily_return").alias("return_label"),
        volume_label("volume").alias("volume_label"),
        "signal",
    )
