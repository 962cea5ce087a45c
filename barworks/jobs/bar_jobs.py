"""Jobs over the stored bar table of a data folder: indicators, reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.jobs import tables
from barworks.operators import indicators, quality, reports
from barworks.plans import analysis as analysis_plan
from barworks.sources.tables import scan_symbol as read_symbol
from barworks.storage import run_folder

# Window the dashboard's date filter is shown with in the filter_dates job.
FILTER_START = "2024-08-01"
FILTER_END = "2024-09-30"
# The symbol read by the scan_symbol job.
SCAN_SYMBOL = "QZX"


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.analyze(tables.bars(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-row and 20-row simple moving averages of each bar's close."""
    return indicators.moving_averages(tables.bars(spark, data_dir), tiebreak="id").select(
        "symbol", "date", "close", "sma_5", "sma_20"
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each bar's close from the symbol's previous stored bar."""
    return indicators.daily_return(tables.bars(spark, data_dir), tiebreak="id").select(
        "symbol", "date", "close", "daily_return"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-period relative strength index of each bar."""
    return indicators.rsi(tables.bars(spark, data_dir), tiebreak="id").select("symbol", "date", "rsi_14")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-row minus 26-row simple mean of the close."""
    return indicators.macd(tables.bars(spark, data_dir), tiebreak="id").select("symbol", "date", "macd")


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """High minus low of each bar."""
    return indicators.daily_range(tables.bars(spark, data_dir)).select("symbol", "date", "high", "low", "daily_range")


def trade_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUY, SELL or HOLD of each bar from its rounded moving averages."""
    return indicators.trade_signal(tables.bars(spark, data_dir), tiebreak="id").select(
        "symbol", "date", "sma_5", "sma_20", "signal"
    )


def analysis_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with every indicator, shaped as the 14-column analysis table."""
    with_ids = indicators.add_indicators(tables.bars(spark, data_dir), tiebreak="id")
    return indicators.analysis_columns(with_ids)


def custom_period_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators with averages of 10 and 50 rows, a 7-row RSI and a 5/35 MACD."""
    computed = indicators.add_indicators(
        tables.bars(spark, data_dir), short=10, long=50, rsi_period=7, macd_short=5, macd_long=35, tiebreak="id"
    )
    return computed.select("symbol", "date", "sma_10", "sma_50", "signal", "rsi_7", "macd")


def analyze_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every indicator over the stored bars and replace the analysis table."""
    path = f"{run_folder(spark, 'analysis')}/{analysis_plan.ANALYSIS_TABLE}"
    return analysis_plan.overwrite_analysis(spark, tables.bars(spark, data_dir), path)


def overwrite_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a freshly computed analysis over the table's earlier content and read it back."""
    path = f"{run_folder(spark, 'analysis')}/{analysis_plan.ANALYSIS_TABLE}"
    return analysis_plan.overwrite_analysis(spark, tables.bars(spark, data_dir), path)


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest analysed bar."""
    return reports.latest_per_symbol(_analysis(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's full history with its position in symbol and date order."""
    return reports.history(_analysis(spark, data_dir))


def filter_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis rows of the default symbol, the smallest one."""
    return _default_selection(spark, data_dir)


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows of August and September 2024, computed over the full history."""
    return reports.filter_dates(_analysis(spark, data_dir), FILTER_START, FILTER_END)


def _default_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis of the default symbol. Its bars are picked first, so no other history is analysed."""
    return indicators.analyze(reports.filter_symbol(tables.bars(spark, data_dir)))


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail table of the default selection, newest first."""
    return reports.detail_table(_default_selection(spark, data_dir))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price chart data of the default selection."""
    return reports.price_series(_default_selection(spark, data_dir))


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume chart data of the default selection."""
    return reports.volume_series(_default_selection(spark, data_dir))


def return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data of the default selection."""
    return reports.return_series(_default_selection(spark, data_dir))


def close_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw closes of every symbol and date."""
    return reports.close_comparison(tables.bars(spark, data_dir))


def close_comparison_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date with the closes of all symbols."""
    return reports.close_comparison_wide(tables.bars(spark, data_dir))


def snapshot_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-symbol cards of the newest bars."""
    return reports.snapshot_cards(_analysis(spark, data_dir))


def quote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and return labels of every analysed bar."""
    return reports.quote_labels(_analysis(spark, data_dir))


def volume_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short volume labels of every bar."""
    return reports.volume_labels(tables.bars(spark, data_dir))


def signal_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coloured signal markers of every analysed bar."""
    return reports.signal_markers(_analysis(spark, data_dir))


def return_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up or down day of every analysed bar."""
    return reports.return_directions(_analysis(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored bars and whether the table is empty."""
    return quality.row_count(tables.bars(spark, data_dir))


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored symbols in code-point order."""
    return quality.list_symbols(tables.bars(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last stored date."""
    return quality.date_bounds(tables.bars(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored bar table."""
    return tables.bars(spark, data_dir)


def scan_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars of one symbol, given as a parameter."""
    return read_symbol(spark, tables.table_path(data_dir, tables.BARS), SCAN_SYMBOL)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days missing inside each symbol's stored history."""
    return quality.history_gaps(tables.bars(spark, data_dir))


def check_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that break the bar contract, with the reason."""
    return quality.check_stored_bars(tables.bars(spark, data_dir))


def approx_symbol_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct requested symbols."""
    return quality.approx_symbol_count(tables.requests(spark, data_dir))
