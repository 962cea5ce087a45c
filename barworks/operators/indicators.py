"""Per-symbol indicators over a daily bar table.

All indicators share one window specification (partitioned by symbol,
ordered by date), so Catalyst plans a single exchange and a single sort for
the whole set. Frames count rows, not calendar days. The arithmetic stays in
decimals: an average of ``decimal(10,4)`` closes is exact to 8 places and
every rounding is half away from zero.

The functions take the key, order and price column names and the periods as
parameters; the defaults are those of the stored bar table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barworks.schema import ANALYSIS_COLUMNS, ANALYSIS_SCHEMA

SHORT_AVERAGE = 5
LONG_AVERAGE = 20
RSI_PERIOD = 14
MACD_SHORT = 12
MACD_LONG = 26


def series_window(key: str | list[str] = "symbol", order: str = "date", tiebreak: str | None = None) -> WindowSpec:
    """Rows of one symbol in date order; ``tiebreak`` orders rows that share a date."""
    order_by = [F.col(order)] + ([F.col(tiebreak)] if tiebreak else [])
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys).orderBy(*order_by)


def _mean(price: str, n: int, window: WindowSpec) -> Column:
    return F.avg(price).over(window.rowsBetween(1 - n, Window.currentRow))


def sma(n: int, price: str = "close", window: WindowSpec | None = None) -> Column:
    """Mean of the last ``n`` rows' price, current row included, rounded to 4 places."""
    return F.round(_mean(price, n, window or series_window()), 4)


def daily_return_expr(price: str = "close", window: WindowSpec | None = None) -> Column:
    """Percentage change from the previous row, rounded to 4 places; null without a usable previous price."""
    previous = F.lag(price, 1).over(window or series_window())
    change = F.try_divide((F.col(price) - previous) * F.lit(100), previous)
    return F.round(change, 4).cast("decimal(20,4)")


def daily_range_expr(high: str = "high", low: str = "low") -> Column:
    """High minus low; negative when the bar has high below low."""
    return F.round(F.col(high) - F.col(low), 4)


def signal_expr(short: str | Column, long: str | Column) -> Column:
    """``BUY`` when the short average is above the long one, ``SELL`` when below, else ``HOLD``."""
    s = F.col(short) if isinstance(short, str) else short
    lg = F.col(long) if isinstance(long, str) else long
    return F.when(s > lg, F.lit("BUY")).when(s < lg, F.lit("SELL")).otherwise(F.lit("HOLD"))


def rsi_means(period: int = RSI_PERIOD, daily_return: str = "daily_return", window: WindowSpec | None = None) -> tuple[Column, Column]:
    """Mean gain and mean loss over the ``period`` rows before the current one.

    Gains and losses are the positive and negated negative parts of the daily
    return; a null return counts as neither but still counts in the means.
    """
    frame = (window or series_window()).rowsBetween(-period, -1)
    r = F.col(daily_return)
    gain = F.when(r > 0, r).otherwise(F.lit(0))
    loss = F.when(r < 0, -r).otherwise(F.lit(0))
    return F.avg(gain).over(frame), F.avg(loss).over(frame)


def rsi_from_means(mean_gain: str, mean_loss: str) -> Column:
    """``100 * G / (G + L)`` rounded half away from zero to 4 places; 100 when L is 0 or unknown.

    The quotient is taken as an exact integer division of the 8-place means,
    so no intermediate rounding can move a tie.
    """
    g, lo = F.col(mean_gain), F.col(mean_loss)
    # round(1e6 * G / (G + L)) for non-negative G and L, as one floor division
    tenths_of_bp = F.expr(f"(2000001 * `{mean_gain}` + `{mean_loss}`) div (2 * (`{mean_gain}` + `{mean_loss}`))")
    exact = tenths_of_bp.cast("decimal(22,0)") / F.lit(10000)
    return F.when(lo.isNull() | (lo == 0) | g.isNull(), F.lit(100)).otherwise(exact).cast("decimal(22,4)")


def macd_expr(
    short_period: int = MACD_SHORT, long_period: int = MACD_LONG, price: str = "close", window: WindowSpec | None = None
) -> Column:
    """Short simple mean minus long simple mean, rounded once to 4 places."""
    w = window or series_window()
    return F.round(_mean(price, short_period, w) - _mean(price, long_period, w), 4).cast("decimal(12,4)")


def moving_averages(bars: DataFrame, short: int = SHORT_AVERAGE, long: int = LONG_AVERAGE, tiebreak: str | None = None) -> DataFrame:
    """Add ``sma_<short>`` and ``sma_<long>``."""
    w = series_window(tiebreak=tiebreak)
    return bars.withColumns({f"sma_{short}": sma(short, window=w), f"sma_{long}": sma(long, window=w)})


def daily_return(bars: DataFrame, tiebreak: str | None = None) -> DataFrame:
    """Add ``daily_return``, the percent change from the symbol's previous stored bar."""
    return bars.withColumn("daily_return", daily_return_expr(window=series_window(tiebreak=tiebreak)))


def daily_range(bars: DataFrame) -> DataFrame:
    """Add ``daily_range``, high minus low."""
    return bars.withColumn("daily_range", daily_range_expr())


def rsi(bars: DataFrame, period: int = RSI_PERIOD, tiebreak: str | None = None) -> DataFrame:
    """Add ``rsi_<period>``; adds ``daily_return`` first when it is missing."""
    if "daily_return" not in bars.columns:
        bars = daily_return(bars, tiebreak)
    mean_gain, mean_loss = rsi_means(period, window=series_window(tiebreak=tiebreak))
    return (
        bars.withColumns({"_mean_gain": mean_gain, "_mean_loss": mean_loss})
        .withColumn(f"rsi_{period}", rsi_from_means("_mean_gain", "_mean_loss"))
        .drop("_mean_gain", "_mean_loss")
    )


def macd(bars: DataFrame, short_period: int = MACD_SHORT, long_period: int = MACD_LONG, tiebreak: str | None = None) -> DataFrame:
    """Add ``macd``, the difference of two simple means of the close."""
    return bars.withColumn("macd", macd_expr(short_period, long_period, window=series_window(tiebreak=tiebreak)))


def trade_signal(bars: DataFrame, short: int = SHORT_AVERAGE, long: int = LONG_AVERAGE, tiebreak: str | None = None) -> DataFrame:
    """Add the moving averages when missing, then ``signal`` from their rounded values."""
    if f"sma_{short}" not in bars.columns or f"sma_{long}" not in bars.columns:
        bars = moving_averages(bars, short, long, tiebreak)
    return bars.withColumn("signal", signal_expr(f"sma_{short}", f"sma_{long}"))


def add_indicators(
    bars: DataFrame,
    short: int = SHORT_AVERAGE,
    long: int = LONG_AVERAGE,
    rsi_period: int = RSI_PERIOD,
    macd_short: int = MACD_SHORT,
    macd_long: int = MACD_LONG,
    tiebreak: str | None = None,
    key: str | list[str] = "symbol",
) -> DataFrame:
    """Every indicator, with output names that follow the periods.

    Two projections: the first holds all window expressions that read only
    bar columns, the second the RSI, which reads the daily return. Both use
    the same window, so the plan has one exchange and one sort.
    """
    w = series_window(key, tiebreak=tiebreak)
    first = bars.withColumns(
        {
            f"sma_{short}": sma(short, window=w),
            f"sma_{long}": sma(long, window=w),
            "daily_return": daily_return_expr(window=w),
            "daily_range": daily_range_expr(),
            "macd": macd_expr(macd_short, macd_long, window=w),
        }
    )
    mean_gain, mean_loss = rsi_means(rsi_period, window=w)
    second = first.withColumns(
        {
            "signal": signal_expr(f"sma_{short}", f"sma_{long}"),
            "_mean_gain": mean_gain,
            "_mean_loss": mean_loss,
        }
    )
    return second.withColumn(f"rsi_{rsi_period}", rsi_from_means("_mean_gain", "_mean_loss")).drop(
        "_mean_gain", "_mean_loss"
    )


def reach(short: int, long: int, rsi_period: int, macd_short: int, macd_long: int) -> int:
    """How many rows before the current one the widest frame reads.

    A mean of ``n`` rows reads ``n - 1`` earlier rows; the RSI reads the
    returns of ``rsi_period`` earlier rows, and each return one more close.
    """
    return max(max(short, long, macd_short, macd_long) - 1, rsi_period + 1)


def with_halo(bars: DataFrame, span_days: int, halo: int, tiebreak: str | None = None) -> DataFrame:
    """Cut each symbol's history into spans of ``span_days`` days, each carrying the ``halo`` rows before it.

    Adds ``_span`` (the span number) and ``_halo`` (true for a carried row).
    Windows partitioned by symbol and span then see, for every own row, the
    same earlier rows as over the whole history, while a long history is
    spread over many tasks. The carried rows are the newest ``halo`` rows of
    the previous ``halo`` non-empty spans (each holds at least one row), found
    with per-span top-k limits, so no step gathers a whole history.
    """
    order = [F.desc("date")] + ([F.desc(tiebreak)] if tiebreak else [])
    spanned = bars.withColumn("_span", F.floor(F.unix_date("date") / span_days))
    newest = Window.partitionBy("symbol", "_span").orderBy(*order)
    row = F.struct(*[F.col(c) for c in bars.columns])
    tails = (
        spanned.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= halo)
        .groupBy("symbol", "_span")
        .agg(F.collect_list(F.struct(F.col("date"), *([F.col(tiebreak)] if tiebreak else []), row.alias("bar"))).alias("_tail"))
    )
    earlier = Window.partitionBy("symbol").orderBy("_span").rowsBetween(-halo, -1)
    carried = tails.select(
        "symbol",
        "_span",
        F.slice(F.sort_array(F.flatten(F.collect_list("_tail").over(earlier)), asc=False), 1, halo).alias("_carry"),
    )
    halo_rows = carried.select("_span", F.explode("_carry").alias("c")).select("c.bar.*", "_span")
    return spanned.withColumn("_halo", F.lit(False)).unionByName(halo_rows.withColumn("_halo", F.lit(True)))


def add_indicators_spread(
    bars: DataFrame,
    span_days: int = 366,
    short: int = SHORT_AVERAGE,
    long: int = LONG_AVERAGE,
    rsi_period: int = RSI_PERIOD,
    macd_short: int = MACD_SHORT,
    macd_long: int = MACD_LONG,
    tiebreak: str | None = None,
) -> DataFrame:
    """``add_indicators`` with each history split into date spans of ``span_days``.

    For histories too long for one task (intraday bars, or a symbol holding a
    large share of all rows). The results equal ``add_indicators``; the price
    is two small extra shuffles and the carried rows.
    """
    halo = reach(short, long, rsi_period, macd_short, macd_long)
    spread = with_halo(bars, span_days, halo, tiebreak)
    computed = add_indicators(
        spread, short, long, rsi_period, macd_short, macd_long, tiebreak=tiebreak, key=["symbol", "_span"]
    )
    return computed.where(~F.col("_halo")).drop("_span", "_halo")


def analysis_columns(indicators: DataFrame) -> DataFrame:
    """The analysis table's 14 columns in their fixed order; the row id and helpers are dropped."""
    return indicators.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ANALYSIS_SCHEMA.fields])


def analyze(bars: DataFrame) -> DataFrame:
    """Every indicator over the whole history, shaped as the 14-column analysis table.

    Rows that share a symbol and date are ordered by ``id`` when the input has one,
    so the result does not depend on the input order.
    """
    tiebreak = "id" if "id" in bars.columns else None
    return analysis_columns(add_indicators(bars, tiebreak=tiebreak))


__all__ = [
    "ANALYSIS_COLUMNS",
    "add_indicators",
    "add_indicators_spread",
    "analysis_columns",
    "analyze",
    "daily_range",
    "daily_return",
    "macd",
    "moving_averages",
    "rsi",
    "series_window",
    "trade_signal",
]
