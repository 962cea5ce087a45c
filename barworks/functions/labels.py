"""Display labels for the dashboard, as column expressions.

All rounding is done on decimals, half away from zero, before the value is
turned into text, so a label never depends on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers shown next to a signal: buy, sell, anything else.
BUY_MARKER = "🟢"
SELL_MARKER = "🔴"
OTHER_MARKER = "🟡"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def volume_label(volume: str | Column = "volume") -> Column:
    """Short volume text: ``1.13M`` from a million, ``1.2K`` from a thousand, else digits."""
    v = _col(volume)
    exact = v.cast("decimal(20,0)")
    millions = F.round(exact / F.lit(1_000_000), 2).cast("decimal(22,2)").cast("string")
    thousands = F.round(exact / F.lit(1_000), 1).cast("decimal(22,1)").cast("string")
    return (
        F.when(v >= 1_000_000, F.concat(millions, F.lit("M")))
        .when(v >= 1_000, F.concat(thousands, F.lit("K")))
        .otherwise(v.cast("string"))
    )


def signal_marker(signal: str | Column = "signal") -> Column:
    """Coloured marker for a signal; anything but BUY or SELL, null included, is yellow."""
    s = _col(signal)
    return (
        F.when(s == F.lit("BUY"), F.lit(BUY_MARKER))
        .when(s == F.lit("SELL"), F.lit(SELL_MARKER))
        .otherwise(F.lit(OTHER_MARKER))
    )


def price_label(close: str | Column = "close") -> Column:
    """Close as a dollar price with exactly two decimals, such as ``$123.45``."""
    c = _col(close)
    return F.concat(F.lit("$"), F.round(c, 2).cast("decimal(38,2)").cast("string"))


def return_label(daily_return: str | Column = "daily_return") -> Column:
    """Return as a signed percent with two decimals, such as ``+1.23%``; ``N/A`` when null."""
    r = _col(daily_return)
    sign = F.when(r >= 0, F.lit("+")).otherwise(F.lit("-"))
    magnitude = F.round(F.abs(r), 2).cast("decimal(38,2)").cast("string")
    return F.when(r.isNull(), F.lit("N/A")).otherwise(F.concat(sign, magnitude, F.lit("%")))


def return_direction(daily_return: str | Column = "daily_return") -> Column:
    """``up`` for a return of zero or more, or no return; ``down`` for a negative one."""
    r = _col(daily_return)
    return F.when(F.coalesce(r >= 0, F.lit(True)), F.lit("up")).otherwise(F.lit("down"))
