"""Strict text-to-value parsers for quote payload fields.

Each parser is a plain column expression, so it stays inside whole-stage
code generation. A value that does not match the exact textual form gives
null instead of raising, which lets the cleaning step name a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Textual forms accepted for payload values. "\z" anchors at the very end of
# the text, so a trailing line break does not pass as part of a number.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_plain_decimal(text: Column) -> Column:
    """True when ``text`` is an optional sign, digits and an optional fraction."""
    return text.rlike(DECIMAL_PATTERN)


def is_plain_integer(text: Column) -> Column:
    """True when ``text`` is an optional sign followed by digits only."""
    return text.rlike(INTEGER_PATTERN)


def is_nan_text(text: Column) -> Column:
    """True for the text ``NaN`` in any letter case."""
    return F.lower(text) == F.lit("nan")


def strict_date(text: Column) -> Column:
    """A calendar date written exactly as ``yyyy-MM-dd`` and valid, else null.

    ``2024-7-1``, ``2024-02-30`` and keys carrying a time of day all give null.
    """
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def price(text: Column, precision: int = 10, scale: int = 4) -> Column:
    """A plain decimal rounded half away from zero to ``scale`` places, else null.

    Values that no longer fit ``decimal(precision, scale)`` after rounding
    (1,000,000 or more for the default type) give null as well.
    """
    return F.when(is_plain_decimal(text), text.try_cast(f"decimal({precision},{scale})"))


def whole_number(text: Column) -> Column:
    """A plain integer as ``bigint``, else null; ``1.5`` and out-of-range values give null."""
    return F.when(is_plain_integer(text), text.try_cast("bigint"))
