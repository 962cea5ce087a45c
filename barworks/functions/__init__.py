"""Column expressions: strict payload parsers and dashboard labels."""

from barworks.functions.labels import (
    price_label,
    return_direction,
    return_label,
    signal_marker,
    volume_label,
)
from barworks.functions.parsing import price, strict_date, whole_number

__all__ = [
    "price",
    "price_label",
    "return_direction",
    "return_label",
    "signal_marker",
    "strict_date",
    "volume_label",
    "whole_number",
]
