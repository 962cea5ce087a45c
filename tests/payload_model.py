"""A plain-Python model of the payload rules, row by row, to check the Spark cleaning.

It parses every body with the standard ``json`` module, keeping repeated
keys and member order, and applies the classification and bar rules one
entry at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
DECIMAL_RE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?\Z")
INTEGER_RE = re.compile(r"[+-]?[0-9]+\Z")
FIELDS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close", "volume": "5. volume"}
PRICES = ["open", "high", "low", "close"]


class Obj(list):
    """A JSON object as its ordered list of (key, value) members."""


def parse(body):
    try:
        return json.loads(body, object_pairs_hook=Obj)
    except (ValueError, TypeError):
        return None


def text_of(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def classify(status, body):
    """(error_kind, error, series members or None)."""
    if status != 200:
        return "http", f"HTTP error {status}", None
    doc = parse(body) if body is not None else None
    if not isinstance(doc, Obj):
        return "invalid_json", None, None
    keys = [k for k, _ in doc]
    values = dict(doc)
    if "Error Message" in keys:
        return "error_message", text_of(values["Error Message"]), None
    if "Information" in keys:
        return "information", text_of(values["Information"]), None
    series = values.get("Time Series (Daily)")
    if not isinstance(series, Obj) or len(series) == 0:
        return "no_series", None, None
    return None, None, series


def strict_date(key):
    if not DATE_RE.match(key):
        return None
    try:
        return dt.date(int(key[:4]), int(key[5:7]), int(key[8:10]))
    except ValueError:
        return None


def price(text):
    if text is None or not DECIMAL_RE.match(text):
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < 1_000_000 else None


def volume(text):
    if text is None or not INTEGER_RE.match(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def entries(request_seq, symbol, status, body):
    """Rows (request_seq, pos, symbol, date_key, raw, typed, reason) of one usable response."""
    kind, _, series = classify(status, body)
    if kind is not None:
        return []
    keys = [k for k, _ in series]
    out = []
    for pos, (key, member) in enumerate(series):
        fields = dict(member) if isinstance(member, Obj) else {}
        raw = {c: text_of(fields.get(name)) for c, name in FIELDS.items()}
        typed = {c: price(raw[c]) for c in PRICES}
        typed["volume"] = volume(raw["volume"])
        typed["date"] = strict_date(key)
        if key in keys[pos + 1:]:
            reason = "superseded"
        elif typed["date"] is None:
            reason = "bad_date"
        elif any(raw[c] is None for c in FIELDS) or any(raw[c].lower() == "nan" for c in PRICES):
            reason = "missing_value"
        elif any(not DECIMAL_RE.match(raw[c]) for c in PRICES):
            reason = "bad_price"
        elif any(typed[c] is None for c in PRICES):
            reason = "price_out_of_range"
        elif typed["volume"] is None:
            reason = "bad_volume"
        elif typed["volume"] <= 0:
            reason = "non_positive_volume"
        elif len(symbol) > 10:
            reason = "symbol_too_long"
        else:
            reason = None
        out.append((request_seq, pos, symbol, key, raw, typed, reason))
    return out


def distinct_responses(rows):
    """One response per request_seq (saved copies are identical)."""
    seen = {}
    for r in rows:
        seen.setdefault(r["request_seq"], r)
    return list(seen.values())
