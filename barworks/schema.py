"""Declared schemas and fixed column lists of the bar pipeline.

Every table is read and written with an explicit ``StructType`` so that a
scan never infers types and a write never widens them.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 4)

# Field names of one entry of the daily series, in payload order.
OPEN_FIELD = "1. open"
HIGH_FIELD = "2. high"
LOW_FIELD = "3. low"
CLOSE_FIELD = "4. close"
VOLUME_FIELD = "5. volume"
SERIES_FIELDS = {
    "open": OPEN_FIELD,
    "high": HIGH_FIELD,
    "low": LOW_FIELD,
    "close": CLOSE_FIELD,
    "volume": VOLUME_FIELD,
}

# Top-level keys of a quote payload.
SERIES_KEY = "Time Series (Daily)"
ERROR_MESSAGE_KEY = "Error Message"
INFORMATION_KEY = "Information"

MAX_SYMBOL_LENGTH = 10

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), False),
    ]
)

# Parse schema of a response body. Only the keys the pipeline looks at are
# declared, so the parser skips "Meta Data" and anything else. Malformed
# bodies give null instead of failing.
FIELDS_TYPE = T.MapType(T.StringType(), T.StringType())
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(ERROR_MESSAGE_KEY, T.StringType()),
        T.StructField(INFORMATION_KEY, T.StringType()),
        T.StructField(
            SERIES_KEY,
            T.MapType(T.StringType(), FIELDS_TYPE),
        ),
    ]
)
#: The series with its members left as texts.
LOOSE_SERIES_SCHEMA = T.StructType([T.StructField(SERIES_KEY, T.MapType(T.StringType(), T.StringType()))])

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("open", PRICE, False),
        T.StructField("high", PRICE, False),
        T.StructField("low", PRICE, False),
        T.StructField("close", PRICE, False),
        T.StructField("volume", T.LongType(), False),
    ]
)

STORED_BAR_SCHEMA = T.StructType([T.StructField("id", T.LongType(), False)] + BAR_SCHEMA.fields)
STORED_BAR_COLUMNS = [f.name for f in STORED_BAR_SCHEMA.fields]

CLEAN_BAR_COLUMNS = ["request_seq", "symbol", "date", "open", "high", "low", "close", "volume"]

ANALYSIS_SCHEMA = T.StructType(
    BAR_SCHEMA.fields
    + [
        T.StructField("sma_5", T.DecimalType(11, 4)),
        T.StructField("sma_20", T.DecimalType(11, 4)),
        T.StructField("daily_return", T.DecimalType(20, 4)),
        T.StructField("daily_range", T.DecimalType(12, 4)),
        T.StructField("signal", T.StringType()),
        T.StructField("rsi_14", T.DecimalType(22, 4)),
        T.StructField("macd", T.DecimalType(12, 4)),
    ]
)
ANALYSIS_COLUMNS = [f.name for f in ANALYSIS_SCHEMA.fields]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("rows_saved", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
    ]
)
