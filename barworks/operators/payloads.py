"""From saved quote responses to typed, validated daily bars.

The whole cleaning path is one narrow plan per response row: the body is
parsed once with a declared schema, the daily series is exploded into one
row per dated entry, and every entry gets a verdict. Nothing here shuffles
except the final removal of copies of the same saved response, which runs on
the narrow per-entry rows rather than on the raw bodies. Copies are equal in
every column, so a hash-based ``distinct`` removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.functions.parsing import (
    is_nan_text,
    is_plain_decimal,
    is_plain_integer,
    price,
    strict_date,
    whole_number,
)
from barworks.schema import (
    ERROR_MESSAGE_KEY,
    FIELDS_TYPE,
    INFORMATION_KEY,
    LOOSE_SERIES_SCHEMA,
    MAX_SYMBOL_LENGTH,
    PAYLOAD_SCHEMA,
    SERIES_FIELDS,
    SERIES_KEY,
)

STRICT = {"allowSingleQuotes": "false"}
PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]

# Verdicts of a series entry, in the order they are checked.
SUPERSEDED = "superseded"
BAD_DATE = "bad_date"
MISSING_VALUE = "missing_value"
BAD_PRICE = "bad_price"
PRICE_OUT_OF_RANGE = "price_out_of_range"
BAD_VOLUME = "bad_volume"
NON_POSITIVE_VOLUME = "non_positive_volume"
SYMBOL_TOO_LONG = "symbol_too_long"


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, with ``condition`` evaluated once per row.

    A plain filter over computed columns is pushed below the projection that
    computes them, with the expressions copied into the filter, so the parse,
    the casts and the verdict would run twice. Selecting rows through a
    generator keeps them in one place. Use a plain filter on stored tables,
    where it reaches the Parquet scan.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Add ``payload`` (the parsed body), ``error_kind`` and ``error`` to each response.

    ``error_kind`` is the first that applies: ``http`` for a status other than
    200, ``invalid_json`` for a null body or one that is not a JSON object,
    ``error_message`` and ``information`` for those keys, ``no_series`` when the
    daily series is missing, not an object or empty; null for a usable body.
    """
    body = F.col("body")
    # Read as the only element of a list, a body with anything after its object is malformed.
    listed = F.concat(F.lit("["), body, F.lit("]"))
    objects = responses.withColumn("_objects", F.from_json(listed, T.ArrayType(PAYLOAD_SCHEMA), STRICT))
    first = F.get("_objects", F.lit(0))
    # A series with a member that is no object does not fit the schema. Only then
    # are its members read one by one; those that are no objects get null fields.
    members = F.get(F.from_json(listed, T.ArrayType(LOOSE_SERIES_SCHEMA), STRICT), F.lit(0))[SERIES_KEY]
    by_member = F.transform_values(members, lambda _, text: F.from_json(text, FIELDS_TYPE))
    series = F.when(first[SERIES_KEY].isNull() & body.contains(SERIES_KEY), by_member).otherwise(first[SERIES_KEY])
    parsed = objects.withColumn("payload", F.when(F.size("_objects") == 1, first.withField(f"`{SERIES_KEY}`", series))).drop(
        "_objects"
    )
    p = F.col("payload")
    # Top-level keys are listed only for the few bodies that may carry an error key.
    maybe_error = body.contains(f'"{ERROR_MESSAGE_KEY}"') | body.contains(f'"{INFORMATION_KEY}"')
    keys = F.when(maybe_error, F.json_object_keys(body))
    is_object = p.isNotNull()

    def has_key(name: str) -> Column:
        return F.when(keys.isNotNull(), F.array_contains(keys, name)).otherwise(p[name].isNotNull())

    def key_text(name: str) -> Column:
        return F.coalesce(p[name], F.get_json_object(body, f"$['{name}']"), F.lit(name))

    series = p[SERIES_KEY]
    status = F.col("http_status")
    error_kind = (
        F.when(status != 200, F.lit("http"))
        .when(~is_object, F.lit("invalid_json"))
        .when(has_key(ERROR_MESSAGE_KEY), F.lit("error_message"))
        .when(has_key(INFORMATION_KEY), F.lit("information"))
        .when(series.isNull() | (F.size(series) == 0), F.lit("no_series"))
    )
    error = (
        F.when(status != 200, F.concat(F.lit("HTTP error "), status.cast("string")))
        .when(body.isNull(), F.lit("empty body"))
        .when(~is_object, F.lit("body is not a JSON object"))
        .when(has_key(ERROR_MESSAGE_KEY), key_text(ERROR_MESSAGE_KEY))
        .when(has_key(INFORMATION_KEY), key_text(INFORMATION_KEY))
        .when(series.isNull() | (F.size(series) == 0), F.lit(f"no '{SERIES_KEY}' entries in the body"))
    )
    return parsed.withColumn("error_kind", error_kind).withColumn("error", error)


def classify_payloads(responses: DataFrame) -> DataFrame:
    """One row per distinct response: request_seq, symbol, http_status, error_kind, error."""
    return (
        parse_payloads(responses)
        .select("request_seq", "symbol", "http_status", "error_kind", "error")
        .distinct()
    )


def _series_entries(responses: DataFrame, keep_failed: bool = False) -> DataFrame:
    """One row per member of the daily series of every usable response, copies included.

    Adds ``pos`` (0-based position in the body), ``date_key`` (the key as
    written), ``fields`` (field name to text) and ``superseded`` (the same key
    occurs later in the same body, so a later member wins). With
    ``keep_failed`` every failed response also gives one row with a null
    ``pos``, so one pass over the bodies yields both the entries and the
    verdict of every response.
    """
    series = F.col("payload")[SERIES_KEY]
    keys = F.map_keys(series)
    n = F.size(keys)
    # Positions whose key occurs again later. Only bodies that repeat a key pay
    # for the pairwise scan; for the rest the list is empty.
    later_repeats = F.when(
        F.size(F.array_distinct(keys)) < n,
        F.filter(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.array_contains(F.slice(keys, i + 2, n), F.get(keys, i)),
        ),
    )
    # Both the repeat list and the usable series are computed once per body,
    # in a projection below the explode. The verdict is applied after the
    # explode, on the generator's output: a filter on the parsed body itself
    # would be pushed below the parse and evaluate the JSON parser once per
    # reference.
    parsed = parse_payloads(responses).select(
        "request_seq",
        "symbol",
        "fetched_at",
        "http_status",
        "error_kind",
        "error",
        later_repeats.alias("_repeated_at"),
        F.when(F.col("error_kind").isNull(), series).alias("_usable_series"),
    )
    exploded = parsed.select(
        "request_seq",
        "symbol",
        "fetched_at",
        "http_status",
        "error_kind",
        "error",
        "_repeated_at",
        F.posexplode_outer("_usable_series").alias("pos", "date_key", "fields"),
    )
    if not keep_failed:
        exploded = exploded.where(F.col("pos").isNotNull())
    return exploded.withColumn(
        "superseded", F.coalesce(F.array_contains("_repeated_at", F.col("pos")), F.lit(False))
    ).drop("_repeated_at")


def explode_series(responses: DataFrame) -> DataFrame:
    """One row per series entry of each distinct usable response, in body order.

    Columns: request_seq, symbol (as requested), pos, date_key, fields.
    Keys that occur twice in a body are both present.
    """
    return (
        _series_entries(responses)
        .select("request_seq", "symbol", "pos", "date_key", "fields")
        .dropDuplicates(["request_seq", "pos"])
    )


def _raw_values(entries: DataFrame) -> list[Column]:
    fields = F.col("fields")
    return [F.try_element_at(fields, F.lit(name)).alias(col) for col, name in SERIES_FIELDS.items()]


ENTRY_CONTEXT = ["request_seq", "symbol", "fetched_at", "http_status", "error_kind", "error", "pos", "date_key"]


def _renamed(entries: DataFrame) -> DataFrame:
    return entries.select(*ENTRY_CONTEXT, "superseded", *_raw_values(entries))


def rename_fields(responses: DataFrame) -> DataFrame:
    """Series entries with plain field names and raw texts; unknown fields are dropped."""
    return (
        _renamed(_series_entries(responses))
        .select("request_seq", "pos", "date_key", *VALUE_COLUMNS)
        .distinct()
    )


def _typed(renamed: DataFrame) -> DataFrame:
    return renamed.select(
        *ENTRY_CONTEXT,
        "superseded",
        *[F.col(c).alias(f"raw_{c}") for c in VALUE_COLUMNS],
        strict_date(F.col("date_key")).alias("date"),
        *[price(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        whole_number(F.col("volume")).alias("volume"),
    )


def typed_entries(responses: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Every series entry with raw texts, typed values and its contract verdict ``reason``.

    Copies of a saved response are not removed here; callers that need one
    row per entry remove them on their own key. With ``keep_failed`` each
    failed response adds one row with a null ``pos`` and a null ``reason``.
    """
    typed = _typed(_renamed(_series_entries(responses, keep_failed)))
    raw = {c: F.col(f"raw_{c}") for c in VALUE_COLUMNS}
    missing = F.lit(False)
    for c in VALUE_COLUMNS:
        missing = missing | raw[c].isNull()
    for c in PRICE_COLUMNS:
        missing = missing | is_nan_text(raw[c])
    bad_price = F.lit(False)
    out_of_range = F.lit(False)
    for c in PRICE_COLUMNS:
        bad_price = bad_price | ~is_plain_decimal(raw[c])
        out_of_range = out_of_range | F.col(c).isNull()
    reason = (
        F.when(F.col("pos").isNull(), F.lit(None).cast("string"))
        .when(F.col("superseded"), F.lit(SUPERSEDED))
        .when(F.col("date").isNull(), F.lit(BAD_DATE))
        .when(missing, F.lit(MISSING_VALUE))
        .when(bad_price, F.lit(BAD_PRICE))
        .when(out_of_range, F.lit(PRICE_OUT_OF_RANGE))
        .when(~is_plain_integer(raw["volume"]) | F.col("volume").isNull(), F.lit(BAD_VOLUME))
        .when(F.col("volume") <= 0, F.lit(NON_POSITIVE_VOLUME))
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, F.lit(SYMBOL_TOO_LONG))
    )
    return typed.withColumn("reason", reason)


def cast_bars(responses: DataFrame) -> DataFrame:
    """Series entries typed: date, four prices as decimal(10,4), volume as bigint; null where unparsable."""
    return (
        _typed(_renamed(_series_entries(responses)))
        .select("request_seq", "pos", "date", *VALUE_COLUMNS)
        .distinct()
    )


def tag_symbol(responses: DataFrame) -> DataFrame:
    """Series entries with the symbol as requested, never the one the body names."""
    return (
        _series_entries(responses)
        .select("request_seq", "pos", "symbol")
        .distinct()
    )


def _complete(typed: DataFrame, traded: bool = False) -> DataFrame:
    condition = F.col("date").isNotNull()
    for c in VALUE_COLUMNS:
        condition = condition & F.col(c).isNotNull()
    if traded:
        condition = condition & (F.col("volume") > 0)
    return keep_rows(typed, condition)


def drop_incomplete(responses: DataFrame) -> DataFrame:
    """Typed entries with every value present and parsable; repeated dates are all kept."""
    return (
        _complete(_typed(_renamed(_series_entries(responses))))
        .select("request_seq", "pos", "symbol", "date", *VALUE_COLUMNS)
        .distinct()
    )


def positive_volume(responses: DataFrame) -> DataFrame:
    """Complete entries that traded (volume above zero); prices are not checked."""
    return (
        _complete(_typed(_renamed(_series_entries(responses))), traded=True)
        .select("request_seq", "pos", "symbol", "date", *VALUE_COLUMNS)
        .distinct()
    )


def enforce(entries: DataFrame, strict: bool) -> DataFrame:
    """In strict mode, fail the job on the first entry that breaks the bar contract."""
    if not strict:
        return entries
    breaking = F.col("reason").isNotNull() & (F.col("reason") != F.lit(SUPERSEDED))
    message = F.concat(
        F.lit("bar contract broken: "),
        F.col("reason"),
        F.lit(" in request "),
        F.col("request_seq").cast("string"),
        F.lit(" at position "),
        F.col("pos").cast("string"),
    )
    return entries.where(F.when(breaking, F.raise_error(message)).otherwise(F.lit(True)))


def check_bar_contract(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Every series entry with its verdict: null when accepted, else the first broken rule."""
    return enforce(typed_entries(responses), strict).select(
        "request_seq", "pos", "symbol", "date_key", "reason"
    ).distinct()


def _is_accepted() -> Column:
    return F.col("pos").isNotNull() & F.col("reason").isNull()


def _is_refused() -> Column:
    return F.col("reason").isNotNull() & (F.col("reason") != F.lit(SUPERSEDED))


def accepted(entries: DataFrame, computed: bool = False) -> DataFrame:
    """Accepted bars among typed entries: request_seq, symbol, fetched_at, date and the values.

    ``computed`` marks entries that are computed in the same plan rather than
    read from a stored table.
    """
    kept = keep_rows(entries, _is_accepted()) if computed else entries.where(_is_accepted())
    return kept.select("request_seq", "symbol", "fetched_at", "date", *VALUE_COLUMNS)


def refused(entries: DataFrame, computed: bool = False) -> DataFrame:
    """Refused entries among typed entries, with raw texts and the reason."""
    kept = keep_rows(entries, _is_refused()) if computed else entries.where(_is_refused())
    return kept.select(
        "request_seq",
        "symbol",
        "pos",
        "date_key",
        *[F.col(f"raw_{c}").alias(c) for c in VALUE_COLUMNS],
        "reason",
    )


def verdicts(entries: DataFrame) -> DataFrame:
    """One row per distinct response among typed entries kept with ``keep_failed``."""
    return entries.select("request_seq", "symbol", "http_status", "error_kind", "error").distinct()


def accepted_entries(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted bars of every response row, copies of a response included.

    Columns: request_seq, symbol, fetched_at, date and the bar values. This is
    the input of the insert-if-absent step, whose aggregation is indifferent to
    copies, so no shuffle is spent on removing them here.
    """
    return accepted(enforce(typed_entries(responses), strict), computed=True)


def clean_bars(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Typed, valid daily bars, one per request_seq and date."""
    return (
        accepted_entries(responses, strict)
        .select("request_seq", "symbol", "date", *VALUE_COLUMNS)
        .distinct()
    )


def rejected_entries(responses: DataFrame) -> DataFrame:
    """Entries that cleaning refuses, with raw texts and reason, copies of a response included."""
    return refused(typed_entries(responses), computed=True)


def rejected_rows(responses: DataFrame) -> DataFrame:
    """The quarantine: one row per refused series entry, with its raw texts and the reason."""
    return rejected_entries(responses).distinct()
