"""Profiles, guards and contract checks over payloads and bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.payloads import rename_fields
from barworks.ordering import with_total_before
from barworks.schema import MAX_SYMBOL_LENGTH

PRICE_LIMIT = 1_000_000


def history_gaps(bars: DataFrame) -> DataFrame:
    """Trading days missing inside each symbol's stored history: symbol, date.

    The calendar is every date on which any symbol has a bar. A gap is a
    calendar date between a symbol's first and last bar without a bar of
    its own. Calendar dates are numbered, and only the numbers that a symbol
    skips from one bar to the next are expanded. The calendar has one row per
    trading day, a size set by the time span and not by the number of symbols.
    """
    dates = bars.where(F.col("date").isNotNull()).select("date").distinct()
    calendar = dates.withColumn("_day", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("date")))
    next_day = F.lead("_day").over(Window.partitionBy("symbol").orderBy("_day"))
    numbered = bars.select("symbol", "date").join(calendar, "date").withColumn("_next", next_day)
    skipped = numbered.where(F.col("_next") > F.col("_day") + 1).select(
        "symbol", F.explode(F.sequence(F.col("_day") + 1, F.col("_next") - 1)).alias("_day")
    )
    return skipped.join(calendar, "_day").select("symbol", "date")


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows, and ``is_empty``."""
    return df.agg(F.count(F.lit(1)).alias("n")).withColumn("is_empty", F.col("n") == 0)


def list_symbols(bars: DataFrame) -> DataFrame:
    """Distinct symbols with ``position``, their rank in code-point order.

    The symbols are range-partitioned and counted, so no task sees all of them.
    """
    ranked = with_total_before(bars.select("symbol").distinct(), [], ["symbol"], F.lit(1), "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def date_bounds(bars: DataFrame) -> DataFrame:
    """One row: the first and last date over all symbols; both null for an empty table."""
    return bars.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, type, null count, plus the row and column counts.

    All null counts come from one aggregation pass.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_nulls_{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nulls_{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(entries).alias("c"), F.col("_rows").alias("row_count")).select(
        "c.column_name",
        "c.data_type",
        F.col("c.null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint"),
        F.lit(len(fields)).alias("column_count"),
    )


def preview_payload(responses: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw series entries of each usable response, in body order."""
    if n < 1:
        raise ValueError("the preview needs at least one entry")
    return rename_fields(responses).where(F.col("pos") < n)


def newest_first(clean: DataFrame) -> DataFrame:
    """Clean bars with ``row_index``, the 0-based rank by date descending within each request."""
    by_request = Window.partitionBy("request_seq").orderBy(F.desc("date"))
    return clean.withColumn("row_index", (F.row_number().over(by_request) - 1).cast("int")).select(
        "request_seq", "symbol", "date", "close", "row_index"
    )


def edge_rows(clean: DataFrame) -> DataFrame:
    """The newest and the oldest clean bar of each request, as rows ``newest`` and ``oldest``."""
    bar = F.struct("symbol", "date", "open", "high", "low", "close", "volume")
    edges = clean.groupBy("request_seq").agg(
        F.max_by(bar, "date").alias("newest"), F.min_by(bar, "date").alias("oldest")
    )
    pairs = F.array(
        F.struct(F.lit("newest").alias("edge"), F.col("newest").alias("bar")),
        F.struct(F.lit("oldest").alias("edge"), F.col("oldest").alias("bar")),
    )
    return edges.select("request_seq", F.explode(pairs).alias("e")).select(
        "request_seq", "e.edge", "e.bar.*"
    )


def approx_symbol_count(requests: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct requested symbols, from a mergeable sketch."""
    return requests.agg(F.approx_count_distinct("symbol", relative_error).cast("double").alias("approx_symbols"))


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Per reason: refused entries and the number of requests having at least one."""
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("request_seq").alias("requests")
    )


def duplicate_key_counts(df: DataFrame, keys: tuple[str, ...] = ("symbol", "date")) -> DataFrame:
    """Keys held by more than one row, with ``n``; partial aggregation absorbs hot keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_keys(bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Symbol and date pairs held more than once, in the stored bars and in one ingest's clean bars."""
    stored = duplicate_key_counts(bars).select(F.lit("price_bars").alias("source"), "symbol", "date", "n")
    offered = duplicate_key_counts(clean).select(F.lit("clean_bars").alias("source"), "symbol", "date", "n")
    return stored.unionByName(offered)


def check_stored_bars(bars: DataFrame, strict: bool = False) -> DataFrame:
    """Rows of the stored bar table that break the bar contract, with the first reason.

    Duplicate keys are found by an aggregation (hot keys are pre-aggregated)
    and joined back; adaptive execution broadcasts that key set when it is small.
    """
    value_columns = ["id", "symbol", "date", "open", "high", "low", "close", "volume"]
    any_null = F.lit(False)
    for c in value_columns:
        any_null = any_null | F.col(c).isNull()
    out_of_range = F.lit(False)
    for c in ["open", "high", "low", "close"]:
        out_of_range = out_of_range | (F.abs(F.col(c)) >= PRICE_LIMIT)
    repeated = duplicate_key_counts(bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())).select(
        "symbol", "date", F.lit(True).alias("_repeated")
    )
    checked = bars.join(repeated, ["symbol", "date"], "left").withColumn(
        "reason",
        F.when(any_null, F.lit("null_field"))
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, F.lit("symbol_too_long"))
        .when(out_of_range, F.lit("price_out_of_range"))
        .when(F.coalesce(F.col("_repeated"), F.lit(False)), F.lit("duplicate_key")),
    )
    breaking = checked.where(F.col("reason").isNotNull())
    if strict:
        breaking = breaking.where(
            F.raise_error(F.concat(F.lit("stored bar breaks the bar contract: "), F.col("reason"))).isNull()
        )
    return breaking.select("id", "symbol", "date", "reason")
