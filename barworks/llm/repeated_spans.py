"""Exact removal of long strings that occur more than once in a corpus.

Every byte is removed that lies in a string of ``length`` bytes which also starts anywhere else,
in the same text or another. Sorting the suffixes of a whole corpus would move many times its size, so
only sampled suffixes are compared, and the others are merged in afterwards:

1. Each string of ``length`` bytes has an anchor, the place in its first half with the least hash. Equal
   strings have their anchors at equal places, so they can only meet at anchors with equal text
   behind them. About one byte in a hundred is an anchor.
2. Anchors are grouped by the text behind them (``prefix``). A single one ends the search for all strings around it.
3. The strings that share an anchor form a ``unit``. Equal units repeat as a whole, which settles the inside of long repeats.
4. At the edges of repeats only a part of a unit repeats. There, the strings of one unit of each kind are
   counted by their hashes. However many texts share a passage, no task needs all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.ordering import staged
from barworks.llm.key_joins import broadcast_if_small, join_keys, key_filter, may_hold
from barworks.llm.textblocks import TextBlock, mix, text_blocks


def anchors(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a block, and the first and last start of the strings that share each."""
    reach = length // 2
    starts_before = np.maximum(np.diff(block.bounds) - length + 1, 0)
    rows = np.repeat(np.arange(len(block)), starts_before)
    if not len(rows):
        return rows, rows, rows
    at = np.arange(len(rows)) + np.repeat(block.bounds[:-1] - np.cumsum(starts_before) + starts_before, starts_before)
    eights = np.ndarray((len(block.data) - 7,), "<u8", np.ascontiguousarray(block.data), strides=(1,))
    least = mix(eights) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(eights), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (reach - span)], least[reach - span :])
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])]))
    return anchor[new], at[new], at[np.append(new[1:], len(at)) - 1]


def _prefixes(raw: bytes, anchor: np.ndarray, length: int) -> np.ndarray:
    """The hash of the text behind each anchor."""
    from xxhash import xxh3_64_intdigest as digest

    behind = length - length // 2
    return np.fromiter((digest(raw[a : a + behind]) for a in anchor.tolist()), np.uint64, len(anchor))


def repeated_prefixes(texts: DataFrame, length: int) -> DataFrame:
    """The prefixes of all anchors that several anchors have."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch):
                prefix = _prefixes(block.data.tobytes(), anchors(block, length)[0], length)
                yield pa.RecordBatch.from_arrays([pa.array(prefix.view(np.int64))], names=["prefix"])

    found = texts.select("text").mapInArrow(find, "prefix long")
    return found.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix")


def anchor_table(texts: DataFrame, length: int, wanted: Broadcast) -> DataFrame:
    """text_key, first, last (starts of the strings around an anchor), prefix and unit of the anchors whose prefix passes a key filter."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest as digest

        for batch in batches:
            for part, block in text_blocks(batch):
                anchor, first, last = anchors(block, length)
                raw = block.data.tobytes()
                prefix = _prefixes(raw, anchor, length)
                kept = may_hold(wanted.value, prefix)
                first, last, prefix = first[kept], last[kept], prefix[kept]
                unit = np.fromiter((digest(raw[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())), np.uint64, len(first))
                row = np.searchsorted(block.bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(first - block.bounds[row], pa.int32()), pa.array(last - block.bounds[row], pa.int32()),
                     pa.array(prefix.view(np.int64)), pa.array(unit.view(np.int64))],
                    names=["text_key", "first", "last", "prefix", "unit"],
                )

    return texts.mapInArrow(find, "text_key long, first int, last int, prefix long, unit long")


def string_table(pieces: DataFrame, length: int, wanted: Broadcast | None = None) -> DataFrame:
    """string (a hash), number and place of every string of ``length`` bytes in some numbered pieces of texts.

    With ``wanted``, a key filter, only strings that pass it.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest as digest

        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                strings = [[digest(unit[k : k + length]) for k in range(len(unit) - length + 1)] for unit in part.column(1).to_pylist()]
                counts = np.fromiter(map(len, strings), np.int64, len(strings))
                owner = np.repeat(np.arange(len(strings)), counts)
                place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
                hashes = np.fromiter((x for own in strings for x in own), np.uint64, len(owner))
                if wanted is not None:
                    kept = may_hold(wanted.value, hashes)
                    hashes, owner, place = hashes[kept], owner[kept], place[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), part.column(0).take(pa.array(owner)), pa.array(place, pa.int32())], names=["string", "number", "place"]
                )

    return pieces.select("number", "piece").mapInArrow(find, "string long, number long, place int")


def _edge_spans(texts: DataFrame, units: DataFrame, length: int) -> DataFrame:
    """text_key, start and end of the parts of single units that repeat in another unit around the same anchor text."""
    kinds = units.groupBy("prefix").agg(F.count("*").alias("kinds")).where("kinds > 1").select("prefix")
    mixed = units.join(staged(kinds, "anchors"), "prefix")
    wanted = staged(mixed.groupBy("text_key").agg(F.collect_list(F.struct("prefix", "unit", "first", "last", "times")).alias("units")), "anchors")
    piece = F.substring(F.encode("text", "UTF-8"), F.col("u.first") + 1, F.col("u.last") - F.col("u.first") + length)
    own = F.struct("text_key", "u.first", "u.times", piece.alias("piece")).alias("own")
    pieces = (
        join_keys(texts, wanted, ["text_key"], entries=F.size("units")).select("text_key", "text", F.explode("units").alias("u"))
        .select("u.prefix", "u.unit", own).groupBy("prefix", "unit").agg(F.any_value("own").alias("own"))
    )
    pieces = staged(pieces.select("own.*").withColumn("number", F.monotonically_increasing_id()), "anchors")

    # other places of a unit that occurs several times are spans already, so one piece of each kind tells what repeats
    strings = string_table(pieces, length).select("string")
    again = staged(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), "anchors")
    single = string_table(pieces.where("times = 1"), length, key_filter(again, "string"))
    # all strings of a unit hold its anchor, so the repeated ones together cover one span
    found = single.join(again, "string").groupBy("number").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    start = F.col("first") + F.col("low")
    return pieces.join(found, "number").select("text_key", start.alias("start"), (F.col("first") + F.col("high") + length).alias("end"))


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """text_key (``xxhash64`` of a text) and spans (array of start and end bytes) of all texts with repeats, in order and apart.

    Joins with whole texts move none of them while the spans are few; beyond that, only texts that may have some.
    """
    texts = documents.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("text_key"), "text")
    again = staged(repeated_prefixes(texts, length), "anchors")
    found = staged(anchor_table(texts, length, key_filter(again, "prefix")), "anchors")
    # read back from files, since Spark only splits a frequent prefix among tasks if the join reads no aggregation
    shared = staged(found.join(broadcast_if_small(again), "prefix"), "anchors")
    units = staged(
        shared.groupBy("prefix", "unit").agg(F.count("*").alias("times"), F.min(F.struct("text_key", "first", "last")).alias("one"))
        .select("prefix", "unit", "times", "one.*"), "anchors",
    )
    whole = shared.join(units.where("times > 1").select("prefix", "unit"), ["prefix", "unit"])
    spans = whole.select("text_key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    spans = spans.union(_edge_spans(texts, units, length))
    together = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return staged(merged_spans(together), "anchors")


def merged_spans(found: DataFrame) -> DataFrame:
    """``found`` with the overlapping and touching ``spans`` of each text joined."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            runs = [[{"start": a, "end": b} for a, b in merged(own)] for own in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind)], names=["text_key", "spans"])

    return found.mapInArrow(join, "text_key long, spans array<struct<start int, end int>>")


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def kept_parts(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    """The bytes of a text outside the removed runs."""
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def removal_report(documents: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document.

    Null texts count as empty. Repeated rows repeat each other, so from ``length`` bytes on nothing of them is kept.
    """
    spans = repeated_spans(documents, length)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_key"))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(1), batch.column(2)
            figures = []
            for k in range(batch.num_rows):
                text, runs = texts[k].as_py().encode(), merged(found[k].as_py() or [])
                figures.append((len(text), sum(b - a for a, b in runs), len(runs), sha256(kept_parts(text, runs)).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, zip(*figures))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    joined = join_keys(rows, spans, ["text_key"], "left", F.size("spans")).select("doc_id", "text", "spans")
    return joined.mapInArrow(report, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def whole_words(text: bytes, start: int, end: int) -> int:
    """How many words of a text lie in a span; one that the span cuts in two does not count."""
    inner = lambda k: 0 < k < len(text) and all(b > 127 or chr(b).isalnum() for b in text[k - 1 : k + 1])
    return len(text[start:end].split()) - inner(start) - inner(end)


def drop_repeats(documents: DataFrame, length: int = 250, words: int = 50) -> DataFrame:
    """The documents without repeated passages of over ``words`` words or of ``length`` bytes, other columns as they were.

    The search is for strings as short as that many words can be, one letter each. Passages of long words, or in scripts
    without spaces, are found by their bytes.
    Characters cut by a removal go as a whole. Documents without any word left are dropped. ``n_chars`` follows the new text.
    """
    spans = repeated_spans(documents, min(length, 2 * words + 1))

    def long_runs(text: bytes, found: list[dict]) -> list[tuple[int, int]]:
        return [(a, b) for a, b in merged(found) if b - a >= length or whole_words(text, a, b) > words]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            texts = [kept_parts(text.encode(), long_runs(text.encode(), found)).decode(errors="ignore") if found else text for text, found in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "kept"])

    others = F.struct(*[F.lit(None).alias(c) if c == "text" else F.col(c) for c in documents.columns]).alias("row")
    rows = join_keys(documents.select(others, "text", F.xxhash64("text").alias("text_key")), spans, ["text_key"], "left", F.size("spans"))
    touched = rows.where("spans is not null").select("row", "text", "spans")
    schema = touched.select("row", F.col("text").alias("kept")).schema
    values = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    trimmed = touched.mapInArrow(cut, schema).where(F.trim(F.translate("kept", "\t\n\v\f\r", "     ")) != "")
    trimmed = trimmed.select(*[values.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
    same = rows.where("spans is null").select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
    return same.union(trimmed)
