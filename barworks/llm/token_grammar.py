"""Token ids in compact files: Re-Pair grammars with random access to each document.

Documents are tokenised in doc_id order and packed into shards of a bounded number of ids. In
each shard the most frequent pairs of neighbouring ids are replaced by new symbols,
again and again, until no pair occurs ``LEAST_TIMES``. A shard stores its symbols, its rules (the pair behind each
new symbol), and how many ids each rule expands to. A document's place in the symbols is
stored too, so one document is decoded without the rest of its shard.

The files are Parquet tables with one row per shard, written and read by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.ordering import staged, with_total_before
from barworks.llm.key_joins import broadcast_if_small
from barworks.llm.textblocks import WordCache, text_blocks, tokenizer_file
from barworks.llm.vocabularies import word_encoder
from barworks.storage import run_folder

#: The id that ends each document.
END_ID = 2
#: Pairs replaced at once, and how often a pair must occur to be replaced.
PAIRS_PER_ROUND, LEAST_TIMES = 1024, 8

SHARD_SCHEMA = (
    "part int, shard int, n_ids long, base int, doc_ids array<{id_type}>, places array<int>, rules binary, rule_lengths binary, symbols binary"
)


def compress(ids: np.ndarray, ends: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, places and rules of a shard.

    ``ends`` are the ends of the documents in ``ids``, and ``places`` those in the symbols. Symbols from ``base``
    on are rules. Pairs never reach over the end of a document.
    """
    symbols, places, rules = ids.astype(np.int64), ends.copy(), np.zeros((0, 2), np.int64)
    while len(symbols) > 1:
        inside = np.ones(len(symbols) - 1, bool)
        inside[places[places < len(symbols)] - 1] = False
        keys = symbols[:-1] << 32 | symbols[1:]
        slots = (keys * -7046029254386353131 >> 46) & 0x3FFFF
        times = np.bincount(slots[inside], minlength=1 << 18)
        often = np.sort(times[times >= LEAST_TIMES])[-PAIRS_PER_ROUND:][:1].max(initial=LEAST_TIMES)
        for limit in (often, LEAST_TIMES):  # pairs that share a slot may each be rarer than it
            near = np.flatnonzero(inside & (times[slots] >= limit))
            pairs, which, count = np.unique(keys[near], return_inverse=True, return_counts=True)
            chosen = count >= limit
            if chosen.any():
                break
        else:
            break
        numbers = np.cumsum(chosen) - 1 + base + len(rules)
        at, new = near[chosen[which]], numbers[which][chosen[which]]
        starts = np.concatenate([[True], np.diff(at) > 1])  # in a run of overlapping pairs, take every other one
        run = np.arange(len(at)) - np.flatnonzero(starts)[np.cumsum(starts) - 1]
        at, new = at[run % 2 == 0], new[run % 2 == 0]
        symbols[at] = new
        gone = np.zeros(len(symbols), bool)
        gone[at + 1] = True
        places = places - np.concatenate([[0], np.cumsum(gone)])[places]
        symbols = symbols[~gone]
        rules = np.concatenate([rules, np.stack([pairs[chosen] >> 32, pairs[chosen] & 0xFFFFFFFF], 1)])
    return symbols, places, rules


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule expands to. Rules only use earlier rules."""
    lengths = np.ones(len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[k] = (lengths[a - base] if a >= base else 1) + (lengths[b - base] if b >= base else 1)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids behind some symbols."""
    while len(rules) and (high := symbols >= base).any():
        starts = np.cumsum(high + 1) - high - 1
        longer = np.empty(len(symbols) + int(high.sum()), symbols.dtype)
        longer[starts] = np.where(high, rules[np.where(high, symbols - base, 0), 0], symbols)
        longer[starts[high] + 1] = rules[symbols[high] - base, 1]
        symbols = longer
    return symbols


def write_tokens(documents: DataFrame, folder: str, tokenizer: str) -> None:
    """Write the ids of all documents, in doc_id order, as compressed shards into a new folder.

    Null and empty texts have only the end id. Null doc_ids come first; rows with equal ids follow each other.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        cache, base, shard = WordCache(word_encoder(tokenizer)), Tokenizer.from_file(tokenizer).get_vocab_size(), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for own, block in text_blocks(batch):
                found, counts = cache.lookup(block, block.word_hashes())
                stops = np.concatenate([[0], np.cumsum(counts)])[block.first[1:]]
                ids = np.insert(found, stops, END_ID)
                symbols, places, rules = compress(ids, stops + np.arange(1, len(stops) + 1), base)
                kind = "<u2" if base + len(rules) <= 1 << 16 else "<u4"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(ids)]), pa.array([base], pa.int32()),
                     pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own.column(0)), pa.array([places.astype(np.int32)]),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (rules.astype("<u4"), rule_lengths(rules, base).astype("<u4"), symbols.astype(kind)))],
                    names=["part", "shard", "n_ids", "base", "doc_ids", "places", "rules", "rule_lengths", "symbols"],
                )
                shard += 1

    ordered.mapInArrow(shards, SHARD_SCHEMA.format(id_type=id_type)).write.parquet(folder)


def read_shard(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, places, rules and rule lengths of a stored shard."""
    rules = np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    kind = "<u2" if row["base"] + len(rules) <= 1 << 16 else "<u4"
    symbols = np.frombuffer(row["symbols"], kind).astype(np.int64)
    return symbols, np.asarray(row["places"]), rules, np.frombuffer(row["rule_lengths"], "<u4")


def document_ids(row: dict, k: int) -> np.ndarray:
    """The ids of the ``k``-th document of a stored shard; only its own symbols are expanded."""
    symbols, places, rules, _ = read_shard(row)
    return expand(symbols[places[k - 1] if k else 0 : places[k]], rules, row["base"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, part, shard, before (ids of the shard before it), n_tokens and ids_crc32 of every stored document, from its decoded ids."""
    stored = spark.read.parquet(folder)
    id_type = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in ("part", "shard", "base", "places", "rules", "rule_lengths", "symbols")}
                symbols, places, rules, lengths = read_shard(row)
                sizes = np.ones(len(symbols), np.int64)
                high = symbols >= row["base"]
                sizes[high] = lengths[symbols[high] - row["base"]]
                ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], places])]
                ids = expand(symbols, rules, row["base"]).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
                n = len(places)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[k].values, pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()),
                     pa.array(ends[:-1], pa.int64()), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "part", "shard", "before", "n_tokens", "ids_crc32"],
                )

    return stored.mapInArrow(decode, f"doc_id {id_type}, part int, shard int, before long, n_tokens long, ids_crc32 long")


def token_index(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list them from there: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before one. ``tokenizer`` is the path of a vocabulary, by default one in ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "tokens")
    write_tokens(documents, folder, tokenizer or tokenizer_file("word_bpe_49k.json"))
    shards = spark.read.parquet(folder).select("part", "shard", "n_ids")
    offsets = staged(with_total_before(shards, [], ["part", "shard"], F.col("n_ids"), "offset"), "tokens")
    stored = read_tokens(spark, folder).join(broadcast_if_small(offsets), ["part", "shard"])
    return stored.select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
