"""Draw the documents that are most like a target text, by importance resampling.

Each document gets the mean log ratio of its words under a target and under the corpus, both counted in
hashed buckets. Gumbel noise turns the highest scores into a random draw with these weights.

The draw needs exact ranks of all documents, from a sort that no single task could hold. It is a parallel sort by
regular sampling: every partition sorts its own rows, rows at regular distances of these runs give the splitters,
each segment between two splitters is merged by one task, and counts of the segments before it complete the ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.ordering import staged
from barworks.llm.textblocks import NOT_ALPHANUMERIC, TextBlock, text_blocks

BUCKETS = 10_000
#: Rows that one task merges, up to ``MOST_SEGMENTS`` segments, and splitter candidates for each segment.
SEGMENT_ROWS, MOST_SEGMENTS, SAMPLES = 1_000_000, 2_000, 10
#: The part of a ``monotonically_increasing_id`` that counts the rows of a partition.
_PLACE = (1 << 33) - 1


def feature_buckets(block: TextBlock, run: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each run of 1 to ``run`` words, joined by one space, and the row that it is in. A to Z count as a to z."""
    lowered, hashes, rows = block.data.tobytes().lower(), block.word_hashes(lower=True), block.word_rows()
    starts, ends = block.starts.tolist(), block.ends.tolist()
    found, owners = [], []
    for size in range(1, run + 1):
        keys, first = block.shingles(hashes, size)
        _, seen_at, which = np.unique(keys, return_index=True, return_inverse=True)
        spelled = (b" ".join(lowered[starts[w] : ends[w]] for w in range(at, at + size)) for at in first[seen_at].tolist())
        found.append(np.fromiter((crc32(text) % buckets for text in spelled), np.int64, len(seen_at))[which])
        owners.append(rows[first])
    return np.concatenate(found), np.concatenate(owners)


def bucket_counts(texts: DataFrame, run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. Each task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch, separators=NOT_ALPHANUMERIC):
                total += np.bincount(feature_buckets(block, run, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "times"])

    counted = texts.select("text").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    counts = np.zeros(buckets, np.int64)
    for row in counted.collect():
        counts[row.bucket] = row.times
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's share in the target and in the corpus, in thousandths, with one more count in each bucket."""
    n = len(corpus)
    corpus_total, target_total = float(corpus.sum() + n), float(target.sum() + n)
    pairs = zip(corpus.tolist(), target.tolist())
    ratios = ((t + 1.0) * corpus_total / ((s + 1.0) * target_total) for s, t in pairs)
    return np.fromiter((math.floor(1000 * math.log(ratio)) for ratio in ratios), np.int64, n)


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, from a hash of the seed and the id, so that a draw can be repeated."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(documents: DataFrame, gains: np.ndarray, run: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document. A text without words has weight 0."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch, separators=NOT_ALPHANUMERIC):
                found, rows = feature_buckets(block, run, len(gains))
                n = np.bincount(rows, minlength=len(block))
                total = np.bincount(rows, weights=gains[found], minlength=len(block)).astype(np.int64)
                weight = total // np.maximum(n, 1)
                luck = np.fromiter((noise(seed, i) for i in part.column(0).to_pylist()), np.int64, len(block))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, (block.word_counts, n, weight, weight + luck))],
                    names=["doc_id", "n_words", "n_features", "weight", "score"],
                )

    schema = f"doc_id {id_type}, n_words long, n_features long, weight long, score long"
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def segments_of(scores: np.ndarray, ids: np.ndarray, splitters: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many splitters stand at or before each row, by falling score and then rising id."""
    n = len(splitters[0])
    order = np.lexsort((np.concatenate([splitters[1], ids]), -np.concatenate([splitters[0], scores])))
    passed = np.empty(len(order), np.int64)
    passed[order] = np.cumsum(order < n)
    return passed[n:]


def with_ranks(scored: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``scored`` with each row's ``rank`` from 1 on, by falling ``score`` and then rising ``doc_id``, a whole number.

    Rows that are equal in both take neighbouring ranks in any order. Null ids come before others.
    """
    by_score = [F.desc("score"), F.asc("doc_id")]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE))
    runs = staged(scored.sortWithinPartitions(*by_score).withColumn("place", place), "draw")
    segments = min(MOST_SEGMENTS, -(-runs.count() // segment_rows)) or 1
    step = max(1, runs.count() // (segments * SAMPLES))
    regular = runs.where(F.col("place") % step == step // 2).orderBy(*by_score).select("score", "doc_id").toArrow()
    chosen = regular.take(pa.array([k * len(regular) // segments for k in range(1, segments)], pa.int64()))
    splitters = _keys(chosen["score"], chosen["doc_id"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = segments_of(*_keys(batch.column("score"), batch.column("doc_id")), splitters)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], names=[*batch.schema.names, "segment"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in runs.drop("place").schema)
    dealt = runs.drop("place").mapInArrow(deal, f"{columns}, segment long")
    exchanged = dealt.repartitionById(segments, F.col("segment").cast("int")).sortWithinPartitions("segment", *by_score)
    merged = staged(exchanged.withColumn("place", place), "draw")
    sizes = merged.groupBy("segment").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one row per segment, of which there are at most MOST_SEGMENTS
    offsets = sizes.select("segment", (before - F.col("first") + 1).alias("offset"))
    ranked = merged.join(F.broadcast(offsets), "segment")
    return ranked.select(*scored.columns, (F.col("place") + F.col("offset")).alias("rank"))


def _keys(scores: pa.ChunkedArray, ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return scores.to_numpy(), ids.cast(pa.int64()).fill_null(-(1 << 63)).to_numpy()


def draw_documents(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, run: int = 1, seed: int = 2024
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; ``rank`` is null for those not drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn, those with the highest scores. Features are runs
    of up to ``run`` words. Null texts have no words. Both tables need a ``text`` column.
    """
    gains = bucket_gains(bucket_counts(documents, run, BUCKETS), bucket_counts(target, run, BUCKETS))
    scored = staged(score_documents(documents, gains, run, seed), "draw")
    long_enough = F.col("n_words") >= least_words
    candidates = scored.where(long_enough)
    drawn = percent * candidates.count() // 100
    ranked = with_ranks(candidates).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.union(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")
