"""Benchmark items that leaked into training documents.

Test items form a BM25 inverted index, and every passage of every document is a
query. Impacts are scaled so that an item scores 1 against itself. As in block-max WAND, passages
are passed over as soon as the largest impacts of their terms cannot reach the threshold: first
for all items at once, from the rarer terms alone, then for each block of items. Only what is left is
scored exactly. A hit counts if both the first part of an item (the question) and its last part (the
answer) share their word triples with the passage. Numbers are words, and an item of one or two words must stand in the
passage as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.ordering import staged
from barworks.llm.textblocks import NOT_ALPHANUMERIC, TextBlock, text_blocks

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach.
THRESHOLD = 0.6
#: Share of the word triples of the question, and of the answer, that the passage must have.
OVERLAP = 0.6
#: What the most common terms may add to a score and still be left out of the first bound.
COMMON_SHARE = 0.25
ITEMS_PER_BLOCK = 2
#: Items of one broadcast index. A larger benchmark is searched in several passes.
ITEMS_PER_INDEX = 20_000

_SLOTS = 1 << 20


def item_block(texts: list[str | None]) -> TextBlock:
    data = [(text or "").lower().encode() for text in texts]
    return TextBlock(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), NOT_ALPHANUMERIC)


class ItemIndex:
    """Postings, impacts and their block maxima of some benchmark items.

    ``counts`` has the terms of these items as sorted hashes, and how many items of the whole benchmark have each. ``total`` and ``mean_length``
    describe the whole benchmark too, so a score does not depend on how the benchmark is split.
    """

    def __init__(self, ids: list, texts: list[str | None], counts: tuple[np.ndarray, np.ndarray], total: int, mean_length: float):
        block = item_block(texts)
        hashes = block.word_hashes()
        self.ids, lengths = ids, np.maximum(block.word_counts, 1)
        self.window = int(max(lengths, default=1))
        self.terms, term = np.unique(hashes, return_inverse=True)
        keys, tf = np.unique(term * max(len(ids), 1) + block.word_rows(), return_counts=True)
        self.item = keys % max(len(ids), 1)
        term = keys // max(len(ids), 1)
        df = counts[1][np.searchsorted(counts[0], self.terms)]
        idf = np.log(1 + (total - df + 0.5) / (df + 0.5))
        impact = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[self.item] / mean_length))
        self.impact = impact / np.bincount(self.item, weights=impact, minlength=len(ids))[self.item]
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        group, at = np.unique(term * len(ids) + self.item // ITEMS_PER_BLOCK, return_index=True)
        self.group = group % max(len(ids), 1)
        self.group_first = np.searchsorted(group // max(len(ids), 1), np.arange(len(self.terms) + 1))
        self.group_most = np.maximum.reduceat(self.impact, at) if len(at) else self.impact
        most = np.maximum.reduceat(self.impact, self.first[:-1]) if len(self.terms) else self.impact
        self.bound = self._rarer(df, term) * most
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[(self.terms % np.uint64(_SLOTS)).astype(np.int64)] = True
        triples, at = block.shingles(hashes, 3)
        rows = block.word_rows()[at]
        self.triples = [triples[rows == k] for k in range(len(ids))] if len(ids) < 64 else np.split(triples, np.searchsorted(rows, np.arange(1, len(ids))))
        self.short = {k: hashes[block.first[k] : block.first[k + 1]] for k in np.flatnonzero(block.word_counts < 3).tolist()}

    def _rarer(self, df: np.ndarray, term: np.ndarray) -> np.ndarray:
        """1 for all terms but the most common ones, which together add at most ``COMMON_SHARE`` to any item."""
        order = np.argsort(-df, kind="stable")
        rank = np.empty(len(df), np.int64)
        rank[order] = np.arange(len(df))
        by_item = np.lexsort((rank[term], self.item))
        total = np.cumsum(self.impact[by_item])
        starts = np.searchsorted(self.item[by_item], np.arange(len(self.ids)))
        before = np.concatenate([[0], total])[starts]
        over = total - before[self.item[by_item]] > COMMON_SHARE
        cut = rank[term][by_item][over].min(initial=len(df))
        return (rank >= cut).astype(float)

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """The index of each word among the terms, or -1."""
        found = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.slots[(hashes % np.uint64(_SLOTS)).astype(np.int64)])
        if len(maybe):
            places = np.minimum(np.searchsorted(self.terms, hashes[maybe]), len(self.terms) - 1)
            same = self.terms[places] == hashes[maybe]
            found[maybe[same]] = places[same]
        return found

    def hits(self, block: TextBlock) -> Iterator[tuple[int, int, float, float, float]]:
        """Row, item, score, question overlap and answer overlap of every leak in the texts."""
        if not len(self.terms) or not len(block.starts):
            return
        hashes = block.word_hashes()
        terms = self.terms_of(hashes)
        gain = np.concatenate([[0.0], np.cumsum(np.where(terms >= 0, self.bound[terms], 0))])
        # passages of two windows, one window apart, so that each item fits into one of them
        counts = -(-block.word_counts // self.window)
        row = np.repeat(np.arange(len(block)), counts)
        low = block.first[row] + self.window * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
        high = np.minimum(low + 2 * self.window, block.first[row + 1])
        near = np.flatnonzero(gain[high] - gain[low] >= THRESHOLD - COMMON_SHARE - 1e-9)
        for p in near[self._near_some_items(terms, low[near], high[near])].tolist():
            own = np.unique(terms[low[p] : high[p]])
            for item, score in self._score(own[own >= 0]):
                question, answer = self._overlaps(item, hashes[low[p] : high[p]])
                if min(question, answer) >= OVERLAP:
                    yield int(row[p]), item, score, question, answer

    def _near_some_items(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which passages can reach the threshold in some block of items, by the block's largest impacts."""
        passage, words = _expand(low, high - low)
        term = terms[words]
        rarer = (term >= 0) & (self.bound[term] > 0)
        once = np.unique(passage[rarer] * len(self.terms) + term[rarer])
        passage, term = once // len(self.terms), once % len(self.terms)
        of, postings = _expand(self.group_first[term], self.group_first[term + 1] - self.group_first[term])
        groups = len(self.ids) // ITEMS_PER_BLOCK + 1
        keys, of_key = np.unique(passage[of] * groups + self.group[postings], return_inverse=True)
        most = np.bincount(of_key, weights=self.group_most[postings], minlength=len(keys))
        return np.unique(keys[most >= THRESHOLD - COMMON_SHARE - 1e-9] // groups)

    def _score(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items that reach the threshold with these terms, and their scores."""
        spans = [slice(a, b) for a, b in zip(self.group_first[terms].tolist(), self.group_first[terms + 1].tolist())]
        groups = np.concatenate([self.group[s] for s in spans]) if spans else np.zeros(0, int)
        most = np.bincount(groups, weights=np.concatenate([self.group_most[s] for s in spans])) if len(groups) else groups
        alive = most >= THRESHOLD - 1e-9
        if not alive.any():
            return []
        scores: dict[int, float] = {}
        for a, b in zip(self.first[terms].tolist(), self.first[terms + 1].tolist()):
            items = self.item[a:b]
            near = alive[items // ITEMS_PER_BLOCK]
            for item, impact in zip(items[near].tolist(), self.impact[a:b][near].tolist()):
                scores[item] = scores.get(item, 0.0) + impact
        return [(item, score) for item, score in scores.items() if score >= THRESHOLD]

    def _overlaps(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the item's first two thirds and of its last third that the passage has; items under three words count in full or not at all."""
        if item in self.short:
            own = self.short[item]
            runs = np.lib.stride_tricks.sliding_window_view(words, len(own)) if len(own) <= len(words) else np.zeros((0, len(own)))
            whole = float((runs == own).all(1).any())
            return whole, whole
        own = np.isin(self.triples[item], block_triples(words))
        cut = -(-2 * len(own) // 3)
        return tuple(float(part.mean()) if len(part) else 1.0 for part in (own[:cut], own[cut:]))


def _expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of many ranges in one array, after the range that each belongs to."""
    ends = np.cumsum(counts)
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) + (starts - ends + counts)[of]


def block_triples(hashes: np.ndarray) -> np.ndarray:
    """The hashes of all word triples of one passage, as ``TextBlock.shingles`` makes them."""
    passage = TextBlock.__new__(TextBlock)
    passage.first = np.array([0, len(hashes)])
    return passage.shingles(hashes, 3)[0]


def item_terms(items: DataFrame) -> DataFrame:
    """slice, term (a hash) and words of each different word of each item. ``words``, the item's length, stands in its first row only."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = item_block(batch.column(1).to_pylist())
            hashes, rows = block.word_hashes(), block.word_rows()
            order = np.lexsort((hashes, rows))
            hashes, rows = hashes[order], rows[order]
            first = np.ones(len(rows), bool)
            first[1:] = rows[1:] != rows[:-1]
            new = first.copy()
            new[1:] |= hashes[1:] != hashes[:-1]
            words = np.where(first, block.word_counts[rows], 0)[new]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[new])), pa.array(hashes[new].view(np.int64)), pa.array(words)], names=["slice", "term", "words"]
            )

    return items.select("slice", "text").mapInArrow(find, "slice long, term long, words long")


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items with text, each of a bounded number of items."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = items.count()
    slices = -(-total // ITEMS_PER_INDEX)
    if not total:
        return
    items = staged(items.withColumn("slice", F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))), "leaks")
    terms = staged(item_terms(items), "leaks")
    counts = terms.groupBy("term").agg(F.count("*").alias("items"))
    words = terms.agg(F.sum("words") + total - F.count_if(F.col("words") > 0)).first()[0] or total  # an item without words counts as one
    for k in range(slices):
        own = items.where(F.col("slice") == k).orderBy("item_id", "text").collect()
        if own:
            found = terms.where(F.col("slice") == k).select("term").distinct().join(counts, "term").toArrow()
            hashes = found["term"].to_numpy().view(np.uint64)
            order = np.argsort(hashes)
            known = hashes[order], found["items"].to_numpy()[order]
            yield ItemIndex([r["item_id"] for r in own], [r["text"] for r in own], known, total, words / total)


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, score, question_overlap and answer_overlap of every leak.

    A document without leaks has no row, and each of its items has one row, its best. Null and empty
    texts have no passages. Rows with equal doc_ids are taken together.
    """
    spark = documents.sparkSession
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for index in item_indexes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, block in text_blocks(batch, separators=NOT_ALPHANUMERIC):
                    hits = list(shared.value.hits(block))
                    if hits:
                        rows, items, *figures = zip(*hits)
                        ids = pa.array([shared.value.ids[k] for k in items])
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(rows)), ids, *map(pa.array, figures)],
                            names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                        )

        found = found.union(documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(search, schema))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any leaked item, columns as they were. No row is shuffled."""
    schema = documents.schema
    packed = documents.select(F.struct("*").alias("row"), F.lower("text").alias("lowered"))
    for index in item_indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, block in text_blocks(batch, "lowered", NOT_ALPHANUMERIC):
                    keep = np.ones(len(block), bool)
                    keep[[hit[0] for hit in shared.value.hits(block)]] = False
                    yield part.filter(pa.array(keep))

        packed = packed.mapInArrow(clean, packed.schema)
    return packed.select("row.*").to(schema)
