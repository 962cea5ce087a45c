"""Pack documents into training windows of a fixed number of tokens, with little padding.

Documents longer than a window are first cut into full windows. The rests are packed by decreasing length, each into
the open window that it fills best. Open windows hang in a segment tree by the room they have left, which finds the tightest
one in a few steps.

Every task packs the documents it reads, so texts and tokens are never shuffled. Its windows are filled from a pool of many
documents at a time, which bounds its memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.textblocks import SpacedWords, WordCache, text_blocks, tokenizer_file
from barworks.llm.vocabularies import word_encoder

WINDOW = 1024
#: Tokens that a task packs at once.
POOL_TOKENS = 1 << 23
#: The id that ends each document.
END_ID = 0


class OpenWindows:
    """Windows by the room they have left, in a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the window with the least room for ``size``, and give it with its room."""
        node, counts = self.leaves + size, self.counts
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset of each piece, taken by decreasing length. No piece is longer than ``capacity``."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, used = OpenWindows(capacity), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        window, room = free.take_tightest(size) or (used, capacity)
        used = max(used, window + 1)
        windows[k], offsets[k] = window, capacity - room
        if room > size:
            free.add(window, room - size)
    return windows, offsets


def pack(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents of ``sizes`` tokens: document, start, length, window and offset."""
    pieces = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(sizes[document] - start, capacity)
    rest = length < capacity
    window, offset = np.cumsum(~rest) - 1, np.zeros(len(document), np.int64)
    own_window, offset[rest] = best_fit(length[rest], capacity)
    window[rest] = own_window + np.count_nonzero(~rest)
    return document, start, length, window, offset


def pack_documents(documents: DataFrame, tokenizer: str | None = None, window: int = WINDOW, pool: int = POOL_TOKENS) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id and offset.

    ``start`` is the place of a piece in its document, ``offset`` that in its sequence. ``doc_tokens`` counts the whole document with its
    end id; null and empty texts have only that. ``tokenizer`` is the path of a byte-level vocabulary, by default the one in ``TOKENIZER_DIR``.
    """
    path, id_type = tokenizer or tokenizer_file("byte_bpe_50k.json"), documents.schema["doc_id"].dataType.simpleString()

    def packed(doc_ids: list[pa.Array], ids: list[np.ndarray], sizes: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        tokens, size = np.concatenate(ids), np.concatenate(sizes)
        document, start, length, place, offset = pack(size, window)
        begins = (np.cumsum(size) - size)[document] + start  # pieces follow each other in ``tokens``
        raw = memoryview(tokens.astype("<u4")).cast("B")
        sums = [crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), (begins + length).tolist())]
        edges = pa.array(np.append(begins, len(tokens)).astype(np.int32))
        columns = [
            pa.concat_arrays(doc_ids).take(pa.array(document)), pa.array(start), pa.array(length),
            pa.ListArray.from_arrays(edges, pa.array(tokens)), pa.array(sums, pa.int64()), pa.array(size[document]),
            pa.array(place + first), pa.array(offset),
        ]
        names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(columns, names=names), first + int(place.max()) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(word_encoder(path))
        following, held = TaskContext.get().partitionId() << 33, 0
        doc_ids, ids, sizes = [], [], []
        for batch in batches:
            for part, plain in text_blocks(batch):
                block = SpacedWords(plain)
                found, counts = cache.lookup(block, block.word_hashes())
                stops = np.concatenate([[0], np.cumsum(counts)])[block.first]
                doc_ids.append(part.column(0))
                ids.append(np.insert(found, stops[1:], END_ID))
                sizes.append(np.diff(stops) + 1)
                held += len(ids[-1])
                if held >= pool:
                    rows, following = packed(doc_ids, ids, sizes, following)
                    yield rows
                    doc_ids, ids, sizes, held = [], [], [], 0
        if held:
            yield packed(doc_ids, ids, sizes, following)[0]

    schema = (
        f"doc_id {id_type}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    return documents.select("doc_id", "text").mapInArrow(read, schema)


def training_sequences(pieces: DataFrame, window: int = WINDOW, pad_id: int = END_ID) -> DataFrame:
    """sequence_id, ids and n_tokens of every sequence, its pieces in order.

    ``ids`` are padded to ``window``. A sequence whose length is a power of two stays as it is, since such lengths run well by themselves.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most ``window`` pieces
    joined = pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda piece: piece["ids"])).alias("ids"))
    n = F.size("ids")
    padding = F.when(F.bit_count(n) == 1, F.lit(0)).otherwise(window - n)
    return joined.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(pad_id), padding)).alias("ids"), n.cast("long").alias("n_tokens"))
