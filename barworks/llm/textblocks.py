"""Words of a text column, found and hashed with numpy a block of rows at a time.

A word is a maximal run of bytes outside white space (space, tab, line feed,
vertical tab, form feed, carriage return). These separators are single bytes
that never occur inside another UTF-8 character, so words can be cut on the
encoded bytes. A block holds about ``BLOCK_BYTES`` of text, whatever the number
of rows, which bounds the memory of a task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 2000
SEPARATORS = b" \t\n\v\f\r"

_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
#: White space, ASCII digits and punctuation: what is left are runs of letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: White space and ASCII punctuation: what is left are runs of letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: The UTF-8 bytes of white space outside ASCII, besides U+2000 to U+200A.
_WIDE_TWO = (0xC285, 0xC2A0)
_WIDE_THREE = (0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled one to one, so that every input bit moves every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def is_separator(data: np.ndarray) -> np.ndarray:
    return _IS_SEPARATOR[data]


class TextBlock:
    """The texts of some rows as one byte array, with the places of their words.

    ``bounds`` are the byte offsets of the rows, ``starts`` and ``ends`` those
    of the words, and ``first`` the index of each row's first word.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = _IS_SEPARATOR):
        self.data, self.bounds = data, bounds
        separator = separators[data]
        opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
        opens[1:], closes[:-1] = separator[:-1], separator[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        opens[inner], closes[inner - 1] = True, True
        self.starts = np.flatnonzero(opens & ~separator)
        self.ends = np.flatnonzero(closes & ~separator) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.first)

    def word_rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self)), self.word_counts)

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes()

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        counts, filled = np.zeros(len(self), np.int64), np.diff(self.bounds) > 0
        if filled.any():
            counts[filled] = np.add.reduceat(flags, self.bounds[:-1][filled], dtype=np.int64)
        return counts

    def word_hashes(self, lower: bool = False, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes; ``lower`` reads A to Z as a to z."""
        padded = np.zeros(len(self.data) + 8, np.uint8)
        padded[:-8] = _LOWER[self.data] if lower else self.data
        eights = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        left = self.ends - self.starts
        left = left if prefix is None else np.minimum(left, prefix)
        hashes = mix(eights[self.starts] & _KEEP_BYTES[np.minimum(left, 8)] ^ left.astype(np.uint64) << np.uint64(56))
        todo, at = np.flatnonzero(left > 8), 8
        while len(todo):
            part = eights[self.starts[todo] + at] & _KEEP_BYTES[np.minimum(left[todo] - at, 8)]
            hashes[todo] = mix(hashes[todo] * np.uint64(0x9E3779B97F4A7C15) + part)
            at += 8
            todo = todo[left[todo] > at]
        return hashes

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a row, and the index of each run's first word."""
        starts = np.flatnonzero(np.repeat(self.first[1:], self.word_counts) - np.arange(len(hashes)) >= size)
        joined = hashes[starts]
        for k in range(1, size):
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + k])
        return joined, starts


def after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space that is no separator, such as a no-break space, stands just before each place."""
    last, middle, first = (data[np.maximum(at - k, 0)].astype(np.int32) for k in (1, 2, 3))
    three = first << 16 | middle << 8 | last
    general = (three >= 0xE28080) & (three <= 0xE2808A)
    return general | np.isin(three, _WIDE_THREE) | np.isin(three & 0xFFFF, _WIDE_TWO) | (last >= 0x1C) & (last <= 0x1F)


class SpacedWords(TextBlock):
    """Texts cut before each run of white space, so that a word carries the white space before it.

    A run of mixed white space is never cut, so tokenizers split each word as they do inside its text.
    """

    def __init__(self, block: TextBlock):
        self.data, self.bounds = block.data, block.bounds
        space = is_separator(block.data)
        cuts = space.copy()
        cuts[1:] &= ~space[:-1]
        places = np.flatnonzero(cuts)
        cuts[places[after_wide_space(self.data, places)]] = False
        cuts[self.bounds[self.bounds < len(cuts)]] = True
        self.starts = np.flatnonzero(cuts)
        self.ends = np.append(self.starts[1:], len(cuts)) if len(cuts) else self.starts
        self.first = np.searchsorted(self.starts, self.bounds)


def text_blocks(
    batch: pa.RecordBatch, column: str = "text", separators: np.ndarray = _IS_SEPARATOR
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Slices of ``batch`` with the words of their texts. A null text counts as empty.

    ``column`` names a text column, or with a dot a field of a struct column.
    ``separators`` flags the bytes between words.
    """
    outer, _, field = column.partition(".")
    texts = batch.column(batch.schema.get_field_index(outer))
    texts = (pc.struct_field(texts, field) if field else texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, row + BLOCK_ROWS)
        low, high = offsets[row], offsets[end]
        yield batch.slice(row, end - row), TextBlock(data[low:high], offsets[row : end + 1] - low, separators)
        row = end


class WordCache:
    """Token ids of words, encoded about once for each distinct word a task meets.

    ``encode`` takes a list of words and returns a list of id lists. Each word
    has one slot by its hash, which a later word may take over, and the store of
    ids starts afresh once full, so the memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list], slots: int = 1 << 20, ids: int = 1 << 23):
        self.encode, self.mask = encode, np.uint64(slots - 1)
        self.keys, self.begins = np.zeros(slots, np.uint64), np.zeros(slots, np.int64)
        self.counts = np.zeros(slots, np.int32)
        self.ids, self.used = np.zeros(ids, np.int32), 0

    def _store(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.encode(words)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, int(counts.sum()))
        if self.used + len(ids) > len(self.ids):
            self.keys[:] = 0
            self.ids, self.used = np.zeros(max(len(self.ids), 4 * len(ids)), np.int32), 0
        begins = self.used + np.cumsum(counts) - counts
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return begins, counts

    def lookup(self, block: TextBlock, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the block's words in order, and the number of ids of each word."""
        slots = (hashes & self.mask).astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            distinct, seen_at, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, at = block.data.tobytes(), new[seen_at]
            words = [raw[a:b].decode() for a, b in zip(block.starts[at].tolist(), block.ends[at].tolist())]
            ids = self.ids
            new_begins, new_counts = self._store(words)
            if ids is not self.ids:  # the store started afresh: all words of the block are new to it
                return self.lookup(block, hashes)
        begins, counts = self.begins[slots], self.counts[slots].astype(np.int64)
        if len(new):
            begins[new], counts[new] = new_begins[inverse], new_counts[inverse]
            own = slots[at]
            self.keys[own], self.begins[own], self.counts[own] = distinct, new_begins, new_counts
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(begins - ends + counts, counts) + np.arange(total)], counts


def tokenizer_file(name: str) -> str:
    """The path of a public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
