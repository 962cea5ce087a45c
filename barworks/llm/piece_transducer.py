"""SentencePiece segmentation as the shortest path through a weighted transducer.

The transducer reads characters and writes piece ids. It is compiled once from a
merge vocabulary: a space is normalised to the mark that pieces begin with, each piece is a chain of arcs that
ends with the piece's weight, and a character that no piece covers falls back to its bytes, at
a high weight. Composed with a text, its cheapest path (sum of weights, the tropical semiring) is the
text's encoding. Decoding joins the pieces again and gives back every text exactly.

Pieces never continue over white space into a next word, so the path of a text is made of the paths of its
words, each with the white space before it, and each distinct word is composed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.textblocks import SpacedWords, WordCache, text_blocks, tokenizer_file

#: The mark that stands for a space in a vocabulary. In a text it is an ordinary character, spelled in bytes.
SPACE_MARK = "▁"
BYTE_WEIGHT = 1000.0
#: Pairs of pieces that a task remembers the rule for.
MOST_PAIRS = 300_000


class PieceTransducer:
    """Arcs, weights and outputs of a compiled vocabulary.

    Vocabularies made by merging pairs score a piece by its rank only. By Zipf's law the chance of
    a piece falls with its rank, so its weight is a constant and the logarithm of the rank. Not every path is open: a
    tokenizer of such a vocabulary never writes two pieces side by side that it would have merged in another way. The transducer is composed
    with that rule, which leaves one path for each text, the one that the tokenizer takes.
    """

    def __init__(self, model: str):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        size = pieces.get_piece_size()
        self.spelled = [b""] * size
        self.bytes = [0] * 256
        self.arcs: list[dict[str, int]] = [{}]
        self.output: list[tuple[float, int] | None] = [None]
        self.texts: list[str] = [""] * size
        self.ranks: dict[str, float] = {}
        self.open: dict[int, bool] = {}
        for i in range(size):
            if pieces.is_byte(i):
                value = int(pieces.id_to_piece(i)[3:-1], 16)
                self.spelled[i], self.bytes[value] = bytes([value]), i
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                self.texts[i] = text = pieces.id_to_piece(i).replace(SPACE_MARK, " ")
                self.spelled[i], self.ranks[text] = text.encode(), -pieces.get_score(i)
        for i, text in enumerate(self.texts):
            if text and self.merged(text) == [text]:
                self._add(text, piece_weight(self.ranks[text]), i)

    def _add(self, text: str, weight: float, piece: int) -> None:
        state = 0
        for character in text:
            following = self.arcs[state].get(character)
            if following is None:
                following = self.arcs[state][character] = len(self.arcs)
                self.arcs.append({})
                self.output.append(None)
            state = following
        self.output[state] = (weight, piece)

    def merged(self, text: str) -> list[str]:
        """A short text with its neighbours merged by rank, the best rank first."""
        parts, ranks = list(text), self.ranks
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, math.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, piece: int, before: int) -> bool:
        """Whether ``piece`` can stand after ``before``; -1 is a character in bytes or the start of the text."""
        if before < 0:
            return True
        key = before << 32 | piece
        known = self.open.get(key)
        if known is None:
            if len(self.open) >= MOST_PAIRS:
                self.open.clear()
            first, second = self.texts[before], self.texts[piece]
            known = self.open[key] = self.merged(first + second) == [first, second]
        return known

    def encode(self, text: str) -> list[int]:
        """The piece ids of the cheapest open path for ``text``."""
        arcs, output, is_open, n = self.arcs, self.output, self.open.get, len(text)
        cost, back = [0.0] + [math.inf] * n, [(0, -1)] * (n + 1)
        for start in range(n):
            so_far, state, end, before = cost[start], arcs[0].get(text[start]), start, back[start][1]
            covered = state is not None and output[state] is not None
            while state is not None:
                end += 1
                found = output[state]
                if found is not None and so_far + found[0] < cost[end]:
                    piece = found[1]
                    known = before < 0 or is_open(before << 32 | piece)
                    if known or known is None and self.may_follow(piece, before):
                        cost[end], back[end] = so_far + found[0], (start, piece)
                state = arcs[state].get(text[end]) if end < n else None
            if not covered and so_far + BYTE_WEIGHT < cost[start + 1]:
                cost[start + 1], back[start + 1] = so_far + BYTE_WEIGHT, (start, -1)
        ids: list[int] = []
        while n:
            start, piece = back[n]
            ids.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[start:n].encode())])
            n = start
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of an encoding, without the space that ``encode_documents`` sets before it."""
        return b"".join(self.spelled[i] for i in ids).decode()[1:]


@cache  # a Python worker runs many tasks
def compiled(model: str) -> PieceTransducer:
    return PieceTransducer(model)


def piece_weight(rank: float) -> float:
    return 4.0 + math.log(rank + 50)


def encode_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids, n_tokens and exact (whether decoding the ids gives the text back) of every document.

    ``model`` is the path of a SentencePiece vocabulary, by default the one in ``TOKENIZER_DIR``. As is
    usual, a text is read with one more space before it. Null and empty texts have no ids.
    """
    model = model or tokenizer_file("piece_bpe_32k.model")
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).alias("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        cache = WordCache(lambda words: [transducer.encode(w) for w in words])
        spelled = np.frombuffer(b"".join(transducer.spelled), np.uint8)
        lengths = np.fromiter(map(len, transducer.spelled), np.int64)
        begins = np.cumsum(lengths) - lengths
        for batch in batches:
            for part, plain in text_blocks(batch):
                block = SpacedWords(plain)
                ids, counts = cache.lookup(block, block.word_hashes())
                ends = np.concatenate([[0], np.cumsum(counts)])[block.first]
                sizes = lengths[ids]
                decoded = spelled[np.repeat(begins[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                exact = np.full(len(block), np.array_equal(decoded, block.data))
                if not exact.all():  # tell which texts differ
                    at = np.concatenate([[0], np.cumsum(sizes)])[ends]
                    exact = np.array([decoded[a:b].tobytes() == block.text(k) for k, (a, b) in enumerate(zip(at, at[1:]))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                     pa.array(np.diff(ends)), pa.array(exact)],
                    names=["doc_id", "ids", "n_tokens", "exact"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text).mapInArrow(encode, f"doc_id {id_type}, ids array<int>, n_tokens long, exact boolean")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and text of every encoded document. A document without ids has the text ''."""
    model = model or tokenizer_file("piece_bpe_32k.model")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            texts = pa.array([transducer.decode(ids or []) for ids in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
