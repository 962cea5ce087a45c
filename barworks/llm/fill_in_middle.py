"""Fill-in-the-middle training texts, built as piece tables.

A model learns to fill gaps from documents whose middle stands last: prefix, suffix, then middle, with a sentinel
before each. A document is a list of pieces that point into buffers which never change, its own text and the
sentinels. Cutting splits pieces and rearranging permutes them, so no text is copied before it is written, and the
inverse permutation gives the document back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barworks.llm.textblocks import TextBlock, text_blocks

SENTINELS = b"<P><S><M>"
#: For each form, the order of: prefix, middle, suffix and the three sentinels.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
PLAIN_PERCENT, SPM_PERCENT = 10, 20

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


class PieceTable:
    """A text as pieces ``(buffer, start, end)`` of unchanged buffers."""

    def __init__(self, buffers: tuple[bytes, ...], pieces: list[tuple[int, int, int]]):
        self.buffers, self.pieces = buffers, pieces

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls((text, SENTINELS), [(0, 0, len(text))])

    def cut(self, at: int) -> PieceTable:
        """The same text with the piece split that holds byte ``at``. A cut at an edge leaves an empty piece."""
        pieces, before = [], 0
        for k, (buffer, start, end) in enumerate(self.pieces):
            if at <= before + end - start:
                middle = start + at - before
                return PieceTable(self.buffers, [*pieces, (buffer, start, middle), (buffer, middle, end), *self.pieces[k + 1 :]])
            pieces.append((buffer, start, end))
            before += end - start
        raise ValueError(f"no byte {at} in a text of {before} bytes")

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable(self.buffers, [self.pieces[k] for k in order])

    def restored(self, order: tuple[int, ...]) -> PieceTable:
        """The pieces as they were before ``arranged(order)``."""
        return self.arranged(tuple(order.index(k) for k in range(len(order))))

    def __iter__(self) -> Iterator[memoryview]:
        return (memoryview(self.buffers[buffer])[start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self)

    def sha256(self) -> str:
        """The hash of the text, read piece by piece."""
        digest = sha256()
        for part in self:
            digest.update(part)
        return digest.hexdigest()


def unit_starts(block: TextBlock) -> np.ndarray:
    """Where the units of all texts begin: runs of ASCII letters, and every other character by itself."""
    letter = _LETTER[block.data]
    after_letter = np.zeros(len(letter), bool)
    after_letter[1:] = letter[:-1]
    after_letter[block.bounds[:-1][block.bounds[:-1] < len(letter)]] = False
    return np.flatnonzero(np.where(letter, ~after_letter, (block.data & 0xC0) != 0x80))


def choices(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four random numbers of a document: two cuts, whether it stays plain, and its form."""
    hexed = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return tuple(int(hexed[k : k + 8], 16) for k in range(0, 32, 8))


def rearranged(text: bytes, cuts: tuple[int, int], form: str) -> PieceTable:
    """A text cut at two bytes, with its parts in the order of ``form`` and a sentinel before each."""
    parts = PieceTable.of(text).cut(cuts[1]).cut(cuts[0])
    marks = [(1, k, k + 3) for k in range(0, len(SENTINELS), 3)]
    return PieceTable(parts.buffers, parts.pieces + marks).arranged(FORMS[form])


def restored_text(output: bytes, form: str) -> bytes:
    """The document behind a training text."""
    if form == "plain":
        return output
    order = FORMS[form]
    table = PieceTable.of(output)
    for k in order[::2]:
        at = output.index(SENTINELS[3 * (k - 3) : 3 * (k - 2)])
        table = table.cut(at).cut(at + 3)
    return b"".join(list(PieceTable(table.buffers, table.pieces[1:]).restored(order))[:3])


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars, output and output_sha256 of every document.

    Cuts fall between units at random places. ``PLAIN_PERCENT`` of the documents stay as they are, with form ``plain`` and null
    lengths, as do empty and null texts (output '') and those that hold a sentinel. Choices depend on ``seed`` and doc_id only.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                starts = unit_starts(block)
                first = np.searchsorted(starts, block.bounds)
                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                rows = []
                for k, doc_id in enumerate(part.column(0).to_pylist()):
                    text, low, n = block.text(k), int(block.bounds[k]), int(first[k + 1] - first[k])
                    h1, h2, h3, h4 = choices(seed, doc_id)
                    if not text or h3 % 100 >= 100 - PLAIN_PERCENT or any(SENTINELS[i : i + 3] in text for i in (0, 3, 6)):
                        rows.append((n, "plain", None, None, text, sha256(text).hexdigest()))
                        continue
                    units = sorted((h1 % (n + 1), h2 % (n + 1)))
                    cuts = [int(starts[first[k] + u]) if u < n else low + len(text) for u in units]
                    form = "spm" if h4 % 100 < SPM_PERCENT else "psm"
                    table = rearranged(text, (cuts[0] - low, cuts[1] - low), form)
                    lengths = characters[cuts] - characters[[low, cuts[0]]]
                    rows.append((n, form, *lengths.tolist(), table.text(), table.sha256()))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                columns[4] = columns[4].cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *columns],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"],
                )

    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(transform, schema)


def restore_documents(transformed: DataFrame) -> DataFrame:
    """``transformed`` with the documents' own ``text``, rebuilt from ``output`` and ``form`` alone."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in transformed.schema)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist()
            texts = pa.array([restored_text(output, form) for output, form in zip(outputs, forms)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], names=[*batch.schema.names, "text"])

    return transformed.mapInArrow(restore, f"{columns}, text string")
