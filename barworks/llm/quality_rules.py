"""Quality rules from how a public vocabulary splits a text.

Text of the kind a vocabulary was made for takes few tokens. Markup debris,
shouting, encoded data and broken encodings take many, fall back to bytes, or
repeat few tokens over and over. Three figures measure this for each document:
characters per token, the share of byte tokens, and the entropy of its tokens.

What is normal differs by language, so the bands are robust statistics of the
corpus itself: the median of all documents of a language, and a width from its
quartiles. Documents without a language are compared within their script.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.ordering import staged
from barworks.llm.key_joins import broadcast_if_small
from barworks.llm.textblocks import SEPARATORS, TextBlock, WordCache, is_separator, mix, text_blocks, tokenizer_file

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A figure is refused beyond this many robust standard deviations from the median of its language.
WIDTH = 3.0
#: Least half-width of each band, so that a very uniform language does not refuse harmless texts.
LEAST_CHARS_PER_TOKEN = 0.03  # share of the median
LEAST_BYTE_SHARE = 0.05
LEAST_ENTROPY = 0.75  # bits

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SCRIPTS = np.array(["latin", "greek_cyrillic", "semitic_indic", "east_asian", "none"])
#: The script that the first byte of a UTF-8 letter tells; 4 for all others.
_SCRIPT_OF_BYTE = np.full(256, 4)
_SCRIPT_OF_BYTE[ord("A") : ord("Z") + 1] = _SCRIPT_OF_BYTE[ord("a") : ord("z") + 1] = 0
_SCRIPT_OF_BYTE[0xC3:0xCA] = 0
_SCRIPT_OF_BYTE[0xCD:0xD4] = 1
_SCRIPT_OF_BYTE[0xD6:0xE1] = 2
_SCRIPT_OF_BYTE[0xE3:0xEE] = 3


def repeated_words(block: TextBlock, hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """For each row, how many words lie in a window of ``size`` words that the row has twice or more."""
    windows, at = block.shingles(hashes, size)
    rows = block.word_rows()
    windows = mix(windows + rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes) + size, bool)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows]
        for k in range(size):
            covered[found + k] = True
    return np.bincount(rows[covered[: len(rows)]], minlength=len(block))


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SEPARATORS)]
    return len(lines) - len(set(lines))


def _token_figures(block: TextBlock, ids: np.ndarray, counts: np.ndarray, is_byte: np.ndarray):
    """Tokens, byte tokens and token entropy in bits of each row."""
    n = len(block)
    token_rows = np.repeat(block.word_rows(), counts)
    tokens = np.bincount(token_rows, minlength=n)
    in_bytes = np.bincount(token_rows, weights=is_byte[ids], minlength=n)
    keys = np.sort(token_rows * len(is_byte) + ids)
    runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    times = np.diff(np.append(runs, len(keys)))
    share = times / tokens[keys[runs] // len(is_byte)] if len(keys) else times
    entropy = np.bincount(keys[runs] // len(is_byte), weights=-share * np.log2(share), minlength=n)
    return tokens, in_bytes, entropy


def measure(documents: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """``documents`` with the columns of ``MEASURES``, over whole texts.

    ``text`` may be a field of a struct column. ``model`` is the path of a
    SentencePiece vocabulary, by default the one in ``TOKENIZER_DIR``. A null or
    empty text has zeros everywhere.
    """
    model = model or tokenizer_file("piece_bpe_32k.model")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in documents.schema)}, {MEASURES}"

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        cache = WordCache(lambda words: pieces.encode(words, num_threads=1))
        for batch in batches:
            for rows, block in text_blocks(batch, text):
                n, hashes = len(block), block.word_hashes()
                tokens, in_bytes, entropy = _token_figures(block, *cache.lookup(block, hashes), is_byte)
                characters = (block.data & 0xC0) != 0x80
                chars = block.per_row(characters) - block.per_row(is_separator(block.data))
                scripts = np.stack([block.per_row(_SCRIPT_OF_BYTE[block.data] == k) for k in range(4)])
                main = np.where(scripts.max(0) > 0, scripts.argmax(0), 4)
                some = np.maximum(tokens, 1)
                columns = [
                    block.word_counts, chars, block.per_row(_SYMBOL[block.data]),
                    np.fromiter((repeated_lines(block.text(i)) for i in range(n)), np.int64, n),
                    repeated_words(block, hashes), _SCRIPTS[main], tokens, chars / some, in_bytes / some, entropy,
                ]
                names = [part.split()[0] for part in MEASURES.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    rows.columns + [pa.array(c) for c in columns], names=rows.schema.names + names
                )

    return documents.mapInArrow(figures, schema)


def _robust(column: str, name: str) -> list[Column]:
    """The median and a standard deviation from the quartiles, neither moved by outliers."""
    quartiles = F.percentile_approx(column, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10000))
    return [quartiles[1].alias(f"{name}_median"), ((quartiles[2] - quartiles[0]) / 1.349).alias(f"{name}_spread")]


def judge(measured: DataFrame, language: str = "lang", corpus: DataFrame | None = None) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``MIN_WORDS`` words, and those of which over
    half the words lie in repeated windows. The others are kept if all three
    token figures lie in the bands of their language, or of their script where
    the language is null. Bands come from all documents of ``corpus``, by default ``measured`` itself, that pass the base
    rules. Read the corpus from a table, so that it is not measured twice. Chance moves the
    figures of short texts more, so the band of characters per token widens as the text shortens.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    added = {"base_failed": failed, "_band": F.coalesce(F.col(language), F.col("script"))}
    rows = measured.withColumns(added)
    passed = (measured if corpus is None else corpus).withColumns(added).where(~F.col("base_failed"))
    bands = passed.groupBy("_band").agg(
        *_robust("chars_per_token", "_chars"), *_robust("byte_share", "_bytes"), *_robust("token_entropy", "_entropy"),
        F.percentile_approx("n_tokens", 0.5, F.lit(10000)).alias("_tokens_median"),
    )
    shortness = F.sqrt(F.col("_tokens_median") / F.greatest("n_tokens", F.lit(1)))
    inside = (
        (
            F.abs(F.col("chars_per_token") - F.col("_chars_median"))
            <= F.greatest(WIDTH * F.col("_chars_spread") * shortness, LEAST_CHARS_PER_TOKEN * F.col("_chars_median"))
        )
        & (F.col("byte_share") <= F.col("_bytes_median") + F.greatest(WIDTH * F.col("_bytes_spread"), F.lit(LEAST_BYTE_SHARE)))
        & (F.col("token_entropy") >= F.col("_entropy_median") - F.greatest(WIDTH * F.col("_entropy_spread"), F.lit(LEAST_ENTROPY)))
    )
    # one row per language: texts stay where they are
    verdicts = rows.join(broadcast_if_small(staged(bands, "quality")), "_band", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
    return verdicts.select(*measured.columns, "base_failed", "kept")


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, its figures, ``base_failed`` and ``kept``."""
    measured = staged(measure(documents.select("doc_id", "text", "lang"), "text").drop("text"), "quality")
    return judge(measured).drop("lang")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that all quality rules keep, with their columns as they were.

    A document without text is refused. Columns may have any names: they travel in one struct. Texts are
    measured twice, once for the bands and once for the verdicts, rather than copied to disk.
    """
    corpus = staged(measure(documents.select(F.col("lang").alias("_lang"), "text")).drop("text"), "quality")
    measured = measure(documents.select(F.struct("*").alias("_row")), "_row.text").withColumn("_lang", F.col("_row.lang"))
    return judge(measured, "_lang", corpus).where("kept").select("_row.*")
