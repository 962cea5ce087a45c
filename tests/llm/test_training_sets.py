"""Drawing documents, packing them into windows and moving their middles, against plain versions."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barworks.llm import fill_in_middle as fim
from barworks.llm import importance_sampling, window_packing
from barworks.llm.textblocks import tokenizer_file

#: Made-up texts: odd white space, markup that looks like sentinels or tokens, ties, repeated rows, nulls.
TEXTS = [
    None, "", " ", "word", "a \n b  c　　d   e", "It's 12 o'clock,\r\n\tisn't it?", "one <S> two", "x<|endoftext|> y",
    "äöü ß 漢字 かな " * 9, "Same words again and again. " * 8, "Same words again and again. " * 8, "long " * 3000, "z" * 5000, "\x1c \x1f a",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "made up") for k, text in enumerate(TEXTS)] + [(None, "no id but some words here", None), (3, "word", "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string").repartition(3)


def test_documents_are_drawn_by_the_stated_formula(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").collect()]
    word = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    buckets = lambda text: [zlib.crc32(w.encode()) % 10_000 for w in word.findall((text or "").translate(lower))]
    own = {r.doc_id: buckets(r.text) for r in rows}
    corpus, wanted = Counter(b for found in own.values() for b in found), Counter(b for text in target for b in buckets(text))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    weight = {i: sum(map(gain, found)) // len(found) if found else 0 for i, found in own.items()}
    score = {i: w + importance_sampling.noise(2024, i) for i, w in weight.items()}
    order = sorted((i for i in own if len(own[i]) >= 20), key=lambda i: (-score[i], i))
    rank = {i: k + 1 for k, i in enumerate(order[: len(order) // 10])}

    folder = f"{data_root}/sf0.001"
    drawn = importance_sampling.draw_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert {tuple(r) for r in drawn.collect()} == {(i, len(own[i]), weight[i], score[i], rank.get(i)) for i in own}


def test_ranks_are_exact_over_many_segments_and_ties(spark):
    rows = [(k * 7919 % 1000, "kept", k % 5) for k in range(1000)] + [(None, "no id", 2), (5, "again", 0)]
    scored = spark.createDataFrame(rows, "doc_id long, name string, score long").repartition(7)
    ranked = importance_sampling.with_ranks(scored, segment_rows=60).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 1003))
    keys = [(-r.score, -1 if r.doc_id is None else r.doc_id) for r in ranked]
    assert keys == sorted(keys)


def test_features_are_runs_of_words(spark):
    texts = spark.createDataFrame([("A b  a-B",), (None,)], "text string")
    counts = importance_sampling.bucket_counts(texts, 2, 1 << 16)
    expected = Counter(zlib.crc32(f) % (1 << 16) for f in (b"a", b"b", b"a", b"b", b"a b", b"b a", b"a b"))
    assert {int(b): int(counts[b]) for b in np.flatnonzero(counts)} == expected


def test_odd_and_empty_tables_are_drawn(documents):
    drawn = {(r.doc_id, r.n_features, r.rank) for r in importance_sampling.draw_documents(documents, documents, percent=100).collect()}
    assert (0, 0, None) in drawn and (None, 6, None) in drawn
    assert sorted(rank for *_, rank in drawn if rank) == [1, 2, 3, 4]
    assert importance_sampling.draw_documents(documents.limit(0), documents.limit(0)).count() == 0


@pytest.mark.parametrize("pool", [1, 1 << 20])
def test_pieces_hold_every_token_once(documents, pool):
    vocabulary = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = window_packing.pack_documents(documents, pool=pool)
    rows = pieces.where("doc_id is not null and doc_id != 3").orderBy("doc_id", "start").collect()
    for k, text in enumerate(TEXTS):
        if k != 3:
            own = [r for r in rows if r.doc_id == k]
            ids = vocabulary.encode(text or "", add_special_tokens=False).ids + [0]
            assert [i for r in own for i in r.ids] == ids, text
            assert [r.start for r in own] == [sum(r.length for r in own[:j]) for j in range(len(own))]
            assert {r.doc_tokens for r in own} == {len(ids)}
            assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in own)
    assert pieces.where("doc_id = 3").count() == 2
    assert window_packing.pack_documents(documents.limit(0)).count() == 0


def test_sequences_join_their_pieces_and_are_padded(documents):
    pieces = window_packing.pack_documents(documents)
    places: dict[int, list] = {}
    for r in pieces.collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.ids))
    for r in window_packing.training_sequences(pieces, pad_id=7).collect():
        ids = [i for _, own in sorted(places[r.sequence_id]) for i in own]
        assert r.n_tokens == len(ids) <= 1024
        assert r.ids == ids + [7] * (0 if len(ids) & (len(ids) - 1) == 0 else 1024 - len(ids))


@given(st.lists(st.integers(1, 32), max_size=80))
def test_each_piece_takes_the_tightest_window(lengths):
    windows, offsets = window_packing.best_fit(np.array(lengths, np.int64), 32)
    rooms: list[int] = []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fitting = [room for room in rooms if room >= lengths[k]]
        if not fitting:
            rooms.append(32)
        room = rooms[windows[k]]
        assert room == min(fitting, default=32) and offsets[k] == 32 - room
        rooms[windows[k]] -= lengths[k]


def test_windows_of_the_corpus_are_nearly_full(spark, data_root):
    pieces = window_packing.pack_documents(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.avg("n")).first()[0]
    assert filled > 0.98 * 1024


def test_middles_move_and_come_back(documents):
    transformed = fim.restore_documents(fim.fill_in_middle(documents.where("doc_id != 3")))
    rows = {r.doc_id: r for r in transformed.collect()}
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for k, text in enumerate(TEXTS):
        if k == 3:
            continue
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
        h1, h2, h3, h4 = fim.choices(1, k)
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or "<S>" in text or h3 % 100 >= 90:
            expected = ("plain", None, None, text or "")
        elif h4 % 100 < 20:
            expected = ("spm", a and len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", a and len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        r = rows[k]
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert (r.n, r.text, r.output_sha256) == (len(units), text or "", sha256(r.output.encode()).hexdigest())
    assert fim.fill_in_middle(documents.limit(0)).count() == 0


@given(st.text(alphabet="ab<>PSM é", max_size=20), st.integers(0, 40), st.integers(0, 40), st.sampled_from(sorted(fim.FORMS)))
def test_any_cuts_are_undone(text, a, b, form):
    raw = text.encode()
    if any(mark in raw for mark in (b"<P>", b"<S>", b"<M>")):
        return
    cuts = tuple(sorted((min(a, len(raw)), min(b, len(raw)))))
    table = fim.rearranged(raw, cuts, form)
    assert fim.restored_text(table.text(), form) == raw
    assert table.restored(fim.FORMS[form]).text() == raw + fim.SENTINELS
    assert table.sha256() == sha256(table.text()).hexdigest()
