"""Corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from barworks.llm import kd_shards, key_joins, piece_transducer, quality_rules, repeated_spans, shingle_join, token_grammar, vocabularies
from barworks.llm.components import components
from barworks.llm.textblocks import tokenizer_file
from barworks.storage import work_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Sentences of invented words, with near and exact copies, shared passages and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abdeilmnorstuéß", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = prose(90), prose(200)
    near = []
    for k in range(12):
        own = base.split()
        own[k * 16] = f"changed{k}"
        near.append(" ".join(own))
    return [
        None, "", " \n\t", "one", "one two", "One  TWO", "one two three", "\x00 control \x7f ▁ \U0001f600 é",
        *near, base, base, base, *[f"{prose(60)}\n{shared}\n{prose(40)}" for _ in range(5)], *[prose(rng.randint(3, 300)) for _ in range(40)],
        "ab " * 700, "x" * 5000, "x" * 5000 + "y", "a line\n" * 30, prose(20000), "#$% & <b> | " * 40,
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = made_up_texts()
    rows = [(k, text, "en" if k % 3 else None, f"s{k % 4}", None, "extra") for k, text in enumerate(texts)]
    return [*rows, rows[10], (None, "no id here", None, None, None, None), (10, "the same id with another text", "en", "s1", 3, "")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_quality_figures_match_a_plain_count(documents, rows, empty):
    def plain(text):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    verdicts = quality_rules.quality_verdicts(documents)
    assert counted(verdicts, *columns) == Counter((r[0], *plain(r[1])) for r in rows)
    assert verdicts.where("base_failed and kept").count() == 0
    assert quality_rules.quality_verdicts(empty).count() == 0
    kept = quality_rules.keep_good(documents)
    assert kept.columns == documents.columns and 0 < kept.count() < len(rows)


def test_bands_refuse_most_debris_and_little_else(spark, data_root):
    read = lambda table: spark.read.parquet(f"{data_root}/sf0.01/{table}.parquet")
    verdicts = quality_rules.quality_verdicts(read("documents")).where("not base_failed")
    rows = verdicts.join(read("labels"), "doc_id").select("quality", "kept").collect()
    poor, good = ([r["kept"] for r in rows if r["quality"] == k] for k in (0, 1))
    assert len(poor) > 10 and sum(poor) < len(poor) / 3
    assert len(good) > 100 and good.count(False) < 0.03 * len(good)


def test_shards_are_even_and_gapless(documents, rows, empty):
    placed = kd_shards.document_shards(documents, 4).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows
    )
    for shard in range(4):
        slots = [r["slot"] for r in placed if r["shard"] == shard]
        assert sorted(slots) == list(range(len(slots)))
    assert kd_shards.document_shards(empty, 4).count() == 0


def test_shard_bytes_differ_by_a_document_at_most(spark):
    rng = random.Random(3)
    texts = [(k, "t" * rng.randint(1, 400), "en", f"s{k % 5}") for k in range(2000)]
    shards = kd_shards.document_shards(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"), 6)
    sizes = [r[1] for r in shards.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 4 * 401


def plain_components(rows, size, threshold):
    low = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    sets = []
    for row in rows:
        words = WORD.findall((row[1] or "").translate(low))
        sets.append({tuple(words)} if 0 < len(words) < size else {tuple(words[i : i + size]) for i in range(len(words) - size + 1)})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize(("size", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_similarity_join_loses_no_link(documents, rows, size, threshold, monkeypatch):
    monkeypatch.setattr(shingle_join, "LEAF_SHINGLES", 900)  # several leaves for a cluster
    assert counted(shingle_join.similar_documents(documents, size, threshold), "doc_id", "n_shingles", "component_id") == plain_components(rows, size, threshold)


def test_similarity_join_of_no_documents(empty):
    assert shingle_join.similar_documents(empty).count() == 0
    assert shingle_join.one_of_each_group(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900}


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_strings_go_exactly(documents, rows, empty, length):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(text[k : k + length] for _, text in texts for k in range(len(text) - length + 1))
    want = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want[doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    found = repeated_spans.removal_report(documents, length)
    assert counted(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want
    assert repeated_spans.removal_report(empty, length).count() == 0
    assert repeated_spans.drop_repeats(documents, length).columns == documents.columns


def test_texts_around_one_passage_are_not_gathered(spark):
    rng = random.Random(4)
    noise = lambda: "".join(rng.choices("abcdefgh ", k=150))
    passage = noise()
    documents = spark.createDataFrame([(k, noise() + "<" + passage + ">" + noise()) for k in range(300)], "doc_id long, text string")
    spans = repeated_spans.repeated_spans(documents, 60)
    plan = spans._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan  # would deal all places with one anchor text to one task
    found = [repeated_spans.merged(r["spans"]) for r in spans.collect()]
    assert len(found) == 300 and all(len(runs) == 1 and runs[0][0] <= 151 and runs[0][1] >= 301 for runs in found)


def test_repeated_passage_of_51_short_words_goes(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 3))) for _ in range(n))
    long, short = prose(51), prose(45)
    assert 101 <= len(short) < len(long) < 250
    own = [[f"{prose(60)}\n", f"\n{prose(60)}"] for _ in range(4)]
    rows = [(k, (long if k < 2 else short).join(own[k])) for k in range(4)]
    kept = dict(repeated_spans.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    for k in range(2):  # characters next to the passage may be equal by chance, and go with it
        before, after = own[k]
        assert long not in kept[k] and kept[k].startswith(before[:-9]) and kept[k].endswith(after[9:]) and len(kept[k]) <= len(before + after)
    assert all(kept[k] == rows[k][1] for k in (2, 3))


def test_joins_by_shuffle_give_the_same_rows(documents, rows, monkeypatch):
    ids = lambda kept: counted(kept, "doc_id", "text")
    one_each, cut = ids(shingle_join.one_of_each_group(documents)), ids(repeated_spans.drop_repeats(documents))
    report = repeated_spans.removal_report(documents, 40)
    spans = counted(report, *report.columns)
    monkeypatch.setattr(key_joins, "BROADCAST_ROWS", 0)
    assert counted(shingle_join.similar_documents(documents), "doc_id", "n_shingles", "component_id") == plain_components(rows, 3, Fraction(9, 10))
    assert ids(shingle_join.one_of_each_group(documents)) == one_each and ids(repeated_spans.drop_repeats(documents)) == cut
    assert counted(repeated_spans.removal_report(documents, 40), *report.columns) == spans


def test_similarity_join_writes_less_than_the_texts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abdeilmnorstu", k=6)) for _ in range(3000)]
    texts = []
    for _ in range(40):
        own = rng.choices(words, k=2000)
        texts += [" ".join([*own[:k], "changed", *own[k + 1 :]]) for k in range(0, 1000, 100)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(work_root(spark).removeprefix("file:"))
    before = {p for p in folder.rglob("*.parquet")}
    found = shingle_join.similar_documents(documents)
    assert found.select("component_id").distinct().count() == 40
    written = sum(p.stat().st_size for p in folder.rglob("*.parquet") if p not in before)
    assert written < sum(map(len, texts)) / 2


def test_token_files_give_back_the_ids(spark, documents, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, token_grammar.END_ID]) for r in rows]
    found = token_grammar.token_index(documents).orderBy("start").collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == Counter(
        (doc_id, len(own), zlib.crc32(np.array(own, "<u4").tobytes())) for doc_id, own in ids
    )
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1]]
    order = [(r["doc_id"] is not None, r["doc_id"] or 0) for r in found]
    assert order == sorted(order)
    assert token_grammar.token_index(empty).count() == 0


def test_added_tokens_have_one_id():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    words = ["<|endoftext|>", "<|startoftext|>", "end<|endoftext|>Start", "(<|startoftext|><|endoftext|>)", "<|EndOfText|>", "<|end|>", "plain"]
    whole = Tokenizer.from_file(path)
    found = vocabularies.word_encoder(path)(words)
    assert found == [whole.encode(word, add_special_tokens=False).ids for word in words]
    assert found[:2] == [[49407], [49406]] and 49407 in found[2]


def test_grammar_opens_single_documents():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile([5, 6, 7, 7, 7], 60), rng.integers(0, 9, 400), [4] * 31])
    ends = np.array([3, 3, 250, 700, len(ids)])
    symbols, places, rules = token_grammar.compress(ids, ends, 100)
    assert len(symbols) < len(ids) and len(rules)
    row = {"base": 100, "places": places, "rules": rules.astype("<u4").tobytes(), "symbols": symbols.astype("<u2").tobytes(),
           "rule_lengths": token_grammar.rule_lengths(rules, 100).astype("<u4").tobytes()}
    for k, (low, high) in enumerate(zip([0, *ends], ends)):
        assert token_grammar.document_ids(row, k).tolist() == ids[low:high].tolist()


def test_pieces_decode_to_the_text(documents, rows, empty):
    encoded = piece_transducer.encode_documents(documents)
    assert encoded.where("not exact").count() == 0
    assert counted(piece_transducer.decode_documents(encoded), "doc_id", "text") == Counter((r[0], r[1] or "") for r in rows)
    assert piece_transducer.encode_documents(empty).count() == 0


def test_pieces_take_the_cheapest_open_path():
    transducer = piece_transducer.compiled(tokenizer_file("piece_bpe_32k.model"))
    weight = {transducer.spelled[out[1]].decode(): out[0] for out in transducer.output if out}

    def paths(text):
        ends = [k for k in range(1, len(text) + 1) if text[:k] in weight]
        return [[text[:k], *rest] for k in ends for rest in (paths(text[k:]) if text[k:] else [[]])]

    for text in (" the", " unhappily", " tokens,", " xqzt"):
        open_paths = [path for path in paths(text) if all(transducer.merged(a + b) == [a, b] for a, b in zip(path, path[1:]))]
        cheapest = min(open_paths, key=lambda path: sum(weight[piece] for piece in path))
        assert [transducer.spelled[i].decode() for i in transducer.encode(text)] == cheapest == transducer.merged(text)


def test_pieces_are_those_of_the_library(spark, data_root):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("text != ''")
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert all(r["ids"] == library.encode(texts[r["doc_id"]]) for r in piece_transducer.encode_documents(documents).collect())

