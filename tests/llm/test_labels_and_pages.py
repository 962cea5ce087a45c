"""Classifiers, page extraction and the leak search, on texts made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from barworks.llm import benchmark_leaks, page_text, quality_votes, toxicity

WORDS = "river stone garden window letter silver morning valley bridge winter candle forest harbour market orchard".split()
RUDE = "grumbler nitwitted oafish".split()  # stand in for abusive words


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose, debris and rude texts, with labels for all but the last hundred."""
    rng = random.Random(5)
    rows, labels = [], []
    for k in range(600):
        words = rng.choices(WORDS, k=rng.randint(20, 90))
        junk, rude = k % 4 == 0, k % 5 == 0
        if junk:
            words = [f"{w.upper()}$$$###" for w in words]
        if rude:
            words[3:3] = rng.choices(RUDE, k=3)
        rows.append((k, " ".join(words)))
        labels.append((k, int(not junk), int(rude)))
    rows += [(None, "river"), (1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs, spark.createDataFrame([*labels[:500], (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int"), labels


def test_quality_votes_on_held_out_documents(labelled):
    docs, labels, truth = labelled
    found = quality_votes.quality_scores(docs, labels).collect()
    assert len(found) == 603 and all(0 <= r["score"] <= 1 for r in found)
    quality = {k: q for k, q, _ in truth}
    held_out = [r for r in found if r["held_out"] and r["doc_id"] in quality]
    assert len(held_out) > 100 and all(r["predicted"] == quality[r["doc_id"]] for r in held_out)
    assert {r["score"] for r in quality_votes.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_severity_of_documents_without_labels(labelled):
    docs, labels, truth = labelled
    found = {r["doc_id"]: r for r in toxicity.severity_scores(docs, labels).collect()}
    assert all(found[k]["toxic"] == bool(toxic) for k, _, toxic in truth[500:])
    assert not found[1000]["toxic"] and not found[1001]["toxic"]
    assert toxicity.severity_scores(docs, labels.limit(0)).where("toxic").count() == 0
    assert toxicity.severity_scores(docs.limit(0), labels).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style><script>var t="</p><p>no";</script></head><body class=b7>
<nav><ul><li>no</li></ul></nav><div class="ad">no</div><div id="cookie-notice"><p>no</p></div>
<article class="post-12"><header><h1>Title &amp; more</h1></header><p>First<br>line  with <b>bold</b>
text &#233; &lt;p&gt;<p>Second a < b<ul><li>item</ul><!-- <p>no --><div class="share">no</div>{more}</article>
<section class="comments"><p>no</p></section><aside>no</aside><form>no</form><footer>&copy; no</footer>"""
TEXT = "Title & more\nFirst line with bold text é <p>\nSecond a < b\nitem"


def test_main_text_of_pages(spark):
    short = '<body><article class="post-9">tiny</article><div class="x">%s</div>' % ("a longer text beside the article " * 5)
    rows = [(k, f"http://a.example/{k}", PAGE.replace("{more}", "")) for k in range(3)]
    rows += [(10, "http://a.example/x", None), (11, None, "<p>plain"), (12, "not a url", ""), (13, "http://b.example", short), (None, "http://a.example/0", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert [found[k] for k in range(3)] == [TEXT] * 3
    assert found[10] == "" and found[11] == "plain" and found[12] == "" and found[13].startswith("a longer text")
    assert found[None] == TEXT + "\n{more}"
    assert page_text.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main><div>%s</div></main>", '<div class="wrap">%s</div>', "%s"])
def test_title_and_lead_beside_the_content_stay(spark, around):
    article = '<h1>Title %d</h1><div class="share">no</div><div class="lead">A lead.</div><div class="content"><p>%s</p></div>'
    html = lambda k: f"<body><nav>no</nav>{around % (article % (k, 'Long content. ' * 20))}<footer>no</footer></body>"
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", html(k)) for k in range(3)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert found == {k: f"Title {k}\nA lead.\n{'Long content. ' * 20}".strip() for k in range(3)}


def test_named_lists_and_paragraphs_are_left_out():
    html = """<article><h2 id="cookies">Cookies</h2><ul class="menu"><li>no<ul><li>no</ul><li>no</ul><p>One<p class="advert">no<p>two
    <ol class="comments"><li>no</li></ol><figure class="sponsored"><figcaption>no</figcaption></figure>three
    <p class="advert">no <button>no</button> no</p>four<ul><li class="share">no<li>five</ul><table><tr><td class="ad">no<td>six</table></article>"""
    assert [text for _, text in page_text.text_blocks_of(html)] == ["Cookies", "One", "two", "three", "four", "five", "six"]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content has-sidebar">%s</div>', '<div class="entry no-comments">%s</div>', '<article><div class="market-share-report">%s</div></article>',
        '<article><section class="social-history">%s</section></article>', '<form id="aspnetForm"><div class="top menu">no</div><div>%s</div></form>',
        '<div class="widget"><article>%s</article></div>', '<p class="a"">%s</p>', "<p title='it''s'>%s",
    ],
)
def test_articles_in_odd_markup_stay_and_adverts_go(page):
    around = '<nav>no</nav>{}<div class="cookie-notice">no</div><div id="ad_slot-12">no</div><form>no</form><section class="comments"><article>no</article></section>'
    html = around.format(page % ("The article itself. " * 3 + '<div class="share-buttons">no</div><aside>no</aside>'))
    assert [text for _, text in page_text.text_blocks_of(html)] == [("The article itself. " * 3).strip()]


def test_leaks_are_found_and_others_left(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghiklmnorstu", k=7)) for _ in range(3000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(8, 50))) + ".") for k in range(90)]
    leak = lambda k: " ".join(rng.choices(words, k=rng.randint(0, 400))) + "\n" + items[k][1].upper() + " " + " ".join(rng.choices(words, k=60))
    docs = [(k, leak(k)) for k in range(40)] + [(k, " ".join(rng.choices(words, k=500))) for k in range(100, 160)]
    docs += [(200, items[50][1][: len(items[50][1]) // 3]), (201, None), (202, ""), (3, docs[3][1]), (None, leak(5))]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, None), items[0]], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaked_items(documents, benchmark).collect()}
    assert found == {(k, k) for k in range(40)} | {(None, 5)}
    clean = benchmark_leaks.drop_leaked(documents, benchmark)
    assert clean.columns == documents.columns and {r[0] for r in clean.collect()} == {*range(100, 160), 200, 201, 202}
    assert benchmark_leaks.leaked_items(documents, benchmark.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_slices(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")]
    found = lambda: {(r["doc_id"], r["item_id"]): r["score"] for r in benchmark_leaks.leaked_items(*tables).collect()}
    whole = found()
    monkeypatch.setattr(benchmark_leaks, "ITEMS_PER_INDEX", tables[1].count() // 3)
    assert whole and found() == pytest.approx(whole)


def test_toxic_documents_are_caught_and_clean_ones_left(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.severity_scores(documents, labels.where(~held_out)).select("doc_id", F.col("toxic").cast("int").alias("flagged"))
    shares = dict(labels.where(held_out).join(scored, "doc_id").groupBy("toxic").agg(F.avg("flagged")).collect())
    assert shares[1] >= 0.9 and shares[0] <= 0.02


def test_short_items_leak_only_as_a_whole(spark):
    items = [(0, "What is 12 + 7?"), (1, "31415 / 9265"), (2, "Define entropy."), (3, "271828"), (4, "?"), (5, None)]
    docs = [
        (0, "He asked: what is 12 + 7? Nobody knew."), (1, "the sum 31415/9265 again"), (2, "now define entropy"), (3, "number 271828 it is"),
        (10, "This is what it is, and what is more, 7 of 12 agree."), (11, "9265 and 31415"), (12, "entropy is hard to define"), (13, "271 828"),
    ]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaked_items(documents, benchmark).collect()}
    assert found == {(k, k) for k in range(4)}
    assert {r[0] for r in benchmark_leaks.drop_leaked(documents, benchmark).collect()} == {10, 11, 12, 13}
