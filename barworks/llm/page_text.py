"""The main text of web pages, found by consensus of the pages of a host.

Pages of one host mostly share a template. Each page votes for the container of its
article, written as a path of tags and classes without numbers: the article or main element around most of
its text, or without one, all around it that is not an article of its own. The path
with the most votes on a host is where its articles are, and the text of every page is taken from it. A
page that lacks the path, or has no host, uses its own best container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
are left out by tag or by class wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.ordering import staged

#: Elements whose text is not shown as text, up to their end tag.
RAW = frozenset("script style noscript template textarea title iframe object svg math".split())
SKIPPED = frozenset("nav footer aside form button select dialog menu head".split())
CONTAINERS = frozenset("html body div section article main table td center header".split()) | SKIPPED
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote hr tr th thead tbody tfoot caption figure figcaption address details summary".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl menu table".split())
#: Elements that often lack an end tag, and the open ones of the same list or table that each of them ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
#: Elements whose id names their subject, as in a heading "Cookies", not their purpose.
SUBJECT_IDS = HEADINGS | frozenset("p li dt dd".split())
#: What classes, ids and roles call elements that are not part of an article, and the words that such names are made up with.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo related replies respond share sidebar social sponsored subscribe toolbar widget".split()
)
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons consent container content desktop entry fixed form global group holder icons inner item "
    "items left link links list main mobile outer page panel post posts primary right row secondary section side signup site slot sticky story top "
    "unit wrap wrapper".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
#: The share of a page's text that shows where its article is.
MAIN_SHARE = 0.7
#: Hosts whose paths are sent to all tasks: some 20 MB.
BROADCAST_HOSTS = 100_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>""", re.S
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: A path up to its first article or main element.
_ARTICLE = re.compile(r"(?:^|>)(?:article|main)(?:\.[^>]*)?>")
_CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Skip:
    """An element that is left out, unless it turns out to be the wrapper of the whole page.

    Some sites put each page into one form, or into an element with a name such as ``widget``. Such a wrapper holds at least half of the text
    that no other element leaves out; one that is only known by its name must also have an article or main element in it.
    """

    def __init__(self, tag: str, words: frozenset[str]):
        self.is_form, self.has_article, self.size = tag == "form", False, 0
        self.can_wrap = self.is_form or (tag not in SKIPPED | {"header"} and not words & COMMENT_WORDS)

    def wraps(self, total: int) -> bool:
        return self.can_wrap and (self.is_form or self.has_article) and 2 * self.size >= total


@lru_cache(maxsize=10_000)
def skipped_words(names: str) -> frozenset[str]:
    """The words that make names tell of a menu, advert or the like. All words of a name must fit: not ``has-sidebar`` or ``market-share``."""
    found: set[str] = set()
    for name in names.lower().split():
        words = {w for w in re.split(r"[_-]+", name) if w.strip("0123456789x")}
        if name == "site-header" or words <= SKIPPED_WORDS | LAYOUT_WORDS:
            found |= (words & SKIPPED_WORDS) or ({"header"} if name == "site-header" else set())
    return frozenset(found)


def text_blocks_of(html: str) -> list[tuple[str, str]]:
    """Container path and text of each block of a page, in page order."""
    blocks: list[tuple[str, str, tuple[Skip, ...]]] = []
    open_tags: list[tuple[str, str, tuple[Skip, ...]]] = []  # tag, path up to it, elements around it that are left out
    pieces: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        skips = open_tags[-1][2] if open_tags else ()
        if text and all(skip.can_wrap for skip in skips):
            blocks.append((open_tags[-1][1] if open_tags else "", text, skips))
            for skip in skips:
                skip.size += len(text)

    while found := _MARKUP.search(html, at):
        pieces.append(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in RAW and not found[1]:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        if found[1]:
            _close(open_tags, HEADINGS if tag in HEADINGS else {tag}, LISTS - {tag} if tag in ENDED_BY else frozenset())
        elif tag != "hr":
            if open_tags and open_tags[-1][0] == "p" and tag not in ("button", "select"):
                open_tags.pop()
            if tag in ENDED_BY:
                _close(open_tags, ENDED_BY[tag], LISTS)
            open_tags.append((tag, *_place(tag, found[3], open_tags)))
    pieces.append(html[at:])
    close_block()
    total = sum(len(text) for _, text, _ in blocks)
    return [(path, text) for path, text, skips in blocks if all(skip.wraps(total) for skip in skips)]


def _close(open_tags: list[tuple[str, str, tuple[Skip, ...]]], tags: Collection[str], within: Collection[str]) -> None:
    """End the innermost open element of ``tags`` and all inside it, unless one of ``within`` stands between."""
    for k in range(len(open_tags) - 1, -1, -1):
        if open_tags[k][0] in tags:
            del open_tags[k:]
            return
        if open_tags[k][0] in within:
            return


def _place(tag: str, attributes: str, open_tags: list[tuple[str, str, tuple[Skip, ...]]]) -> tuple[str, tuple[Skip, ...]]:
    """The path of containers up to an opened element, and the elements around its text that are left out."""
    _, path, skips = open_tags[-1] if open_tags else ("", "", ())
    if not attributes and tag not in CONTAINERS:
        return path, skips
    names = " ".join(m[2].strip("\"'") for m in _NAMES.finditer(attributes) if m[1].lower() != "id" or tag not in SUBJECT_IDS)
    words = skipped_words(names) if tag not in ("html", "body", "article", "main") else frozenset()
    if tag in ("article", "main"):
        for skip in skips:
            skip.has_article = True
    in_article = any(t[0] in ("article", "main") for t in open_tags)
    if words or tag in SKIPPED or (tag == "header" and not in_article):
        skips = (*skips, Skip(tag, words))
    if tag not in CONTAINERS:
        return path, skips
    own = _CLASS.search(attributes)
    classes = sorted({re.sub(r"\d+", "", c) for c in own[1].strip("\"'").split()} - {""}) if own else []
    return f"{path}{'.'.join([tag, *classes])}>", skips


def main_container(blocks: list[tuple[str, str]]) -> str:
    """The path of the container with the whole article, title and lead included.

    The innermost container with most of the page's text only shows where the article is. The outermost article or main
    element around it is taken. Without one, it is the outermost container whose other text lies in no article.
    """
    sizes: dict[str, int] = {}
    for path, text in blocks:
        for end in (k + 1 for k, c in enumerate(path) if c == ">"):
            sizes[path[:end]] = sizes.get(path[:end], 0) + len(text)
    total = sum(len(text) for _, text in blocks)
    most = max((path for path, size in sizes.items() if size >= MAIN_SHARE * total), key=len, default="")
    if article := _ARTICLE.search(most):
        return most[: article.end()]
    others = [path for path, _ in blocks if not path.startswith(most) and _ARTICLE.search(path)]
    around = ["", *(most[: k + 1] for k, c in enumerate(most) if c == ">")]
    return next(path for path in around if not any(other.startswith(path) for other in others))


def page_blocks(pages: DataFrame) -> DataFrame:
    """page_id, url, host, own_path, size and blocks of each page. Null html has no blocks."""
    rows = pages.select("page_id", "url", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), "html")
    block = pa.struct([("path", pa.string()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                found = [text_blocks_of(html or "") for html in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(map(main_container, found), pa.string()),
                     pa.array([sum(len(text) for _, text in own) for own in found], pa.int64()),
                     pa.array([[{"path": p, "text": t} for p, t in own] for own in found], pa.list_(block))],
                    names=["page_id", "url", "host", "own_path", "size", "blocks"],
                )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(
        parse, f"page_id {id_type}, url string, host string, own_path string, size long, blocks array<struct<path string, text string>>"
    )


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page. Blocks are joined by line feeds; a page without text has ''."""
    parsed = staged(page_blocks(pages), "pages")
    votes = parsed.where("size > 0 and host is not null").groupBy("host", "own_path").agg(
        F.count("*").alias("votes"), F.sum("size").alias("size")
    )
    winners = votes.groupBy("host").agg(F.max_by("own_path", F.struct("votes", "size", "own_path")).alias("host_path"))
    under = lambda path: F.filter("blocks", lambda b: F.startswith(b["path"], path))
    chosen = F.when(F.size(under(F.coalesce("host_path", F.lit("\n")))) > 0, F.col("host_path")).otherwise(F.col("own_path"))
    # Pages stay where they are while the hosts are few; beyond that, Spark splits the pages of large hosts among tasks.
    winners = staged(winners, "pages")
    winners = F.broadcast(winners) if winners.count() <= BROADCAST_HOSTS else winners
    rows = parsed.join(winners, "host", "left").withColumn("chosen", chosen)
    text = F.array_join(F.transform(under(F.col("chosen")), lambda b: b["text"]), "\n")
    return rows.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
