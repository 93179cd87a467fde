"""The main text of web pages, without what the pages of a host share.

Text that nearly all pages of a host have was printed by their template.  The
rest fills the template's slots and is kept from all of them, but for menus,
notices, adverts, forms and comments, which tags and names tell.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import in_slices
from adpulse.workspace import run_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|math|title)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Containers that make up a page's structure.
_CONTAINERS = set("html body header nav main article section div aside footer ul ol dl table form figure".split())
#: Tags that end a block of text; all others stand within a line.
_BLOCKS = _CONTAINERS | set("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre tr td th figcaption hr address details".split())
_NEVER_TEXT = set("nav footer aside form button select iframe object dialog menu head".split())
#: Containers of whole pages and articles, whose names tell of the layout.
_WHOLE = {"html", "body", "main", "article"}
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that no form holds but one that a site builder set around the whole page.
_IN_WHOLE_PAGES = {"main", "article", "header", "nav", "footer"}
#: Names made up of these words alone mark a container as no part of the article.
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted recommended related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in a name and tell only of the layout, as in ``sidebar-left`` or ``comments_list``.
_NEUTRAL_WORDS = set(
    "area bar block body bottom box center col column container content div form group holder inner item items left "
    "link links list main mobile module outer page panel post right row section site slot top unit wrap wrapper".split()
)
#: What an open element of a kind ends at, besides its end tag, and the containers in which these are others' own.
_ENDED_BY = {
    "p": (_BLOCKS | _NEVER_TEXT - {"button", "select", "iframe", "object"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("td", "th"), ({"td", "th", "tr"}, {"table"})),
    "head": (_BLOCKS, set()),
}
_VOID = set("br hr img input meta link area base col embed source track wbr".split())


def _says_aside(name: str) -> bool:
    """Whether a class, id or role names a part beside the article: ``ad-300`` does, ``no-sidebar`` doesn't."""
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if len(w) > 1}
    return not words.isdisjoint(_ASIDE_WORDS) and words <= _ASIDE_WORDS | _NEUTRAL_WORDS


def _left_out(tag: str, names: str, inside: bool) -> bool:
    """Whether a container is no part of an article; an article's own header is."""
    if tag in _NEVER_TEXT or (tag == "header" and not inside):
        return True
    return tag in _BLOCKS - _WHOLE and any(map(_says_aside, names.split()))


def _still_hidden(hidden: list[str], path: list[str], tag: str, closing: bool) -> bool:
    """Whether a tag belongs to the part being left out, whose open elements are ``hidden``; keeps these up to date."""
    if closing:
        if tag in hidden:
            while hidden.pop() != tag:
                pass
            return True
        if tag in path:  # the end of what the part lies in
            hidden.clear()
        return bool(hidden)
    for i in range(len(hidden) - 1, -1, -1):
        enders, own = _ENDED_BY.get(hidden[i], (set(), set()))
        if tag in enders and own.isdisjoint(hidden[i + 1 :]):
            del hidden[i:]
    if hidden and tag not in _VOID and (tag in _BLOCKS or tag in _NEVER_TEXT):
        hidden.append(tag)
    return bool(hidden)


def _parse(html: str, whole: set[int]) -> tuple[list[tuple[str, bool]], int | None]:
    """(each block's text and whether it is a heading, None).

    If a part that was left out turns out to hold the page's main part, its place in ``html`` comes instead of None;
    the places in ``whole`` are never left out.
    """
    found: list[tuple[str, bool]] = []
    path: list[str] = []  # the open containers
    hidden: list[str] = []  # the open elements of the part being left out
    began, telling = 0, set()  # where that part began, and which elements tell that it was none to leave out
    text: list[str] = []
    at, heading = 0, False

    def end_block() -> None:
        said = " ".join(unescape("".join(text)).split())
        text.clear()
        if said:
            found.append((said, heading))

    for m in _TOKEN.finditer(html):
        if not hidden:
            text.append(html[at : m.start()])
        at = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if hidden and _still_hidden(hidden, path, tag, bool(closing)):
            if tag in telling and not closing:
                return found, began
            continue
        if tag == "br":
            text.append(" ")
        if tag not in _BLOCKS and tag not in _NEVER_TEXT:
            continue
        end_block()
        heading = tag in _HEADINGS and not closing
        if closing:
            if tag in path:
                while path.pop() != tag:
                    pass
            continue
        names = " ".join(a or b or c for a, b, c in _NAMED.findall(m[4]))
        if m.start() not in whole and _left_out(tag, names, "article" in path or "main" in path):
            if tag not in _VOID:
                hidden.append(tag)
                began = m.start()
                telling = _IN_WHOLE_PAGES if tag == "form" else {"main"} if tag not in _NEVER_TEXT else set()
        elif tag in _CONTAINERS:
            path.append(tag)
    if not hidden:
        text.append(html[at:])
        end_block()
    return found, None


def titled_blocks(html: str) -> list[tuple[str, bool]]:
    """The text of each block of running text, in page order, and whether it is a heading."""
    whole: set[int] = set()
    while True:
        found, again = _parse(html, whole)
        if again is None:
            return found
        whole.add(again)


def blocks(html: str) -> Iterator[str]:
    """The text of each block of running text, in page order."""
    return (said for said, _ in titled_blocks(html))


def _mark(said: str) -> int:
    """A hash of a block's text, the same in every process."""
    return int.from_bytes(blake2b(said.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def template_texts(pages: DataFrame, html: str, percent: int = 90, least: int = 3) -> DataFrame:
    """(host, template): hashes of the blocks that ``percent`` of a host's pages have, and ``least`` pages at least.

    Copies of a page count once, so an article that was stored often is no template.  Nor are headings, which
    articles of a kind have in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 2):
            pages_of = part.column(2).to_pylist()
            found = [{_mark(said) for said, heading in titled_blocks(page or "") if not heading} for page in pages_of]
            at = pa.array([i for i, own in enumerate(found) for _ in range(len(own) + 1)], pa.int64())
            marks = pa.array([mark for own in found for mark in (None, *own)], pa.int64())  # null stands for the page
            yield pa.record_batch([part.column(0).take(at), part.column(1).take(at), marks], names=["host", "page", "mark"])

    found = pages.select("host", F.xxhash64(html).alias("page"), html).mapInArrow(run, "host string, page long, mark long")
    counts = found.distinct().groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    every = counts.where("mark is null").select("host", F.col("n").alias("all_pages"))
    shared = counts.where((F.col("n") >= least) & F.col("mark").isNotNull()).join(every, "host")
    return shared.where(100 * F.col("n") >= percent * F.col("all_pages")).groupBy("host").agg(
        F.collect_list("mark").alias("template")
    )


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text) for each row of ``pages``.

    ``text`` has the page's own blocks in page order, one to a line, with
    character references decoded and white space as single blanks.  A page
    that has nothing but its host's template gives all its running text.  A
    null or empty page has an empty text; pages without an address share a
    template; repeated rows get equal texts.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    own = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    # A written table has a known size, by which Spark decides if it can go to all tasks.
    table = run_dir(pages.sparkSession, "page_templates")
    template_texts(own, "html").write.parquet(table)
    templates = pages.sparkSession.read.parquet(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 2):
            texts = []
            for page, template in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                found, shared = titled_blocks(page or ""), set(template or ())
                own = [b for b in found if b[1] or _mark(b[0]) not in shared] if shared else found
                texts.append("\n".join(said for said, _ in own or found))
            yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], names=[key, url, "text"])

    kind = pages.schema[key].dataType.simpleString()
    joined = own.join(templates, "host", "left").select("key", "url", "html", "template")
    return joined.mapInArrow(run, f"`{key}` {kind}, `{url}` string, text string")
