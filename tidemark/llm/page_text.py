"""Main text of web pages, without what a site puts around it.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
comments are known by their tags, roles and class names.  What a site repeats
without saying so is found by counting: every element subtree is hashed, the
hashes are counted over the different pages of each host, and subtrees that
recur on many of them are removed.  Whatever recurs inside an article is the
author's own text and stays.

A page that marks its article says nothing else.  Of other pages all text is
taken that is left; where nothing would be, the recurring text is the page's own.
A tag that is never closed takes the rest of the page with it, as in browsers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

# A subtree recurs if it is on this share of its host's different pages, and on so many at least.
MIN_SHARE = 0.1
MIN_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th tr caption".split())
ARTICLE = {"article", "main"}
DROPPED = set("head nav header footer aside form menu dialog button select option object audio video canvas map".split())
DROPPED_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
DROPPED_NAMES = set(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login sidebar "
    "side widget widgets related recommended share sharing social comment comments disqus respond replies menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager footer header masthead topbar toolbar skip search".split()
)
# Inside an article, these name the part with its title.
ARTICLE_DROPPED_NAMES = DROPPED_NAMES - {"header", "masthead"}
# In has-sidebar and the like, the name tells of the page's layout, not of the element.
LAYOUT_WORDS = {"has", "no", "with", "without"}
# Articles in these are teasers of other pages.
TEASERS = {"nav", "aside", "footer"}
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _names(attributes: str) -> Iterator[tuple[str, list[str]]]:
    """Each name in the attributes class, id and role, in small letters and split at hyphens."""
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        for name in "".join(values).lower().split():
            yield attribute.lower(), re.split(r"[_-]+", name)


def _is_named_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a role, class or id says that the element is not main text.

    Headings and paragraphs have ids that tell of their contents, and so has
    every part of an article; an article's paragraphs have such classes too.
    """
    telling = {"role"}
    if not (in_article and tag in TEXT_BLOCKS):
        telling.add("class")
    if not (in_article or tag in TEXT_BLOCKS):
        telling.add("id")
    dropped = ARTICLE_DROPPED_NAMES if in_article else DROPPED_NAMES
    for attribute, words in _names(attributes):
        if attribute not in telling:
            continue
        if attribute == "role":
            if not DROPPED_ROLES.isdisjoint(words):
                return True
        elif LAYOUT_WORDS.isdisjoint(words) and not dropped.isdisjoint(words):
            return True
    return False


def _is_reader_comment(attributes: str) -> bool:
    """Whether the attributes of an article say that a reader wrote it."""
    return any(a == "class" and (words[-1] == "comment" or words == ["comment", "body"]) for a, words in _names(attributes))


class _Element:
    """An open or closed element; ``parts`` are its tag, texts and the hashes of its children, in page order."""

    __slots__ = ("tag", "parent", "at", "parts", "length", "digest", "dropped", "in_article", "in_main", "in_teaser", "holds_article")

    def __init__(self, tag: str, attributes: str, parent: _Element | None, at: int, spared: bool = False):
        self.tag, self.parent, self.at = tag, parent, at
        self.parts, self.length, self.digest, self.holds_article = [f"<{tag}>"], 0, None, False
        by_reader = tag in ARTICLE and _is_reader_comment(attributes)
        self.in_article = (tag == "article" and not by_reader) or bool(parent and parent.in_article)
        self.in_main = (tag in ARTICLE and not by_reader) or bool(parent and parent.in_main)
        self.in_teaser = tag in TEASERS or bool(parent and parent.in_teaser)
        self.dropped = by_reader or bool(parent and parent.dropped)
        if not self.dropped and not spared:
            # An article's own header holds its title.
            self.dropped = tag in DROPPED and not (tag == "header" and self.in_main)
            if attributes and tag not in ARTICLE:
                self.dropped |= _is_named_dropped(tag, attributes, self.in_article)

    def add(self, part: str, length: int) -> None:
        self.parts.append(part)
        self.length += length


def parse(html: str, spared: frozenset[int] = frozenset()) -> tuple[list[tuple[str, _Element]], list[_Element]]:
    """The page's text blocks with the element of each, and all elements that are not dropped.

    If all articles of a page are in dropped elements, the names of these
    elements mislead.  This shows only at the end, so such a page is read again
    with the places of these elements, ``spared``.
    """
    holders: set[int] = set()
    has_article = False
    blocks: list[tuple[str, _Element]] = []
    elements: list[_Element] = []
    here = _Element("html", "", None, -1)
    opened: Counter[str] = Counter()
    held: list[str] = []

    def flush() -> None:
        if held:
            text = " ".join(unescape("".join(held)).split())
            held.clear()
            if text:
                blocks.append((text, here))
                here.add(text, len(text))

    def close(element: _Element) -> None:
        nonlocal here
        flush()
        while True:
            here.digest = xxhash.xxh64_intdigest("\0".join(here.parts)) - (1 << 63)
            here.parts = None
            opened[here.tag] -= 1
            last, here = here, here.parent
            here.add(str(last.digest), last.length)
            if last is element:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at and not here.dropped:
            held.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
            continue
        flush()
        if token[2]:
            if opened[tag]:
                match = here
                while match.tag != tag:
                    match = match.parent
                close(match)
        elif tag in ("html", "body") or tag in VOID:
            continue
        else:
            # A paragraph ends where the next block begins; list items and cells end at the next of their kind.
            if here.tag == "p" or (here.tag == tag and tag in TEXT_BLOCKS):
                close(here)
            here = _Element(tag, token[4], here, token.start(), token.start() in spared)
            opened[tag] += 1
            if tag in ARTICLE and here.in_main and not here.in_teaser:
                has_article |= not here.dropped
                above = here.parent
                while above and not above.holds_article:
                    above.holds_article = True
                    if here.dropped:
                        holders.add(above.at)
                    above = above.parent
            if not here.dropped:
                elements.append(here)
    if not here.dropped:
        held.append(html[at:])
    flush()
    while here.parent:
        close(here)
    if holders - spared and not has_article:
        return parse(html, spared | holders)
    return blocks, elements


def _removable(element: _Element) -> bool:
    """Whether the element may belong to the site's template."""
    return element.length > 0 and not element.in_article and not element.holds_article


def _template_candidates(html: str) -> list[int]:
    """Hashes of the subtrees that may belong to the site's template."""
    return sorted({e.digest for e in parse(html)[1] if _removable(e)})


def main_text(html: str, template: set[int]) -> str:
    """The page's text blocks, one a line, without dropped elements and ``template`` subtrees."""
    blocks, elements = parse(html)
    # Parents come before their children.
    gone: set[int] = set()
    for e in elements:
        if id(e.parent) in gone or (e.digest in template and _removable(e)):
            gone.add(id(e))
    blocks = [(text, e) for text, e in blocks if not e.dropped]
    kept = [(text, e) for text, e in blocks if id(e) not in gone] or blocks
    return "\n".join(text for text, _ in [b for b in kept if b[1].in_main] or kept)


def host_of(url):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def extract(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """page_id, url and text of every page.

    Defined cases: a null or empty html gives an empty text; pages without a
    readable url share one host without a name; equal pages of a host count as
    one when subtrees are counted; rows that repeat a page_id or have none are
    extracted one by one; an empty table gives no rows.  Other columns are ignored.
    """
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("id"),
        host_of(F.col("url")).alias("host"), F.xxhash64(F.coalesce("html", F.lit(""))).alias("page"),
    )
    row = ["id", "host", "page"]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_template_candidates(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))], [*row, "subtrees"])

    found = pages.select(*row, "html").mapInArrow(candidates, "id long, host string, page long, subtrees array<long>")
    subtrees = stored(found.select(*row, F.explode("subtrees").alias("subtree")), "subtrees")
    sizes = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = subtrees.select("host", "subtree", "page").distinct().groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    recurring = counts.join(sizes, "host").where(F.col("count") >= min_share * F.col("pages")).select("host", "subtree")
    template = subtrees.join(recurring, ["host", "subtree"]).groupBy(row).agg(F.collect_set("subtree").alias("template"))

    @F.pandas_udf("string")
    def text_of(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if t is None else set(t)) for h, t in zip(html, template)], dtype=object)

    return pages.join(template, row, "left").select("page_id", "url", text_of("html", "template").alias("text"))
