"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered where much of the
text sits in links.  The element whose children have the largest density sum
holds the article; elements beside it on the way up to ``body`` are kept when
their own density reaches the lowest density on that way.  An ``article`` or
``main`` around the densest element is kept whole; such tags never remove text.  Menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out before anything is counted, but no element is left out
for its name alone when it holds the article or most of the text.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*+)[^>]*+>",
    re.S,
)
UNCLOSED = re.compile(r"<!--|<!\[CDATA\[")
MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("head nav footer aside form button select dialog svg canvas object audio video menu".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Words in class, id or role that mark an element as no part of the article.
DROPPED_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr"
    " notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social related"
    " recommended sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar widget"
    " footer contentinfo comment comments commentlist disqus replies respond search form".split()
)
HEADER_MARKS = frozenset("header masthead".split())
# Words that may stand beside a mark in one name, as in "sidebar-left"; with any other word the name means something else.
BESIDE_MARKS = frozenset("site top bottom left right primary secondary bar box block list item items links buttons slot unit area posts section form".split())
# An opening tag on the left ends an open element on the right.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "body": {"head"}, "article": {"nav", "head"}, "main": {"nav", "head"},
}
HOLDERS = frozenset("article main section div td".split())
HOLDS = frozenset("table ul ol dl".split())


def _marked(tag: str, attrs: str, in_article: bool) -> bool:
    """Whether class, id or role name an element as no part of the article."""
    names = [re.split(r"[_-]+", name) for m in MARKS.finditer(attrs) for name in (m[2] or m[3] or m[4] or "").lower().split()] if attrs else []
    marks = DROPPED_MARKS if in_article else DROPPED_MARKS | HEADER_MARKS
    if tag in ("body", "html", "article", "main"):
        marks = frozenset(("comment", "comments")) if tag == "article" else frozenset()
    named = any(not marks.isdisjoint(words) and all(w in marks or w in BESIDE_MARKS or w.isdigit() for w in words) for words in names)
    return named or (tag == "header" and not in_article)


class _Open:
    """Open elements from the outermost in: tag, element and whether it is left out.

    The places of every tag are kept, so that no page, however broken, makes
    a tag go through all open elements.
    """

    def __init__(self) -> None:
        self.rows: list[tuple[str, int, bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def push(self, tag: str, node: int, out: bool) -> None:
        self.places[tag].append(len(self.rows))
        self.rows.append((tag, node, out))

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost of some tags, 0 if none is open."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close(self, place: int) -> None:
        """End the element at a place and all inside it."""
        for tag, _, _ in self.rows[place:]:
            self.places[tag].pop()
        del self.rows[place:]


class _Page:
    """Elements of one page as parallel lists, and its text blocks in order."""

    def __init__(self) -> None:
        self.tag, self.parent = ["#page"], [-1]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [1], [0], [0]
        self.marked: set[int] = set()
        self.blocks: list[tuple[int, str]] = []

    def add(self, tag: str, parent: int) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        for counts, n in ((self.chars, 0), (self.tags, 1), (self.link_chars, 0), (self.link_tags, int(tag == "a"))):
            counts.append(n)
        return len(self.tag) - 1

    def leave_out_marked(self) -> None:
        """Empty the marked elements, except those that hold an article or most of the text outside links."""
        if not self.marked:
            return
        n = len(self.tag)
        plain = [c - lc for c, lc in zip(self.chars, self.link_chars)]
        holds = [tag in ("article", "main") and i not in self.marked for i, tag in enumerate(self.tag)]
        for i in range(n - 1, 0, -1):
            plain[self.parent[i]] += plain[i]
            holds[self.parent[i]] |= holds[i]
        out = [False] * n
        for i in range(1, n):
            # Where a tag names the article, size does not speak for what lies beside it.
            main = holds[i] or (not holds[0] and 2 * plain[i] > plain[0])
            out[i] = out[self.parent[i]] or (i in self.marked and not main)
            if out[i]:
                self.chars[i] = self.tags[i] = self.link_chars[i] = self.link_tags[i] = 0
        self.blocks = [(i, text) for i, text in self.blocks if not out[i]]


def parse(source: str) -> _Page:
    """Read elements and text blocks; unclosed and stray tags are tolerated."""
    page = _Page()
    stack = _Open()
    stack.push("#page", 0, False)
    pieces: list[str] = []
    owner, at, size = 0, 0, len(source)
    # No tag ends after the last ">", so none is looked for there.
    tags_end = source.rfind(">") + 1

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append((owner, text))
        pieces.clear()

    def text(raw: str) -> None:
        nonlocal owner
        _, node, out = stack.rows[-1]
        if out or not raw:
            return
        if not pieces:
            owner = node
        raw = html.unescape(raw) if "&" in raw else raw
        pieces.append(raw)
        n = len(raw.strip())
        page.chars[node] += n
        if n and stack.last(("a",)):
            page.link_chars[node] += n

    while at < size:
        m = TOKEN.search(source, at, tags_end) if at < tags_end else None
        if not m:
            rest = UNCLOSED.search(source, at)
            text(source[at : rest.start() if rest else size])
            break
        text(source[at : m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            if at == tags_end and UNCLOSED.match(m[0]) and not m[0].endswith(("-->", "]]>")):
                break  # a comment without an end
            continue
        if tag in BLOCKS:
            flush()
        if m["end"] or m["end2"]:
            if tag in ("body", "html"):  # what follows still belongs to the body
                flush()
                continue
            place = stack.last((tag,))
            if place:
                if not page.marked.isdisjoint(node for _, node, _ in stack.rows[place:]):
                    flush()
                stack.close(place)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else size
            continue
        if tag in VOID:
            if not stack.rows[-1][2]:
                page.tags[stack.rows[-1][1]] += 1
                if pieces and tag == "br":
                    pieces.append(" ")
            continue
        ends = (*CLOSES.get(tag, ()), *(("p",) if tag in BLOCKS else ()))
        place = stack.last(ends) if ends else 0
        if place > stack.last(HOLDS):
            stack.close(place)
        _, above, out = stack.rows[-1]
        inside = stack.last(("article", "main")) > 0
        left_out = out or tag in DROPPED
        marked = not left_out and _marked(tag, m["attrs"] or "", inside)
        if marked or (left_out and not out):
            flush()
        stack.push(tag, above if left_out else page.add(tag, above), left_out)
        if marked:
            page.marked.add(stack.rows[-1][1])
    flush()
    page.leave_out_marked()
    return page


def densities(page: _Page) -> tuple[list[float], list[float]]:
    """Density of every element and the density sum of its children."""
    n = len(page.tag)
    for i in range(n - 1, 0, -1):
        for counts in (page.chars, page.tags, page.link_chars, page.link_tags):
            counts[page.parent[i]] += counts[i]
    link_share = page.link_chars[0] / max(1, page.chars[0])
    density, sums = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        c, t, lc, lt = page.chars[i], page.tags[i], page.link_chars[i], page.link_tags[i]
        if c:
            base = math.log(c * lc / max(1, c - lc) + link_share * c + math.e)
            density[i] = c / t * max(0.0, math.log(c * t / (max(1, lc) * max(1, lt))) / max(base, 1.0) ** 0.5)
        if i:
            sums[page.parent[i]] += density[i]
    return density, sums


def main_text(source: str | None) -> str:
    """The article of one page, one line per block; empty for a page without text."""
    if not source:
        return ""
    page = parse(source)
    if not page.blocks:
        return ""
    density, sums = densities(page)
    best = max(range(len(sums)), key=lambda i: (sums[i], density[i], -i))
    path = [best]
    while path[-1]:
        path.append(page.parent[path[-1]])
    body = next((at for at, i in enumerate(path) if page.tag[i] == "body"), len(path) - 1)
    least = min(density[i] for i in path[: body + 1])
    # A single paragraph is not an article: what stands around it belongs to it.
    at = next((at for at, i in enumerate(path[:body]) if page.tag[i] in HOLDERS), 0)
    at = max([at, *(at for at, i in enumerate(path) if page.tag[i] in ("article", "main"))])
    above = set(path[at + 1 :])
    kept = {path[at]: True}

    def keeps(i: int) -> bool:
        way = []
        while i not in kept and page.parent[i] not in above:
            way.append(i)
            i = page.parent[i]
        if i not in kept:  # an element that hangs from the way up to body
            kept[i] = density[i] >= least
        kept.update(dict.fromkeys(way, kept[i]))
        return kept[i]

    return "\n".join(text for node, text in page.blocks if (len(text) >= least if node in above else keeps(node)))


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) with the article of every page.

    Null and empty pages, and pages without any text outside menus and the
    like, give an empty text.  Repeated rows stay; input columns named
    ``text`` or ``n_chars`` are replaced.
    """

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x) for x in batch], dtype=object)

    return pages.withColumn("text", article(F.col(column))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts_query(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page: page_id, url, text, n_chars."""
    return extract_main_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
