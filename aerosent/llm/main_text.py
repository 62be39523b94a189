"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block becomes a line, with empty lines where
containers open and close.  Text lengths are summed over sliding windows of
lines; links and page furniture (menus, footers, adverts, forms, comments, ...)
have no length.  The article begins where the sums first surge and ends where
they dive for good; between these points all text that isn't furniture stays,
however short a line is and whatever stands between.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window to either side of its middle, and the text length that makes a surge (less on pages with little text).
REACH, SURGE = 2, 120
_OPENS = re.compile(r"<(?:!--|!\[CDATA\[|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: Elements whose content isn't text of the page.
_RAW = frozenset("script style noscript template svg annotation-xml annotation textarea select iframe object canvas title".split())
_CLOSES = {tag: re.compile(f"</{tag}\\s*>", re.I) for tag in _RAW}
_QUOTE_OR_END = re.compile("[>\"']")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements that stay within a line.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr img "
                    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow "
                    "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: Elements that hold a line of text; other blocks are containers, whose edges leave an empty line.
_LINE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption caption br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside button menu dialog head".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
#: Elements of a form that name or fill its fields.
_CONTROLS = frozenset("label legend datalist".split())
#: Words of class and id names that mark furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer header masthead comment comments disqus respond reply replies cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe signup login share sharing social related recommended pagination pager widget "
    "skip toolbar".split())
#: Those that say where a container stands or how it is built, so that it may well hold the article.
_PLACE_NAMES = frozenset("sidebar widget header nav navbar navigation menu".split())
#: Words that make such a name describe a layout: with-sidebar, footer-less page wrappers.
_LAYOUT_NAMES = frozenset("has with no without wrapper container layout page".split())
_NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_SPACE = re.compile(r"\s+")
#: What a tag and its attributes say of an element: not furniture; furniture unless it holds the article, by
#: its place or by its content; furniture whatever it holds.
_PLAIN, _PLACE, _CONTENT, _ALWAYS = range(4)


def _furniture_kind(tag: str, attributes: str, in_article: bool) -> int:
    if tag in _FURNITURE or tag == "header" and not in_article:
        return _ALWAYS
    kind = _PLACE if tag == "form" else _PLAIN
    if not attributes or tag in ("html", "body", "article", "main"):
        return kind
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return _ALWAYS
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return _ALWAYS
        if name == "role" and value.lower() in _FURNITURE_ROLES:
            return _ALWAYS
        if name == "role" and value.lower() == "form":
            kind = max(kind, _PLACE)
        if name in ("class", "id"):
            for one in value.split():
                words = {w.lower() for w in _NAME.findall(one)}
                if "elementor" in words:  # this page builder calls every block a widget
                    words.discard("widget")
                found = words & _FURNITURE_NAMES
                if found and not words & _LAYOUT_NAMES and not (in_article and "header" in words):
                    kind = max(kind, _PLACE if found <= _PLACE_NAMES else _CONTENT)
    return kind


class _Boxes:
    """Containers that are furniture unless they hold the article; box 0 is the page."""

    def __init__(self) -> None:
        self.parent, self.kind, self.marked, self.prose = [0], [_PLAIN], [False], [0]

    def add(self, parent: int, kind: int) -> int:
        self.parent.append(parent)
        self.kind.append(kind)
        self.marked.append(False)
        self.prose.append(0)
        return len(self.parent) - 1

    def furniture(self) -> list[bool]:
        """Per box, whether it is furniture.

        It isn't if it holds a mark of the article, or most of the page's text
        outside links.  Comments or notices can be longer than the article, so
        where the page has a mark, the length of such containers says nothing.
        """
        parent, marked, prose = self.parent, self.marked, self.prose
        inner = range(len(parent) - 1, 0, -1)
        for b in inner:
            marked[parent[b]] |= marked[b]
        mute = [False] * len(parent)
        for b in reversed(inner):
            mute[b] = mute[parent[b]] or marked[0] and self.kind[b] == _CONTENT and not marked[b]
            if mute[b]:
                prose[b] = 0
        for b in inner:
            prose[parent[b]] += prose[b]
        dull = [False] * len(parent)
        for b in reversed(inner):
            dull[b] = dull[parent[b]] or not marked[b] and 2 * prose[b] <= prose[0]
        return dull


def page_tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Markup in order: where it starts and ends, whether it is an end tag, its lower-case name and its attributes.

    Comments, declarations and raw elements have no name.  The page is read once,
    however broken its markup is: an unclosed quote is an ordinary character.
    """
    at, size = 0, len(page)
    last = {q: page.rfind(q) for q in ">\"'"}
    while m := _OPENS.search(page, at):
        start, at = m.span()
        tag = (m[2] or "").lower()
        if not tag:
            close = {"<!--": "-->", "<![CDATA[": "]]>"}.get(m[0], ">")
            end = page.find(close, at)
            at = size if end < 0 else end + len(close)
            yield start, at, False, "", ""
            continue
        end = at
        while True:
            if end > last[">"]:
                return  # no tag is closed from here on
            end = _QUOTE_OR_END.search(page, end).end()
            quote = page[end - 1]
            if quote == ">":
                break
            if end <= last[quote]:
                end = page.index(quote, end) + 1
        attributes, at = page[at: end - 1], end
        if tag in _RAW and not m[1]:
            close = _CLOSES[tag].search(page, at)
            at, tag = close.end() if close else size, ""
        yield start, at, bool(m[1]), tag, attributes


@dataclass
class PageLines:
    """The lines of a page, empty ones included: text, length outside links, whether furniture, number of the outermost article (0: none), whether an <h1>."""

    text: list[str]
    prose: np.ndarray
    furniture: np.ndarray
    article: np.ndarray
    headline: np.ndarray


def page_lines(page: str) -> PageLines:
    """Cut a page into its blocks."""
    lines: list[tuple[str, int, int, int, bool]] = []
    open_tags: list[tuple[str, int, int, bool]] = []
    opened: Counter[str] = Counter()
    boxes = _Boxes()
    box, inside, heading = 0, 0, False  # box -1 is furniture whatever it holds
    articles = prose = 0
    link = False
    marks: set[str] = set()
    words: list[str] = []

    def end_line() -> None:
        nonlocal prose
        lines.append((_SPACE.sub(" ", html.unescape("".join(words))).strip(), prose, box, inside, heading))
        words.clear()
        prose = 0

    def add_text(text: str) -> None:
        nonlocal prose
        words.append(text)
        if box >= 0 and not link:
            size = len(text.strip())
            prose += size
            boxes.prose[box] += size

    at = 0
    for start, end, closing, tag, attributes in page_tags(page):
        if start > at:
            add_text(page[at: start])
        at = end
        if not tag:
            continue
        if tag == "a":
            link = not closing
        edge = tag not in _INLINE and tag not in _LINE
        if words and tag not in _INLINE or edge and (closing or tag in _VOID):
            end_line()
            edge = False
        if closing:
            while opened[tag]:
                name, *before = open_tags.pop()
                opened[name] -= 1
                if name == tag:
                    if before != [box, inside, heading] and words:
                        end_line()
                    box, inside, heading = before
                    break
        elif tag not in _VOID and not attributes.endswith("/"):
            before = (box, inside, heading)
            into = box
            if box >= 0:
                kind = _furniture_kind(tag, attributes, inside > 0)
                if kind == _ALWAYS or tag in _CONTROLS and opened["form"]:
                    into = -1
                elif kind:
                    into = boxes.add(box, kind)
            if tag in ("article", "main") and not inside:
                articles += 1
            if into >= 0 and tag in ("h1", "article", "main") and tag not in marks:
                marks.add(tag)  # later ones may be teasers or comments
                boxes.marked[into] = True
            now = (into, inside or (articles if tag in ("article", "main") else 0), heading or tag == "h1")
            if now != before and words:
                end_line()
            open_tags.append((tag, *before))
            opened[tag] += 1
            box, inside, heading = now
        if edge:  # the empty line before a container belongs to it
            end_line()
    add_text(page[at:])
    end_line()
    dull = np.array([*boxes.furniture(), True])  # the last one is for box -1
    text, prose_, box_of, article, headline = zip(*lines)
    return PageLines(list(text), np.array(prose_, np.int64), dull[np.array(box_of, np.int64)], np.array(article, np.int64),
                     np.array(headline, bool))


def extract_main_text(page: str | None) -> str:
    """The article's text, its blocks joined by one space; empty if there is none.

    Where one <article> or <main> holds most of the page's text, its lines and
    those of the <h1> make a surge however short they are, and others make none.
    """
    if not page:
        return ""
    lines = page_lines(page)
    kept = np.flatnonzero(~lines.furniture)  # what stands around furniture is next to each other
    if not len(kept):
        return ""
    text, prose, article, headline = [lines.text[i] for i in kept], lines.prose[kept], lines.article[kept], lines.headline[kept]
    length = np.array([len(x) for x in text])
    if 2 * np.bincount(article, length)[1:].max(initial=0) > length.sum():
        prose = np.where((length > 0) & ((article > 0) | headline), SURGE, 0)
    elif not prose.any():
        prose = length  # a page of links only
    sums = np.convolve(prose, np.ones(2 * REACH + 1, np.int64))[REACH: -REACH]
    dense = np.flatnonzero((prose > 0) & ((sums >= min(SURGE, sums.max() / 2)) | headline))
    return " ".join(filter(None, text[dense[0]: dense[-1] + 1])) if len(dense) else ""


def main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Per row of pages: columns keep, text and n_chars (its code points).  NULL html gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                texts = [extract_main_text(p) for p in rows.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[1:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names)

    names = [*(f"k{i}" for i in range(len(keep))), "text", "n_chars"]
    source = pages.select("html", *(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)))
    out = source.drop("html").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return source.mapInArrow(run, out).toDF(*keep, "text", "n_chars")
