"""Main text of HTML pages by text-to-tag ratio.

The standard library's streaming parser turns a page into lines, one per block
of text.  Each line's ratio of text to tags is smoothed over its neighbours
with a Gaussian; lines above the threshold are content, and the smallest
element that holds them all is the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = re.compile(r"[\x20\x09-\x0D]+")
# Elements whose text is never part of an article.
SILENT = frozenset("head script style noscript template svg math iframe object canvas audio video map nav footer aside form button select textarea dialog menu".split())
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
# An article may hold these only through a fault of the page, so they end silence.
MAIN = frozenset(["article", "main"])
# Elements that hold a single block of text.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr address summary".split())
# Elements that end those named first, unless one of those named last began in between.
ENDS = {
    "p": (("p",), None),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    "option": (("option",), ("select", "datalist", "optgroup")),
    "optgroup": (("option", "optgroup"), ("select",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr", "td", "th"), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", "td", "th"), ("table",))),
}
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words in class or id names that mark what surrounds an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "promotion recommended related respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
WORDS = re.compile(r"[a-z]+")
# Width of the smoothing in lines, and the share of the mean ratio from which a line is content.
SIGMA = 1.0
THRESHOLD = 0.5


@dataclass
class Marked:
    """An element whose names say that it surrounds an article, which its lines may refute."""

    depth: int
    outer: int  # the marked element around it, -1 if none
    in_main: bool
    first: int  # its first line, and the one after its last
    mains: int  # article and main elements before it, then within it
    last: int = -1
    own_mains: int = 0  # those in no other marked element within it
    holds_main: bool = False  # a main element, of which a page has one


class Lines(HTMLParser):
    """Blocks of text with the tags beside them and the element that holds them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [("", 0)]  # tag and element number
        self.places = defaultdict(list)  # where in it each tag stands
        self.parents, self.names = [-1], [""]
        self.marked: list[Marked] = []
        self.inside = -1  # the innermost open marked element, -1 if none
        self.mains = self.free_mains = 0  # article and main elements, and those in no marked element
        self.silent = 0  # depth at which silence began, 0 if none
        self.text, self.tags = [], 0
        self.lines: list[tuple[str, int, int]] = []  # text, tags, element

    def updatepos(self, i, j):
        return j  # line numbers aren't needed

    def end_line(self):
        if not self.text:
            return
        text = SPACE.sub(" ", "".join(self.text)).strip(" ")
        if text:
            self.lines.append((text, self.tags, self.open[-1][1]))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag in ENDS:
            self.end_before(*ENDS[tag])
        if tag not in INLINE:
            self.places[tag].append(len(self.open))
            self.parents.append(self.open[-1][1])
            self.names.append(tag)
            self.open.append((tag, len(self.parents) - 1))
        if self.silent and tag in MAIN and self.open[self.silent][0] in ("nav", "header", "form", "head"):
            self.silent = 0
        elif not self.silent and tag not in INLINE:
            attrs = dict(attrs)
            if self.surrounds(tag, attrs):
                self.silent = len(self.open) - 1
            elif tag not in MAIN and tag not in ("html", "body", "header") and self.named_around(attrs):
                in_main = any(self.places[name] for name in MAIN)
                self.marked.append(Marked(len(self.open) - 1, self.inside, in_main, len(self.lines), self.mains))
                self.inside = len(self.marked) - 1
        if tag in MAIN and not self.silent:
            self.mains += 1
            if self.inside < 0:
                self.free_mains += 1
            else:
                self.marked[self.inside].own_mains += 1
                self.marked[self.inside].holds_main |= tag == "main"

    def surrounds(self, tag: str, attrs: dict) -> bool:
        if tag in SILENT or "hidden" in attrs or (attrs.get("role") or "").lower() in ROLES:
            return True
        return tag == "header" and not any(self.places[name] for name in MAIN)

    def named_around(self, attrs: dict) -> bool:
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
        return not AROUND.isdisjoint(WORDS.findall(names))

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in INLINE or tag in VOID:
            return
        self.end_line()
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def end_before(self, tags, within):
        """End open ``tags`` that began after the last of ``within``; without these, only the innermost element."""
        last = lambda tag: self.places[tag][-1] if self.places[tag] else 0
        floor = max(map(last, within)) if within else max(len(self.open) - 2, 0)
        found = [at for at in map(last, tags) if at > floor]
        if found:
            self.close_from(min(found))

    def close_from(self, at: int):
        for tag, _ in self.open[at:]:
            self.places[tag].pop()
        del self.open[at:]
        if at <= self.silent:
            self.silent = 0
        while self.inside >= 0 and self.marked[self.inside].depth >= at:
            self.end_marked()

    def end_marked(self):
        ended = self.marked[self.inside]
        ended.last, ended.mains = len(self.lines), self.mains - ended.mains
        self.inside = ended.outer
        if ended.holds_main and self.inside >= 0:
            self.marked[self.inside].holds_main = True

    def drop_surroundings(self):
        """Drop the lines of marked elements, save those that hold the article.

        That is one with the page's main element, with its only articles, or with
        most of its text, where text counts the more the fewer tags it has.
        """
        while self.inside >= 0:
            self.end_marked()
        worth = np.cumsum([0.0] + [len(text) ** 2 / max(tags, 1) for text, tags, _ in self.lines])
        spared, dropped = set(), np.zeros(len(self.lines), dtype=bool)
        for number, m in enumerate(self.marked):
            if m.outer >= 0 and m.outer not in spared:
                continue
            most = 2 * (worth[m.last] - worth[m.first]) > worth[-1]
            if m.holds_main or m.mains and not self.free_mains or most and (m.in_main or not self.free_mains):
                spared.add(number)
                self.free_mains += m.own_mains
            else:
                dropped[m.first : m.last] = True
        kept, beside = [], 0
        for (text, tags, element), gone in zip(self.lines, dropped):
            beside += tags
            if not gone:
                kept.append((text, beside, element))
                beside = 0
        self.lines = kept

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)


def holder(elements: set[int], parents: list[int]) -> int:
    """The smallest element that holds all ``elements``; parents have smaller numbers than children."""
    left = set(elements)
    while len(left) > 1:
        last = max(left)
        left.discard(last)
        left.add(parents[last])
    return left.pop()


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by one space; empty if there is none."""
    if not html:
        return ""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    page.drop_surroundings()
    if not page.lines:
        return ""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in page.lines])
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * SIGMA**2))
    padded = np.pad(ratio, 3)
    smooth = np.convolve(padded, weights / weights.sum(), "valid")
    content = smooth >= smooth.mean() * THRESHOLD
    element = holder({e for (_, _, e), chosen in zip(page.lines, content) if chosen}, page.parents)
    # Within an article element the region is the whole article, else what surrounds a single paragraph.
    above = [element]
    while page.parents[above[-1]] >= 0:
        above.append(page.parents[above[-1]])
    element = next((e for e in reversed(above) if page.names[e] in MAIN), next((e for e in above if page.names[e] not in LEAVES), 0))
    within = [False] * len(page.parents)
    for number, parent in enumerate(page.parents):
        within[number] = number == element or parent >= 0 and within[parent]
    return " ".join(text for text, _, e in page.lines if within[e])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the HTML column replaced by the article's text.

    Null and empty pages and pages without text give an empty text.  Markup
    that is never closed or closed twice is read as far as it goes.
    """
    names = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches):
        for batch in batches:
            text = pa.array([main_text(html) for html in batch.column(html_col).to_pylist()], pa.string())
            yield pa.record_batch([*(batch.column(c) for c in names), text], [*names, text_col])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in names), f"`{text_col}` string"])
    return pages.select(*names, html_col).mapInArrow(extract, fields)


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every stored web page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
