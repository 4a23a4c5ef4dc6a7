"""Card fields of one page, read on executors with ``mapInPandas``.

A page is read once, element by element, and nothing of it is kept but the
values asked for.  Each publisher's layout names the few elements that hold
its cards and their fields (``PROFILES``).

Elements end as HTML has it where that matters for listing pages: void
elements hold nothing, a block start tag ends an open ``p``, a new ``li`` ends
the one before, and an end tag ends every open element within its own (one
without a start tag is ignored).  Text is all text within an element outside
scripts and styles, white-space runs (no-break spaces included) collapsed, and
trimmed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
CLOSES_P = {
    "address", "article", "aside", "blockquote", "dd", "div", "dl", "dt", "fieldset", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre",
    "section", "table", "ul",
}
_WS = re.compile(r"\s+")  # on str patterns \s also matches no-break spaces



class Element:
    """An element being read; ``text`` collects its text where that is wanted."""

    __slots__ = ("tag", "attrs", "parent", "text")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag, self.attrs, self.parent, self.text = tag, attrs, parent, None

    def fits(self, step: tuple) -> bool:
        """Whether this is the element that a step names: its tag and, where given, a class or another attribute."""
        tag, name, value = (*step, None, None)[:3]
        if self.tag != tag:
            return False
        held = self.attrs.get(name)
        return name is None or (value in (held or "").split() if name == "class" else held == value)

    def ends(self, path: tuple, top: "Element | None" = None) -> bool:
        """Whether this element is the last of ``path`` and lies within the others, all below ``top``."""
        if not self.fits(path[-1]):
            return False
        steps, above = list(path[:-1]), self.parent
        while steps and above is not None and above is not top:
            if above.fits(steps[-1]):
                steps.pop()
            above = above.parent
        return not steps


class PageReader(HTMLParser):
    """Calls ``started`` for every element and ``ended`` when it is complete."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.reading: list[Element] = []  # open elements whose text is wanted
        self.feed(html or "")
        self.close()

    def started(self, element: Element) -> None: ...

    def ended(self, element: Element) -> None: ...

    def read_text(self, element: Element) -> list[str]:
        if element.text is None:
            element.text = []
            if element.tag not in VOID:
                self.reading.append(element)
        return element.text

    def end_open(self, tag: str, within: set = frozenset()) -> None:
        """End the innermost open ``tag`` with all it holds, unless an element of ``within`` lies between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                for element in reversed(self.open[at:]):
                    self.ended(element)
                    if element.text is not None:
                        self.reading.remove(element)
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self.end_open("p", {"button", "table", "td", "th", "html"})
        if tag == "li":
            self.end_open("li", {"ul", "ol"})
        element = Element(tag, {k: v or "" for k, v in attrs}, self.open[-1] if self.open else None)
        if tag not in VOID:
            self.open.append(element)
        self.started(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.end_open(tag)

    def handle_endtag(self, tag):
        self.end_open(tag)

    def handle_data(self, data):
        # Scripts and styles hold no elements, so only the innermost can be one.
        if self.reading and self.open[-1].tag not in RAW_TEXT:
            for element in self.reading:
                element.text.append(data)


def joined(text: list[str] | None) -> str | None:
    """Collected text, collapsed and trimmed; nothing left gives None."""
    return _WS.sub(" ", "".join(text or ())).strip() or None


# --------------------------------------------------------------------------
# Card layouts.


@dataclass(frozen=True)
class Field:
    """Where a card holds one field: the text of the first (or ``last``) element
    that ends ``path``, or one of its attributes; links are made absolute."""

    path: tuple
    attr: str | None = None
    link: bool = False
    last: bool = False
    required: bool = True


@dataclass(frozen=True)
class CardProfile:
    """A publisher's cards: elements that fit ``card`` and lie directly in ``parent``, where given.

    ``box`` names the element within a card whose second one holds the fields.
    """

    extractor: str
    lang: str
    card: tuple
    fields: dict
    parent: tuple | None = None
    box: tuple | None = None
    only_class: bool = False  # the card has no other class


PROFILES = {
    "lagune_web": CardProfile(
        extractor="lagune_web",
        lang="fr",
        card=("div", "class", "card"),
        parent=("div", "class", "river"),
        box=("div", "class", "box"),
        fields={
            "title": Field((("h3",), ("a",)), "title"),
            "url": Field((("h3",), ("a",)), "href", link=True),
            "author_name": Field((("div", "class", "byline"), ("a",))),
            "author_url": Field((("div", "class", "byline"), ("a",)), "href", link=True, required=False),
            "publication_date": Field((("time",),), last=True, required=False),
            "country": Field((("a", "data-taxonomy", "pays"),)),
            "category": Field((("a", "data-taxonomy", "category"),)),
            "image_url": Field((("img",),), "src", link=True),
            "description": Field((("div", "class", "excerpt"),)),
        },
    ),
    "hebdo_continental": CardProfile(
        extractor="hebdo_continental",
        lang="fr",
        card=("article", "class", "teaser"),
        only_class=True,
        fields={
            "title": Field((("h4",), ("a",), ("span",))),
            "url": Field((("h4",), ("a",)), "href", link=True),
            "image_url": Field((("a",), ("img",)), "src", link=True),
            "description": Field((("p",),)),
            "publication_date": Field((("div", "class", "foot"), ("span",))),
        },
    ),
    "sahel_brief": CardProfile(
        extractor="sahel_brief",
        lang="en",
        card=("div", "class", "brief"),
        parent=("div", "id", "results"),
        fields={
            "title": Field((("h2",), ("a",))),
            "url": Field((("h2",), ("a",)), "href", link=True),
            "description": Field((("div", "class", "subhead"),)),
            "publication_date": Field((("time", "class", "date"),)),
            "country": Field((("ul", "class", "countries"), ("li",), ("a",))),
            "content_preview": Field((("p",),)),
        },
    ),
}

CARD_FIELDS = [
    "title",
    "url",
    "description",
    "publication_date",
    "image_url",
    "country",
    "category",
    "author_name",
    "author_url",
    "content_preview",
]


def resolve_link(page_url: str | None, href: str) -> str | None:
    """An absolute link, or None where the text is no link at all, such as ``http://[x``."""
    try:
        return urljoin(page_url or "", href)
    except ValueError:
        return None


class CardReader(PageReader):
    def __init__(self, html: str | None, profile: CardProfile):
        self.profile = profile
        self.cards: list[dict] = []  # raw values by field
        self.current: list[list] = []  # open cards: element, values, boxes met, element that holds the fields
        super().__init__(html)

    def is_card(self, element: Element) -> bool:
        p = self.profile
        if not element.fits(p.card) or (p.only_class and element.attrs["class"] != p.card[2]):
            return False
        return p.parent is None or (element.parent is not None and element.parent.fits(p.parent))

    def started(self, element):
        for state in self.current:
            _, values, boxes, holder = state
            if holder is None:
                if element.fits(self.profile.box):
                    state[2] = boxes + 1
                    if boxes == 1:
                        state[3] = element
            elif holder is not False:
                for name, field in self.profile.fields.items():
                    if (field.last or name not in values) and element.ends(field.path, holder):
                        values[name] = element.attrs.get(field.attr) if field.attr else self.read_text(element)
        if self.is_card(element):
            self.cards.append({})
            self.current.append([element, self.cards[-1], 0, None if self.profile.box else element])

    def ended(self, element):
        for state in self.current:
            if state[3] is element:
                state[3] = False  # what follows in the card is none of its fields
        if self.current and self.current[-1][0] is element:
            self.current.pop()


def extract_cards(html: str, page_url: str, profile: CardProfile) -> list[dict]:
    """Every card of a page: its fields and the sorted names of missing required fields."""
    out = []
    for pos, values in enumerate(CardReader(html, profile).cards):
        row = dict.fromkeys(CARD_FIELDS)
        for name, value in values.items():
            field = profile.fields[name]
            if field.attr is None:
                row[name] = joined(value)
            elif value and value.strip():
                row[name] = resolve_link(page_url, value.strip()) if field.link else value
        missing = sorted(name for name, field in profile.fields.items() if field.required and row[name] is None)
        out.append(row | {"item_pos": pos, "missing": missing})
    return out


# --------------------------------------------------------------------------
# Home-page catalogs.


class LinkReader(PageReader):
    """All elements that end ``path``, with their text; with ``one_block``, those in the first element that fits its start."""

    def __init__(self, html: str | None, path: tuple, one_block: bool = False):
        self.path, self.one_block = path, one_block
        self.block: Element | None = None
        self.found: list[Element] = []
        super().__init__(html)

    def started(self, element):
        if self.block is None and element.fits(self.path[0]):
            self.block = element
        if element.ends(self.path) and (not self.one_block or self.block in self.open):
            self.read_text(element)
            self.found.append(element)


def _catalog_row(pos: int, element: Element, url: str | None, identifier: str | None = None) -> dict:
    return {"item_pos": pos, "country_name": joined(element.text), "country_url": url, "country_identifier": identifier}


def catalog_menu(html: str, page_url: str) -> list[dict]:
    """Menu labels with their parent link, resolved against the page URL."""
    rows = []
    for pos, label in enumerate(LinkReader(html, (("ul", "class", "menu"), ("li",), ("a",), ("span", "class", "menu-label"))).found):
        href = label.parent.attrs.get("href") if label.parent.tag == "a" else None
        rows.append(_catalog_row(pos, label, resolve_link(page_url, href) if href is not None else None))
    return rows


def catalog_sitemap(html: str, page_url: str) -> list[dict]:
    """Sitemap links of every sitemap list, in page order."""
    links = LinkReader(html, (("ul", "class", "sitemap-list"), ("a", "class", "sitemap-link"))).found
    return [_catalog_row(pos, a, a.attrs.get("href")) for pos, a in enumerate(links)]


def catalog_nav(html: str, page_url: str) -> list[dict]:
    """Row links of the first country navigation block, with the last URL segment."""
    links = LinkReader(html, (("nav", "class", "countries"), ("a", "class", "row")), one_block=True).found
    urls = [a.attrs.get("href") for a in links]
    return [_catalog_row(pos, a, url, url and url.rsplit("/", 1)[-1]) for pos, (a, url) in enumerate(zip(links, urls))]


CATALOG_LAYOUTS = {
    "lagune_web": catalog_menu,
    "hebdo_continental": catalog_sitemap,
    "sahel_brief": catalog_nav,
}
