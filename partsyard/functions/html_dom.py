"""Minimal DOM over the standard-library HTML tokenizer, plus page staging.

Landed marketplace pages are parsed once per page inside an Arrow UDF
(see ``partsyard.operators.extract``).  This module only answers DOM
questions -- which elements match a selector, what their text pieces and
attributes are -- and returns them as plain values ("staged columns").
Every business rule built on top of them (price cleaning, token folding,
address parsing, yard lookups, error classification) is a Catalyst
expression in ``partsyard.functions.rules``.

Tree building follows the usual forgiving rules of ``html.parser`` based
trees: void elements never get children, an end tag closes the most recent
open element of that name (and everything opened after it), and an end tag
without an open element is ignored.  No elements are implied, so a table
without a literal ``tbody`` has no ``tbody``.

Text rules: a *text piece* is one run of character data between tags.
Script and style contents are not text, comments are dropped.
``text(el)`` strips every piece and joins them with nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input "
    "isindex keygen link menuitem meta nextid param source spacer track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Raw(str):
    """Character data of a script or style element (not page text)."""


class Comment(str):
    """A comment: not text, but it separates the text pieces around it."""


class Tag:
    """A start tag: name, attributes and ``keys``, the selectors that find its elements.

    Elements with the same tag text share one."""

    __slots__ = ("name", "attrs", "keys")

    def __init__(self, name: str, attrs: dict):
        self.name, self.attrs, self.keys = name, attrs, (name,)
        if names := attrs.get("class"):
            self.keys += tuple(dict.fromkeys(["." + c for c in names.split()]))
        if "id" in attrs:
            self.keys += ("#" + attrs["id"],)


class Page:
    """Elements in document order, and all character data.

    An element is its position; ``ends`` has the position after its last
    descendant, so a subtree is a position range.  ``first`` and ``last`` are
    its range in ``pieces``.  ``places`` has the elements of each selector: a
    tag name, ``.class`` or ``#id``.  Element 0 is the document.

    Nothing refers back to the page, so it is freed as soon as it is staged
    and leaves nothing to the garbage collector."""

    __slots__ = ("tags", "parents", "ends", "first", "last", "pieces", "places", "stack", "in_piece")

    def __init__(self):
        self.tags, self.parents, self.ends = [Tag("[document]", {})], [-1], [1]
        self.first, self.last = [0], [0]
        self.pieces: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.stack = [0]
        self.in_piece = False  # character data goes on with the last piece

    def open(self, tag: Tag, empty: bool) -> None:
        tags, places, n = self.tags, self.places, len(self.pieces)
        el = len(tags)
        tags.append(tag)
        self.parents.append(self.stack[-1])
        self.ends.append(el + 1)
        self.first.append(n)
        self.last.append(n)
        self.in_piece = False
        for key in tag.keys:
            places[key].append(el)
        if not empty:
            self.stack.append(el)

    def close(self, name: str) -> None:
        stack, tags = self.stack, self.tags
        for i in range(len(stack) - 1, 0, -1):
            if tags[stack[i]].name == name:
                self._end(i)
                return

    def _end(self, depth: int) -> None:
        end, last = len(self.tags), len(self.pieces)
        for el in self.stack[depth:]:
            self.ends[el], self.last[el] = end, last
        del self.stack[depth:]
        self.in_piece = False

    def add(self, data: str) -> None:
        if not data:
            return
        kind = Raw if self.tags[self.stack[-1]].name in RAW_TEXT_TAGS else str
        if self.in_piece:
            self.pieces[-1] = kind(self.pieces[-1] + data)
        else:
            self.pieces.append(kind(data))
            self.in_piece = True

    def comment(self, data: str) -> None:
        self.pieces.append(Comment(data))
        self.in_piece = False

    def finish(self) -> "Page":
        self._end(0)
        return self


class _Parser(HTMLParser):
    """The standard tokenizer, for pages that the strict one below does not accept."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.handle_endtag = self.page.close
        self.handle_comment = self.page.comment
        self.handle_data = self.page.add

    def handle_starttag(self, tag, attrs):
        if attrs and "&" in (raw := self.get_starttag_text() or ""):
            # the base class decodes references in values too eagerly
            own = _attributes(raw[1 + len(tag) :].rstrip("/>"))
            attrs = [(name, own.get(name, value)) for name, value in attrs]
        self._open(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def _open(self, tag, attrs, empty):
        named = {name: "" if value is None else value for name, value in attrs}
        self.page.open(Tag(tag, named), empty)


def parse(html: str, facet: str | None = None) -> Page:
    """The page's tree; with ``facet``, an element id, it can end where nothing with that id is left."""
    page = _fast_parse(html, facet)
    if page is None:
        parser = _Parser()
        parser.feed(html)
        parser.close()
        page = parser.page.finish()
    return page


# A strict tokenizer for well-formed markup.  It produces the same tree as
# the standard tokenizer for the constructs it accepts; any page with a
# construct outside this grammar (stray '<', processing instructions,
# CDATA sections, unusual attribute syntax) is parsed by the standard one.
_ATTR = r"""[^\s/>"'=<]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'=<>`]*[^\s"'=<>`/]))?"""
_TOKEN = re.compile(
    r"<!--(.*?)-->"
    r"|<(/?)([a-zA-Z][^\t\n\r\f />\x00<]*)((?:\s+" + _ATTR + r")*)\s*(/?)>"
    r"|<!(?:DOCTYPE|doctype)[^<>]*>",
    re.S,
)
_ATTR_ONE = re.compile(r"""([^\s/>"'=<]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'=<>`]+))?""")
_BEFORE_QUOTE = re.compile(r"""\s+([^\s/>"'=<]+)\s*=\s*""")
_RAW_END = {t: re.compile(r"</%s(?=[\t\n\r\f />])" % t, re.I) for t in RAW_TEXT_TAGS}


_REFERENCE = re.compile(r"&([a-zA-Z][a-zA-Z0-9]*)(;|=)?")


def unescape_attribute(value: str) -> str:
    """Character references of an attribute value decoded.

    As browsers do, a name without a semicolon is left as it is if a letter,
    digit or equals sign follows: ``?a=1&copy=2`` keeps its parameter.
    """

    def kept(m: re.Match) -> str:
        name, end = m[1], m[2] or ""
        known = name + ";" in html5 if end == ";" else not end and name in html5
        return m[0] if known else "&amp;" + name + end

    return unescape(_REFERENCE.sub(kept, value)) if "&" in value else value


@lru_cache(maxsize=1024)
def _quoted_name(text: str) -> str | None:
    """The attribute's name if ``text`` is all that stands between the value before and this value in double quotes."""
    m = _BEFORE_QUOTE.fullmatch(text)
    return m and m[1].lower()


def _attributes(text: str) -> dict:
    """Attributes of a start tag; a repeated attribute keeps its last value."""
    parts = text.split('"')
    names = [_quoted_name(part) for part in parts[:-1:2]]
    if not parts[-1] and None not in names:
        return {name: unescape_attribute(value) if "&" in value else value for name, value in zip(names, parts[1::2])}
    out = {}
    for name, value in _ATTR_ONE.findall(text):
        if value:
            if value[0] in "'\"":
                value = value[1:-1]
            if "&" in value:
                value = unescape_attribute(value)
        out[name.lower()] = value
    return out


def _tag(m: re.Match) -> tuple[str, Tag | None, bool]:
    """Name of a matched tag, the tag itself if it is no end tag, and whether it has no content."""
    _, closing, name, text, self_closing = m.groups()
    name = name.lower()
    return name, None if closing else Tag(name, _attributes(text) if text else {}), bool(self_closing) or name in VOID_TAGS


@lru_cache(maxsize=4096)
def _short_tag(text: str) -> tuple[str, Tag | None, bool] | None:
    """The tag that is all of ``text``; None for anything else."""
    m = _TOKEN.fullmatch(text)
    return _tag(m) if m and m[3] else None


# Short tags such as <td> or <div class="price"> come again in every row.
_SHORT = 64


# A numeric character reference in a tag: an id written with such can be any id.
_CODED = re.compile(r"&#[^<>]*>")


def _fast_parse(html: str, facet: str | None = None) -> Page | None:
    page = Page()
    # no element with the facet's id starts after this place
    beyond = len(html) if facet is None or _CODED.search(html) else html.rfind(facet)
    # The steps of Page.open and Page.close that nearly every tag takes are written out here: calls would cost more than they do.
    tags, parents, ends, first, last, stack = page.tags, page.parents, page.ends, page.first, page.last, page.stack
    pieces, places, find = page.pieces, page.places, html.find
    pos = 0
    while (lt := find("<", pos)) >= 0:
        if lt > pos:
            data = html[pos:lt]
            if page.in_piece or "&" in data:
                page.add(unescape(data))
            else:
                pieces.append(data)
                page.in_piece = True
        pos = find(">", lt) + 1
        found = _short_tag(html[lt:pos]) if lt < pos < lt + _SHORT else None
        if found is None:
            m = _TOKEN.match(html, lt)
            if m is None:
                return None
            pos = m.end()
            if m[3] is None:
                if m[1] is not None:
                    page.comment(m[1])
                continue
            found = _tag(m)
        name, tag, empty = found
        if tag is None:
            el = stack[-1]
            if tags[el].name == name:
                ends[el], last[el] = len(tags), len(pieces)
                stack.pop()
                page.in_piece = False
            else:
                page.close(name)
            if lt > beyond and not any(el in stack for el in places.get("#" + facet, ())):
                return page.finish()
            continue
        el, n = len(tags), len(pieces)
        tags.append(tag)
        parents.append(stack[-1])
        ends.append(el + 1)
        first.append(n)
        last.append(n)
        page.in_piece = False
        for key in tag.keys:
            places[key].append(el)
        if empty:
            continue
        stack.append(el)
        if name in RAW_TEXT_TAGS:
            end = _RAW_END[name].search(html, pos)
            if end is None:
                return None
            page.add(html[pos : end.start()])
            pos = end.start()
    page.add(unescape(html[pos:]))
    return page.finish()


# ---------------------------------------------------------------- traversal


def find_all(page: Page, el: int, key: str) -> list[int]:
    """Descendants of ``el`` that the selector ``key`` finds, in document order."""
    places = page.places.get(key)
    return places[bisect_right(places, el) : bisect_left(places, page.ends[el])] if places else []


def find_first(page: Page, el: int, key: str) -> int | None:
    places = page.places.get(key)
    if places:
        i = bisect_right(places, el)
        if i < len(places) and places[i] < page.ends[el]:
            return places[i]
    return None


def inside(page: Page, el: int, key: str) -> bool:
    """Whether an element around ``el`` is one that the selector ``key`` finds."""
    tags, parents = page.tags, page.parents
    while (el := parents[el]) >= 0:
        if key in tags[el].keys:
            return True
    return False


def attribute(page: Page, el: int | None, name: str) -> str | None:
    return None if el is None else page.tags[el].attrs.get(name)


def stripped_pieces(page: Page, el: int) -> list[str]:
    """Text pieces under ``el`` in document order (script, style and comments excluded)."""
    return [s for piece in page.pieces[page.first[el] : page.last[el]] if type(piece) is str and (s := piece.strip())]


def text(page: Page, el: int | None, sep: str = "") -> str | None:
    if el is None:
        return None
    return sep.join(stripped_pieces(page, el))


def only_string(page: Page, el: int | None) -> str | None:
    """The element's single string, following single-child chains; None when it has none."""
    if el is None or page.last[el] - page.first[el] != 1:
        return None
    deepest = page.ends[el] - 1
    # each element is the only child of the one before, and the string is in the last
    chain = all(page.parents[i] == i - 1 for i in range(el + 1, deepest + 1)) and page.last[deepest] > page.first[deepest]
    return str(page.pieces[page.first[el]]) if chain else None


# ---------------------------------------------------------------- staging


def _item_link(page: Page, el: int) -> int | None:
    """The first link to an item's own page under ``el``."""
    return next((a for a in find_all(page, el, "a") if "itemdetail" in page.tags[a].attrs.get("href", "")), None)


def _listing_table_rows(page: Page) -> list[int]:
    """tr elements inside a tbody inside a table carrying classes table and table-bordered."""
    tables = [t for t in page.places.get(".table-bordered", ()) if page.tags[t].name == "table" and ".table" in page.tags[t].keys]
    bodies = {body for table in tables for body in find_all(page, table, "tbody")}
    return sorted({tr for body in bodies for tr in find_all(page, body, "tr")})


def _address_lines(page: Page, block: int | None) -> list[str] | None:
    if block is None:
        return None
    return "\n".join(stripped_pieces(page, block)).split("\n")


def _seller(page: Page, scope: int) -> str | None:
    return text(page, next((s for s in find_all(page, scope, "strong") if inside(page, s, ".item-company-address")), None))


def _tool_tip(page: Page, el: int) -> int | None:
    return next((a for a in find_all(page, el, "#tool-tip") if page.tags[a].name == "a"), None)


def _form_link(page: Page, form: int) -> int | None:
    tags = page.tags
    return next(
        (
            a
            for a in find_all(page, form, "a")
            if "Engine Assembly" in tags[a].attrs.get("title", "") or "itemdetail" in tags[a].attrs.get("href", "")
        ),
        None,
    )


def _form_price(page: Page, form: int) -> dict:
    """Price of a listing form, and what tells whether the form is broken."""
    anchor = _form_link(page, form)
    img = next((i for i in find_all(page, form, "img") if inside(page, i, "td")), None)
    return {
        "has_anchor": anchor is not None,
        "link_href": attribute(page, anchor, "href"),
        "price_text": text(page, find_first(page, form, ".buy-panel-sell-price")),
        "has_img": img is not None,
        "img_src": attribute(page, img, "src"),
    }


def _stage_form(page: Page, form: int) -> dict:
    links, cells = find_all(page, form, "a"), find_all(page, form, "td")
    bold = next((b for b in find_all(page, form, "b") if inside(page, b, "td")), None)
    tip = _tool_tip(page, form)
    if tip is None:
        tip = next((a for a in links if "Show Info" in (only_string(page, a) or "")), None)
    return {
        **_form_price(page, form),
        "link_text": text(page, _form_link(page, form)),
        "seller_text": _seller(page, form),
        "address": _address_lines(page, find_first(page, form, ".item-company-address")),
        "mileage": text(page, cells[2]) if len(cells) > 2 else None,
        "grade": text(page, cells[3]) if len(cells) > 3 else None,
        "tokens": stripped_pieces(page, cells[4]) if len(cells) >= 5 else [],
        "vin_bold": text(page, bold),
        "stock_text": text(page, find_first(page, form, ".stockno-link")),
        "script_text": only_string(page, find_first(page, form, "script")),
        "tooltip": attribute(page, tip, "data-original-title"),
    }


def _table_row_price(page: Page, tr: int, cells: list[int]) -> dict:
    """Price of a table row, and what tells whether the row is broken."""
    prices = [find_first(page, cell, ".buy-panel-sell-price") for cell in (cells[1], cells[0])]
    img = find_first(page, tr, "img")
    return {
        "price_text": text(page, prices[1] if prices[0] is None else prices[0]),
        "has_img": img is not None,
        "img_src": attribute(page, img, "src"),
    }


def _stage_table_row(page: Page, tr: int, cells: list[int]) -> dict:
    anchor = _item_link(page, cells[1])
    return {
        **_table_row_price(page, tr, cells),
        "link_text": text(page, anchor),
        "link_href": attribute(page, anchor, "href"),
        "price_any_text": text(page, find_first(page, tr, ".buy-panel-sell-price")),
        "mileage": text(page, cells[2]),
        "grade": text(page, cells[3]),
        "tokens": stripped_pieces(page, cells[4]),
        "stock_text": text(page, find_first(page, cells[4], ".stockno-link")),
        "tooltip": attribute(page, _tool_tip(page, cells[4]), "data-original-title"),
    }


def structure(page: Page, el: int) -> str:
    """The elements from the outermost one down to ``el``, each with its classes: ``html/body/table.wide/tr/td/a``."""
    steps = []
    while el > 0:
        tag = page.tags[el]
        steps.append(".".join([tag.name, *(tag.attrs.get("class") or "").split()]))
        el = page.parents[el]
    return "/".join(reversed(steps))


def _applications(page: Page) -> dict:
    """What the applications facet shows: its label and every application."""
    apps, label_text, tags = [], None, page.tags
    if "#applications-facet" in page.places:
        names = [a for a in page.places.get(".name", ()) if tags[a].name == "a" and inside(page, a, "#applications-facet")]
        apps = [{"app_pos": pos, "text": text(page, a), "href": attribute(page, a, "href")} for pos, a in enumerate(names, start=1)]
        panel = next((p for p in page.places.get(".panel-body", ()) if inside(page, p, "#applications-facet")), None)
        if panel is not None:
            label_text = text(page, next((c for c in find_all(page, panel, ".checkbox") if tags[c].name == "label"), None))
    return {"label_text": label_text, "apps": apps}


def stage_applications(html: str | None) -> dict | None:
    """The part of ``stage_page`` that the applications facet gives; what follows the facet is not parsed."""
    return _applications(parse(html, "applications-facet")) if html else None


def _listings(page: Page, form: Callable[[Page, int], dict], table_row: Callable[[Page, int, list[int]], dict]) -> dict:
    """Layout, yards and listing rows of a page, each row as ``form`` or ``table_row`` reads it."""
    tags = page.tags
    items = {li for facet in page.places.get("#yard-facet", ()) for li in find_all(page, facet, "li")}
    yards = []
    for label in sorted({label for li in items for label in find_all(page, li, "label")}):
        link = find_first(page, label, "a")
        yards.append({"text": text(page, label, " "), "has_link": link is not None, "href": attribute(page, link, "href")})

    forms = [form(page, f) for f in page.places.get(".list-item", ()) if tags[f].name == "form"]
    table_rows = [(tr, find_all(page, tr, "td")) for tr in _listing_table_rows(page)]
    trows = [table_row(page, tr, cells) for tr, cells in table_rows if len(cells) >= 5]
    layout = "old" if forms else "new" if table_rows else "none"
    return {"layout": layout, "n_short_rows": len(table_rows) - len(trows), "yards": yards, "forms": forms, "trows": trows}


def stage_prices(html: str | None) -> dict | None:
    """The part of ``stage_page`` that gives the prices of all listings, their number and whether the page is broken."""
    return _listings(parse(html), _form_price, _table_row_price) if html else None


def stage_page(html: str | None) -> dict | None:
    """Stage everything the listing rules need from one page; None for no page."""
    if html is None or html == "":
        return None
    page = parse(html)
    listings = _listings(page, _stage_form, _stage_table_row)
    read = {row["link_href"] for row in (listings["forms"] or listings["trows"])}
    links = [(a, page.tags[a].attrs.get("href", "")) for a in page.places.get("a", ())]
    return {
        **listings,
        **_applications(page),
        "page_seller": _seller(page, 0),
        "page_address": _address_lines(page, find_first(page, 0, ".item-company-address")),
        "unread_links": [{"href": href, "structure": structure(page, a)} for a, href in links if "itemdetail" in href and href not in read],
    }
