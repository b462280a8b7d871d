"""The main text of web pages, chosen by tag-path ratios.

Parts of a page that never belong to its article (menus, forms, adverts and
the like) are left out by their elements, roles and names.  For every path of
tags from the root to a block of text, the text and the punctuation per block
are added up, smoothed along the page and fused into one score.  Blocks on
paths that score well mark where the article is; it is kept whole, its short
lines included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.sources.tables import read_table

# Paths that reach this share of the best path's score hold content.
MIN_SCORE = 0.25
_SMOOTHING = np.array([0.25, 0.5, 0.25])

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never part of an article.
_LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer head iframe map math menu nav noscript object script search "
    "select style svg template textarea title video".split()
)
# Elements whose content is no markup.
_RAW = frozenset("iframe script style textarea title xmp".split())
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class names and ids of such parts.
_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
# "has-sidebar" and the like describe a layout, not the element itself
_LAYOUT = re.compile(r"\b(?:has|with|without|no)[-_]\w+(?:-\w+)*", re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
# An element that starts ends these open ones first, up to the nearest of the elements behind them.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}
_IN_HEAD = frozenset("base link meta noscript script style template title".split())

# Comments, declarations and tags.  Possessive, so that an unclosed one costs one pass to the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)|/(?![a-z])[^>]*+(?:>|\Z)"""
    r"""|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"'=]++|=\s*+(?:"[^"]*"|'[^']*')?+|["'])*+)(?:>|\Z))""",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

# End tags don't reach out of these.
_HOLDERS = frozenset("article body html main table td th".split())

# Text right inside one of these stands for itself; any other block stands for the element around it.
_CONTAINERS = frozenset(["", "body", "center", "div", "form", "html", "section", "td"])

# How surely a part is left out: a form may hold the whole page, and names may mislead where the article is inside.
_FORM, _BY_NAME, _BY_KIND = 1, 2, 3


class _Element(NamedTuple):
    tag: str
    path: str
    chain: tuple[int, ...]  # numbers of the elements from the root to this one
    article: int  # number of the outermost article or main part around it, 0 if none
    left_out: int


class Block(NamedTuple):
    """A stretch of text between two block tags."""

    path: str
    chain: tuple[int, ...]
    part: int  # the article, or else the element, that holds the block
    in_article: bool
    in_form: bool
    text: str
    linked: int  # characters that are links


class _Reader:
    """Collects the blocks of a page that can be part of its article."""

    def __init__(self) -> None:
        self.open = [_Element("", "", (0,), 0, 0)]
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = self.elements = 0
        self.in_link = self.has_article = False

    def read(self, html: str) -> list[Block]:
        at = 0
        while found := _MARKUP.search(html, at):
            self.text(html[at : found.start()])
            at = found.end()
            if tag := found["tag"]:
                tag = tag.lower()
                if found["end"]:
                    self.end(tag)
                    continue
                self.start(tag, found["attrs"])
                if tag in _RAW:
                    close = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                    at = close.start() if close else len(html)
        self.text(html[at:])
        self.finish_block()
        return self.blocks

    def text(self, text: str) -> None:
        if text and self.open[-1].left_out <= _FORM:
            text = unescape(text)
            self.pieces.append(text)
            if self.in_link:
                self.linked += len(text)

    def finish_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            here = self.open[-1]
            part = here.article or here.chain[-1 if here.tag in _CONTAINERS else -2]
            self.blocks.append(Block(here.path, here.chain, part, here.article > 0, here.left_out > 0, text, self.linked))
        self.pieces, self.linked = [], 0

    def close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """Closes the innermost open element of ``tags``, unless one of ``within`` is met first."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.pieces.append(" ")
        if tag in _VOID:
            return
        self.in_link = self.in_link or tag == "a"
        is_block = tag in _BLOCKS
        if is_block:
            self.finish_block()
            self.close({"p"}, _BLOCKS - {"p"})
            if tag in _ENDS:
                self.close(*_ENDS[tag])
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self.open.pop()
        left_out = self.judge(tag, attributes)
        if not is_block and not left_out:
            return
        around = self.open[-1]
        self.elements += 1
        article = around.article
        if tag in ("article", "main") and not article and left_out + around.left_out < _BY_KIND:
            if not self.has_article:
                # what looked like a side part holds the article
                self.open = [e._replace(left_out=0) for e in self.open]
            if not self.open[-1].left_out:
                article, self.has_article = self.elements, True
        left_out = max(left_out, self.open[-1].left_out)
        self.open.append(_Element(tag, f"{around.path}/{tag}", (*around.chain, self.elements), article, left_out))

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in _BLOCKS:
            self.finish_block()
            self.close({tag}, frozenset() if tag in _HOLDERS else _HOLDERS)
        elif self.open[-1].tag == tag:
            self.open.pop()

    def judge(self, tag: str, attributes: str) -> int:
        """Whether an element is left out, by its kind, role, names or style."""
        if tag in _LEFT_OUT:
            return _BY_KIND
        in_article = self.open[-1].article > 0
        kind = _FORM if tag == "form" and not in_article else _BY_NAME if tag == "form" or tag == "header" and not in_article else 0
        if not attributes or tag in ("html", "body", "main"):
            return kind
        values = {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(attributes)}
        if "hidden" in values or values.get("aria-hidden") == "true" or _HIDDEN.search(values.get("style", "")):
            return _BY_KIND
        names = f"{values.get('class', '')} {values.get('id', '')}"
        if tag == "article":
            return 0 if {"comment", "reply"}.isdisjoint(names.lower().split()) else _BY_KIND
        words = {word.lower() for word in _NAME_PARTS.findall(_LAYOUT.sub(" ", names))}
        if in_article:
            words.discard("header")  # an article's own heading
        return _BY_NAME if values.get("role", "").lower() in _ROLES or not words.isdisjoint(_NAMES) else kind


def path_scores(blocks: list[Block]) -> np.ndarray:
    """The score of each block's tag path: its text, links aside, and punctuation per block."""
    _, path = np.unique([b.path for b in blocks], return_inverse=True)
    count = np.bincount(path)
    fused = np.ones(len(blocks))
    for amounts in ([len(b.text) - b.linked for b in blocks], [1 + len(_PUNCTUATION.findall(b.text)) for b in blocks]):
        ratio = np.bincount(path, np.maximum(amounts, 0)) / count
        fused *= np.convolve(np.pad(ratio[path], 1, mode="edge"), _SMOOTHING, mode="valid")
    return (np.bincount(path, np.sqrt(fused)) / count)[path]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by single spaces; empty if there is none."""
    reader = _Reader()
    blocks = reader.read(html or "")
    if reader.has_article:
        blocks = [b for b in blocks if b.in_article]
    else:
        blocks = [b for b in blocks if not b.in_form] or blocks
    if not blocks:
        return ""
    scores = path_scores(blocks)
    parts = {b.part for b, score in zip(blocks, scores) if score >= MIN_SCORE * scores.max()}
    return " ".join(b.text for b in blocks if not parts.isdisjoint(b.chain))


def extracted_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the main text of each page.

    One row per row of ``pages``; other columns stay as they are, but for one
    already called ``text``.  Null and empty pages have an empty text.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    kept = pages.select("html", F.struct(*others).alias("row"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array((main_text(html.as_py()) for html in batch["html"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], text], ["row", "text"])

    return kept.mapInArrow(extract, f"row {kept.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = extracted_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
