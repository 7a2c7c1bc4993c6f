"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines, one for each block of the page, without parts
that do not belong to an article (menus, footers, adverts, forms, comments of
readers and the like), unless such a part encloses the article.  Over the remaining lines a sliding window sums up text
lengths.  Where the sum surges the main text begins, where it dives it ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines on either side that count into a line's window, and the characters that make a window dense.
REACH, DENSE = 1, 80

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not break a line.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
# Elements that are no text of the page.
DROPPED = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements that stand beside the text of the page.
BESIDE = frozenset("aside dialog footer menu nav".split())
# Words that name such parts in class, id and role.
PARTS = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice notices notification pagination popup promo promotion related replies search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
# Those of them that can hold more text than the article beside them.
SPOKEN = frozenset("comment comments consent cookie cookies disqus gdpr related replies".split())
# Words that say where such a part stands or how it is built.
PLACES = frozenset(
    """area bar block bottom box button container content footer form global header inline inner item items left link links list
    main mobile outer page panel post primary reader readers right secondary section site slot sticky text top unit user wrap
    wrapper""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def part_name(attributes: list[tuple[str, str | None]]) -> str | None:
    """The name of such a part that makes up a class, id or role, alone or with words for its place, as in main-nav or ad-slot."""
    for key, value in attributes:
        if key in ("class", "id", "role"):
            for name in (value or "").split():
                words = NAME.findall(CAMEL.sub("-", name).lower())
                named = [w for w in words if w in PARTS]
                if named and all(w in PARTS or w in PLACES for w in words):
                    return named[0]
    return None


class Part(NamedTuple):
    """A block that the main text leaves out unless it encloses it.

    ``spoken`` says whether it or a part around it holds comments or the like,
    ``beside`` whether its tag says that it stands beside the text.
    """

    number: int
    spoken: bool
    beside: bool
    outer: Part | None


class Line(NamedTuple):
    """Text of a block, the outermost article or main element around it (0: none), its innermost part, its characters
    outside links, and the number of the element around its block."""

    text: str
    article: int
    part: Part | None
    weight: int
    around: int


class Lines(HTMLParser):
    """Collects the lines of a page, its parts, and for each article or main element the part around it."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[Part] = []
        self.articles: list[Part | None] = []
        self.open: list[tuple[str, bool, int, Part | None, int, int]] = []  # tag, dropped, article, part, block, element around it
        self.blocks = 0
        self.line: list[str] = []
        self.linked = 0
        self.feed(page)
        self.close()
        self.end_line()

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown kind of section is a comment
            return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            article, part, _, around = self.open[-1][2:] if self.open else (0, None, 0, 0)
            self.lines.append(Line(text, article, part, max(len(text) - self.linked, 0), around))
        self.line, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            # A paragraph or list item without an end tag ends at the next block or item.
            ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",)}.get(tag, ())
            for k in range(len(self.open) - 1, -1, -1):
                name = self.open[k][0]
                if name == "p" or name in ends:
                    del self.open[k:]
                    break
                if name not in INLINE:
                    break
        elif tag == "br":
            self.line.append(" ")
        if tag not in VOID:
            _, dropped, article, part, block, around = self.open[-1] if self.open else ("", False, 0, None, 0, 0)
            if tag not in INLINE:
                self.blocks += 1
                block, around = self.blocks, block
            dropped = dropped or tag in DROPPED
            if not dropped and tag not in ("html", "body", "main") and tag not in INLINE and tag not in HEADINGS:
                name, beside = part_name(attrs), tag in BESIDE or (tag == "header" and not article)
                if name or beside or tag == "form":
                    part = Part(len(self.parts), name in SPOKEN or bool(part and part.spoken), beside, part)
                    self.parts.append(part)
            if not (dropped or article) and (tag == "main" or (tag == "article" and not (part and part.spoken))):
                self.articles.append(part)
                article = len(self.articles)
            self.open.append((tag, dropped, article, part, block, around))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.line.append(data)
            if any(o[0] == "a" for o in self.open[-3:]):
                self.linked += len(data)


def without_parts(page: Lines) -> list[Line]:
    """The lines outside all parts.

    A part counts as none if it encloses the page's only article, or if it is
    a form or named block with most of the page's text.  Comments and the like
    do not count towards that text, unless the page has hardly any other.
    """
    if not page.parts:
        return page.lines
    counted = [line for line in page.lines if not (line.part and line.part.spoken)]
    if sum(line.weight for line in counted if not (line.part and line.part.beside)) < DENSE:
        counted = page.lines
    inside = [0] * len(page.parts)
    for line in counted:
        if line.part:
            inside[line.part.number] += line.weight
    for part in reversed(page.parts):
        if part.outer:
            inside[part.outer.number] += inside[part.number]
    most = max(DENSE, sum(line.weight for line in counted) / 2)
    around = set()
    part = page.articles[0] if len(page.articles) == 1 else None
    while part:
        around.add(part.number)
        part = part.outer
    closed = [False] * len(page.parts)
    for part in page.parts:
        opened = part.number in around or (not part.beside and inside[part.number] > most)
        closed[part.number] = not opened or (part.outer is not None and closed[part.outer.number])
    return [line for line in page.lines if line.part is None or not closed[line.part.number]]


def main_text(page: str | None) -> str:
    """Blocks of the main text, joined by empty lines; empty for null, empty or text-free pages.

    Lines count by their characters outside links.  The main text runs from
    the first line with weight in a dense window to the last, and everything
    between belongs to it.  If the text that surges or dives there stands in
    an article, the main text reaches to that article's edge; else it takes in
    neighbouring blocks of the same element that aren't mere links.  So short
    first and last lines stay.  Without any dense window the page is all main text.
    """
    lines = without_parts(Lines(page or ""))
    near = [lines[max(0, k - REACH) : k + REACH + 1] for k in range(len(lines))]
    dense = [k for k, line in enumerate(lines) if line.weight and sum(n.weight for n in near[k]) >= DENSE]
    if dense:
        first, last = dense[0], dense[-1]
        surge, dive = (max(near[k], key=lambda line: line.weight) for k in (first, last))
        if surge.article:
            first = min(first, next(k for k, line in enumerate(lines) if line.article == surge.article))
        while first and lines[first - 1].weight and lines[first - 1].around == surge.around:
            first -= 1
        if dive.article:
            last = max(last, next(k for k in reversed(range(len(lines))) if lines[k].article == dive.article))
        while last + 1 < len(lines) and lines[last + 1].weight and lines[last + 1].around == dive.around:
            last += 1
        lines = lines[first : last + 1]
    return "\n\n".join(line.text for line in lines)


def extract_text(html: Column) -> Column:
    """Column with the main text of each whole page."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return texts(html)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``main_text``."""
    return pages.withColumn("main_text", extract_text(F.col(html)))
