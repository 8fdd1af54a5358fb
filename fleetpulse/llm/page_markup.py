"""Blocks of a web page's text, and what its markup says about each."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements without readable text.
SILENT = frozenset("script style noscript template svg math iframe object canvas audio video select textarea button datalist title".split())
#: Elements around the text of a page, never part of it.
AROUND = frozenset("nav footer aside form menu dialog".split())
#: Elements that mark the main text.
MARKED = frozenset(("article", "main"))
#: Words in a class, id or role that mark text around the main text.
AROUND_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination
    popup promo promoted recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
    toolbar widget""".split())
#: Elements that end a block of text; others, such as line breaks and table cells, are white space or nothing.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol option p pre section summary table tbody tfoot thead tr ul""".split())
SPACES = frozenset("br td th wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new block (or one of the same name) closes if they were left open.
CLOSED_BY_BLOCK = frozenset(("p",))
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var".split())

_PARTS = re.compile(r"[A-Za-z]+")


class Block(NamedTuple):
    text: str
    around: bool    # its markup says that it is not main text
    marked: bool    # it lies in an element for the main text


def _names_surroundings(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in ("html", "body", "main"):
        return False
    for name, value in attrs:
        if name in ("class", "id", "role") and value and not AROUND_NAMES.isdisjoint(_PARTS.findall(value.lower())):
            return True
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
    return False


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, silent, around, marked
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append(Block(text, *self.open[-1][2:]))

    def _close_left_open(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == tag and tag in CLOSED_BY_SAME or name in CLOSED_BY_BLOCK and tag in BLOCKS:
                del self.open[i:]
                return
            if name not in INLINE and name not in CLOSED_BY_BLOCK:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag in SPACES:
            self.text.append(" ")
        self._close_left_open(tag)
        if tag in VOID:
            return
        _, silent, around, marked = self.open[-1]
        around = around or tag in AROUND or tag == "header" and not marked or _names_surroundings(tag, attrs)
        if around and not self.open[-1][2]:
            self.end_block()
        self.open.append((tag, silent or tag in SILENT, around, marked or tag in MARKED))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag in BLOCKS or self.open[i][2] and not self.open[i - 1][2]:
                    self.end_block()
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return  # an inline element ends with the block that it began in

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)


def read_blocks(html: str | None) -> list[Block]:
    """The readable blocks of a page in order: white space is one space, references are decoded."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
