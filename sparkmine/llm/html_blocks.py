"""Text blocks of a web page, each with its place in the page's structure."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that begin and end a block of text; all others run within one.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol option p pre search section select summary table tbody td"
    " textarea tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
HIDDEN = frozenset("head script style template title noscript iframe object svg math".split())
# A start tag ends these open elements, up to the nearest of the listed containers.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
NAMES = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # names of the open elements, outermost first, each with its class and id words
    linked: float = 0.0  # share of the text within links


@dataclass
class _Open:
    tag: str
    name: str


@dataclass
class _Pieces:
    texts: list[str] = field(default_factory=list)
    path: tuple[str, ...] = ()
    linked: int = 0


class BlockParser(HTMLParser):
    """Collects a page's blocks in order. Unclosed, misnested and unknown tags are taken as browsers take them, roughly."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.now = _Pieces()

    def _finish(self) -> None:
        text = " ".join("".join(self.now.texts).split())
        if text:
            self.blocks.append(Block(text, self.now.path, min(1.0, self.now.linked / len(text))))
        self.now = _Pieces()

    def _end(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag in within:
                return
            if self.open[k].tag in tags:
                del self.open[k:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._finish()
            self._end({"p"}, {"td", "th", "li", "div", "button", "table"})
        elif tag == "br":
            self.now.texts.append(" ")
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag not in VOID:
            marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self.open.append(_Open(tag, " ".join([tag, *NAMES.findall(marks.lower())])))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._finish()
        self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        tags = [e.tag for e in self.open]
        if not HIDDEN.isdisjoint(tags):
            return
        if not data.isspace():
            if not self.now.path:
                self.now.path = tuple(e.name for e in self.open if e.tag in BLOCKS)
            if "a" in tags:
                self.now.linked += len(data)
        self.now.texts.append(data)


def page_blocks(html: str | None) -> list[Block]:
    """The shown text of a page, cut where a block element begins or ends; white space within a block is one space."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser._finish()
    return parser.blocks
