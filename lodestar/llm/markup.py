"""Cut a page's HTML into blocks of text, each with its place in the element tree."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = frozenset("head script style noscript template iframe object svg math canvas audio video".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter
    output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br""".split())

# An opening tag of the key ends an open element of these kinds, up to the nearest of the fence.
_OPEN_P = frozenset("p".split())
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}
_FENCE = frozenset("ul ol dl table select body article section div".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Element:
    """An element: its tag, the words of its class and role, its id, and its parent's number."""

    tag: str
    names: frozenset[str]
    id: str
    parent: int
    hidden: bool
    linked: bool


@dataclass
class Block:
    """Text between two block boundaries, in element number ``element``."""

    element: int
    text: str
    linked: int


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("", frozenset(), "", 0, False, False)])
    blocks: list[Block] = field(default_factory=list)


def name_words(text: str) -> frozenset[str]:
    """The words of a class, id or role, which hyphens, digits or capitals part."""
    return frozenset(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", text).lower()))


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.parts, self.linked = Page(), [0], [], 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = next(i for i in reversed(self.open) if self.page.elements[i].tag not in INLINE)
            self.page.blocks.append(Block(at, text, self.linked))
        self.parts, self.linked = [], 0

    def end(self, tags, fence=frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.page.elements[self.open[depth]].tag
            if tag in tags:
                del self.open[depth:]
                return
            if tag in fence:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            self.end(_OPEN_P, _FENCE)
            if tag in _ENDS:
                self.end(_ENDS[tag], _FENCE)
        if tag in VOID:
            return
        own = {k: v or "" for k, v in attrs}
        names = name_words(own.get("class", "") + " " + own.get("role", "")) if own else frozenset()
        above = self.page.elements[self.open[-1]]
        hidden = above.hidden or tag in INVISIBLE or "hidden" in own or own.get("aria-hidden") == "true" or bool(
            _HIDDEN.search(own.get("style", "")))
        self.open.append(len(self.page.elements))
        self.page.elements.append(
            Element(tag, names, own.get("id", ""), self.open[-2], hidden, above.linked or tag == "a"))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        self.end({tag}, frozenset() if tag not in INLINE else _FENCE)

    def handle_data(self, data):
        at = self.page.elements[self.open[-1]]
        if not at.hidden:
            self.parts.append(data)
            self.linked += at.linked * len(data.strip())


def read_page(html: str) -> Page:
    """The elements of a page in page order, and its visible text in blocks.

    Character references are decoded and white space becomes single spaces.
    Unclosed and stray tags are tolerated.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.page
