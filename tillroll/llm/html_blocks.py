"""Leaf blocks of a web page: runs of text with the elements that hold them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Elements whose content is never shown as text, or belongs to a control.
SILENT_TAGS = frozenset(
    "script style noscript template title svg iframe object select textarea button canvas audio video map "
    # A formula's source, which browsers don't show beside the formula.
    "annotation annotation-xml".split()
)
#: An open element that a following element of the listed kinds closes.
_CLOSES = {
    "p": BLOCK_TAGS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
}
#: Elements that lie deeper are read as neighbours of each other, as browsers do.
DEEPEST = 512
#: Comments, and silent elements with all they hold; a script or style without an end reaches to the page's end.
#: An svg may close itself.
_SILENT = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?![\w-])[^<>]*/>|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(%s)(?![\w-]).*?</\2\s*>" % "|".join(sorted(SILENT_TAGS)),
    re.DOTALL | re.IGNORECASE,
)
#: A tag: slash, name and attributes, whose quoted values may hold '>'. A stray quote ends at the first '>'.
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>|<[!?][^>]*>"""
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
_HUMP = re.compile(r"([a-z])([A-Z])")
_NONE: frozenset[str] = frozenset()


@dataclass
class Block:
    """A run of text, the tags and the class and id words around it, and how much of it is links."""

    text: str
    tags: tuple[str, ...]
    names: frozenset[str]
    linked: int


class _Reader:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        #: Open elements, each with the class and id words of itself and of all around it.
        self.open: list[tuple[str, frozenset[str]]] = []
        self.links = 0
        self.text: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = self.open[-1][1] if self.open else _NONE
            self.blocks.append(Block(text, tuple(t for t, _ in self.open), names, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.text.append(" ")
        if tag not in BLOCK_TAGS:
            return
        self.flush()
        self.links = 0
        if self.open and tag in _CLOSES.get(self.open[-1][0], ()):
            self.open.pop()
        if tag != "hr":
            said = " ".join(filter(None, (v for m in _ATTRIBUTE.findall(attributes) for v in m))) if attributes else ""
            if len(self.open) == DEEPEST:
                self.open.pop()
            around = self.open[-1][1] if self.open else _NONE
            self.open.append((tag, around.union(_NAME.findall(_HUMP.sub(r"\1 \2", said).lower())) if said else around))

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK_TAGS:
            self.flush()
            at = next((i for i in reversed(range(len(self.open))) if self.open[i][0] == tag), None)
            if at is not None:
                del self.open[at:]

    def read(self, html: str) -> None:
        at = 0
        for m in _TAG.finditer(html):
            if m.start() > at:
                self.say(html[at : m.start()])
            at = m.end()
            slash, tag, attributes = m.groups()[:3] if m[2] else m.groups()[3:]
            if tag:
                if slash:
                    self.end(tag.lower())
                else:
                    self.start(tag.lower(), attributes)
        self.say(html[at:])
        self.flush()

    def say(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        self.text.append(text)
        if self.links:
            self.linked += len(text.strip())


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's blocks of visible text in page order, with white space made single."""
    reader = _Reader()
    reader.read(_SILENT.sub("", html or ""))
    return reader.blocks
