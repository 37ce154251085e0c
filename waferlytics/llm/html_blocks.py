"""Parse an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_NON_RENDERED_TAGS = frozenset(
    "script style title template noscript svg iframe select textarea".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = frozenset("class id role itemprop".split())

# Unterminated markup matches to the end of the page, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(?P<closes>/?)(?P<tag>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integer strings with thousands of digits, so long references are truncated to
# eight significant digits, which is already an invalid code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """A block-level element. ``names`` holds the dot-prefixed words of its class, id and role."""

    tag: str
    names: tuple[str, ...]
    parent: int
    depth: int


class Block(NamedTuple):
    """A run of text, its element's index, and the minimum DOM depth since the previous block."""

    text: str
    element: int
    link_chars: int
    shared_depth: int


@dataclass
class Page:
    """A parsed page: elements in start-tag order, root first, and blocks in reading order."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", (), 0, 0)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks in linear time, tolerating malformed markup.

    Character references are decoded, whitespace and ``<br>`` collapse to single spaces, and
    comments, scripts and styles are skipped.
    """
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        parser.text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closes"]:
            parser.end_tag(tag)
        elif tag in _NON_RENDERED_TAGS and markup["attributes"].endswith("/"):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        elif tag:
            parser.start_tag(tag, markup["attributes"])
    parser.text(html[pos:])
    parser.end_block()
    return parser.page


class _BlockParser:
    def __init__(self):
        self.page = Page()
        self._open = [0]
        self._open_tags = Counter()
        self._unseen = 0
        self._in_link = False
        self._parts: list[str] = []
        self._link_chars = 0
        self._shared_depth = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _INLINE_TAGS:
            self.end_block()
            if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
                self._push(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self.end_block()
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.text(" ")

    def text(self, raw_text: str) -> None:
        if raw_text and not self._unseen:
            decoded = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(decoded)
            self._link_chars += len(decoded) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(
                Block(text, self._open[-1], link_chars, self._shared_depth)
            )
            self._shared_depth = len(self._open) - 1
        self._parts, self._link_chars = [], 0

    def _push(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        tags_to_close = (
            ()
            if tag in _NON_RENDERED_TAGS
            else ("p", *_IMPLICIT_CLOSE_RULES.get(tag, ()))
        )
        while elements[self._open[-1]].tag in tags_to_close:
            self._pop()
        elements.append(
            Element(tag, _names(attributes), self._open[-1], len(self._open))
        )
        self._open.append(len(elements) - 1)
        self._open_tags[tag] += 1
        self._unseen += tag in _NON_RENDERED_TAGS

    def _pop(self) -> str:
        tag = self.page.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._unseen -= tag in _NON_RENDERED_TAGS
        self._in_link = False
        self._shared_depth = min(self._shared_depth, len(self._open) - 1)
        return tag


def _names(attributes: str) -> tuple[str, ...]:
    words = []
    for raw_name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = raw_name.lower()
        if name in _NAMING_ATTRIBUTES:
            words += _NAME_WORD_PATTERN.findall(value)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            words.append("hidden")
    return tuple(f".{word.lower()}" for word in words)
