"""Parses a web page into blocks of visible text and classifies each block by its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Page zones; FURNITURE is boilerplate. An element inherits its parent's zone unless its own has a higher value.
UNMARKED, MAIN, ARTICLE, FURNITURE, INVISIBLE = range(5)

# HTML tags by category.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer form menu nav".split())
_IMPLICITLY_CLOSED_TAGS = set("dd dt li p td th tr".split())

# Keywords in a class, id or role that indicate boilerplate (menus, notices, ads, comments) or main content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_KEYWORDS = set("article articlebody content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element's features or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")

# Every alternative also accepts the end of input, so malformed markup is no slower to parse than well-formed markup.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (?P<raw>script|style|textarea|title)(?=[\s/>]) .*? (?:</(?P=raw)[^>]*>?|\Z)
           | (?P<tag>/?[a-z][^\s/>]*) (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+) >?
         )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{8})\d*")


class Block(NamedTuple):
    """A run of text between two block-level tags. Blocks with the same ancestor path have the same ``place`` hash."""

    text: str
    element: str
    place: int
    zone: int
    is_links: bool


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser = _ParserState()
    parts = _MARKUP_PATTERN.split(html)
    parser.add_text(parts[0])
    for tag, raw_attrs, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            parser.close(tag[1:].lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


def _classify_zone(tag: str, attrs: dict[str, str], parent_zone: int) -> int:
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return INVISIBLE
    if tag in _BOILERPLATE_TAGS or (tag == "header" and parent_zone == UNMARKED):
        return FURNITURE
    words = set()
    if attrs and tag not in ("html", "body", "main"):
        attr_values = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", attr_values)))
    if tag not in _INLINE_TAGS and (
        words & _BOILERPLATE_KEYWORDS
        or ("header" in words and not words & _CONTENT_KEYWORDS)
    ):
        return FURNITURE
    if tag == "article" or "articlebody" in words:
        return ARTICLE
    return MAIN if tag == "main" or attrs.get("role") == "main" else UNMARKED


class _ParserState:
    """Tracks the parsed blocks and the stack of open elements, each a ``(tag, element, path_hash, zone)`` tuple."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [("", "", 0, UNMARKED)]
        self._n_open = Counter()
        self._parts, self._link_chars, self._holder = [], 0, self._open[0]

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
            enclosing_tag = self._open[-1][1].partition(".")[0]
            if (
                enclosing_tag in _IMPLICITLY_CLOSED_TAGS
                and enclosing_tag in (tag, "p")
                and tag not in _VOID_TAGS
            ):
                self.close(enclosing_tag)
        if tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and raw_attrs.endswith("/")
        ):
            attrs = {
                name: value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
            }
            _, element, path_hash, zone = self._open[-1]
            if tag == "main" and zone == FURNITURE:
                # An ancestor of <main>, such as a form around the whole page, is a wrapper rather than boilerplate.
                zone = UNMARKED
            if tag not in _INLINE_TAGS:
                path_hash = crc32(element.encode(), path_hash + 1)
                element = ".".join([tag, *attrs.get("class", "").split()])
            self._open.append(
                (tag, element, path_hash, max(zone, _classify_zone(tag, attrs, zone)))
            )
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._n_open[tag]:
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        if text and self._open[-1][-1] != INVISIBLE:
            if not self._parts:
                self._holder = self._open[-1]
            self._parts.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._n_open["a"]:
                self._link_chars += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, *self._holder[1:], 3 * self._link_chars > 2 * len(text))
                )
            self._parts, self._link_chars = [], 0
