"""Parse a possibly malformed HTML page into a token sequence and a tree of blocks.

A token is an opening tag, a closing tag or the text of a block, hashed together with its path from
the root, so the same tag or text at a different path produces a different token.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe widget""".split()
)
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure
        footer header li menu nav ol p pre summary tfoot th thead ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Unnamed containers are distinguished by their sibling index, capped at this value.
_PLACES = 8

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_WORD_PATTERN = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Element:
    role: int
    parent: int
    tag: str
    is_furniture: bool


class Block(NamedTuple):
    element: int
    token: int
    text: str
    unlinked_chars: int


@dataclass
class Page:
    """A parsed page. ``elements`` starts with the root and lists parents before their children."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def _hash_token(path_hash: int, text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), path_hash) >> 1


@lru_cache(maxsize=4096)
def _read_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name, without digits, and whether it is hidden or boilerplate."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    word_lists = [_WORD_PATTERN.findall(name) for name in names]
    is_boilerplate = any(
        not _BOILERPLATE_WORDS.isdisjoint(words)
        and {"has", "no", "with"}.isdisjoint(words)
        for words in word_lists
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return "-".join(word_lists[0]) if word_lists else "", is_boilerplate or is_hidden


class _PageBuilder:
    def __init__(self) -> None:
        root_hash = _hash_token(0, "root")
        self.page = Page([Element(root_hash, -1, "root", False)], [], [root_hash])
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._in_link = False

    def text(self, text: str) -> None:
        self._parts.append(unescape(text))
        if self._in_link:
            self._linked_chars += len(self._parts[-1])

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            element_idx = self._open[-1]
            if text:
                token = _hash_token(self.page.elements[element_idx].role, " " + text)
                unlinked_chars = max(len(text) - self._linked_chars, 0)
                self.page.blocks.append(Block(element_idx, token, text, unlinked_chars))
                self.page.tokens.append(token)
            self._parts, self._linked_chars = [], 0

    def _pop(self) -> str:
        self._end_block()
        element = self.page.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        self._in_link = False
        self.page.tokens.append(element.role ^ 1)
        return element.tag

    def _push(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self._end_block()
        parent_idx = self._open[-1]
        if not name and tag in CONTAINERS:
            self._siblings[parent_idx, tag] += 1
            name = str(min(self._siblings[parent_idx, tag], _PLACES))
        path_hash = _hash_token(self.page.elements[parent_idx].role, f"{tag}.{name}")
        self._open.append(len(self.page.elements))
        self._open_tags[tag] += 1
        self.page.elements.append(Element(path_hash, parent_idx, tag, is_boilerplate))
        self.page.tokens.append(path_hash)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self._parts.append(" ")
            return
        if tag == "a":
            self._in_link = True
            return
        name, is_boilerplate = _read_attributes(attributes)
        is_boilerplate = is_boilerplate or tag in _BOILERPLATE_TAGS
        if tag in _BLOCK_TAGS:
            self.end("p")
            while self.page.elements[self._open[-1]].tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        if tag in _BLOCK_TAGS or is_boilerplate:
            self._push(tag, name, is_boilerplate)
            if attributes.endswith("/"):
                self._pop()

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or tag == "br":
            self._end_block()

    def finish(self) -> Page:
        while self._open:
            self._pop()
        return self.page


def _find_content_path(elements: list[Element]) -> set[int]:
    """Return the indices of the main element, the first article headline and their ancestors.

    These ancestors are not treated as boilerplate, regardless of their names. An article's own
    header remains boilerplate, except for that headline.
    """
    in_article, in_aside = set(), set()
    for idx, element in enumerate(elements):
        if element.tag == "aside" or element.parent in in_aside:
            in_aside.add(idx)
        elif element.tag == "article" or element.parent in in_article:
            in_article.add(idx)
    main_indices = [
        idx for idx, element in enumerate(elements) if element.tag == "main"
    ]
    headline_indices = sorted(idx for idx in in_article if elements[idx].tag == "h1")
    content_path = {*main_indices[:1], *headline_indices[:1]}
    for idx in list(content_path):
        while (idx := elements[idx].parent) > 0:
            if idx not in in_article or elements[idx].tag == "article":
                content_path.add(idx)
    return content_path


def _propagate_boilerplate(elements: list[Element]) -> None:
    content_path = _find_content_path(elements)
    for idx, element in enumerate(elements[1:], 1):
        is_boilerplate = element.is_furniture or elements[element.parent].is_furniture
        element.is_furniture = is_boilerplate and idx not in content_path


def parse(html: str | None) -> Page:
    builder = _PageBuilder()
    parts = _MARKUP_PATTERN.split(html or "")
    builder.text(parts[0])
    for end_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if end_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    page = builder.finish()
    _propagate_boilerplate(page.elements)
    return page
