"""A lenient HTML parser that reduces a page to a tree of layout nodes and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Matches comments, elements whose content is not page text, tags with their attributes, and declarations.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Layout containers, block-level elements, and void elements (which have no content).
_LAYOUT_TAGS = set(
    "body main article section div center header footer nav aside menu form fieldset dialog td".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | set(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd pre blockquote address figure figcaption details summary"
    " table caption tr th hr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and ARIA roles that mark boilerplate explicitly, and class or id tokens that suggest it.
_BOILERPLATE_TAGS_AND_ROLES = set(
    "nav aside footer menu dialog button select svg template navigation banner contentinfo complementary search"
    " alert alertdialog".split()
)
_BOILERPLATE_HINTS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share"
    " sidebar social sponsor sponsored subscribe toolbar".split()
)


class Role(Enum):
    """The role of an element, inferred from its tag and attributes."""

    PLAIN = auto()
    CONTENT = auto()
    HEADER = auto()
    HINTED = auto()
    FURNITURE = auto()


@dataclass(slots=True, eq=False)
class Branch:
    """A tree node for a layout element or a block with a class. ``style`` lists its children's signatures in order."""

    parent: "Branch | None" = None
    place: int = 0
    role: Role = Role.PLAIN
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """The text between two block boundaries, with the approximate number of characters inside links."""

    branch: Branch
    text: str
    link_chars: int
    headline: bool


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, Role]:
    """Return an element's signature (its tag plus its class and id tokens) and its role."""
    attrs = {
        name.lower(): a or b or c
        for name, a, b, c in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    tokens = [
        token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)
    ]
    tag_and_role = {tag, attrs.get("role", "").lower()}
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    if is_hidden or tag_and_role & _BOILERPLATE_TAGS_AND_ROLES:
        role = Role.FURNITURE
    elif tag == "form" or _BOILERPLATE_HINTS.intersection(tokens):
        role = Role.HINTED
    elif tag == "header" or "header" in tokens:
        role = Role.HEADER
    else:
        role = Role.CONTENT if tag_and_role & {"main", "article"} else Role.PLAIN
    return (
        (tag, Role.PLAIN)
        if tag in ("html", "body")
        else (" ".join([tag, *tokens]), role)
    )


class Page:
    """A parsed page with ``branches`` (parents first) and ``blocks`` (in document order). Tolerates malformed HTML."""

    def __init__(self, html: str):
        self.branches, self.blocks = [Branch()], []
        # Stacks of open elements: (tag, branch) for block elements, (tag, text suppressed, depth) for inline ones.
        self._open: list[tuple[str, Branch]] = [("", self.branches[0])]
        self._inline: list[tuple[str, bool, int]] = []
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

        tokens = _MARKUP_PATTERN.split(html)
        self._add_text(tokens[0])
        for closing, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(2, 6)), strict=True
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._finish_block()

    def _add_text(self, text: str) -> None:
        if not self._muted():
            self._parts.append(unescape(text))
            self._link_chars += len(text) if self._open_tags["a"] else 0

    def _muted(self) -> bool:
        return bool(self._inline) and self._inline[-1][1]

    def _finish_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                tag, branch = self._open[-1]
                self.blocks.append(
                    Block(branch, text, min(self._link_chars, len(text)), tag == "h1")
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
        if tag in _VOID_TAGS:
            self._add_text(" " if tag == "br" else "")
            return
        signature, role = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            branch = self._open[-1][1]
            if tag in _LAYOUT_TAGS or signature != tag or role is not Role.PLAIN:
                branch.style.append(signature)
                self.branches.append(branch := Branch(branch, len(branch.style), role))
            self._open.append((tag, branch))
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            is_likely_boilerplate = role is Role.HINTED and not (
                self._open_tags["pre"] or self._open_tags["code"]
            )
            self._inline.append(
                (
                    tag,
                    self._muted() or is_likely_boilerplate or role is Role.FURNITURE,
                    len(self._open),
                )
            )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
        stack = self._open if tag in _BLOCK_TAGS else self._inline
        if open_count := self._open_tags[tag]:
            while self._open_tags[tag] == open_count:
                self._open_tags[stack.pop()[0]] -= 1
            while self._inline and self._inline[-1][2] > len(self._open):
                self._open_tags[self._inline.pop()[0]] -= 1
