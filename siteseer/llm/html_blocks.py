"""Segment an HTML page into leaf blocks of visible text, each with the path of its enclosing elements."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from typing import NamedTuple

from siteseer.llm.html_tokens import StartTag, tokens

BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noframes noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A cue is an element's tag name, or a dot-prefixed word from its class, id or role attribute.
CONTENT_CUES = (
    ("article",),
    ("main",),
    (".article", ".entry", ".post", ".story"),
    (".content", ".main"),
)
BOILERPLATE_CUES = {
    "menu": "nav menu .breadcrumb .breadcrumbs .menu .nav .navbar .navigation .pager .pagination .share .social .tags",
    "header": "header .header .logo .masthead .topbar",
    "footer": "footer .contentinfo .copyright .foot .footer .legal",
    "sidebar": "aside .aside .complementary .recommended .related .side .sidebar .widget",
    "notice": "dialog .alert .consent .cookie .cookies .dialog .gdpr .modal .notice .popup",
    "advert": ".ad .ads .advert .advertisement .banner .promo .sponsor .sponsored",
    "form": "button form label .login .newsletter .search .signup .subscribe",
    "comments": ".comment .comments .discussion .replies .reply .responses",
}
ALL_BOILERPLATE_CUES = frozenset(" ".join(BOILERPLATE_CUES.values()).split())
SHAPE_FEATURES = 8

_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Names like "has-sidebar" describe the page rather than the element, and generated ones like "x3ad9" can match a cue
# by accident.
_UNINFORMATIVE_NAME = re.compile(r"^(has|no|with|tag|category)[-_]|\d[A-Za-z]")
_LETTER_OR_DIGIT = re.compile(r"\w")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_KNOWN_CUES = BLOCK_TAGS.union(ALL_BOILERPLATE_CUES, *CONTENT_CUES)
# Beyond this size, only known or requested cues are added to a path, to avoid quadratic time on deeply nested pages.
_LARGE_PATH_SIZE = 256


class Block(NamedTuple):
    """A leaf text block. ``path`` holds the tags and dot-prefixed class/id/role words of all enclosing elements."""

    text: str
    path: frozenset[str]
    shape: tuple[float, ...]

    @property
    def link_share(self) -> float:
        return self.shape[0]


@dataclass
class _Element:
    tag: str
    path: frozenset[str]
    hidden: bool
    prose_chars: int = 0
    holds_title: bool = False
    # Number of open inline descendants with the same tag. Their end tags come before this element's end tag.
    namesakes: int = 0


class _BlockParser:
    """Parser that tracks open block elements on a stack, plus inline ones that are hidden or standalone boilerplate.

    An inline element preceded or followed by running text stays in that text's block, regardless of its class.
    """

    def __init__(self, wanted: Container[str]) -> None:
        self._wanted = wanted
        self._in_running_text = False
        self._ended_inline: tuple[list[str], int, int] | None = None
        self._stack = [_Element("", frozenset(), False)]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._link_depth: int | None = None
        self._last_depth = self._least_depth = 1
        self._leaves: list[tuple[str, _Element, _Element, tuple[float, ...]]] = []

    def blocks(self, html: str) -> list[Block]:
        for token in tokens(html):
            if isinstance(token, str):
                self._add_text(token)
            elif isinstance(token, StartTag):
                self._start(*token)
            else:
                self._end(token.name)
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        total_prose_chars = max(self._stack[0].prose_chars, 1)
        return [
            Block(
                text,
                leaf.path,
                (
                    *features,
                    parent.prose_chars / total_prose_chars,
                    float(parent.holds_title),
                ),
            )
            for text, leaf, parent, features in self._leaves
        ]

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        cues, hidden = {tag}, tag in INVISIBLE_TAGS
        for name, value in attributes.items():
            if name in ("class", "id", "role") and value:
                informative_names = " ".join(
                    part
                    for part in value.split()
                    if not _UNINFORMATIVE_NAME.search(part)
                )
                cues.update(
                    "." + word.lower() for word in _NAME_WORD.findall(informative_names)
                )
            hidden = (
                hidden
                or name == "hidden"
                or name == "style"
                and bool(_HIDDEN_STYLE.search(value))
            )
        can_start_block = not (self._in_running_text or self._open["pre"])
        if (
            tag in BLOCK_TAGS
            or hidden
            or can_start_block
            and not cues.isdisjoint(ALL_BOILERPLATE_CUES)
        ):
            if tag in BLOCK_TAGS and tag not in ("button", "label"):
                while self._stack[-1].tag == "p" or self._stack[
                    -1
                ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                    self._pop()
            parent = self._stack[-1]
            if not (hidden or parent.hidden):
                self._end_block()
            if len(parent.path) + len(cues) > _LARGE_PATH_SIZE:
                cues = {
                    cue for cue in cues if cue in _KNOWN_CUES or cue in self._wanted
                }
            path = parent.path if cues <= parent.path else parent.path | cues
            self._stack.append(_Element(tag, path, hidden or parent.hidden))
            self._open[tag] += 1
        elif tag == self._stack[-1].tag:
            self._stack[-1].namesakes += 1
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._stack)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if self._stack[-1].tag == tag and self._stack[-1].namesakes:
            self._stack[-1].namesakes -= 1
        elif (
            self._stack[-1].tag == tag
            or self._open[tag]
            and (tag in BLOCK_TAGS or tag in INVISIBLE_TAGS)
        ):
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._add_text(" ")

    def _add_text(self, text: str) -> None:
        if self._stack[-1].hidden:
            return
        # A separator on its own, such as the "|" between menu links, does not count as running text.
        if not self._in_running_text and _LETTER_OR_DIGIT.search(text):
            self._in_running_text = True
            if self._ended_inline:
                self._reopen_inline()
        self._texts.append(text)
        self._link_chars += len(text) if self._link_depth else 0

    def _reopen_inline(self) -> None:
        """Merge the last emitted block into the current one, since it turned out to be the start of a longer block."""
        (texts, link_chars, prose_chars), self._ended_inline = self._ended_inline, None
        self._leaves.pop()
        self._texts[:0] = texts
        self._link_chars += link_chars
        self._stack[-1].prose_chars -= prose_chars

    def _pop(self) -> str:
        if not (top := self._stack[-1]).hidden:
            buffered = (self._texts, self._link_chars)
            had_words = self._in_running_text
            prev_chars = top.prose_chars
            self._end_block()
            if had_words and top.tag not in BLOCK_TAGS:
                self._ended_inline = (*buffered, top.prose_chars - prev_chars)
        closed = self._stack.pop()
        parent = self._stack[-1]
        parent.prose_chars += closed.prose_chars
        parent.holds_title |= closed.holds_title or closed.tag == "h1"
        self._open[closed.tag] -= 1
        self._least_depth = min(self._least_depth, len(self._stack))
        if self._link_depth and self._link_depth > len(self._stack):
            self._link_depth = None
        return closed.tag

    def _end_block(self) -> None:
        if self._texts and (words := "".join(self._texts).split()):
            text, depth = " ".join(words), len(self._stack)
            link_chars = min(self._link_chars, len(text))
            self._stack[-1].prose_chars += len(text) - link_chars
            features = (
                link_chars / len(text),
                min(math.log(len(words)) / 4, 1.0),
                min(depth / 8, 1.0),
                min((self._last_depth - self._least_depth) / 3, 1.0),
                min((depth - self._least_depth) / 3, 1.0),
                float("©" in text),
            )
            self._leaves.append(
                (text, self._stack[-1], self._stack[max(depth - 2, 0)], features)
            )
            self._last_depth = self._least_depth = depth
        self._texts, self._link_chars, self._in_running_text, self._ended_inline = (
            [],
            0,
            False,
            None,
        )


def leaf_blocks(html: str, wanted: Container[str] = ()) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed.

    A block's ``shape`` holds its features: link density, length, depth, the number of elements closed and opened since
    the previous block, whether it contains a copyright sign, its parent's share of the page's non-link text, and
    whether its parent contains the title. Unclosed and unmatched tags are tolerated. Even when a path reaches the size
    limit, it keeps all content and boilerplate cues and any cues in ``wanted``.
    """
    return _BlockParser(wanted).blocks(html)
