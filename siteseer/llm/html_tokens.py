"""Tokenize HTML into tags and text in linear time, without raising on malformed input.

The standard library's parser raises on some declarations and character references, and takes quadratic time on
unclosed tags and comments. In a crawl, a single such page would fail or stall the whole job.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Once its prefix matches, each alternative succeeds (consuming the rest of the page if needed), so nothing is rescanned.
_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)? )*+) >?   # tag
           | !-- (?: -?> | .*?--!?> | .*+ )                                                 # comment
           | [!?/] [^>]*+ >?                                                                # declaration
         )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++|/\Z)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_END_OF_RAW_TEXT = {
    name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE | re.ASCII)
    for name in (
        "iframe",
        "noembed",
        "noframes",
        "script",
        "style",
        "textarea",
        "title",
    )
}
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


class StartTag(NamedTuple):
    """A start tag with lowercased names. Valueless attributes are empty strings; duplicates keep the first value."""

    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    name: str


def decode_references(text: str) -> str:
    """Decode character references. Numeric references outside the Unicode range, however long, become U+FFFD."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def tokens(page: str) -> Iterator[str | StartTag | EndTag]:
    """Yield the decoded text and the tags of a page. A self-closing tag yields both a start tag and an end tag.

    Comments, declarations and the content of raw text elements such as scripts and styles are skipped. As in a browser,
    an unclosed one consumes the rest of the page, and a ``<`` that does not start markup is treated as text.
    """
    position = 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            yield decode_references(page[position : markup.start()])
        position = markup.end()
        closing_slash, name, raw_attributes = markup.groups()
        if closing_slash:
            yield EndTag(name.lower())
        elif name:
            yield (
                tag := StartTag(
                    name.lower(),
                    _parse_attributes(raw_attributes) if raw_attributes else {},
                )
            )
            if "/" in tag.attributes:
                yield EndTag(tag.name)
            elif tag.name in _END_OF_RAW_TEXT:
                end_match = _END_OF_RAW_TEXT[tag.name].search(page, position)
                position = end_match.start() if end_match else len(page)
    if position < len(page):
        yield decode_references(page[position:])


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
