"""Generate training examples for the block classifier without manually labelled pages.

Pages whose markup identifies the main content provide weak labels. A crawl may contain only a few layouts, though, so
sampled texts are also rendered into random synthetic layouts, with and without semantic tags and class names. This
forces the network to rely on structure and context when the markup has no cues.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from siteseer.llm.html_blocks import (
    ALL_BOILERPLATE_CUES,
    CONTENT_CUES,
    BOILERPLATE_CUES,
    Block,
    leaf_blocks,
)

Example = tuple[list[Block], list[bool]]

_HEADER_CUES = frozenset({"header", ".header"})
_BODY_ELEMENTS = (
    "div",
    "h2",
    "h3",
    "pre",
    "blockquote",
    "blockquote p",
    "ul li",
    "ol li",
    "section p",
    "table tr td",
)


def infer_labels_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Label non-boilerplate blocks under the strongest content cue as content. Return None if no block qualifies."""

    def is_boilerplate(block: Block) -> bool:
        cues = block.path & ALL_BOILERPLATE_CUES
        is_title = "h1" in block.path and cues <= _HEADER_CUES
        return (
            bool(cues) and not is_title or "li" in block.path and block.link_share > 0.9
        )

    for cues in CONTENT_CUES:
        labels = [
            not block.path.isdisjoint(cues) and not is_boilerplate(block)
            for block in blocks
        ]
        if any(labels):
            return labels
    return None


class SyntheticPageGenerator:
    """Render the given paragraphs into random page layouts, labelling each block as content or boilerplate."""

    def __init__(self, paragraphs: Sequence[str], seed: int) -> None:
        self._paragraphs = paragraphs or ["word " * 40]
        self._random = Random(seed)
        self._labels: list[bool] = []
        self._named = 1.0

    def example(self) -> Example:
        rng = self._random
        self._labels, self._named = [], rng.choice([0.0, 0.6, 1.0, 1.0])
        header = [
            self._furniture(kind)
            for kind in rng.sample(["header", "menu", "notice", "advert"], self._few(4))
        ]
        body = [
            self._furniture(kind)
            for kind in rng.sample(["sidebar", "form", "advert"], self._few(1))
        ]
        body.append(self._article())
        body += [
            self._furniture(kind)
            for kind in rng.sample(list(BOILERPLATE_CUES), self._few(3))
        ]
        footer = [self._furniture("footer") for _ in range(min(self._few(3), 1))]
        wrapper = rng.choice(
            ["", "", "", "div", "main", ".content", ".main", "table tr td"]
        )
        page = "".join([*header, self._wrap(wrapper, "".join(body)), *footer])
        return (
            leaf_blocks(self._wrap(rng.choice(["", "", "div", "div div"]), page)),
            self._labels,
        )

    def _article(self) -> str:
        rng, parts = self._random, []
        cue = self._cue(["article", *(cue for cues in CONTENT_CUES for cue in cues)])
        if rng.random() < 0.85:
            has_header = cue != "div" and rng.random() < 0.3
            parts.append(
                self._wrap(
                    rng.choice(sorted(_HEADER_CUES)) * has_header,
                    self._leaf("h1", 10, article=True),
                )
            )
        default_tag = rng.choice(["p", "p", "p", "div"])
        for _ in range(rng.choice([1, 2, 4, 6, 9, 14])):
            elements = default_tag if rng.random() < 0.8 else rng.choice(_BODY_ELEMENTS)
            parts.append(
                self._leaf(
                    elements, 200, article=True, linked=rng.choice([0] * 8 + [0.1, 0.4])
                )
            )
            if rng.random() < 0.15:
                parts.append(
                    self._furniture(rng.choice(list(BOILERPLATE_CUES)), inside=True)
                )
        return self._wrap(
            cue,
            self._wrap(
                rng.choice(["", "", "", "div", "section", ".content"]), "".join(parts)
            ),
        )

    def _furniture(self, kind: str, inside: bool = False) -> str:
        rng = self._random
        cues = BOILERPLATE_CUES[kind].split()
        cue = rng.choice(cues) if inside else self._cue(cues)
        parts = []
        if kind in ("sidebar", "comments", "form", "header") and rng.random() < 0.5:
            parts.append(self._leaf(rng.choice(["h2", "h3", "h4", "div"]), 4))
        if kind == "comments":
            item_tag, has_author = (
                rng.choice(["div", "article", "ul li", "section", ""]),
                rng.random() < 0.6,
            )
            for _ in range(1 + self._few(3)):
                parts.append(
                    self._wrap(
                        item_tag,
                        (self._leaf("div", 2) if has_author else "")
                        + self._leaf("p", 200),
                    )
                )
        elif (
            kind == "menu"
            or kind in ("header", "footer", "sidebar")
            and rng.random() < 0.5
        ):
            list_tag, item_tag = rng.choice(
                [("ul", "li"), ("ul", "li"), ("", "div"), ("", "p")]
            )
            parts.append(
                self._wrap(
                    list_tag,
                    "".join(
                        self._leaf(item_tag, 4, linked=1)
                        for _ in range(1 + self._few(5))
                    ),
                )
            )
        else:
            element = rng.choice(["p", "div"] if parts else ["", "", "p", "div"])
            copyright_prefix = "© " * (kind == "footer" and rng.random() < 0.6)
            parts.append(
                self._leaf(
                    element,
                    rng.choice([12, 200]) if cue != "div" else 16,
                    opening=copyright_prefix,
                )
            )
        return self._wrap(cue, "".join(parts))

    def _leaf(
        self,
        elements: str,
        max_words: int,
        article: bool = False,
        linked: float = 0,
        opening: str = "",
    ) -> str:
        self._labels.append(article)
        words = escape(self._random.choice(self._paragraphs)).split()[
            : self._random.randint(1, max_words)
        ]
        link_end = int(linked * len(words))
        return self._wrap(
            elements,
            f'{opening}<a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}',
        )

    def _cue(self, cues: Sequence[str]) -> str:
        return (
            self._random.choice(cues) if self._random.random() < self._named else "div"
        )

    def _few(self, max_count: int) -> int:
        return self._random.randint(0, max_count)

    @staticmethod
    def _wrap(elements: str, html: str) -> str:
        """Wrap ``html`` in ``elements``, listed outermost first. A dot-prefixed name is a ``div`` with that class."""
        for name in reversed(elements.split()):
            html = (
                f'<div class="{name[1:]}">{html}</div>'
                if name[0] == "."
                else f"<{name}>{html}</{name}>"
            )
        return html
