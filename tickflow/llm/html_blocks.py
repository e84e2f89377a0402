"""Cutting raw HTML into its text blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Comments, declarations, elements whose content is no text, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|template|noscript|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that stay within their line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    """A run of text between two block borders."""

    text: str
    #: Its open elements, outermost first: (name, attributes, number of the element in the page).
    path: tuple[tuple[str, str, int], ...]
    #: Characters of `text` inside links.
    linked: int


def _spaced(parts: list[str]) -> str:
    """The text that `parts` of a page spell, with single spaces."""
    return " ".join(unescape("".join(parts)).split())


def text_blocks(html: str) -> list[Block]:
    """Non-empty text blocks of a page in order; references are decoded and white space is made single.

    Unclosed and wrongly nested tags are allowed. A paragraph ends where the next one
    or an outer element's end begins.
    """
    blocks: list[Block] = []
    path: list[tuple[str, str, int]] = []
    texts: list[str] = []
    links: list[str] = []
    in_link = number = done = 0

    def finish() -> None:
        if texts:
            text = _spaced(texts)
            if text:
                blocks.append(Block(text, tuple(path), len(_spaced(links)) if links else 0))
            texts.clear()
            links.clear()

    for tag in MARKUP.finditer(html):
        if tag.start() > done:
            texts.append(html[done : tag.start()])
            if in_link:
                links.append(texts[-1])
        done = tag.end()
        name = (tag[3] or "").lower()
        if name in INLINE:
            if name == "br":
                texts.append(" ")
            elif name == "a":
                in_link = not tag[2]
        elif name:
            finish()
            if tag[2]:
                names = [open_name for open_name, _, _ in path]
                if name in names:
                    del path[len(names) - 1 - names[::-1].index(name) :]
            elif name not in EMPTY:
                if name in ("p", "li") and path and path[-1][0] in ("p", name):
                    path.pop()
                number += 1
                path.append((name, tag[4], number))
    if done < len(html):
        texts.append(html[done:])
    finish()
    return blocks
