"""Main text of web pages by minimum-cut labelling of their blocks."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.html_blocks import Block, text_blocks
from tickflow.llm.texts import map_texts

#: What speaks for content by an enclosing element's name, innermost first; negative values speak against it.
ELEMENTS = {
    "article": 6.0, "main": 5.0, "h1": 1.0, "nav": -12.0, "menu": -12.0, "footer": -12.0, "header": -3.0, "aside": -12.0,
    "form": -12.0, "button": -12.0, "dialog": -12.0, "head": -30.0, "title": -30.0, "figure": 0.5, "blockquote": 1.0,
}
#: Words in a class, id or role that mark boilerplate, and such that mark content.
BOILERPLATE = re.compile(
    r"(?:^|[\s_\"'=-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_\"'-])",
    re.IGNORECASE,
)
CONTENT = re.compile(r"(?:^|[\s_\"'=-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_\"'-])", re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


def page_wrappers(blocks: list[Block]) -> set[int]:
    """Numbers of the elements that wrap the page's main part: they hold more than half of its text and its heading,
    article or main element. Their names, such as "with-sidebar", say nothing about what is in them."""
    sizes, main = Counter(), set()
    for block in blocks:
        sizes.update({number: len(block.text) for _, _, number in block.path})
        inner = [depth for depth, (name, _, _) in enumerate(block.path) if name in ("h1", "article", "main")]
        main.update(number for _, _, number in block.path[: max(inner, default=0)])
    whole = sum(len(block.text) for block in blocks)
    return {number for number in main if 2 * sizes[number] > whole}


def evidence(block: Block, wrappers: set[int] = frozenset()) -> float:
    """How much speaks for `block` being content, by its place, its words and its links."""
    found = 0.4 if len(block.text) > 80 else -0.2
    found += 0.8 * min(len(block.text), 400) / 400 - 4.0 * block.linked / len(block.text)
    for depth, (name, attributes, number) in enumerate(block.path):
        names = " ".join(NAMED.findall(attributes)) if attributes and name not in ("html", "body") else ""
        against = -12.0 if names and BOILERPLATE.search(names) else 0.0
        if name == "header" and any(outer in ("article", "main") for outer, _, _ in block.path[:depth]):
            found += 3.0  # an article's own heading
        for weight in (ELEMENTS.get(name, 0.0), against):
            found += weight if weight > 0 or number not in wrappers else 0.0
        if names and not against and CONTENT.search(names):
            found += 3.0
    return found


def closeness(one: Block, two: Block) -> float:
    """Cost of labelling two neighbouring blocks differently: the more of their elements they share, the more, and
    less if they part into elements of different kinds."""
    shared = sum(a[2] == b[2] for a, b in zip(one.path, two.path))
    alike = all(a[:2] == b[:2] for a, b in zip(one.path[shared : shared + 1], two.path[shared : shared + 1]))
    return (1.5 if alike else 0.4) * shared / max(len(one.path), len(two.path), 1)


class Flow:
    """A network with source 0 and sink 1 for a maximum flow by shortest layers."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes + 2)]
        self.to: list[int] = []
        self.room: list[float] = []

    def connect(self, a: int, b: int, room: float, back: float = 0.0) -> None:
        for start, end, size in ((a, b, room), (b, a, back)):
            self.edges[start].append(len(self.to))
            self.to.append(end)
            self.room.append(size)

    def layers(self) -> list[int]:
        """Distance of each node from the source over edges with room left, -1 where there is no way."""
        depth, queue = [-1] * len(self.edges), [0]
        depth[0] = 0
        for node in queue:
            for edge in self.edges[node]:
                if self.room[edge] > 1e-9 and depth[self.to[edge]] < 0:
                    depth[self.to[edge]] = depth[node] + 1
                    queue.append(self.to[edge])
        return depth

    def source_side(self) -> list[bool]:
        """Which nodes stay with the source in a minimum cut."""
        while (depth := self.layers())[1] >= 0:
            untried, path, node = [list(edges) for edges in self.edges], [], 0
            while True:
                if node == 1:
                    least = min(self.room[edge] for edge in path)
                    for edge in path:
                        self.room[edge] -= least
                        self.room[edge ^ 1] += least
                    path, node = [], 0
                while untried[node]:
                    edge = untried[node][-1]
                    if self.room[edge] > 1e-9 and depth[self.to[edge]] == depth[node] + 1:
                        break
                    untried[node].pop()
                if untried[node]:
                    path.append(edge)
                    node = self.to[edge]
                elif path:
                    node = self.to[path.pop() ^ 1]
                    untried[node].pop()
                else:
                    break
        return [side >= 0 for side in depth]


def content_blocks(blocks: list[Block]) -> list[Block]:
    """Blocks on the content side of the page's minimum cut, in order.

    Evidence for content is a block's capacity from the source, evidence against it
    its capacity to the sink; neighbours are tied by their closeness, and so are the
    nearest blocks with the same parent.
    """
    flow, last, wrappers = Flow(len(blocks)), {}, page_wrappers(blocks)
    for at, block in enumerate(blocks):
        weight = evidence(block, wrappers)
        flow.connect(*((0, at + 2) if weight > 0 else (at + 2, 1)), abs(weight))
        parent = block.path[-2][2] if len(block.path) > 1 else 0
        for other in {at - 1, last.get(parent, at - 1)} - {-1}:
            tie = closeness(blocks[other], block)
            flow.connect(other + 2, at + 2, tie, tie)
        last[parent] = at
    side = flow.source_side()
    return [block for at, block in enumerate(blocks) if side[at + 2]]


def main_text(html: str) -> str:
    """Main text of one page, its blocks being parted by an empty line; empty if there is none."""
    return "\n\n".join(block.text for block in content_blocks(text_blocks(html)))


def extract_main_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """`keep`, text and n_chars: the article of each page without menus, notices, forms and comments.

    A null or empty page has an empty text. Repeated rows and null keys are treated
    like others; columns outside `keep` are dropped.
    """
    texts = map_texts(pages, keep, html, lambda: lambda found: {"text": list(map(main_text, found.to_pylist()))}, "text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
