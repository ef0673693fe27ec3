"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text at its block-level tags.  A classifier scores each block as content
or boilerplate from where it stands and what it looks like.  The scores become capacities between the
block and the two terminals of a flow network, and blocks that follow each other or share a parent
are joined by edges, stronger the closer they are in the document tree.  The minimum cut is the
labelling with the least total cost: an unclear block goes with its neighbours.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
SKIPPED = frozenset("script style noscript template textarea title svg math iframe object select button".split())
RAW = frozenset("script style textarea title".split())
FRAMES = frozenset("nav footer aside header form menu dialog head".split())
MAIN = frozenset("article main".split())
# An opening tag ends an open element of these kinds, up to the nearest of the second kinds.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
HOLDERS = frozenset("td th li dd table body html article section main div blockquote".split())

# Names in class, id and role of parts around an article.
CHROME = frozenset(
    "nav navbar navigation menu sidebar footer masthead breadcrumb breadcrumbs toolbar header banner pagination related "
    "recommended share sharing social subscribe newsletter signup login search widget toc tags copyright legal".split()
)
COMMENTS = frozenset("comment comments commentlist replies reply respond disqus".split())
# Names of parts which are never the article's own, wherever they stand.
INSERT = COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice alert popup modal overlay disclaimer".split()
)
# Words that a part's name may have beside it: "site-footer" is a footer, but "has-sidebar" and "category-legal" name no part.
BESIDE = frozenset(
    "site page main global top bottom primary secondary mobile inner wrap wrapper container box bar block area section body list "
    "item items link links button buttons form posts articles slot unit".split()
)
# With these words only the names of parts attached to an article count: "post-tags", but not "post-header" or "post-legal".
OWNERS = frozenset("article post entry".split())
ATTACHED = COMMENTS | frozenset("ad ads footer nav navigation pagination related share sharing social tags".split())


class Block(NamedTuple):
    text: str
    path: tuple[int, ...]
    zone: str
    tag: str
    linked: float


class Element(NamedTuple):
    tag: str
    number: int
    zone: str


def _parts(attributes: str) -> frozenset[str]:
    """The part names among an element's class, id and role; each counts only if it makes up a whole name."""
    parts: set[str] = set()
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().replace("side-bar", "sidebar").split():
            words = {word for word in re.split("[_-]+", name) if word}
            named = words & (CHROME | INSERT)
            if words - named <= BESIDE or (words - named <= BESIDE | OWNERS and named <= ATTACHED):
                parts |= named
    return frozenset(parts)


def _zone(tag: str, attributes: str, outer: str) -> str:
    """Where the inside of an element stands: plain, main, frame (menus, footers) or insert (adverts, comments)."""
    if outer == "insert" or tag in SKIPPED:
        return "insert"
    parts = _parts(attributes) if attributes and tag not in ("html", "body") else frozenset()
    if tag in MAIN:
        return "insert" if parts & COMMENTS else "main"
    if parts & INSERT:
        return "insert"
    if parts and not (outer == "main" and tag == "header"):
        return "frame"
    if tag in FRAMES and not (outer == "main" and tag == "header"):
        return "frame"
    return outer


def text_blocks(html: str) -> list[Block]:
    """The page's text, cut at block-level tags; unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    stack = [Element("", 0, "plain")]
    pieces: list[str] = []
    linked = made = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            path = [element for element in stack if element.tag not in INLINE]
            blocks.append(Block(text, tuple(e.number for e in path), stack[-1].zone, path[-1].tag, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not any(element.tag in SKIPPED for element in stack[-3:]):
            pieces.append(text)
            if any(element.tag == "a" for element in stack[-4:]):
                linked += len(text)

    while found := TAG.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            pieces.append(" ")
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth and not (tag in INLINE | {"p"} and any(e.tag in HOLDERS for e in stack[depth + 1 :])):
                del stack[depth:]
            continue
        if tag in VOID or found[3].endswith("/") and tag in ("svg", "math"):
            continue
        ended, within = ENDS.get(tag, ({"p"}, HOLDERS) if tag not in INLINE else (set(), set()))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in ended:
                del stack[depth:]
                break
            if stack[depth].tag in within:
                break
        made += 1
        stack.append(Element(tag, made, _zone(tag, found[3], stack[-1].zone)))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            stack.pop()
    rest = html[at:]
    add(rest[: rest.index("<")] if re.search(r"<[/!a-zA-Z][^>]*\Z", rest) else rest)
    close_block()
    return blocks


def content_score(block: Block) -> float:
    """Evidence that a block is content, in units of cost; negative for boilerplate."""
    score = {"main": 4.0, "plain": 0.0, "frame": -7.0, "insert": -12.0}[block.zone]
    score += {"p": 1.0, "pre": 1.0, "blockquote": 1.0, "h1": 1.0, "h2": 0.5, "h3": 0.5}.get(block.tag, -0.3)
    score += min(len(block.text), 400) / 200 - 0.7
    return score - 4.0 * block.linked


def proximity(one: Block, other: Block) -> float:
    """Cost of telling two blocks apart, from the steps between them in the document tree."""
    shared = sum(1 for a, b in zip(one.path, other.path, strict=False) if a == b)
    return 2.0 / (1 + len(one.path) + len(other.path) - 2 * shared)


def minimum_cut(scores: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the content side of the minimum cut.

    Positive scores are capacities from the source, negative ones to the sink.  Each source node's
    flow is pushed along shortest augmenting paths until none is left.  What it still reaches then
    is cut off from the sink for good, so later searches pass it by.
    """
    room: dict[int, dict[int, float]] = defaultdict(dict)
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    supply, demand = [max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores]
    content = [False] * len(scores)
    for start in range(len(scores)):
        while supply[start] > 1e-9 and not content[start]:
            came: dict[int, int] = {start: start}
            queue, end = deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                if demand[node] > 1e-9:
                    end = node
                    break
                for near, capacity in room[node].items():
                    if capacity > 1e-9 and near not in came and not content[near]:
                        came[near] = node
                        queue.append(near)
            if end < 0:
                for node in came:
                    content[node] = True
                break
            flow, node = min(supply[start], demand[end]), end
            while node != start:
                flow, node = min(flow, room[came[node]][node]), came[node]
            supply[start] -= flow
            demand[end] -= flow
            node = end
            while node != start:
                room[came[node]][node] -= flow
                room[node][came[node]] += flow
                node = came[node]
    return content


def main_text(html: str) -> str:
    """The article's blocks in page order, one to a line; empty if the page has none."""
    blocks = text_blocks(html)
    edges = [(k, k + 1, proximity(a, b)) for k, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False))]
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        parent = block.path[-2] if len(block.path) > 1 else 0
        if last.get(parent, k - 1) != k - 1:
            edges.append((last[parent], k, proximity(blocks[last[parent]], block)))
        last[parent] = k
    content = minimum_cut([content_score(block) for block in blocks], edges)
    return "\n".join(block.text for block, kept in zip(blocks, content, strict=True) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    The text is that of the article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and reader comments.  Character references are decoded and white space inside a
    block becomes one blank.  A null page, or one without an article, has an empty text.  Other
    columns are ignored, and equal rows are kept.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint"
    )
