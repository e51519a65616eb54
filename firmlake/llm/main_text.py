"""The main text of web pages, by minimum cut.

A page is a sequence of text blocks. Markup, names of surrounding elements,
link density and length say how likely each block is content or boilerplate;
these costs are its capacities to the two terminals. Blocks that follow each
other, or stand in one element, are joined by edges that cost something to
cut. The maximum flow's cut labels all blocks at once at the least total cost,
so a short paragraph keeps its neighbours' label.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from firmlake.llm.tables import text_slices

#: A tag's attributes up to its end; quotes count only where a value begins.
_ATTRIBUTES = r"""(?:[^>=]|=(?:\s*(?:"[^"]*"|'[^']*'))?+)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:svg|math)\b{_ATTRIBUTES}(?<=/)>"
    r"|<(?P<raw>script|style|title|template|noscript|svg|math|iframe|object|select|textarea|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|aria-label|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)

#: Class names that say what stands beside an element, not what it is.
_ABOUT_OTHERS = re.compile(r"(?:^|[_-])(?:has|no|not|with|without)[_-]")

#: Elements that don't interrupt a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an article isn't in, and those that it is.
OUTSIDE = frozenset("nav footer aside form menu dialog head".split())
INSIDE = frozenset("article main".split())
#: Elements that hold a block of text but don't group several.
LEAVES = frozenset("address dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: Words in a class, id or role that name the article.
WANTED = frozenset("article articlebody body-text content entry entry-content main post post-body post-content story".split())
#: Words in a class, id or role that name boilerplate.
UNWANTED = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert author-box banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus discussion footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted "
    "promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe tags toolbar widget".split()
)


#: Flow below this is rounding.
_NOTHING = 1e-9


@dataclass(slots=True)
class _Element:
    """An open element; ``group`` is the one that stands for a leaf's neighbourhood."""

    tag: str
    evidence: float
    group: _Element | None = None
    last_block: int = -1


@dataclass(slots=True)
class _Block:
    """One run of text between block-level tags."""

    element: _Element
    evidence: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    length: int = 0


def _element_evidence(tag: str, attributes: str, inherited: float) -> float:
    """How much an element speaks for content (above zero) or boilerplate, given what it stands in."""
    if tag in ("html", "body"):
        return inherited
    names: set[str] = set()
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = value.strip("\"'").lower()
        if name.lower() in ("class", "id", "role"):
            own = [word for word in value.split() if not _ABOUT_OTHERS.search(word)]
            names.update(own, *(re.split("_+", word) for word in own), *(re.split("[_-]+", word) for word in own))
        elif name.lower() == "hidden" or (name.lower() == "aria-hidden" and value == "true") or re.search(r"display\s*:\s*none", value):
            return -8.0
    if tag in OUTSIDE or names & UNWANTED or (tag == "header" and inherited <= 0):
        return -8.0
    if (tag in INSIDE or names & WANTED) and inherited > -8.0:
        return 4.0
    return inherited


def _blocks(page: str) -> list[_Block]:
    """The page's text blocks in order, with the evidence of the elements around them."""
    root = _Element("", 0.0)
    stack, blocks = [root], []
    links, at = 0, 0
    block = _Block(root, 0.0)

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            block.length += len(text)
            block.linked += len(text) if links else 0

    def finish() -> _Block:
        if any(not p.isspace() for p in block.parts):
            blocks.append(block)
        return _Block(stack[-1], stack[-1].evidence)

    for found in _MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if found["end"] else 1
        elif tag == "br":
            add(" ")
        elif tag not in INLINE:
            if found["end"]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in EMPTY:
                if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1].tag == tag:
                    stack.pop()
                element = _Element(tag, _element_evidence(tag, found["attributes"], stack[-1].evidence))
                element.group = stack[-1].group or stack[-1] if tag in LEAVES else None
                stack.append(element)
            links = 0
            block = finish()
        elif found["attributes"] and not found["end"] and _element_evidence(tag, found["attributes"], 0.0) < 0:
            block.evidence = min(block.evidence, -2.0)
    add(page[at:])
    finish()
    return blocks


def _scores(blocks: list[_Block], texts: list[str]) -> list[float]:
    """Evidence for content of each block, as log odds."""
    scores = []
    for block, text in zip(blocks, texts):
        score = block.evidence + 0.5 + min(len(text) / 80.0, 2.5)
        if block.linked > 0.5 * block.length:
            score -= 3.0
        if text[-1:] in ".!?:;…\"”":
            score += 0.5
        scores.append(score)
    return scores


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source after the maximum flow.

    A positive score is a node's capacity from the source, a negative one to
    the sink. Each phase measures how far nodes are from any demand that is
    left, then lets all supply flow down along shortest ways (Dinic's method).
    What the remaining supply can reach is content.
    """
    left = list(scores)
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in scores]
    for a, b, capacity in edges:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        distance = _distances([k for k, s in enumerate(left) if s < -_NOTHING], to, room, out)
        supplied = [k for k, s in enumerate(left) if s > _NOTHING and distance[k] >= 0]
        if not supplied:
            break
        tried = [0] * len(out)
        for start in supplied:
            _flow_down(start, left, distance, tried, to, room, out)
    reached = {k for k, s in enumerate(left) if s > _NOTHING}
    queue = list(reached)
    while queue:
        for edge in out[queue.pop()]:
            if room[edge] > _NOTHING and to[edge] not in reached:
                reached.add(to[edge])
                queue.append(to[edge])
    return [k in reached for k in range(len(scores))]


def _distances(ends: list[int], to: list[int], room: list[float], out: list[list[int]]) -> list[int]:
    """Each node's fewest open edges to any of ``ends``, or -1."""
    distance = [-1] * len(out)
    for k in ends:
        distance[k] = 0
    queue = deque(ends)
    while queue:
        node = queue.popleft()
        for edge in out[node]:
            if distance[to[edge]] < 0 and room[edge ^ 1] > _NOTHING:
                distance[to[edge]] = distance[node] + 1
                queue.append(to[edge])
    return distance


def _flow_down(start: int, left: list[float], distance: list[int], tried: list[int], to: list[int], room: list[float], out: list[list[int]]) -> None:
    """Send a node's supply to demands, each edge one step nearer; ``tried`` counts each node's useless edges."""
    path: list[int] = []
    node = start
    while left[start] > _NOTHING:
        if distance[node] == 0 and left[node] < -_NOTHING:
            flow = min([left[start], -left[node], *(room[edge] for edge in path)])
            left[start] -= flow
            left[node] += flow
            for edge in path:
                room[edge] -= flow
                room[edge ^ 1] += flow
            closed = next((k for k, edge in enumerate(path) if room[edge] <= _NOTHING), len(path))
            if closed < len(path):
                node = to[path[closed] ^ 1]
                del path[closed:]
            continue
        edges = out[node]
        while tried[node] < len(edges):
            edge = edges[tried[node]]
            if room[edge] > _NOTHING and distance[node] > 0 and distance[to[edge]] == distance[node] - 1:
                path.append(edge)
                node = to[edge]
                break
            tried[node] += 1
        else:
            if not path:
                return
            node = to[path.pop() ^ 1]
            tried[node] += 1


def extract(page: str) -> str:
    """The article of one page: its blocks in order, joined by spaces."""
    blocks = _blocks(page)
    texts = [" ".join(html.unescape("".join(b.parts)).split()) for b in blocks]
    edges = []
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, 0.25))
        group = block.element.group or block.element
        if group.last_block >= 0:
            edges.append((group.last_block, k, 1.0))
        group.last_block = k
    kept = minimum_cut(_scores(blocks, texts), edges)
    return " ".join(text for text, keep in zip(texts, kept) if keep and text)


def main_text(pages: DataFrame) -> DataFrame:
    """Each page's main text and its length.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments go; character references are decoded
    and white space is one space. Returns ``page_id``, ``url``, ``text`` and
    ``n_chars`` (code points) for every input row; a null or empty page, or
    one without an article, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [extract(page or "") for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    chosen = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return chosen.mapInArrow(run, "page_id long, url string, text string, n_chars long")
