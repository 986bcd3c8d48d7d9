"""The main text of web pages, told from what surrounds it by a minimum cut.

A page becomes a graph of its text blocks and the elements around them. What
speaks for content ties a node to the source, what speaks against it to the
sink; an element is tied to what it holds, and a block to the next one. The
cheapest cut between source and sink leaves the content on the source's side:
a short paragraph stays with the article around it, and a long notice goes
with the box that it stands in.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose text is never shown as text of the page.
HIDDEN = "script|style|title|noscript|template|textarea|iframe|object|svg|math|select|button"
# Elements that stand within a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the first kind ends where one of the second kind starts.
CLOSED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "head": frozenset(["body"]),
}

# For (above zero) or against an element's being content, by its name ...
ELEMENTS = {"article": 60, "main": 12, "nav": -60, "footer": -60, "aside": -60, "form": -60, "dialog": -60, "menu": -60, "header": -12}
# ... and by a word of its class, id or role.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer form legal login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
CONTENT_WORD, OTHER_WORD = 6, -60
# A block speaks for content by its length, up to a limit, and against it by links.
CHARACTERS, MOST, LINKED = 20, 12, -8
# What it costs to part a node from the element around it: much within elements
# that say what they are, little elsewhere. And a block from the next one.
FIRM, LOOSE, NEXT = 24, 3, 2

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDING = re.compile(r"""\shidden(?=[\s=/]|\Z)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """The nodes of a page: elements and text blocks. ``votes`` is what speaks
    for each one's being content; ``ties`` are pairs of nodes that belong
    together, with the cost of parting them."""

    votes: list[int] = field(default_factory=lambda: [0])
    firm: list[bool] = field(default_factory=lambda: [False])
    ties: list[tuple[int, int, int]] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def node(self, holder: int, votes: int, told: bool = False) -> int:
        """Add a node within ``holder`` (0: the page itself). ``told``: it says
        what it is."""
        number = len(self.votes)
        self.votes.append(votes)
        self.firm.append(told or self.firm[holder])
        if holder:
            self.ties.append((number, holder, FIRM if self.firm[holder] else LOOSE))
        return number


def votes_of(name: str, more: str) -> int:
    """What an element's name and attributes say about its being content."""
    votes = ELEMENTS.get(name, 0)
    if more:
        words = {w.lower() for found in _NAMED.findall(more) for w in _WORD.findall("".join(found))}
        if words & OTHER_WORDS or _HIDING.search(more):
            votes += OTHER_WORD
        elif words & CONTENT_WORDS:
            votes += CONTENT_WORD
    return votes


def parse(text: str) -> Page:
    """The elements and text blocks of a page, as far as it goes. Elements
    that end early, late or never are closed like a browser does, about."""
    page, open_, inline = Page(), [("", 0)], []
    parts, linked, at = [], 0, 0

    def end_block() -> None:
        nonlocal parts, linked
        block = " ".join(html.unescape("".join(parts)).split())
        if block:
            size = len(block)
            votes = LINKED if 2 * linked > size else min(MOST, -(-size // CHARACTERS))
            page.blocks.append((page.node(open_[-1][1], votes), block))
        parts, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(piece)
            linked += len(piece.strip()) if "a" in inline else 0

    # The added sign ends a tag that the end of the page cuts off.
    for token in _TOKEN.finditer(text + ">"):
        add(text[at : token.start()])
        at = token.end()
        name = token["name"]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                inline = [] if token["end"] else ["a"]
        elif name == "br":
            parts.append(" ")
        elif token["end"]:
            end_block()
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), None)
            if depth:
                del open_[depth:]
        else:
            end_block()
            while name in CLOSED_BY.get(open_[-1][0], ()):
                open_.pop()
            if name not in VOID:
                votes = votes_of(name, token["more"])
                open_.append((name, 0 if name in ("html", "body") else page.node(open_[-1][1], votes, votes != 0)))
            inline = []
    # A tag cut off within quotes is still there, but no text.
    add(re.split("<[a-zA-Z/!?]", text[at:], maxsplit=1)[0])
    end_block()
    return page


def source_side(votes: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    ``votes`` above zero tie a node to the source, those below to the sink;
    ``ties`` are (node, node, cost of parting them). Flow is sent along
    shortest ways until none is left; what the source then still reaches is
    its side.
    """
    n = len(votes)
    source, sink = n, n + 1
    ends: list[int] = []
    room: list[int] = []
    edges: list[list[int]] = [[] for _ in range(n + 2)]

    def tie(a: int, b: int, there: int, back: int) -> None:
        edges[a].append(len(ends))
        edges[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((there, back))

    for i, v in enumerate(votes):
        if v > 0:
            tie(source, i, v, 0)
        elif v < 0:
            tie(i, sink, -v, 0)
    for a, b, cost in ties:
        tie(a, b, cost, cost)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        line = [source]
        for a in line:
            for e in edges[a]:
                if room[e] and level[ends[e]] < 0:
                    level[ends[e]] = level[a] + 1
                    line.append(ends[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        way: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in way)
                for e in way:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(way) if not room[e])
                a = ends[way[full] ^ 1]
                del way[full:]
                continue
            while tried[a] < len(edges[a]):
                e = edges[a][tried[a]]
                if room[e] and level[ends[e]] == level[a] + 1:
                    break
                tried[a] += 1
            if tried[a] < len(edges[a]):
                way.append(e)
                a = ends[e]
            elif way:
                a = ends[way.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(text: str | None) -> str:
    """The content blocks of a page in order, joined by spaces."""
    page = parse(text or "")
    if not page.blocks:
        return ""
    neighbours = [(a, b, NEXT) for (a, _), (b, _) in zip(page.blocks, page.blocks[1:])]
    content = source_side(page.votes, page.ties + neighbours)
    return " ".join(block for node, block in page.blocks if content[node])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, with page_id, url and its length n_chars.

    ``pages`` has page_id, url and html; other columns don't matter. Nothing
    is left of pages that are null or empty, have no text or only menus and
    the like. Pages don't depend on each other, so there is nothing to shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch["html"].to_pylist()]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
