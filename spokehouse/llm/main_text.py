"""The main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks.  A small classifier says what it costs to
call a block content or boilerplate, from the elements around it, its length and
how much of it is links.  None of these decides alone: pages often name elements
misleadingly.  The costs are the capacities towards source and sink; neighbouring
blocks, and blocks in the same element, are tied by smoothness edges.  The
minimum cut is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.workers import batch, map_batches

# Elements that end a block of text.
_BLOCK = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text of the page.
_UNSEEN = set("applet audio button canvas datalist head iframe math noscript object option script select style svg "
              "template textarea title video".split())
# Elements that an opening tag of the same kind closes.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = set("article aside body div footer form header main nav ol section table ul".split())

_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
                         "search toolbar".split())
# "has-sidebar" and the like describe what is beside an element, not the element
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|(?<!^has)(?<!^with)(?<!^no)[_-])(?:ads?|adverts?|advertisements?|adsense|sponsor(?:ed)?|promo(?:tion)?s?|banner|cookies?|consent|gdpr|"
    r"notices?|alerts?|notifications?|side-?bar|aside|menu|nav|navbar|navigation|breadcrumbs?|foot(?:er)?|masthead|"
    r"top-?bar|toolbar|comments?|disqus|repl(?:y|ies)|respond|discussion|shar(?:e|ing)|social|related|recommend(?:ed|ations)?|"
    r"newsletter|subscri(?:be|ption)|sign-?up|log-?in|search|popup|modal|overlay|widget|pagination|pager|tags?|"
    r"copyright|disclaimer|site-?header|page-?header|skip(?:-link)?)(?:$|[_-])", re.IGNORECASE)
_CONTENT_NAMES = re.compile(r"(?:^|[_-])(?:article|article-?body|post|entry|story|content|main|text|body)(?:$|[_-])",
                            re.IGNORECASE)
# Ids of headings and sections are anchors, often made from their title; inside an article only these say more.
_ANCHORS = set("h1 h2 h3 h4 h5 h6 section".split())
_COMMENT_NAMES = re.compile(r"(?:^|[_-])(?:comments?|disqus|respond|replies)(?:$|[_-])", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The costs of going against elements that name their purpose; a long paragraph weighs 6.
_MARKED_CONTENT, _MARKED_BOILERPLATE = 3.0, 7.0
_NEIGHBOURS, _SAME_ELEMENT = 0.6, 0.4

_TEXTS = "page_id bigint, url string, text string"
_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])


@dataclass
class Block:
    """A block of text and what the classifier knows about it."""

    text: str
    linked: int  # characters inside links
    element: int  # number of the closest enclosing element that groups blocks
    tag: str
    boilerplate: bool
    content: bool


def _purpose(names: str) -> tuple[bool, bool]:
    """(boilerplate, content) by an element's class and id; names that contradict each other say nothing."""
    boilerplate = content = False
    for name in names.split():
        if _BOILERPLATE_NAMES.search(name):
            boilerplate = True
        elif _CONTENT_NAMES.search(name):
            content = True
    return boilerplate and not content, content and not boilerplate


class _Blocks(HTMLParser):
    """Splits a page into blocks, with the elements that are open around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # (tag, element number, boilerplate, content, unseen)
        self.open: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
        self.count, self.links = 0, 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag = next((t for t, *_ in reversed(self.open) if t in _BLOCK), "")
            _, element, boilerplate, content, _ = self.open[-1]
            self.blocks.append(Block(text, self.linked, element, tag, boilerplate, content))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in _EMPTY:
            return
        if tag in _CLOSES:
            self._close(_CLOSES[tag])
        _, element, boilerplate, content, unseen = self.open[-1]
        if tag in _SCOPES:
            self.count += 1
            element = self.count
        if attrs or tag in _BLOCK:
            values = {k: v or "" for k, v in attrs}
            role = values.get("role", "").lower()
            unseen = unseen or "hidden" in values or bool(_HIDDEN.search(values.get("style", "")))
            name = values.get("id", "")
            if tag in _ANCHORS and content and not _COMMENT_NAMES.search(name):
                name = ""
            named_boilerplate, named_content = (False, False) if tag in ("body", "html") \
                else _purpose(f"{values.get('class', '')} {name}")
            if tag == "main" or role == "main":  # never lies inside boilerplate
                boilerplate, content = False, True
            elif tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or named_boilerplate \
                    or (tag == "header" and not content):
                boilerplate, content = True, False
            elif tag == "article" or named_content or values.get("itemprop") == "articleBody":
                content = True
        self.links += tag == "a"
        self.open.append((tag, element, boilerplate, content, unseen or tag in _UNSEEN))

    def _close(self, tags: set[str]) -> None:
        """Close an element that was left open, but never beyond the element that groups it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._pop(i)
                return
            if self.open[i][0] in _SCOPES:
                return

    def _pop(self, to: int) -> None:
        self.links -= sum(t[0] == "a" for t in self.open[to:])
        del self.open[to:]

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                return
            if self.open[i][0] in _SCOPES and tag not in _SCOPES:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][4]:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def blocks(html: str) -> list[Block]:
    """The visible text blocks of a page, in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def costs(block: Block) -> tuple[float, float]:
    """(cost of calling the block boilerplate, cost of calling it content)."""
    # an article may well list links
    linked = 0.0 if block.content else min(1.0, block.linked / len(block.text))
    keep = 1.0 + min(len(block.text), 400) / 100 + _MARKED_CONTENT * block.content
    drop = 1.0 + 4.0 * linked + _MARKED_BOILERPLATE * block.boilerplate
    if block.tag in ("h1", "h2", "h3", "h4", "h5", "h6", "p", "pre", "blockquote"):
        keep += 1.0
    else:
        drop += 1.5 if linked else 0.5
    return keep, drop


class _Network:
    """Maximum flow by shortest augmenting layers."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[float] = []

    def connect(self, a: int, b: int, forth: float, back: float = 0.0) -> None:
        for start, end, room in ((a, b, forth), (b, a, back)):
            self.edges[start].append(len(self.to))
            self.to.append(end)
            self.room.append(room)

    def layers(self, source: int) -> list[int]:
        depth = [-1] * len(self.edges)
        depth[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in self.edges[node]:
                if self.room[e] > 1e-9 and depth[self.to[e]] < 0:
                    depth[self.to[e]] = depth[node] + 1
                    queue.append(self.to[e])
        return depth

    def source_side(self, source: int, sink: int) -> list[bool]:
        """Which nodes a minimum cut leaves with the source."""
        while (depth := self.layers(source))[sink] >= 0:
            tried = [0] * len(self.edges)
            path: list[int] = []
            node = source
            while True:
                if node == sink:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    path, node = [], source
                elif tried[node] < len(self.edges[node]):
                    e = self.edges[node][tried[node]]
                    if self.room[e] > 1e-9 and depth[self.to[e]] == depth[node] + 1:
                        path.append(e)
                        node = self.to[e]
                    else:
                        tried[node] += 1
                elif path:
                    node = self.to[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break
        return [d >= 0 for d in depth]


def content_labels(found: list[Block]) -> list[bool]:
    """For each block whether the minimum cut calls it content."""
    source, sink = len(found), len(found) + 1
    network = _Network(len(found) + 2)
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        keep, drop = costs(block)
        network.connect(source, i, keep)
        network.connect(i, sink, drop)
        if i:
            network.connect(i - 1, i, _NEIGHBOURS, _NEIGHBOURS)
        if block.element in last:
            network.connect(last[block.element], i, _SAME_ELEMENT, _SAME_ELEMENT)
        last[block.element] = i
    return network.source_side(source, sink)[:len(found)]


def main_text(html: str | None) -> str:
    """The content blocks of a page, an empty line between them."""
    found = blocks(html or "")
    return "\n\n".join(b.text for b, keep in zip(found, content_labels(found), strict=True) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(page_id, url, text) of every page.

    White space inside a block becomes one space and character references are
    decoded.  A null or empty page, or one without content, has an empty text;
    repeated rows get equal results.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield batch(_ARROW, page_id=rows.column(0), url=rows.column(1),
                        text=[main_text(h.as_py()) for h in rows.column(2)])

    return map_batches(pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), html_col), extract, _TEXTS)
