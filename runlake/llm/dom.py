"""Task-local utilities for parsing HTML into a tree of text blocks and aligning two such trees."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)"
    r"""|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?"""
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No code point is this large, and Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Block-level elements, void elements, and elements whose content is not body text.
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Tags and class/id/role keywords that mark boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_SECONDARY_CONTENT_KEYWORDS = {
    "comment",
    "comments",
    "disqus",
    "related",
    "replies",
    "reply",
    "respond",
}
# Tags and keywords that mark the main content.
_CONTENT_TAGS = {"article", "main", "section"}
_CONTENT_KEYWORDS = {"article", "content", "entry", "post", "section", "story"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A class such as "has-sidebar" or "tag-cookies" describes the article instead of naming a part of the page.
_MODIFIER_KEYWORDS = {"category", "has", "is", "no", "tag", "with", "without"}
# A container that reaches both this depth and this height is replaced by its children, to bound recursion depth.
_DEEPEST, _TALLEST = 100, 30
_MOST_CELLS = 10_000
_MENU_LINK_DENSITY = 0.7
_MIN_ARTICLE_CHARS = 500


class Node(NamedTuple):
    """An element, or a leaf with one block's ``text``. ``prose`` is the non-link character count of its subtree."""

    number: int
    tag: str
    label: str
    text: str
    prose: int
    has_article: bool
    has_headline: bool
    children: Sequence[Node]

    @classmethod
    def from_lists(cls, fields: list) -> Node:
        """Deserialize a node from its JSON representation as nested lists."""
        return cls(*fields[:-1], [cls.from_lists(child) for child in fields[-1]])

    def leaves(self) -> Iterator[Node]:
        if self.text:
            yield self
        for child in self.children:
            yield from child.leaves()


def parse(html: str) -> Node:
    """Parse HTML into a tree of visible text blocks, excluding marked boilerplate and link lists.

    Accepts any string. Unclosed tags are closed where a browser would close them, or together with their parent.
    Boilerplate and hidden elements are dropped at any depth.
    """
    builder, offset = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["closes"]:
            builder.end(markup["tag"].lower())
        elif markup["tag"]:
            builder.start(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[offset:])
    return builder.finish()


def match_trees(left: Node, right: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Align two trees using simple tree matching (Yang, 1991).

    Finds the best matching of nodes with equal labels that preserves ancestry and order, and returns its score and
    node pairs. A pair scores 1, or 3 if both nodes are leaves with the same text.
    """
    if left.label != right.label:
        return 0, []
    score, pairs = (
        _align_siblings(left.children, right.children)
        if left.children and right.children
        else (0, [])
    )
    return score + (3 if left.text and left.text == right.text else 1), [
        (left, right),
        *pairs,
    ]


def _align_siblings(
    left_nodes: Sequence[Node], right_nodes: Sequence[Node]
) -> tuple[int, list[tuple[Node, Node]]]:
    if (
        len(left_nodes) * len(right_nodes) > _MOST_CELLS
        and min(len(left_nodes), len(right_nodes)) ** 2 > _MOST_CELLS
    ):
        # Hirschberg's algorithm finds the same optimal score without building the full dynamic programming table.
        matches = [
            match_trees(left_nodes[row], right_nodes[column])
            for row, column in _HirschbergAligner(left_nodes, right_nodes).aligned()
        ]
        return sum(score for score, _ in matches), [
            pair for _, pairs in matches for pair in pairs
        ]
    # Each cell holds its score, the pairs it adds, and a backpointer to the cell it extends.
    prev_row = [(0, [], None)] * (len(right_nodes) + 1)
    for left in left_nodes:
        curr_row = [prev_row[0]]
        for column, right in enumerate(right_nodes):
            best = (
                curr_row[-1]
                if curr_row[-1][0] >= prev_row[column + 1][0]
                else prev_row[column + 1]
            )
            score, pairs = match_trees(left, right)
            score += prev_row[column][0]
            curr_row.append(
                (score, pairs, prev_row[column]) if score > best[0] else best
            )
        prev_row = curr_row
    pairs, cell = [], prev_row[-1]
    while cell:
        pairs += cell[1]
        cell = cell[2]
    return prev_row[-1][0], pairs


class _HirschbergAligner:
    """Compute the optimal alignment of two sibling lists in linear space (Hirschberg, 1975).

    Nodes that differ only in text absent from the other list score the same against every node in that list, so
    they are grouped into one equivalence class, called a *kind*.
    """

    def __init__(self, left_nodes: Sequence[Node], right_nodes: Sequence[Node]) -> None:
        texts = [
            {leaf.text for node in side for leaf in node.leaves()}
            for side in (left_nodes, right_nodes)
        ]
        self._lefts = left_nodes
        self._shared = texts[0] & texts[1]
        self._kinds = {}
        self._labels = {}
        self._left_kinds, self._right_kinds = (
            np.array(list(map(self._kind, side))) for side in (left_nodes, right_nodes)
        )
        self._right_labels = np.array(
            [
                self._labels.setdefault(node.label, len(self._labels))
                for node in right_nodes
            ]
        )
        left_by_kind = dict(zip(self._left_kinds, left_nodes))
        right_by_kind = dict(zip(self._right_kinds, right_nodes))
        self._score = lru_cache(_MOST_CELLS)(
            lambda left, right: match_trees(left_by_kind[left], right_by_kind[right])[0]
        )

    def aligned(self) -> Iterator[tuple[int, int]]:
        """Yield the (left, right) indices of the aligned nodes."""
        stack = [(np.arange(len(self._left_kinds)), np.arange(len(self._right_kinds)))]
        while stack:
            rows, columns = stack.pop()
            # A node scores highest against its own kind, so common prefixes and suffixes can be paired directly.
            for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
                while (
                    len(rows)
                    and len(columns)
                    and self._left_kinds[rows[end]] == self._right_kinds[columns[end]]
                ):
                    yield rows[end], columns[end]
                    rows, columns = rows[rest], columns[rest]
            if len(rows) == 1 and len(columns):
                yield rows[0], columns[self._scores(rows[0], columns).argmax()]
            elif len(rows) and len(columns):
                upper, lower = np.array_split(rows, 2)
                split = (
                    self._totals(upper, columns)
                    + self._totals(lower[::-1], columns[::-1])[::-1]
                ).argmax()
                stack += [(upper, columns[:split]), (lower, columns[split:])]

    def _kind(self, node: Node) -> int:
        signature = (
            node.label,
            node.text if node.text in self._shared else "",
            *map(self._kind, node.children),
        )
        return self._kinds.setdefault(signature, len(self._kinds))

    def _scores(self, row: int, columns: np.ndarray) -> np.ndarray:
        left = self._lefts[row]
        left_kind = self._left_kinds[row]
        right_kinds = self._right_kinds[columns]
        if left.children:
            unique_kinds, inverse = np.unique(right_kinds, return_inverse=True)
            return np.array(
                [self._score(left_kind, right_kind) for right_kind in unique_kinds]
            )[inverse]
        same_label = self._right_labels[columns] == self._labels.get(left.label, -1)
        return same_label + (right_kinds == left_kind) * (
            2 if left.text in self._shared else 0
        )

    def _totals(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the best alignment score of ``rows`` against each prefix of ``columns``."""
        totals = np.zeros(len(columns) + 1, np.int64)
        for row in rows:
            totals[1:] = np.maximum.accumulate(
                np.maximum(totals[1:], totals[:-1] + self._scores(row, columns))
            )
        return totals


@dataclass
class _OpenElement:
    """Parser state for an element that has not been closed yet."""

    tag: str
    name: str = ""
    words: frozenset[str] = frozenset()
    is_hidden: bool = False
    in_article: bool = False
    in_content: bool = False
    children: list[Node] = field(default_factory=list)
    links: int = 0
    link_chars: int = 0
    height: int = 0


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [_OpenElement("body")]
        self._pieces = []
        self._skipped = []
        self._link_chars = 0
        self._in_link = False
        self._count = 0
        self._open_tags = defaultdict(int)
        self._tall = set()

    def add_text(self, text: str) -> None:
        if text and not self._skipped:
            self._pieces.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            self._link_chars += (
                len(self._pieces[-1].strip()) + 1 if self._in_link else 0
            )

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._skipped:
                self._end_block()
            return
        name, keywords, is_hidden = (
            _parse_attributes(tag, attribute_text)
            if attribute_text
            else ("", frozenset(), False)
        )
        if self._skipped and (tag not in _BLOCK_TAGS or self._open[-1].tag != "p"):
            if len(self._skipped) < _DEEPEST and not attribute_text.endswith("/"):
                self._skipped.append(tag)
        elif tag in _BLOCK_TAGS:
            self._skipped.clear()
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            parent = self._open[-1]
            in_content = (
                parent.in_content
                or tag in _CONTENT_TAGS
                or bool(keywords & _CONTENT_KEYWORDS)
            )
            self._open.append(
                _OpenElement(
                    tag,
                    name,
                    keywords,
                    is_hidden,
                    parent.in_article or tag == "article",
                    in_content,
                )
            )
            self._open_tags[tag] += 1
        elif tag in _SKIPPED_TAGS or is_hidden or keywords & _BOILERPLATE_KEYWORDS:
            if not attribute_text.endswith("/"):
                self._skipped.append(tag)
        elif tag == "a" and "href" in attribute_text.lower():
            self._in_link = True
            self._open[-1].links += 1

    def end(self, tag: str) -> None:
        if tag in self._skipped:
            while self._skipped.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._skipped.clear()
            self._end_block()
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._node(self._open[0])

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._count += 1
            prose_chars = max(len(text) - self._link_chars, 1)
            self._open[-1].children.append(
                Node(self._count, "", "", text, prose_chars, False, False, ())
            )
            self._open[-1].link_chars += self._link_chars
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        element, parent = self._open.pop(), self._open[-1]
        self._in_link = self._in_link and not element.links
        self._open_tags[element.tag] -= 1
        if element.children and not _is_boilerplate(
            element, node := self._node(element)
        ):
            if element.height >= _TALLEST:
                self._tall.add(node.number)
            parent.children.append(
                self._flattened(node, _CONTENT_TAGS)
                if len(self._open) == _DEEPEST
                else node
            )
            parent.links += element.links
            parent.link_chars += element.link_chars
            parent.height = max(parent.height, element.height + 1)
        return element.tag

    def _flattened(self, node: Node, preserved_tags: set[str]) -> Node:
        """Flatten containers under ``node`` that reach the height limit, except the outermost of each preserved tag."""
        children = []
        stack = list(reversed(node.children))
        while stack:
            child = stack.pop()
            if child.number not in self._tall:
                children.append(child)
            elif child.tag in preserved_tags:
                children.append(self._flattened(child, preserved_tags - {child.tag}))
            else:
                stack += reversed(child.children)
        return node._replace(children=children)

    def _node(self, element: _OpenElement) -> Node:
        tag, children = element.tag, element.children
        self._count += 1
        label = f"{tag}.{element.name}"
        is_article = tag in ("article", "main")
        if len(children) == 1 and not children[0].tag:
            return Node(
                self._count,
                tag,
                label,
                children[0].text,
                children[0].prose,
                is_article,
                tag == "h1",
                (),
            )
        has_article = is_article or any(child.has_article for child in children)
        has_headline = tag == "h1" or any(child.has_headline for child in children)
        prose_chars = sum(child.prose for child in children)
        return Node(
            self._count,
            tag,
            label,
            "",
            prose_chars,
            has_article,
            has_headline,
            children,
        )


def _parse_attributes(
    tag: str, attribute_text: str
) -> tuple[str, frozenset[str], bool]:
    """Return an element's first class/id/role name without digits, its names' keywords, and whether it is hidden."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    # Ignore heading ids, which are generated from the heading text.
    name_attributes = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(attributes.get(name, "") for name in name_attributes).split()
    names = [
        parts
        for name in names
        if (parts := [part.lower() for part in _NAME_PART.findall(name)])
    ]
    keywords = frozenset(
        part for parts in names if parts[0] not in _MODIFIER_KEYWORDS for part in parts
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return "-".join(names[0]) if names else "", keywords, is_hidden


def _is_boilerplate(element: _OpenElement, node: Node) -> bool:
    if element.is_hidden:
        return True
    # Keep any container that holds both the article and its headline, regardless of its tag or keywords.
    if node.has_headline and (node.has_article or node.prose >= _MIN_ARTICLE_CHARS):
        return False
    if element.tag in _BOILERPLATE_TAGS or element.words & _SECONDARY_CONTENT_KEYWORDS:
        return not (element.tag == "form" and (node.has_article or node.has_headline))
    if element.words & _BOILERPLATE_KEYWORDS:
        return not node.has_article or element.tag == "article"
    if element.in_article or node.has_article:
        return False
    if element.tag == "header" or "header" in element.words:
        return not element.in_content
    return element.links > 1 and element.link_chars >= _MENU_LINK_DENSITY * (
        element.link_chars + node.prose
    )
