"""Lenient HTML parser that builds a tree of block elements and their text blocks.

Inline markup is flattened into its enclosing block. Adjacent paragraphs or list items of the same
kind share a node, so pages from one template have the same tree regardless of article length.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary tr".split()
)
_CONTAINER_TAGS = frozenset(
    "address article center details div dl fieldset figure hgroup main ol section table tbody td "
    "tfoot th thead ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
_BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | _CONTAINER_TAGS
    | frozenset("aside dialog footer form header menu nav".split())
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_CLOSED_BY_START_OF = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role attribute that indicate boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node(NamedTuple):
    """A tree node. ``names`` holds its class, id and role words. Parents precede their children."""

    parent: int
    tag: str
    names: str


class Block(NamedTuple):
    node: int
    text: str
    link_chars: int


@dataclass(frozen=True)
class Page:
    """A parsed page. ``furniture`` flags each node that the markup identifies as boilerplate."""

    nodes: tuple[Node, ...]
    blocks: list[Block]
    furniture: list[bool]


def parse_page(html: str) -> Page:
    builder, position = _PageBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag and closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return Page(
        tuple(builder.nodes),
        builder.blocks,
        _flag_boilerplate(builder.nodes, builder.blocks),
    )


def subtree_sums(nodes: Sequence[Node], values: Counter) -> Counter:
    sums = Counter(values)
    for index in range(len(nodes) - 1, 0, -1):
        sums[nodes[index].parent] += sums[index]
    return sums


def subtree_counts(nodes: Sequence[Node], tag: str) -> Counter:
    return subtree_sums(
        nodes, Counter(i for i, node in enumerate(nodes) if node.tag == tag)
    )


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_tag: str
    hidden: bool


class _PageBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "body", "")]
        self.blocks = []
        self._stack = [_OpenElement("", 0, "", False)]
        self._open_tags = Counter()
        self._last_child: dict[int, int] = {}
        self._texts, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].hidden:
            self._texts.append(_decode_references(text))
            self._link_chars += len(self._texts[-1]) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                Block(self._stack[-1].node, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.add_text(" ")
            return
        if tag in _IGNORED_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        implied_end_tags = (
            ("p", *_CLOSED_BY_START_OF.get(tag, ())) if tag in _BLOCK_TAGS else ()
        )
        while self._stack[-1].block_tag in implied_end_tags:
            self.close(self._stack[-1].block_tag)
        names, hidden = _read_attributes(attributes)
        _, node, block_tag, parent_hidden = self._stack[-1]
        # Inside a code block, a span with class "comment" is syntax highlighting, not boilerplate.
        in_code_block = self._open_tags["pre"] or self._open_tags["code"]
        if (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or (_has_boilerplate_name(names) and not in_code_block)
        ):
            self.end_block()
            block_tag = tag if tag in _BLOCK_TAGS else block_tag
            node = self._child(Node(node, tag, names))
        self._stack.append(_OpenElement(tag, node, block_tag, hidden or parent_hidden))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Handle an end tag. Block tags close all open descendants; inline tags never close blocks."""
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            element = self._stack[-1]
            if element.tag in _BLOCK_TAGS or element.node != self._stack[-2].node:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return
        if tag in ("br", "p"):
            self.add_text(" ")

    def _child(self, node: Node) -> int:
        child_index = self._last_child.get(node.parent, 0)
        if node.tag not in PARAGRAPH_TAGS or self.nodes[child_index] != node:
            child_index = self._last_child[node.parent] = len(self.nodes)
            self.nodes.append(node)
        return child_index


def _decode_references(text: str) -> str:
    # Python rejects integers with thousands of digits, and they are not valid code points anyway.
    return unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text


@lru_cache(4096)
def _read_attributes(attributes: str) -> tuple[str, bool]:
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    words = _NAME_WORD.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    style = values.get("style", "").replace(" ", "").lower()
    return " ".join(words).lower(), "hidden" in values or "display:none" in style


def _has_boilerplate_name(names: str) -> bool:
    return not _BOILERPLATE_WORDS.isdisjoint(names.split())


def _flag_boilerplate(nodes: list[Node], blocks: list[Block]) -> list[bool]:
    """Flag boilerplate nodes, except article wrappers such as a form or a "with-sidebar" layout."""
    main_counts, article_counts, h1_counts = (
        subtree_counts(nodes, tag) for tag in ("main", "article", "h1")
    )
    node_chars = Counter()
    for block in blocks:
        node_chars[block.node] += len(block.text) - block.link_chars
    subtree_chars = subtree_sums(nodes, node_chars)

    flags, in_article = [False], [False]
    for index, (parent, tag, names) in enumerate(nodes[1:], 1):
        in_article.append(in_article[parent] or tag == "article")
        if tag == "header" or "header" in names.split():
            has_boilerplate_markup = not in_article[parent]
        else:
            has_boilerplate_markup = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
                names
            )
        has_every_article = article_counts[index] == article_counts[0] > 0
        content_signals = (
            has_every_article
            + (h1_counts[index] > 0)
            + (2 * subtree_chars[index] > subtree_chars[0])
        )
        is_content_wrapper = main_counts[index] > 0 or content_signals >= 2
        flags.append(
            flags[parent] or (has_boilerplate_markup and not is_content_wrapper)
        )
    return flags
