"""Extract the main text of web pages using wrapper induction.

Pages from the same host share a template. Their DOM trees are aligned with the host's most common
tree, which maps every text block to a *slot*. Spark counts each slot's texts across all pages: a
text found in that slot on nearly every page, or a slot that only rotates through a few texts, is
boilerplate. Slots that vary are content, and the subtree where they contribute the most novel text
is the article. Ads and user comments also vary, but their text is spread over many containers;
those identified by their markup are filtered out up front.

Induction shuffles only page outlines and hashes. Each slot is stored in its own row, and a page is
joined only to the slots in its own tree, so row size does not grow with a host's number of pages
or layouts.
"""

import json
from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    collect_list,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from shoptally.llm.documents import utf8
from shoptally.llm.dom import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Node,
    Page,
    parse_page,
    subtree_counts,
    subtree_sums,
)
from shoptally.llm.tasks import Columns, apply_kernel
from shoptally.llm.tree_matching import Tree, slots
from shoptally.operators.joins import lookup
from shoptally.workspace import materialize

# A text is constant if it appears in a slot on at least this fraction of the pages with that slot.
CONSTANT_SHARE = 0.8
# A slot is rotating boilerplate if less than this fraction of its text is novel.
ROTATING_NOVELTY = 0.25
# Among similar unnamed containers, one needs this fraction of their text to be the whole article.
ARTICLE_SHARE = 0.8
# An article element with no headline is a teaser if below this fraction of the page's novel text.
TEASER_SHARE = 0.25
# A node with at least this link density is treated as a menu.
MENU_LINK_SHARE = 0.8
# Minimum pages per host required to classify part of an article element as boilerplate.
CONVINCING_PAGES = 4

# Exclude table rows, which are also used for page layout.
_PROSE_TAGS = PARAGRAPH_TAGS - {"tr"}
_OUTLINE_SCHEMA = (
    "tree string, blocks array<struct<node: int, digest: long, chars: long>>"
)


class Wrappers(NamedTuple):
    """Materialized host ``(host, exemplar, pages)`` and slot ``(host, number, slot)`` tables."""

    hosts: DataFrame
    slots: DataFrame


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def induce_wrappers(pages: DataFrame) -> Wrappers:
    """Learn each host's template from the ``html`` of all its pages.

    Pages are deduplicated by structure and text, so duplicates are not mistaken for boilerplate.
    """
    return _induce_from_outlines(_build_outlines(pages))


def extract_main_text(pages: DataFrame, wrappers: Wrappers | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. If ``wrappers`` is omitted, they are induced from ``pages``.

    A page with no wrapper (e.g. a null or hostless URL) is extracted using only its own markup and
    text. Null or empty HTML yields ``''``, and malformed HTML is parsed on a best-effort basis.
    Duplicate rows get the same text, ties between article candidates go to the earlier one, empty
    input returns no rows, and other columns are ignored.
    """
    outlines = _build_outlines(pages)
    wrappers = _induce_from_outlines(outlines) if wrappers is None else wrappers
    trees = outlines.select(
        "host", "html_hash", "tree", xxhash64("host", "tree").alias("layout")
    )
    layouts = materialize(trees.select("host", "html_hash", "layout").distinct())
    layout_wrappers = _fit_wrappers(trees.drop("html_hash").distinct(), wrappers)

    keyed_pages = pages.select("page_id", "url", "html", *_page_key(pages))
    with_layout = lookup(keyed_pages, layouts, ["host", "html_hash"], "left")
    text = apply_kernel(
        _extract_batch, [utf8(col("html")), col("wrapper")], "text string"
    )["text"]
    return lookup(with_layout, layout_wrappers, ["layout"], "left").select(
        "page_id", "url", text.alias("text")
    )


def _page_key(pages: DataFrame) -> tuple[Column, Column]:
    return extract_host(pages["url"]).alias("host"), xxhash64(
        utf8(pages["html"])
    ).alias("html_hash")


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Materialize the ``tree`` and ``blocks`` of each page that has a host and contains text."""
    outline = apply_kernel(_outline_batch, [utf8(pages["html"])], _OUTLINE_SCHEMA)
    outlines = pages.select(*_page_key(pages), inline(array(outline)))
    return materialize(outlines.filter(col("host").isNotNull() & (size("blocks") > 0)))


def _induce_from_outlines(outlines: DataFrame) -> Wrappers:
    outlines = materialize(outlines.drop("html_hash").distinct())
    hosts = materialize(
        outlines.groupBy("host", "tree")
        .count()
        .groupBy("host")
        .agg(F.max(struct("count", "tree"))["tree"], F.sum("count"))
        .toDF("host", "exemplar", "pages")
    )
    with_exemplar = lookup(outlines, hosts, ["host"], matches="pages")
    return Wrappers(hosts, materialize(_describe_slots(with_exemplar)))


def _fit_wrappers(trees: DataFrame, wrappers: Wrappers) -> DataFrame:
    """Materialize one ``wrapper`` per ``layout``, containing only the slots in its tree."""
    with_exemplar = lookup(trees, wrappers.hosts, ["host"])
    required_slots = materialize(
        with_exemplar.select("host", "layout", _slot_numbers()).select(
            "host", "layout", explode(array_distinct("numbers")).alias("number")
        )
    )
    layout_slots = (
        lookup(required_slots, wrappers.slots, ["host", "number"])
        .groupBy("layout")
        .agg(collect_list("slot").alias("slots"))
    )
    wrapper = to_json(struct("exemplar", "pages", "slots")).alias("wrapper")
    return materialize(
        with_exemplar.join(layout_slots, "layout", "left").select("layout", wrapper)
    )


def _slot_numbers() -> Column:
    """Align ``tree`` with its ``exemplar`` to get the slot ``numbers`` of its nodes."""
    slot_numbers = apply_kernel(
        _align_batch, [col("tree"), col("exemplar")], "numbers array<long>"
    )
    return inline(array(slot_numbers))


def _describe_slots(outlines: DataFrame) -> DataFrame:
    """Compute the constant texts and average characters per block for each host and slot."""

    def text_entry(block: Column) -> Column:
        slot_number = col("numbers")[block["node"]].alias("number")
        return struct(
            slot_number, block["digest"].alias("digest"), block["chars"].alias("chars")
        )

    def presence_marker(block: Column) -> Column:
        return (
            text_entry(block).withField("digest", lit(None)).withField("chars", lit(0))
        )

    # Emit one extra null-digest row for each slot a page fills, to count pages per slot.
    slot_keys = ["host", "number"]
    text_counts = materialize(
        outlines.select("host", "blocks", _slot_numbers())
        .select(
            "host",
            inline(
                array_union(
                    transform("blocks", text_entry),
                    transform("blocks", presence_marker),
                )
            ),
        )
        .groupBy(*slot_keys, "digest", "chars")
        .count()
    )
    page_counts = text_counts.filter(col("digest").isNull()).select(
        *slot_keys, col("count").alias("filled")
    )

    is_constant = (col("count") > 1) & (col("count") >= CONSTANT_SHARE * col("filled"))
    all_chars = F.sum(col("chars") * col("count"))
    block_count = F.sum("count") - col("filled")
    non_constant_chars = when(is_constant, 0).otherwise(col("chars"))
    new_chars = F.sum(non_constant_chars)
    varying_chars = F.sum(non_constant_chars * col("count"))
    return (
        lookup(text_counts, page_counts, slot_keys, matches="filled")
        .groupBy(*slot_keys, "filled")
        .agg(
            struct(
                "number",
                collect_list(when(is_constant, col("digest"))).alias("constants"),
                (new_chars < ROTATING_NOVELTY * varying_chars).alias("rotating"),
                (new_chars / block_count).alias("new_chars"),
                (all_chars / block_count).alias("all_chars"),
            ).alias("slot")
        )
        .drop("filled")
    )


def _parse_content_blocks(html: bytes) -> tuple[Page, list[Block]]:
    """Return the parsed page and its blocks, excluding menus and elements marked as boilerplate."""
    page = parse_page(html.decode("utf-8-sig", errors="replace"))
    link_density_margin = Counter()
    for node_id, text, link_chars in page.blocks:
        link_density_margin[node_id] += MENU_LINK_SHARE * len(text) - link_chars
    return page, [
        block
        for block in page.blocks
        if not page.furniture[block.node]
        and (
            link_density_margin[block.node] > 0
            or page.nodes[block.node].tag in (*HEADING_TAGS, "p")
        )
    ]


def _hash_block(block: Block) -> int:
    return xxh3_64_intdigest(block.text.encode()) >> 1


def _outline_batch(htmls: list[bytes]) -> Columns:
    trees, outlines = [], []
    for page, blocks in map(_parse_content_blocks, htmls):
        trees.append(json.dumps(page.nodes, separators=(",", ":")))
        outlines.append(
            [(b.node, _hash_block(b), len(b.text) - b.link_chars) for b in blocks]
        )
    return {"tree": trees, "blocks": outlines}


@lru_cache(1024)
def _parse_tree(text: str) -> Tree:
    return tuple(Node(*node) for node in json.loads(text))


def _align_batch(trees: list[str], exemplars: list[str]) -> Columns:
    return {
        "numbers": list(
            map(slots, map(_parse_tree, trees), map(_parse_tree, exemplars))
        )
    }


@lru_cache(1024)
def _parse_wrapper(text: str) -> tuple[Tree, int, dict[int, dict]]:
    wrapper = json.loads(text)
    slots_by_number = {slot["number"]: slot for slot in wrapper.get("slots", ())}
    return _parse_tree(wrapper["exemplar"]), wrapper["pages"], slots_by_number


def _extract_batch(htmls: list[bytes], wrappers: list[str | None]) -> Columns:
    return {"text": list(map(_extract_page_text, htmls, wrappers))}


def _extract_page_text(html: bytes, wrapper: str | None) -> str:
    page, blocks = _parse_content_blocks(html)
    exemplar, host_page_count, slots_by_number = (
        _parse_wrapper(wrapper) if wrapper else (page.nodes, 1, {})
    )
    slot_numbers = slots(page.nodes, exemplar)

    # Weight each block by its slot's average, so an unusually short article is still selected.
    new_chars = Counter()
    all_chars = Counter()
    varying_blocks = []
    for block in blocks:
        slot = slots_by_number.get(slot_numbers[block.node])
        non_link_chars = len(block.text) - block.link_chars
        all_chars[block.node] += slot["all_chars"] if slot else non_link_chars
        if not slot or not slot["rotating"]:
            new_chars[block.node] += slot["new_chars"] if slot else non_link_chars
            if not slot or _hash_block(block) not in slot["constants"]:
                varying_blocks.append(block)

    all_chars = subtree_sums(page.nodes, all_chars)
    root = _find_article_root(page.nodes, new_chars, all_chars)
    in_article = [node_id == root for node_id in range(len(page.nodes))]
    for node_id in range(root + 1, len(page.nodes)):
        in_article[node_id] = in_article[page.nodes[node_id].parent]
    if page.nodes[root].tag == "article":
        # If most of the article element repeats, that indicates near-duplicates, not boilerplate.
        is_novel = (
            subtree_sums(page.nodes, new_chars)[root]
            >= ROTATING_NOVELTY * all_chars[root]
        )
        strip_boilerplate = is_novel and host_page_count >= CONVINCING_PAGES
        return " ".join(
            b.text
            for b in (varying_blocks if strip_boilerplate else blocks)
            if in_article[b.node]
        )
    return " ".join(
        b.text
        for b in varying_blocks
        if in_article[b.node] or _is_headline(page, b, root)
    )


def _is_headline(page: Page, block: Block, root: int) -> bool:
    return page.nodes[block.node].tag == "h1" and block.node < root


def _find_article_root(nodes: Tree, node_new_chars: Counter, all_chars: Counter) -> int:
    """Return the article element, or else the innermost container of the top-scoring novel text."""
    new_chars = subtree_sums(nodes, node_new_chars)
    headline_counts = subtree_counts(nodes, "h1")
    articles = [
        n for n, node in enumerate(nodes) if node.tag == "article" and all_chars[n]
    ]
    articles = [
        n
        for n in articles
        if headline_counts[n] or all_chars[n] >= TEASER_SHARE * new_chars[0]
    ]
    if len(articles) == 1:
        return articles[0]

    # Article text is concentrated in one container, while comments and teasers span many.
    children = defaultdict(list)
    direct_chars = Counter(node_new_chars)
    max_direct_chars = Counter()
    height = Counter()
    for node_id in filter(new_chars.get, range(len(nodes) - 1, 0, -1)):
        parent, tag, _ = nodes[node_id]
        children[parent].append(node_id)
        direct_chars[parent] += direct_chars[node_id] if tag in PARAGRAPH_TAGS else 0
        max_direct_chars[node_id] = max(
            max_direct_chars[node_id], direct_chars[node_id]
        )
        max_direct_chars[parent] = max(
            max_direct_chars[parent], max_direct_chars[node_id]
        )
        height[parent] = max(height[parent], height[node_id] + 1)

    root = 0
    while children[root] and nodes[root].tag != "article":
        best_child = max(
            reversed(children[root]),
            key=lambda n: new_chars[n] * max_direct_chars[n] ** 2,
        )
        _, tag, names = nodes[best_child]
        # Sibling paragraphs, or enough text in matching siblings, mean the child is only a fragment.
        matching_siblings = [n for n in children[root] if nodes[n] == nodes[best_child]]
        combined_chars = sum(
            new_chars[n]
            for n in matching_siblings
            if names or height[n] == height[best_child]
        )
        is_fragment = (
            new_chars[best_child] < (1 if names else ARTICLE_SHARE) * combined_chars
        )
        if (
            is_fragment
            or tag in _PROSE_TAGS
            or any(nodes[n].tag == "p" for n in children[root])
        ):
            break
        root = best_child
    return root
