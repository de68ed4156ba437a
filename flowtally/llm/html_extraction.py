"""Main-text extraction by composite text density.

Each element is scored by its characters per tag, penalized by its link ratio. An article is an
element whose children's densities have a large sum (Sun, Song and Liao, "DOM based content
extraction via text density", SIGIR 2011). Density cannot distinguish article text from prose in ads
or comments, so elements marked up as boilerplate are treated as empty, as are lists of replies with
bylines that follow the article.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from flowtally.functions.text import or_empty
from flowtally.llm.batches import split_batches_by_bytes
from flowtally.llm.dom import BLOCK_TAGS, CONTAINER_TAGS, HEADING_TAGS, LOOSE_TEXT, Page

# Tags, ARIA roles, and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = set("nav menu aside footer dialog button select label".split())
_BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search alert dialog".split()
)
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer
    sidebar aside widget related recommended share sharing social notice cookie cookies consent gdpr
    popup modal newsletter subscribe signup login ad ads advert adverts advertisement advertising
    banner promo sponsor sponsored comment comments reply replies""".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_MAJOR_PART = 0.2
_MENU_TAGS = {"ul", "ol", "div", "section", "table"}
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.75
_REPLY_TAGS = {"div", "li", "section"}
_BYLINE_CHARS = 60
_STORY_CHARS = 100
_BATCH_BYTES = 4 << 20


class NodeCounts(NamedTuple):
    """Character, tag and link counts for an element's subtree."""

    chars: int
    tags: int
    link_chars: int
    links: int


def composite_density(node: NodeCounts, body: NodeCounts) -> float:
    """Return characters per tag, scaled by how rare links are in the element versus the page."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    links = max(node.links, 1)
    plain_chars = max(node.chars - node.link_chars, 1)
    noise = (
        node.chars / plain_chars * link_chars
        + body.link_chars / body.chars * node.chars
    )
    signal = max(node.chars / link_chars * tags / links, 1)
    return node.chars / tags * math.log(signal, math.log(noise + math.e))


def _count_direct_chars(page: Page) -> list[int]:
    chars = [0] * len(page.tags)
    for node, text in page.texts:
        if text:
            chars[node] += len(text.strip())
    return chars


def _flag_boilerplate(page: Page, direct_chars: list[int]) -> list[bool]:
    """Flag elements in subtrees that are hidden or marked up as boilerplate."""
    chars = page.subtree_sums(direct_chars)
    main_counts, title_counts, paragraph_counts = (
        page.subtree_sums([tag == target for tag in page.tags])
        for target in ("main", "h1", "p")
    )
    in_article = page.inherited([tag in ("article", "main") for tag in page.tags])
    in_titled_article = page.inherited(
        [t == "article" and n > 0 for t, n in zip(page.tags, title_counts)]
    )

    def is_homepage_link(node: int) -> bool:
        return page.attributes[node].get("href") == "/" and not in_article[node]

    def is_boilerplate(node: int) -> bool:
        tag = page.tags[node]
        attributes = page.attributes[node]
        if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
            return True
        if (
            tag == "article"
            and in_titled_article[page.parents[node]]
            and not title_counts[node]
        ):
            return True
        if tag in HEADING_TAGS and any(
            map(is_homepage_link, [page.parents[node], *page.children(node)])
        ):
            return True
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return True
        # Ignore heading and anchor ids: they repeat the element's text, not its role on the page.
        names = attributes.get("class", "")
        if tag in CONTAINER_TAGS or tag in _MENU_TAGS:
            names += " " + attributes.get("id", "")
        hints = {tag, *map(str.lower, _NAME_WORD.findall(names))}
        is_page_header = "header" in hints and not (
            in_article[node] or hints & _ARTICLE_WORDS
        )
        if not (is_page_header or tag == "form" or hints & _BOILERPLATE_WORDS):
            return False
        # Some sites wrap the whole page in a form, or in a class such as "has-sidebar".
        has_article = paragraph_counts[node] + title_counts[node] > 1 and (
            title_counts[node] or chars[node] == chars[0]
        )
        return not (
            main_counts[node]
            or has_article
            and not is_page_header
            and 2 * chars[node] > chars[0]
        )

    return page.inherited([is_boilerplate(node) for node in range(len(page.tags))])


def _count(
    page: Page, direct_chars: list[int], boilerplate: list[bool]
) -> list[NodeCounts]:
    links = [
        tag == "a" and "href" in attrs for tag, attrs in zip(page.tags, page.attributes)
    ]
    link_chars = [
        n * in_link for n, in_link in zip(direct_chars, page.inherited(links))
    ]
    # Loose text counts as a paragraph when it has block siblings. Line breaks are not counted.
    tag_parent_pairs = list(zip(page.tags, page.parents))
    block_parents = {parent for tag, parent in tag_parent_pairs if tag in BLOCK_TAGS}
    tags = [
        parent in block_parents if tag == LOOSE_TEXT else tag != "br"
        for tag, parent in tag_parent_pairs
    ]
    sums = (
        page.subtree_sums(
            [0 if skipped else n for n, skipped in zip(values, boilerplate)]
        )
        for values in (direct_chars, tags, link_chars, links)
    )
    return [
        NodeCounts(chars, n_tags - own_tag, *rest)
        for own_tag, chars, n_tags, *rest in zip(tags, *sums)
    ]


def _find_reply_lists(page: Page, counts: list[NodeCounts]) -> Iterator[int]:
    """Yield elements made up mostly of same-structure children, each a byline and then a block."""
    sibling_groups = defaultdict(list)
    for node in (node for node, tag in enumerate(page.tags) if tag in _REPLY_TAGS):
        children = [child for child in page.children(node) if counts[child].chars]
        tags = tuple(page.tags[child] for child in children)
        has_byline = (
            children
            and tags[0] not in HEADING_TAGS
            and counts[children[0]].chars <= _BYLINE_CHARS
        )
        if has_byline and BLOCK_TAGS.intersection(tags[1:]):
            sibling_groups[page.parents[node], tags].append(counts[node].chars)
    for (parent, _), sizes in sibling_groups.items():
        if len(sizes) > 1 and counts[parent].chars - sum(sizes) <= _BYLINE_CHARS:
            yield parent


def _find_comment_sections(page: Page, counts: list[NodeCounts]) -> set[int]:
    """Return reply lists that follow an article with a heading, excluding any nested inside one."""
    reply_lists = set(_find_reply_lists(page, counts))
    if not reply_lists:
        return reply_lists
    in_reply_list = page.inherited([node in reply_lists for node in range(len(counts))])
    reply_chars = page.subtree_sums(
        [c.chars * (node in reply_lists) for node, c in enumerate(counts)]
    )
    heading_parents = {
        parent for parent, tag in zip(page.parents, page.tags) if tag in HEADING_TAGS
    }
    articles = {
        node
        for node in heading_parents
        if not in_reply_list[node]
        and counts[node].chars - counts[node].link_chars - reply_chars[node]
        >= _STORY_CHARS
    }
    title_parents = {
        parent for parent, tag in zip(page.parents, page.tags) if tag == "h1"
    }
    in_article = page.inherited(
        [
            node in articles or node in title_parents or t == "article"
            for node, t in enumerate(page.tags)
        ]
    )
    first_article_end = min((page.ends[node] for node in articles), default=len(counts))
    return {
        node
        for node in reply_lists
        if node >= first_article_end and not in_article[node]
    }


class _Densities:
    """Each element's density, its child density sum, and the subtree node with the largest sum."""

    def __init__(self, page: Page, counts: list[NodeCounts]):
        self.own = [composite_density(node, counts[0]) for node in counts]
        self.sums = [0.0] * len(counts)
        self.best = list(range(len(counts)))
        for node in range(len(counts) - 1, 0, -1):
            self.sums[page.parents[node]] += self.own[node]
        for node in range(len(counts) - 1, 0, -1):
            if (
                self.best_sum(node) >= self.best_sum(page.parents[node])
                and counts[node].chars
            ):
                self.best[page.parents[node]] = self.best[node]

    def best_sum(self, node: int) -> float:
        return self.sums[self.best[node]]


def _find_content_core(
    page: Page, counts: list[NodeCounts], densities: _Densities, titles: list[int]
) -> int:
    """Return the node with the top density sum, preferring titled content to long discussions."""
    candidates = []
    articles = page.enclosing({"article", "main"})
    containers = page.enclosing(CONTAINER_TAGS)
    for title in titles:
        article = articles[title]
        candidate = article or containers[title]
        is_major = article or densities.best_sum(
            candidate
        ) >= _MAJOR_PART * densities.best_sum(0)
        if is_major and counts[candidate].chars >= 2 * counts[title].chars:
            candidates.append(candidate)
    return densities.best[max(candidates, key=densities.best_sum, default=0)]


def _find_continuation_elements(
    page: Page, densities: _Densities, core: int, root: int
) -> Iterator[int]:
    """Yield elements at the same level as ``root`` that continue its text.

    Traversal only descends into elements that meet the minimum density on the path from the body to
    ``core``. Containers must also match the structure of ``root``, to exclude notices and replies.
    """
    paragraph_parents = {
        parent for tag, parent in zip(page.tags, page.parents) if tag == "p"
    }

    def get_signature(node: int) -> tuple:
        classes = page.attributes[node].get("class")
        return page.tags[node], classes, page.depths[node], node in paragraph_parents

    threshold, node = (
        min(densities.own[ancestor] for ancestor in page.path_to_body(core)),
        0,
    )
    while node < len(page.tags):
        tag, is_dense = page.tags[node], densities.own[node] >= threshold
        is_major = densities.sums[node] >= _MAJOR_PART * densities.sums[core]
        if tag in BLOCK_TAGS and tag not in CONTAINER_TAGS:
            is_continuation = 0 < page.parents[node] == page.parents[root]
        else:
            is_candidate = (
                tag == "section"
                or is_dense
                and (is_major or "class" in page.attributes[node])
            )
            is_continuation = is_candidate and get_signature(node) == get_signature(
                root
            )
        if is_continuation:
            yield node
        node = node + 1 if is_dense else page.ends[node]


def _find_title(
    page: Page, counts: list[NodeCounts], root: int, titles: list[int]
) -> int | None:
    """Return the heading at the start of ``root``, or the nearest eligible heading before it."""
    if page.tags[root] != "section":
        leading_nodes = range(root, min(root + 3, page.ends[root]))
        if headings := [
            node for node in leading_nodes if page.tags[node] in HEADING_TAGS
        ]:
            return headings[0]
    sibling_h2s = [n for n in page.children(page.parents[root]) if page.tags[n] == "h2"]
    preceding = [n for n in titles if n < root] or [
        n for n in sibling_h2s if n < root and counts[n].chars
    ]
    return max(preceding, default=None)


def _select_content(page: Page, counts: list[NodeCounts]) -> list[bool]:
    """Flag elements in the subtrees selected as main content by text density."""
    densities = _Densities(page, counts)
    titles = [
        node for node, tag in enumerate(page.tags) if tag == "h1" and counts[node].chars
    ]
    core = _find_content_core(page, counts, densities, titles)
    article = page.enclosing({"article"})[core]
    root = article or page.enclosing(CONTAINER_TAGS)[core]
    parts = (
        {root}
        if article
        else {root, *_find_continuation_elements(page, densities, core, root)}
    )
    headings = {
        _find_title(page, counts, part, titles) for part in (min(parts), root)
    } - {None}
    # Treat anything before the first title as a notice, even if it resembles the article text.
    start = min(headings, default=0)
    selected = headings | {part for part in parts if page.ends[part] > start}
    return page.inherited([node in selected for node in range(len(counts))])


def _is_menu(tag: str, node: NodeCounts) -> bool:
    mostly_links = (
        node.links >= _MENU_LINKS and node.link_chars > _MENU_LINK_SHARE * node.chars
    )
    return mostly_links and tag in _MENU_TAGS


def main_text(html: str) -> str:
    """Extract the article text from an HTML page, one block per line."""
    page = Page(html)
    direct_chars = _count_direct_chars(page)
    boilerplate = _flag_boilerplate(page, direct_chars)
    counts = _count(page, direct_chars, boilerplate)
    if comment_sections := _find_comment_sections(page, counts):
        boilerplate = page.inherited(
            [flag or n in comment_sections for n, flag in enumerate(boilerplate)]
        )
        counts = _count(page, direct_chars, boilerplate)
    menus = page.inherited(list(map(_is_menu, page.tags, counts)))
    flags = zip(_select_content(page, counts), boilerplate, menus)
    return page.text_of(
        [
            is_content and not (is_boilerplate or is_menu)
            for is_content, is_boilerplate, is_menu in flags
        ]
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        html_pages = batch["text"].cast(pa.large_binary()).to_pylist()
        texts = [main_text(html.decode(errors="replace")) for html in html_pages]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], texts], schema=batch.schema
        )


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract the article from ``html``, returning ``page_id``, ``url`` and ``text`` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty pages, and pages without an article, produce empty text. Unclosed
    elements are closed at the end of the page, and truncated tags are dropped. Ties in density sum
    resolve to the first, innermost subtree. Null and duplicate ids pass through, other columns are
    ignored, and no shuffle is needed.
    """
    html_df = pages_df.select("page_id", "url", or_empty("html").alias("text"))
    return html_df.mapInArrow(_extract_text_batches, html_df.schema)
