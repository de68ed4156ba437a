"""Lenient HTML parser that stores the DOM in flat lists to avoid stack overflows on deep nesting."""

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

# Standard HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "script style title template noscript iframe svg textarea".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("body main article section div td center form".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption".split(),
    "figure footer header hgroup hr legend li menu nav ol p pre summary table th tr ul".split(),
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
} | dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS))
_DOCUMENT_TAGS = {"html", "head", "body"}

# Pseudo-tag for the anonymous box that browsers create around text directly inside a container.
LOOSE_TEXT = "#text"


class Page(HTMLParser):
    """The visible elements and text of a parsed HTML page.

    Elements are indexed in document order, with the body at 0. The descendants of element ``n``
    are ``range(n + 1, ends[n])``. ``texts`` holds ``(element, text)`` pairs for text directly inside
    an element; a text of None marks a block boundary.
    """

    def __init__(self, html: str):
        super().__init__()
        self.tags, self.attributes = ["body"], [{}]
        self.parents = [0]
        self.depths = [0]
        self.ends = [0]
        self.texts: list[tuple[int, str | None]] = []
        self._open = [0]
        self._open_depths = defaultdict(list, body=[0])
        self._invisible = None
        # Browsers treat a marked section as a comment, whereas HTMLParser may reject it.
        self.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
        if not self.rawdata.startswith("<"):
            self.close()
        self._close_from(0)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self._open.pop()
            self.ends[node] = len(self.tags)
            self._open_depths[self.tags[node]].pop()
            if self.tags[node] in BLOCK_TAGS:
                self.texts.append((node, None))

    def _innermost_depth(self, tags: set[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._open_depths[tag])],
            default=0,
        )

    def _close_nearest(
        self, tags: set[str], boundary_tags: set[str] = frozenset()
    ) -> None:
        depth = self._innermost_depth(tags)
        if depth and depth >= self._innermost_depth(boundary_tags):
            self._close_from(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._invisible or tag in _DOCUMENT_TAGS:
            return
        if tag in _INVISIBLE_TAGS:
            self._invisible = tag
            return
        if tag in BLOCK_TAGS and self.tags[self._open[-1]] == LOOSE_TEXT:
            self._close_from(len(self._open) - 1)
        if tag in BLOCK_TAGS and tag != "br":
            self._close_nearest({"p"})
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        node = len(self.tags)
        self.tags.append(tag)
        self.attributes.append({name: (value or "") for name, value in attrs})
        self.parents.append(self._open[-1])
        self.depths.append(len(self._open))
        self.ends.append(node + 1)
        if tag in BLOCK_TAGS:
            self.texts.append((node, None))
        if tag not in _VOID_TAGS:
            self._open_depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self._invisible == tag:
            self._invisible = None
        elif not self._invisible:
            self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def handle_data(self, data: str) -> None:
        if self._invisible:
            return
        if self.tags[self._open[-1]] in CONTAINER_TAGS and data.strip():
            self.handle_starttag(LOOSE_TEXT, [])
        self.texts.append((self._open[-1], data))

    def children(self, node: int) -> Iterator[int]:
        """Yield the direct children of ``node`` in document order."""
        child = node + 1
        while child < self.ends[node]:
            yield child
            child = self.ends[child]

    def subtree_sums(self, values: list) -> list:
        """Return the sum of ``values`` over each element and its descendants."""
        sums = list(values)
        for node in range(len(sums) - 1, 0, -1):
            sums[self.parents[node]] += sums[node]
        return sums

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Return, for each element, whether it or any of its ancestors is flagged."""
        flags = list(flags)
        for node, parent in enumerate(self.parents):
            flags[node] = flags[node] or flags[parent]
        return flags

    def path_to_body(self, node: int) -> list[int]:
        """Return ``node`` and its ancestors, innermost first."""
        path = [node]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def enclosing(self, tags: set[str]) -> list[int]:
        """Return each element's closest ancestor-or-self with a tag in ``tags``, or 0 if none."""
        closest = [0] * len(self.tags)
        for node, (tag, parent) in enumerate(zip(self.tags, self.parents)):
            closest[node] = node if tag in tags else closest[parent]
        return closest

    def text_of(self, node_mask: list[bool]) -> str:
        """Return the direct text of the elements selected by ``node_mask``, one block per line."""
        blocks = [[]]
        for node, text in self.texts:
            if text is None:
                blocks.append([])
            elif node_mask[node]:
                blocks[-1].append(text)
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )
