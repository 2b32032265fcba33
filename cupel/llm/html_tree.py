"""A lenient element tree parser for real-world, possibly malformed HTML.

Nodes are stored in a flat list in document order, so a subtree is a slice and traversal needs no
recursion, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"

# The element names below come from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav "
    "section td th".split()
)
BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "address blockquote br caption dd dl dt figcaption figure hgroup hr legend li menu ol p "
        "pre summary table tbody tfoot thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_CELL_TAGS = frozenset({"td", "th"})
_TABLE_TAGS = _CELL_TAGS | {"table", "tbody", "tfoot", "thead", "tr"}
# Eight digits are already outside the Unicode range; thousands exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# A start tag closes an open element in the first set, unless one in the second set lies between.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _CELL_TAGS),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, {"table"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, CONTAINERS)),
}


@dataclass(slots=True)
class Node:
    """An element or text node. Its subtree spans from its own list index to `end` (exclusive)."""

    tag: str
    parent: int
    end: int
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""


def parse_html(html: str) -> list[Node]:
    """Parse a page into a list of nodes with the body first, decoding character references."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    # Flush the remaining input as text, unless the page is truncated inside a tag or comment.
    if not builder.rawdata.startswith("<") or builder.rawdata == "<":
        builder.close()
    builder.close_from(0)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=-1, end=1)]
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list, body=[0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCKS and tag != "br":
            self._close({"p"}, {"button"})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        index = len(self.nodes)
        self.nodes.append(Node(tag, self._open[-1], index + 1, dict(attrs)))
        if tag not in _VOID_TAGS:
            self._open.append(index)
            self._open_by_tag[tag].append(index)

    def handle_endtag(self, tag: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        scope_tags = {"table"} if tag in _TABLE_TAGS else _CELL_TAGS
        if (
            tag not in BLOCKS
            and tag != "a"
            and self.nodes[self._open[-1]].tag in CONTAINERS
        ):
            return
        if (
            not self._close(HEADINGS if tag in HEADINGS else {tag}, scope_tags)
            and tag == "p"
        ):
            self.handle_starttag("br", [])

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node(TEXT, self._open[-1], len(self.nodes) + 1, text=data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close_from(self, index: int) -> None:
        """Close the open element at `index` and all of its open descendants."""
        while self._open and self._open[-1] >= index:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._open_by_tag[node.tag].pop()

    def _close(
        self, tags: set[str] | frozenset[str], scope_tags: set[str] | frozenset[str]
    ) -> bool:
        index = self._innermost(tags)
        in_scope = index > 0 and index >= self._innermost(scope_tags)
        if in_scope:
            self.close_from(index)
        return in_scope

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        return max(
            [indices[-1] for tag in tags if (indices := self._open_by_tag[tag])],
            default=0,
        )
