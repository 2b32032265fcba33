"""Extract the main text of a web page using composite text density.

Prose has many characters per tag and few links, while menus have the opposite. Each node is scored
with its own density and its density sum (the total density of its children). The subtree with the
highest sum is the core of the article, and the minimum density on its path to the body is the
threshold for additional sections (Sun, Song and Liao, "DOM based content extraction via text
density", 2011).

Density cannot distinguish an article from a long comment or notice, so elements marked up as
boilerplate are removed first. An `article` element narrows the search for the core and is never
split, but the text may continue outside it, in dense sections or in other articles.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.columns import sanitize_text, with_struct_fields
from cupel.llm.html_tree import BLOCKS, CONTAINERS, TEXT, Node, parse_html
from cupel.llm.tasks import Fields, to_python_strings, make_text_udf

# Elements whose content is not rendered as body text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist dialog iframe noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Qualifiers that cancel a keyword match: an element with `has-sidebar` is not itself a sidebar.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_LIST_TAGS = frozenset({"div", "ol", "section", "ul"})
_LINK_DENSITY_THRESHOLD = 0.8
# A sibling of an untitled core is included if it reaches this fraction of the core's density sum.
_EXTRA_SECTION_RATIO = 0.5
# An untitled article is treated as a teaser below this fraction of the page's characters. So is a
# low-density article with links next to the core, below this fraction of the core's characters.
_TEASER_RATIO = 0.2
# The text around the title is treated as the article if it exceeds the maximum lead length, or this
# fraction of the characters in the densest subtree.
_MAX_LEAD_CHARS = 800
_TITLED_RATIO = 0.5


def extract_main_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add `text` and `n_chars` (code points) to `pages`, replacing any columns with those names.

    The text is extracted by `main_text`. Null HTML and boilerplate-only pages produce an empty
    string. Each row is processed independently and in full, with no shuffle.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, _extract_text_batch, "text string, n_chars long"
    )
    return with_struct_fields(pages, extract_udf(sanitize_text(html_column)))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed.

    Malformed markup is repaired much as in a browser. Ties in density sum go to the first subtree.
    """
    page = _Page(parse_html(html))
    lines = (
        " ".join(block.split())
        for root in page.content()
        for block in page.blocks(root)
    )
    return "\n".join(line for line in lines if line)


@dataclass(slots=True)
class SubtreeStats:
    """Text and tag statistics for a subtree. Counts exclude whitespace and the root's own tag."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_blocks: bool = False
    has_title: bool = False
    has_main: bool = False


def composite_density(stats: SubtreeStats, body: SubtreeStats) -> float:
    """Compute characters per tag, penalized by the subtree's share of link text and link tags."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    link_chars = max(stats.link_chars, 1)
    link_weight = stats.chars / max(stats.chars - stats.link_chars, 1) * link_chars
    base = math.log(link_weight + body.link_chars / body.chars * stats.chars + math.e)
    inverse_link_ratio = stats.chars / link_chars * tags / max(stats.link_tags, 1)
    return stats.chars / tags * math.log(inverse_link_ratio, base)


class _Page:
    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self._is_dropped = [_is_hidden(node) for node in nodes]
        self._masses = self._weigh()
        self._drop_surroundings()
        self._masses = self._weigh()
        self._densities = [0.0] * len(nodes)
        self._sums = [0.0] * len(nodes)
        for idx in self._shown(0):
            self._densities[idx] = composite_density(self._masses[idx], self._masses[0])
            if idx:
                self._sums[nodes[idx].parent] += self._densities[idx]

    def content(self) -> list[int]:
        """Return the root indices of the article's subtrees, in document order."""
        scope = self._declared_content()
        core = self._container_of(self._densest(self._titled_region(scope)))
        articles = (
            idx for idx in self._path(core) if self._nodes[idx].tag == "article"
        )
        core = next(articles, core)
        path = list(self._path(core))
        threshold = min(self._densities[idx] for idx in path)
        if self._nodes[core].tag == "article":
            scope = next((idx for idx in path if _is_main(self._nodes[idx])), 0)
            candidates = [
                *self._further_parts(scope, path, threshold),
                *self._peers(scope, path),
            ]
            extra_roots = (
                idx for idx in candidates if not self._is_teaser(idx, core, threshold)
            )
        else:
            extra_roots = self._further_parts(scope, path, threshold)
        roots = self._outermost([core, *extra_roots])
        return [*self._title_before(roots, scope), *roots]

    def blocks(self, root: int) -> Iterator[str]:
        """Yield the text of a subtree, split at block element boundaries."""
        fragments, block_ends, idx = [], set(), root
        while idx < self._nodes[root].end:
            node = self._nodes[idx]
            if node.tag in BLOCKS or idx in block_ends:
                yield "".join(fragments)
                fragments.clear()
            if node.tag in BLOCKS:
                block_ends.add(node.end)
            fragments.append(node.text)
            idx = (
                node.end
                if self._is_dropped[idx] or self._is_link_list(idx)
                else idx + 1
            )
        yield "".join(fragments)

    def _shown(self, root: int) -> Iterator[int]:
        idx, end = root, self._nodes[root].end
        while idx < end:
            if self._is_dropped[idx]:
                idx = self._nodes[idx].end
            else:
                yield idx
                idx += 1

    def _path(self, idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = self._nodes[idx].parent

    def _weigh(self) -> list[SubtreeStats]:
        all_stats = [SubtreeStats() for _ in self._nodes]
        visible, link_end = list(self._shown(0)), 0
        for idx in visible:
            node = self._nodes[idx]
            if _is_link(node):
                link_end = max(link_end, node.end)
            elif node.tag == TEXT:
                all_stats[idx].chars = len("".join(node.text.split()))
                all_stats[idx].link_chars = (
                    all_stats[idx].chars if idx < link_end else 0
                )
        for idx in reversed(visible[1:]):
            node, stats = self._nodes[idx], all_stats[idx]
            stats.has_title |= node.tag == "h1" and stats.chars > stats.link_chars
            stats.has_main |= _is_main(node)
            parent_stats = all_stats[node.parent]
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + (node.tag != TEXT)
            parent_stats.link_tags += stats.link_tags + _is_link(node)
            parent_stats.has_blocks |= stats.has_blocks or node.tag in BLOCKS
            parent_stats.has_title |= stats.has_title
            parent_stats.has_main |= stats.has_main
        return all_stats

    def _drop_surroundings(self) -> None:
        """Drop boilerplate elements, unless they wrap the page or contain the article's title."""
        content_end = 0
        for idx in self._shown(0):
            node, stats = self._nodes[idx], self._masses[idx]
            if markers := _boilerplate_markers(node):
                has_most_text = (
                    2 * stats.chars > self._masses[0].chars and "header" not in markers
                )
                is_page_form = (
                    node.tag == "form" and stats.chars == self._masses[0].chars
                )
                is_wrapper = (has_most_text and stats.has_title) or is_page_form
                is_title = idx < content_end and stats.has_title
                self._is_dropped[idx] = not (stats.has_main or is_wrapper or is_title)
            if node.tag == "article" or _is_main(node):
                content_end = max(content_end, node.end)

    def _declared_content(self) -> int:
        """Return the `article` or `main` element with the content, falling back to the body."""

        def priority(idx: int) -> tuple[bool, bool, int]:
            stats = self._masses[idx]
            return (
                self._nodes[idx].tag == "article",
                stats.has_title,
                stats.chars - stats.link_chars,
            )

        min_chars = _TEASER_RATIO * self._masses[0].chars
        candidates = (
            idx
            for idx in self._shown(0)
            if (self._nodes[idx].tag == "article" or _is_main(self._nodes[idx]))
            and (self._masses[idx].has_title or self._masses[idx].chars > min_chars)
        )
        return max(candidates, key=priority, default=0)

    def _titled_region(self, scope: int) -> int:
        """Return the smallest article-length subtree containing the title, or else `scope`.

        Unmarked comments can score higher than the article, but they do not contain its title.
        """
        titles = self._titles(scope)
        if len(titles) != 1:
            return scope
        densest = self._masses[self._container_of(self._densest(scope))]
        cutoff = self._masses[titles[0]].chars + min(
            _TITLED_RATIO * densest.chars, _MAX_LEAD_CHARS
        )
        for idx in takewhile(lambda ancestor: ancestor > scope, self._path(titles[0])):
            if self._masses[idx].chars - self._masses[idx].link_chars > cutoff:
                return idx
        return scope

    def _titles(self, scope: int) -> list[int]:
        headings = (idx for idx in self._shown(scope) if self._nodes[idx].tag == "h1")
        return [idx for idx in headings if self._masses[idx].has_title]

    def _densest(self, root: int) -> int:
        return max(self._shown(root), key=self._sums.__getitem__)

    def _container_of(self, idx: int) -> int:
        """Return the nearest standalone container at or above a node.

        This keeps a paragraph, list, quotation or plain section together with its sibling blocks.
        """

        def is_standalone(idx: int) -> bool:
            node, stats = self._nodes[idx], self._masses[idx]
            is_fragment = node.tag == "section" or (
                node.tag == "div" and not stats.has_blocks
            )
            is_marked = bool(node.attributes) or stats.has_title
            return node.tag in CONTAINERS and (is_marked or not is_fragment)

        return next(filter(is_standalone, self._path(idx)))

    def _further_parts(
        self, scope: int, path: list[int], threshold: float
    ) -> Iterator[int]:
        """Yield subtrees outside the core whose density or markup marks them as article content."""
        core = self._nodes[path[0]]
        ancestors = set(path[1:])
        idx = scope
        core_has_title = self._masses[path[0]].has_title
        min_sum = (
            math.inf if core_has_title else _EXTRA_SECTION_RATIO * self._sums[path[0]]
        )
        while idx < self._nodes[scope].end:
            node = self._nodes[idx]
            if idx in ancestors:
                idx += 1
            elif idx == path[0]:
                idx = node.end
            elif _has_same_tag_and_class(node, core):
                yield idx
                idx = node.end
            elif self._densities[idx] < threshold or self._is_dropped[idx]:
                idx = node.end
            elif self._sums[idx] >= min_sum and node.parent == core.parent:
                yield idx
                idx = node.end
            else:
                idx += 1

    def _peers(self, scope: int, path: list[int]) -> Iterator[int]:
        """Yield articles nested in the same tags and classes as the core or an article above it."""
        core_path = path[: path.index(scope)][::-1]
        depths = {scope: 0}
        for idx in self._shown(scope):
            node = self._nodes[idx]
            depth = depths.get(node.parent, len(core_path))
            if depth == len(core_path) or node.tag != self._nodes[core_path[depth]].tag:
                continue
            if node.tag == "article" and idx != core_path[depth]:
                yield idx
            elif node.attributes.get("class") == self._nodes[
                core_path[depth]
            ].attributes.get("class"):
                depths[idx] = depth + 1

    def _is_teaser(self, idx: int, core: int, threshold: float) -> bool:
        """Check whether a subtree has low density, is short and contains links.

        Density alone is not enough: on a page of only articles, half may miss the threshold.
        """
        stats = self._masses[idx]
        is_short = stats.chars < _TEASER_RATIO * self._masses[core].chars
        return self._densities[idx] < threshold and is_short and stats.link_tags > 0

    def _outermost(self, indices: list[int]) -> list[int]:
        """Return the node indices in document order, excluding any nested inside another."""
        roots: list[int] = []
        for idx in sorted(indices):
            if not roots or idx >= self._nodes[roots[-1]].end:
                roots.append(idx)
        return roots

    def _title_before(self, roots: list[int], scope: int) -> list[int]:
        """Return the last title before `roots`, unless they already contain one.

        A title is too short to be selected by density.
        """
        if any(self._masses[root].has_title for root in roots):
            return []
        return [idx for idx in self._titles(scope) if self._nodes[idx].end <= roots[0]][
            -1:
        ]

    def _is_link_list(self, idx: int) -> bool:
        stats = self._masses[idx]
        is_mostly_links = stats.link_chars > _LINK_DENSITY_THRESHOLD * stats.chars
        return is_mostly_links and self._nodes[idx].tag in _LIST_TAGS


def _is_link(node: Node) -> bool:
    return node.tag == "a" and "href" in node.attributes


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _is_hidden(node: Node) -> bool:
    attributes = node.attributes
    if node.tag in _NON_CONTENT_TAGS or "hidden" in attributes:
        return True
    style = attributes.get("style")
    return attributes.get("aria-hidden") == "true" or bool(
        style and _HIDDEN_STYLE_PATTERN.search(style)
    )


def _boilerplate_markers(node: Node) -> set[str]:
    """Return the tag, role and class/id keywords that mark an element as boilerplate."""
    markers = {node.tag} & _BOILERPLATE_TAGS
    if node.attributes and (node.tag in BLOCKS or node.tag == "ins"):
        markers |= {node.attributes.get("role")} & _BOILERPLATE_ROLES
        names = (
            f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}"
        )
        for name in names.split():
            tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
            if not tokens & _QUALIFIERS:
                markers |= tokens & _BOILERPLATE_KEYWORDS
    return markers


def _has_same_tag_and_class(node: Node, core: Node) -> bool:
    classes = core.attributes.get("class")
    return (
        bool(classes)
        and node.tag == core.tag
        and node.attributes.get("class") == classes
    )


def _extract_text_batch(pages: pa.Array) -> Fields:
    texts = [main_text(html) for html in to_python_strings(pages)]
    return {"text": texts, "n_chars": [len(text) for text in texts]}
