"""Main content extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density", 2011. Articles have
many characters per tag and little link text. Each element gets a density score reflecting this, and
the article is located at the element whose children have the highest density sum. The minimum
density on the path from that element to the body is the page's threshold for additional content.

Density alone cannot distinguish an article from a long notice or comment, so elements that the
markup identifies as boilerplate are scored as link text and never selected.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from plantlake.llm.columns import apply_text_udf
from plantlake.llm.page_tree import BLOCK_TAGS, Element, PageTree

# Additional subtrees need this fraction of the highest density sum, unless they have the same CSS
# class as the densest subtree.
MIN_DENSITY_RATIO = 0.5
# A list or container with multiple links and at least this fraction of link text is a menu.
MENU_LINK_SHARE = 0.7

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article: one line per block, whitespace collapsed.

    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Density ties go to the outer subtree, then to the first in document order.
    Rows are processed independently, without a shuffle. An existing ``text`` column is replaced.
    """
    return pages.withColumn(
        "text", apply_text_udf(_extract_text_batch, "string", html_col)
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    tree = PageTree(html)
    content_elements = _select_content_elements(_compute_densities(tree.elements))
    blocks = (
        " ".join(
            "".join(
                text for element, text in group if element in content_elements
            ).split()
        )
        for is_text, group in groupby(tree.pieces, bool)
        if is_text
    )
    return "\n".join(filter(None, blocks))


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted towards elements with less link text and fewer links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    return chars / tags * log(inverse_link_ratio, log(link_penalty + e))


class _Subtree:
    """Text and link statistics for an element and its descendants."""

    def __init__(self, element: Element, children: list["_Subtree"]) -> None:
        self.element = element
        self.children = children
        self.parent = None
        content = [child for child in children if not child.is_furniture]
        self.is_block = element.tag in BLOCK_TAGS or any(
            child.is_block for child in children
        )
        self.has_headline = element.tag == "h1" or any(
            child.has_headline for child in content
        )
        is_landmark = element.is_main or (
            element.tag == "article" and self.has_headline
        )
        nested_landmarks = [
            landmark for child in children for landmark in child.landmarks
        ]
        self.landmarks = nested_landmarks or [self] * is_landmark
        # Landmarks override the boilerplate flag, because some pages wrap all their content in a
        # form or in a container named after its sidebar.
        self.is_furniture = element.is_furniture and not self.landmarks

        self.chars = element.chars
        self.tags = len(children) + element.breaks
        self.link_chars = self.link_tags = self.menu_chars = 0
        for child in children:
            child.parent = self
            self.chars += child.chars
            self.tags += child.tags
            self.link_chars += child.link_chars
            self.link_tags += child.link_tags + (child.element.tag == "a")
            self.menu_chars += 0 if child.is_furniture else child.menu_chars
        if element.in_link or self.is_furniture:
            self.link_chars = self.chars
        self.is_menu = (
            self.link_tags > 1
            and self.link_chars >= MENU_LINK_SHARE * self.chars
            and self.is_block
            and element.tag not in _PROSE_TAGS
            and not self.has_headline
        )
        if self.is_menu:
            self.menu_chars = self.chars
        self.density = self.density_sum = 0.0
        self.densest = self

    def weigh(self, page_link_ratio: float) -> None:
        """Compute this subtree's density scores. Its children must be scored first."""
        if self.is_furniture:
            return
        chars = self.chars
        link_chars = self.link_chars
        tags = self.tags
        link_tags = self.link_tags
        self.density = composite_density(
            chars, link_chars, tags, link_tags, page_link_ratio
        )
        inline_counts = [chars, link_chars, tags - self.element.breaks, link_tags]
        blocks = [child for child in self.children if child.is_block]
        for child in blocks:
            is_link = child.element.tag == "a"
            child_counts = (
                child.chars,
                child.link_chars,
                child.tags + 1,
                child.link_tags + is_link,
            )
            inline_counts = [
                total - count for total, count in zip(inline_counts, child_counts)
            ]
        # As in a browser, text and inline elements between blocks count as one additional child.
        self.density_sum = sum(child.density for child in blocks)
        self.density_sum += composite_density(*inline_counts, page_link_ratio)
        self.densest = _densest_subtree([self, *(child.densest for child in blocks)])

    def path_to_body(self) -> Iterator["_Subtree"]:
        node = self
        while node:
            yield node
            node = node.parent

    def widened(self) -> "_Subtree":
        """Return the enclosing article, searching up to its headline without crossing a menu."""
        for node in self.path_to_body():
            if self.element.article:
                if node.element is self.element.article:
                    return node
            elif node.has_headline or node.element.is_main:
                return node
            elif node.parent and node.parent.menu_chars > node.menu_chars:
                return node
        return node


def _extract_text_batch(pages: Sequence[bytes]) -> pa.Array:
    return pa.array([main_text(page.decode()) for page in pages], pa.string())


def _compute_densities(elements: Sequence[Element]) -> _Subtree:
    """Compute densities for all elements bottom-up and return the body subtree."""
    subtrees = {}
    for element in reversed(elements):
        visible_children = [
            subtrees[child] for child in element.children if not child.is_unseen
        ]
        subtrees[element] = _Subtree(element, visible_children)
    body = subtrees[elements[0]]
    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for subtree in subtrees.values():
        subtree.weigh(page_link_ratio)
    return body


def _select_content_elements(body: _Subtree) -> set[Element]:
    """Return the elements whose direct text belongs to the article."""
    candidates = [
        landmark for landmark in body.landmarks if landmark.densest.density_sum
    ]
    search_root = max(
        candidates or [body], key=lambda subtree: subtree.densest.density_sum
    )
    best = search_root.densest
    threshold = min(node.density for node in best.path_to_body())

    selected, stack = {best}, [search_root]
    while stack:
        node = stack.pop()
        if node.density >= threshold and not node.is_furniture:
            densest = node.densest
            same_class = (
                best.element.css_class
                and densest.element.css_class == best.element.css_class
            )
            if (
                same_class
                or densest.density_sum >= MIN_DENSITY_RATIO * best.density_sum
            ):
                selected.add(densest)
            stack += (child for child in node.children if child.is_block)

    content_elements = set()
    stack = [*selected, *(node.widened() for node in selected)]
    while stack:
        node = stack.pop()
        is_noise = node.is_furniture or (node.is_menu and node.density <= threshold)
        if not is_noise and node.element not in content_elements:
            content_elements.add(node.element)
            stack += node.children
    return content_elements


def _densest_subtree(subtrees: Sequence[_Subtree]) -> _Subtree:
    return max(subtrees, key=lambda subtree: subtree.density_sum)
