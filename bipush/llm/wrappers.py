"""Wrapper induction: use the template shared by a host's pages to extract article content."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from bipush.llm.dom import HEADING_TAGS, Node, align, build_child_indices

# Tags that structure text rather than page layout.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre text th ul".split()
)
# Minimum support to treat an in-article paragraph as boilerplate; near duplicates share some too.
_MIN_CONFIDENT_PAGES = 5
_MIN_CONFIDENT_RATIO = 0.8
# Text in repeated records, such as comments or teasers, is down-weighted by this factor.
_RECORD_DISCOUNT = 8
_NO_NODE = -1


class Block(NamedTuple):
    """A node in a page outline, with a hash of its text as ``text`` and that text's ``weight``."""

    label: str
    parent: int
    text: int
    weight: int

    @property
    def tag(self) -> str:
        return _extract_tag(self.label)


def build_outline(nodes: Sequence[Node]) -> list[Block]:
    """Replace each node's text with a hash and a weight: its length, discounted in record lists."""
    children = build_child_indices(nodes)

    def is_record(idx: int) -> bool:
        tags = [_extract_tag(nodes[child].label) for child in children[idx]]
        has_mixed_labels = len({nodes[child].label for child in children[idx]}) > 1
        return has_mixed_labels and HEADING_TAGS.isdisjoint(tags)

    def get_signature(idx: int) -> tuple:
        return nodes[idx].parent, nodes[idx].label, nodes[children[idx][0]].label

    signatures = {
        idx: get_signature(idx) for idx in range(len(nodes)) if is_record(idx)
    }
    signature_counts = Counter(signatures.values())
    in_record_list = []
    outline = []
    for idx, (label, parent, text) in enumerate(nodes):
        in_record_list.append(
            idx > 0
            and (in_record_list[parent] or signature_counts[signatures.get(idx)] > 1)
        )
        weight = -(-len(text) // _RECORD_DISCOUNT) if in_record_list[idx] else len(text)
        outline.append(
            Block(label, parent, zlib.crc32(text.encode()) + 1 if text else 0, weight)
        )
    return outline


def layout_of(outline: Sequence[Block]) -> int:
    """Hash the container paths into a layout fingerprint that ignores article paragraphs."""
    path_hashes = [0]
    for block in outline[1:]:
        parent_hash = path_hashes[block.parent]
        path_hashes.append(
            parent_hash
            if block.label in _PROSE_TAGS
            else zlib.crc32(block.label.encode(), parent_hash)
        )
    return sum(set(path_hashes))


class Slot(NamedTuple):
    """Text statistics for one pivot node, aggregated over the pages aligned to the pivot.

    Attributes:
        weight: Average weight of variable text per page.
        constant, support: The most common text and its page count, if at least two pages have it.
        n_filled: Number of pages that have this node.
        n_recurring: Number of those pages whose text at this node also appears on another page.
    """

    weight: float = 0.0
    constant: int | None = None
    support: int = 0
    n_filled: int = 0
    n_recurring: int = 0

    @property
    def rotates(self) -> bool:
        """Whether this slot rotates through a few recurring texts, such as ads."""
        return self.n_recurring >= max(
            _MIN_CONFIDENT_PAGES, _MIN_CONFIDENT_RATIO * self.n_filled
        )


def find_rotating_labels(pivot: Sequence[Block], slots: Mapping[int, Slot]) -> set[str]:
    """Return the pivot labels whose slots all hold rotating text."""
    non_rotating_labels = {
        pivot[node].label for node, slot in slots.items() if not slot.rotates
    }
    return {pivot[node].label for node in slots} - non_rotating_labels


class Wrapper:
    """A template built from the slots of ``n_pages`` distinct pages and their host's rotating labels."""

    def __init__(
        self,
        pivot: Sequence[Block],
        slots: Mapping[int, Slot],
        n_pages: int,
        rotating_labels: set[str],
    ):
        self._pivot = pivot
        self._slots = slots
        self._n_pages = n_pages
        # Never treat the label holding this layout's article as an ad, even if it rotates elsewhere.
        self._rotating = rotating_labels - {
            pivot[max(slots, key=lambda node: slots[node].weight)].label
        }
        self._support = {
            (pivot[node].label, slot.constant): slot.support
            for node, slot in slots.items()
        }
        self._sure = max(_MIN_CONFIDENT_PAGES, _MIN_CONFIDENT_RATIO * n_pages)

    def article(self, outline: Sequence[Block]) -> list[int]:
        """Return the indices of a page's content blocks."""
        alignment = align(outline, self._pivot)
        slots = [
            self._slots.get(alignment.get(idx), Slot()) for idx in range(len(outline))
        ]
        support = [self._support.get((block.label, block.text), 0) for block in outline]
        variable_indices = [
            idx for idx, block in enumerate(outline) if block.text and not support[idx]
        ]
        weights = [slot.weight for slot in slots]
        for idx in variable_indices:
            weights[idx] += outline[idx].weight / self._n_pages
        headline = next(
            (idx for idx in variable_indices if outline[idx].tag == "h1"), _NO_NODE
        )
        content_range = _WeightedTree(outline, weights).content_slot(headline)

        variable_labels = {
            outline[idx].label for idx in variable_indices if idx in content_range
        }
        article_labels = _PROSE_TAGS | variable_labels - self._rotating

        def is_content(idx: int) -> bool:
            block = outline[idx]
            is_article_element = (
                block.label in article_labels or block.tag in HEADING_TAGS
            )
            return bool(block.text) and is_article_element and support[idx] < self._sure

        headline_precedes = headline in range(content_range.start)
        contains_h1 = any(outline[idx].tag == "h1" for idx in content_range)
        return ([headline] if headline_precedes and not contains_h1 else []) + list(
            filter(is_content, content_range)
        )


class _WeightedTree:
    """An outline annotated with the total weight of variable text in each subtree."""

    def __init__(self, outline: Sequence[Block], weights: list[float]):
        self._outline = outline
        self._children = build_child_indices(outline)
        self._weight = list(weights)
        self._size = [1] * len(outline)
        for idx in range(len(outline) - 1, 0, -1):
            self._weight[outline[idx].parent] += self._weight[idx]
            self._size[outline[idx].parent] += self._size[idx]

    def content_slot(self, headline: int) -> range:
        """Find the content subtree by descending while one container dominates the variable text."""
        node = 0
        for tag in ("main", "article"):
            candidates = [
                idx for idx in self._subtree(node) if self._outline[idx].tag == tag
            ]
            with_headline = [
                idx for idx in candidates if headline in self._subtree(idx)
            ]
            best = max(
                with_headline or candidates, key=self._weight.__getitem__, default=node
            )
            node = (
                best
                if with_headline or 4 * self._weight[best] >= self._weight[node]
                else node
            )
        while self._outline[node].tag != "article" and (
            content_child := self._home(node, headline)
        ):
            node = content_child
        return self._subtree(node)

    def _subtree(self, node: int) -> range:
        return range(node, node + self._size[node])

    def _home(self, node: int, headline: int) -> int | None:
        """Return the child container that holds the article, or None.

        The candidate is the first child above a weight threshold, which is lower for children
        that contain or follow the headline.
        """
        children = self._children[node]
        weights = self._weight
        total_weight = sum(weights[child] for child in children)

        def is_dominant(child: int) -> bool:
            at_or_after_headline = (
                headline in self._subtree(node) and headline < self._subtree(child).stop
            )
            return weights[child] > total_weight * (
                0.25 if at_or_after_headline else 0.6
            )

        best = next(filter(is_dominant, children), None)
        if best is None or not self._is_container(best):
            return None
        # Sibling paragraphs, or sibling sections with the same label, are also part of the article.
        article_labels = _PROSE_TAGS - {"h1", "text"} | {self._outline[best].label} - {
            "div",
            "td",
            "tr",
        }
        siblings = (
            (self._outline[child], weights[child])
            for child in children
            if child != best
        )
        sibling_weight = sum(
            weight
            for block, weight in siblings
            if {block.label, block.tag} & article_labels
        )
        return best if 10 * sibling_weight <= total_weight else None

    def _is_container(self, node: int) -> bool:
        """Check for a container. A named element counts even if it has one block on this page."""
        block = self._outline[node]
        return block.tag not in _PROSE_TAGS and bool(
            self._children[node] or block.label != block.tag
        )


def _extract_tag(label: str) -> str:
    return label.partition(".")[0]
