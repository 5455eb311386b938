"""Parse HTML into a tree of text blocks, and align two such trees."""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = frozenset("article div form section".split())
_IMPLIED_TAGS = frozenset("body head html".split())
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
_HEADER_NAMES = frozenset("banner header masthead site-header".split())
# Classes such as "has-sidebar" or "tag-ads" describe the page rather than identify a section.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_SEPARATOR = re.compile(
    r"(?:(?<!\d)\d+)?(?:[\W_]+|\Z)|(?<=[a-z])(?=[A-Z][a-z]{2})"
)
_SERIAL_NUMBER = re.compile(r"(?<=[a-z]{4})[-_]?\d{3,}")
# These are not valid code points, and very long ones exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_MAX_DEPTH = 200
_MAX_ALIGNED_PER_END = 48


class Node(NamedTuple):
    """An element in a document-order list. Only leaves have ``text``; the root has no parent."""

    label: str
    parent: int
    text: str


class _Role(NamedTuple):
    label: str
    is_block: bool = True
    is_unread: bool = False
    is_furniture: bool = False
    is_header: bool = False


@dataclass(slots=True)
class _Element:
    tag: str
    role: _Role
    is_furniture: bool = False
    children: list[_Element | str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0


def parse_html(page: str) -> list[Node]:
    """Parse a page into the block elements that contain readable text, tolerating malformed HTML.

    Drops anything the markup identifies as non-content: scripts, hidden elements, boilerplate
    such as navigation, forms, ads and comments, and link lists.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _IMPLIED_TAGS:
            continue
        if is_end_tag:
            builder.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.end()
    builder.add_text(page[position:])
    return builder.nodes()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [_Element("body", _Role("body"))]
        self._pieces: list[str] = []
        self._n_unread, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        if not self._n_unread:
            self._pieces.append(
                html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
            )
            if self._in_link:
                self._open[-1].n_link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        role = _classify_tag(
            tag, attributes if tag != "a" or "class" in attributes else ""
        )
        if role.is_block:
            self._end_block()
            self._end_implied(tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self._in_link = True
            self._open[-1].n_links += 1
        if tag in _VOID_TAGS or (attributes.endswith("/") and not role.is_block):
            return
        if (role.is_block or role.is_unread or self._n_unread) and len(
            self._open
        ) < _MAX_DEPTH:
            self._push(_Element(tag, role, role.is_furniture))

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = False
        if tag in _BLOCK_TAGS or self._n_unread or "-" in tag:
            self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())

    def nodes(self) -> list[Node]:
        self._pop_to(1)
        self._end_block()
        nodes, stack = [], [(self._open[0], -1)]
        while stack:
            element, parent = stack.pop()
            if isinstance(element, str):
                nodes.append(Node("text", parent, element))
            elif len(element.children) == 1 and isinstance(element.children[0], str):
                nodes.append(Node(element.role.label, parent, element.children[0]))
            else:
                stack.extend(
                    (child, len(nodes)) for child in reversed(element.children)
                )
                nodes.append(Node(element.role.label, parent, ""))
        return nodes

    def _push(self, element: _Element) -> None:
        if element.role.is_header:
            is_article_header = any(
                ancestor.tag in ("article", "main") for ancestor in self._open
            )
            element.is_furniture |= not is_article_header
        elif element.tag in ("h1", "main"):
            # Containers around the headline are layout, even if they are forms or named "sidebar".
            for ancestor in reversed(self._open):
                may_be_layout = (
                    ancestor.tag in _CONTAINER_TAGS and not ancestor.role.is_header
                )
                if ancestor.is_furniture and not may_be_layout:
                    break
                ancestor.is_furniture = False
        self._open.append(element)
        self._n_unread += element.role.is_unread

    def _end_block(self) -> None:
        self._in_link = False
        if self._pieces and not self._n_unread:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].children.append(text)
                self._open[-1].n_chars += len(text)
            self._pieces = []

    def _end_implied(self, tag: str) -> None:
        innermost = self._open[-1].tag
        if innermost == "p" or (
            innermost in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS)
        ):
            self._pop_to(len(self._open) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_nearest(*_IMPLICIT_CLOSE_RULES[tag])

    def _end_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._pop_to(depth)
            if depth >= len(self._open) or self._open[depth].tag in boundary_tags:
                return

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].role.is_block:
                self._end_block()
            element = self._open.pop()
            self._n_unread -= element.role.is_unread
            is_menu = (
                element.n_links >= 3 and element.n_link_chars > 0.8 * element.n_chars
            )
            element.is_furniture |= is_menu and element.tag != "p"
            if element.children and not element.is_furniture:
                parent = self._open[-1]
                parent.children.append(element)
                parent.n_chars += element.n_chars
                parent.n_link_chars += element.n_link_chars
                parent.n_links += element.n_links


@lru_cache(maxsize=1 << 12)
def _classify_tag(tag: str, attributes: str) -> _Role:
    """Classify an element from its start tag. Labels omit numbers that look like post ids."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    ]
    names = [name for name in names if not name.startswith(_MODIFIER_PREFIXES)]
    words = {
        word.lower() for name in names for word in _NAME_WORD_SEPARATOR.split(name)
    }
    is_block = tag in _BLOCK_TAGS or "-" in tag
    has_boilerplate_name = tag not in ("main", "h1") and not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or has_boilerplate_name
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    effective_tag = "main" if values.get("role") == "main" else tag
    return _Role(
        label=(
            f"{effective_tag}.{_SERIAL_NUMBER.sub('', names[0])}"
            if names
            else effective_tag
        ),
        is_block=is_block,
        is_unread=is_hidden
        or tag in _IGNORED_TAGS
        or (is_boilerplate and not is_block),
        is_furniture=is_boilerplate,
        is_header=tag == "header" or not _HEADER_NAMES.isdisjoint(names),
    )


def build_child_indices(nodes: Sequence[Node]) -> list[list[int]]:
    """Return the indices of each node's children."""
    children = [[] for _ in nodes]
    for idx, node in enumerate(nodes[1:], 1):
        children[node.parent].append(idx)
    return children


def align(page: Sequence[Node], pivot: Sequence[Node]) -> dict[int, int]:
    """Map a page's nodes to a pivot page's nodes using simple tree matching (Yang, 1991).

    Nodes match if their labels and their parents match, and sibling order is preserved. The best
    matching has the most nodes, with nodes of equal text counting double.

    This takes quadratic time, so very long child lists are first paired by shared text, regardless
    of position. The remaining children are aligned at both ends, and then paired by label.
    """
    limit = _MAX_ALIGNED_PER_END
    page_children = build_child_indices(page)
    pivot_children = build_child_indices(pivot)

    def match_subtrees(node: int, pivot_node: int) -> tuple[int, tuple]:
        """Return the match score of two subtrees and their matched node pairs."""
        is_wide = (
            len(page_children[node]) > 2 * limit
            or len(pivot_children[pivot_node]) > 2 * limit
        )
        score, pairs = (match_greedily if is_wide else match_in_order)(
            page_children[node], pivot_children[pivot_node]
        )
        same_text = bool(page[node].text) and page[node].text == pivot[pivot_node].text
        return score + 1 + same_text, ((node, pivot_node), *pairs)

    def match_in_order(children: list[int], candidates: list[int]) -> tuple[int, tuple]:
        row = [(0, ())] * (len(candidates) + 1)
        for child in children:
            prev_row = row
            row = [(0, ())]
            label = page[child].label
            for column, candidate in enumerate(candidates):
                best = (
                    row[-1]
                    if row[-1][0] > prev_row[column + 1][0]
                    else prev_row[column + 1]
                )
                if label == pivot[candidate].label:
                    score, pairs = match_subtrees(child, candidate)
                    if prev_row[column][0] + score > best[0]:
                        best = prev_row[column][0] + score, prev_row[column][1] + pairs
                row.append(best)
        return row[-1]

    def match_greedily(children: list[int], candidates: list[int]) -> tuple[int, tuple]:
        matches = []
        unmatched_page = set(children)
        unmatched_pivot = set(candidates)

        def record_match(score: int, pairs: tuple) -> None:
            matches.append((score, pairs))
            unmatched_page.difference_update(node for node, _ in pairs)
            unmatched_pivot.difference_update(pivot_node for _, pivot_node in pairs)

        def match_by_key(get_keys: Callable[[Sequence[Node], int], list]) -> None:
            """Match each child to the first unmatched candidate that shares its rarest key."""
            candidates_by_key = defaultdict(deque)
            for candidate in sorted(unmatched_pivot):
                for key in get_keys(pivot, candidate):
                    candidates_by_key[pivot[candidate].label, key].append(candidate)
            for child in sorted(unmatched_page):
                queues = [
                    candidates_by_key[page[child].label, key]
                    for key in get_keys(page, child)
                ]
                for queue in queues:
                    while queue and queue[0] not in unmatched_pivot:
                        queue.popleft()
                if shortest_queue := min(filter(None, queues), key=len, default=None):
                    record_match(*match_subtrees(child, shortest_queue[0]))

        match_by_key(lambda tree, node: [tuple(_collect_leaf_texts(tree, node))])
        match_by_key(_collect_leaf_texts)
        ends = (
            nodes[:limit] + nodes[limit:][-limit:]
            for nodes in map(sorted, (unmatched_page, unmatched_pivot))
        )
        record_match(*match_in_order(*ends))
        match_by_key(lambda tree, node: [None])
        return sum(score for score, _ in matches), tuple(
            p for _, pairs in matches for p in pairs
        )

    return dict(match_subtrees(0, 0)[1])


def _collect_leaf_texts(nodes: Sequence[Node], root: int) -> list[tuple[str, str]]:
    """Return the label and text of each leaf in the subtree at ``root``."""
    end = root + 1
    while end < len(nodes) and nodes[end].parent >= root:
        end += 1
    return [(node.label, node.text) for node in nodes[root:end] if node.text]
