"""Inside a task: inducing a wrapper from pages of one site, and reading their articles with it.

The wrapper is a tree of slots. Each page is aligned with it by simple tree matching (Yang, 1991),
and nodes without a partner become new slots. A slot whose text stays the same from page to page, or
goes round a few values, is template. The article lies around the longest run of text that varies.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np

from highstreet.llm.page_trees import PROSE_TAGS, Node, parse_page

# With more pairs of children than this, an equally large matching is found faster with arrays.
_MAX_UNVECTORIZED_PAIRS = 2500
_MAIN_CONTENT_SHARE = 2 / 3
# Articles may share a line by chance, so it takes this many pages to make it template within one.
_SURE_PAGES, _SURE_SHARE = 5, 0.9
_MIN_MENU_LINKS = 3

_Matching = list[tuple["Slot", Node, "_Matching"]]


class SlotStats(NamedTuple):
    """A slot's pages, the texts shown on them, those that recur, and the pages of each text.

    Texts on no more than half of the pages decide nothing and may be missing from ``texts``.
    """

    pages: int
    shown: int
    recurring: int
    texts: Counter


@dataclass(eq=False)
class Slot:
    """A place in the pages of a site. ``texts`` counts the aligned pages that show each text there.

    If the site has more pages than those, ``site_tally`` holds the counts of all.
    """

    label: str
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    prose: dict[str, int] = field(default_factory=dict)
    children: list["Slot"] = field(default_factory=list)
    site_tally: SlotStats | None = None

    def walk(self) -> Iterator["Slot"]:
        """This slot and all below it."""
        yield self
        for child in self.children:
            yield from child.walk()

    def is_constant(self, text: str) -> bool:
        """Whether the slot rotates, or several of its pages, and most, show the text in it."""
        return self.rotates or self.tally.texts[text] > max(self.tally.pages / 2, 1)

    def is_surely_constant(self, text: str) -> bool:
        """Whether the slot rotates, or many of its pages, and nearly all, show the text in it."""
        least = max(_SURE_PAGES, _SURE_SHARE * self.tally.pages)
        return self.rotates or self.tally.texts[text] >= least

    @cached_property
    def tally(self) -> SlotStats:
        """The counts over all pages of the site."""
        recurring = sum(pages for pages in self.texts.values() if pages > 1)
        return self.site_tally or SlotStats(
            self.pages, self.texts.total(), recurring, self.texts
        )

    @cached_property
    def rotates(self) -> bool:
        """Whether a box shows hardly any text of its own page, as adverts and teasers do."""
        pages, shown, recurring, _ = self.tally
        is_box = self.label not in PROSE_TAGS
        return (
            is_box and pages >= _SURE_PAGES and recurring > _MAIN_CONTENT_SHARE * shown
        )

    @cached_property
    def varying_length(self) -> int:
        """The characters of prose that are not constant, here and below, in all pages together."""
        varying = (text for text in self.texts if not self.is_constant(text))
        own = sum(self.prose[text] * self.texts[text] for text in varying)
        return own + sum(child.varying_length for child in self.children)

    @cached_property
    def length(self) -> int:
        """The same, with the constant ones."""
        own = sum(self.prose[text] * pages for text, pages in self.texts.items())
        return own + sum(child.length for child in self.children)


def match_trees(slot: Slot, node: Node) -> tuple[int, _Matching]:
    """The size of the largest matching that keeps labels, order and parents, and its child pairs.

    A pair with a common text counts double, which decides between otherwise equal matchings.
    """
    is_wide = len(slot.children) * len(node.children) > _MAX_UNVECTORIZED_PAIRS
    size, pairs = _match_many(slot, node) if is_wide else _match_small_trees(slot, node)
    return size + 1 + any(text in slot.texts for text in node.texts), pairs


def _match_small_trees(slot: Slot, node: Node) -> tuple[int, _Matching]:
    nodes = node.children
    above: list[tuple[int, _Matching]] = [(0, [])] * (len(nodes) + 1)
    for child_slot in slot.children:
        row = [above[0]]
        for index, child in enumerate(nodes):
            best = (
                above[index + 1] if above[index + 1][0] >= row[index][0] else row[index]
            )
            if child_slot.label == child.label:
                size, below = match_trees(child_slot, child)
                size_before, pairs = above[index]
                if size_before + size > best[0]:
                    best = size_before + size, [*pairs, (child_slot, child, below)]
            row.append(best)
        above = row
    return above[-1]


def _match_many(slot: Slot, node: Node) -> tuple[int, _Matching]:
    """Align long lists of children by halving, without a table of all pairs (Hirschberg, 1975).

    Children that differ only in texts which the other side lacks are of one kind: they match alike.
    """
    slots, nodes = slot.children, node.children
    shown = {text for inner in node.walk() for text in inner.texts}
    shared = {text for inner in slot.walk() for text in inner.texts if text in shown}

    def kind(tree: Slot | Node) -> tuple:
        return (
            tree.label,
            frozenset(shared.intersection(tree.texts)),
            *map(kind, tree.children),
        )

    def first_of_kind(trees: Sequence[Slot | Node]) -> list[int]:
        firsts: dict[tuple, int] = {}
        return [firsts.setdefault(kind(tree), at) for at, tree in enumerate(trees)]

    slot_kinds = first_of_kind(slots)
    examples, node_kinds = np.unique(first_of_kind(nodes), return_inverse=True)

    @lru_cache(maxsize=1024)
    def sizes(row: int) -> np.ndarray:
        own = slots[row]
        others = (nodes[at] for at in examples)
        found = (
            match_trees(own, other)[0] if own.label == other.label else 0
            for other in others
        )
        return np.fromiter(found, np.int32)

    def best_sizes(rows: range, kinds: np.ndarray) -> np.ndarray:
        best = np.zeros(len(kinds) + 1, np.int32)
        for row in rows:
            paired = best[:-1] + sizes(slot_kinds[row])[kinds]
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], paired))
        return best

    def align(rows: range, start: int, end: int) -> list[tuple[Slot, Node]]:
        kinds = node_kinds[start:end]
        if start == end:
            return []
        if len(rows) == 1:
            gains = sizes(slot_kinds[rows[0]])[kinds]
            return (
                [(slots[rows[0]], nodes[start + gains.argmax()])] if gains.any() else []
            )
        upper = rows[: len(rows) // 2]
        lower = rows[len(rows) // 2 :]
        cut = (
            end
            - (
                best_sizes(upper, kinds)[::-1] + best_sizes(lower[::-1], kinds[::-1])
            ).argmax()
        )
        return align(upper, start, cut) + align(lower, cut, end)

    total, pairs = 0, []
    for child_slot, child in align(range(len(slots)), 0, len(nodes)):
        size, below = match_trees(child_slot, child)
        total += size
        pairs.append((child_slot, child, below))
    return total, pairs


class Wrapper:
    """The slots of a site, learned from the pages that are added."""

    def __init__(self) -> None:
        self._root = Slot("body")
        self._slots: dict[Node, Slot] = {}
        self._articles: set[tuple[str, str]] = set()

    def add(self, title: str, page: Node) -> None:
        """Align a page. Copies of an article count once, or the article would seem constant."""
        article = article_key(title, page)
        is_new = article not in self._articles
        self._articles.add(article)
        self._absorb(self._root, page, match_trees(self._root, page)[1], int(is_new))

    def slot_of(self, node: Node) -> Slot:
        """The slot of a node of a page that has been added."""
        return self._slots[node]

    def outline(self) -> list:
        """The slots as nested lists of a label, the texts that recur, and the children."""

        def listed(slot: Slot) -> list:
            recurring = [text for text, pages in slot.texts.items() if pages > 1]
            return [slot.label, recurring, [listed(child) for child in slot.children]]

        return listed(self._root)

    def paths(self, outline: list) -> dict[Slot, str]:
        """Name each slot by its partner in an outline, so that the wrappers of a site agree.

        Slots without a partner are numbered by parent and label.
        """
        paths: dict[Slot, str] = {}

        def as_tree(label: str, texts: list[str], children: list) -> Node:
            return Node(
                label,
                label,
                texts=texts,
                children=[as_tree(*child) for child in children],
            )

        def name(slot: Slot, path: str, matching: _Matching) -> None:
            paths[slot], unmatched = path, Counter()
            for child, partner, below in matching:
                name(child, str(numbers[partner]), below)
            for child in slot.children:
                if child not in paths:
                    unmatched[child.label] += 1
                    name(child, f"{path}/{child.label}/{unmatched[child.label]}", [])

        tree = as_tree(*outline)
        numbers = {node: number for number, node in enumerate(tree.walk())}
        name(self._root, "0", match_trees(self._root, tree)[1])
        return paths

    def main_text(self, page: Node) -> str:
        """The blocks of the article of a page, once all pages have been added."""
        parts = self._article_parts(page)
        body = self._slots[parts[-1]]
        is_marked = parts[-1].tag == "article"
        keeps_constants = is_marked and 2 * body.varying_length < body.length

        def is_template(slot: Slot, text: str) -> bool:
            if not is_marked and not slot.varying_length:
                return slot.is_constant(text)
            return slot.is_surely_constant(text) and not keeps_constants

        return "\n".join(
            text
            for part in parts
            for node in _walk_non_menu_nodes(part)
            for text in node.texts
            if not is_template(self._slots[node], text)
        )

    def _absorb(self, slot: Slot, node: Node, matching: _Matching, weight: int) -> None:
        self._slots[node] = slot
        slot.pages += weight
        slot.texts.update(dict.fromkeys(node.texts, weight))
        slot.prose.update(zip(node.texts, node.prose))
        partners = {child: (child_slot, below) for child_slot, child, below in matching}
        place = 0
        for child in node.children:
            child_slot, below = partners.get(child) or (Slot(child.label), [])
            if child in partners:
                place = slot.children.index(child_slot, place) + 1
            else:
                slot.children.insert(place, child_slot)
                place += 1
            self._absorb(child_slot, child, below, weight if child in partners else 1)

    def _article_parts(self, page: Node) -> list[Node]:
        """The body of the article, after what leads from its headline up to it."""
        lead, node = [], page
        while node.tag != "article" and (inner := self._main_child(node)):
            before = node.children[: node.children.index(inner)]
            headlines = [
                at for at, sibling in enumerate(before) if self._has_headline(sibling)
            ]
            lead = before[headlines[-1] :] if headlines else lead
            node = inner
        return [node] if self._has_headline(node) else [*lead, node]

    def _main_child(self, node: Node) -> Node | None:
        """The child that holds the whole article, if there is one."""
        marked = [
            child for child in node.children if _contains_tag(child, "article", "main")
        ]
        candidates = marked if len(marked) == 1 else node.children
        peaks = {child: self._peak(child) for child in candidates if child.tag != "h1"}
        if not peaks:
            return None
        best = max(peaks, key=peaks.get)
        headed = [child for child in peaks if self._has_headline(child)]
        if len(headed) == 1 and 2 * peaks[headed[0]] >= peaks[best]:
            best = headed[0]
        elif peaks[best] < _MAIN_CONTENT_SHARE * sum(peaks.values()) or any(
            map(self._is_prose, peaks)
        ):
            return None
        is_one_of_several = best.label not in ("div", "td", "tr") and any(
            other is not best and other.label == best.label and peaks[other]
            for other in peaks
        )
        return None if is_one_of_several else best

    def _peak(self, node: Node) -> float:
        """The most varying text that stands together in one place below a node.

        Comments and teasers may outweigh an article, but each has a box of its own.
        """
        if not node.children or self._is_prose(node):
            return self._variation(node)
        blocks = [
            child
            for child in node.children
            if not child.children or self._is_prose(child)
        ]
        return max(sum(map(self._variation, blocks)), *map(self._peak, node.children))

    def _is_prose(self, node: Node) -> bool:
        """Whether a node is a varying paragraph, list or the like: a part of an article."""
        is_part = node.tag in PROSE_TAGS and not _contains_tag(node, "article", "main")
        return is_part and self._variation(node) > 0

    def _variation(self, node: Node) -> float:
        """How much varying prose the pages of the site have in this place, on average."""
        slot = self._slots[node]
        return slot.varying_length / slot.pages

    def _has_headline(self, node: Node) -> bool:
        return any(
            inner.tag == "h1" and self._variation(inner) for inner in node.walk()
        )


def article_key(title: str, page: Node) -> tuple[str, str]:
    """What the copies of an article have in common: the title and the longest text."""
    return title, max(
        (text for node in page.walk() for text in node.texts), key=len, default=""
    )


def induce_wrapper(htmls: Sequence[str]) -> tuple[Wrapper, list[tuple[str, Node]]]:
    """The wrapper of some pages of one site, and the title and tree of each."""
    wrapper = Wrapper()
    pages = [parse_page(html) for html in htmls]
    for title, page in pages:
        wrapper.add(title, page)
    return wrapper, pages


def extract_articles(htmls: Sequence[str]) -> list[str]:
    """The main text of each of some pages of one site, by the wrapper that they induce together."""
    wrapper, pages = induce_wrapper(htmls)
    return [wrapper.main_text(page) for _, page in pages]


def _contains_tag(node: Node, *tags: str) -> bool:
    return any(inner.tag in tags for inner in node.walk())


def _walk_non_menu_nodes(node: Node) -> Iterator[Node]:
    """The nodes of a part, without lists that hold nothing but links."""
    if (
        node.prose_length()
        or sum(len(inner.texts) for inner in node.walk()) < _MIN_MENU_LINKS
    ):
        yield node
        for child in node.children:
            yield from _walk_non_menu_nodes(child)
