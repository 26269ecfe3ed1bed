"""Executor-side parsing of an HTML page into a tree of block elements, with text in the leaves."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

MAX_DEPTH = 60

# Block elements, split into text content and page layout.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside menu form fieldset dialog details summary "
    "center hgroup table tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS
# Elements without an end tag, and elements whose content is excluded from the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas select textarea button".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in tags, roles, classes and ids that identify boilerplate around the article.
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer "
    "contentinfo aside sidebar complementary related share social notice alert dialog modal popup "
    "cookie cookies consent ad ads advert advertisement sponsor sponsored promo form search login "
    "newsletter subscribe signup comment comments replies".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Za-z][a-z]+|[A-Z]+(?![a-z])")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
# Character references outside the Unicode range, which may exceed Python's int parsing limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """An element with ``children``, or a run of same-label leaves with one ``texts`` entry each.

    The label is the tag plus the first class or id, with digits removed. ``prose`` holds the number
    of non-link characters in each text. ``is_furniture`` flags hidden or boilerplate elements.
    """

    tag: str
    label: str
    is_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    prose: list[int] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def prose_length(self) -> int:
        """Count the non-link characters in this node and its descendants."""
        return sum(sum(node.prose) for node in self.walk())


def parse_page(html: str) -> tuple[str, Node]:
    """Return a page's title and block tree, dropping elements marked up as boilerplate.

    Malformed markup is repaired at block level. Elements deeper than ``MAX_DEPTH`` are flattened.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    builder.close()
    _drop_boilerplate(builder.root, builder.root.prose_length())
    return builder.title, builder.root


def _drop_boilerplate(node: Node, page_length: int) -> None:
    node.children = [
        child for child in node.children if not _is_boilerplate(child, page_length)
    ]
    for child in node.children:
        _drop_boilerplate(child, page_length)


def _is_boilerplate(node: Node, page_length: int) -> bool:
    """Return whether a node is flagged as boilerplate and does not contain the main content.

    Some sites wrap the whole page in a form or a "with-sidebar" element, which must be kept.
    """
    if not node.is_furniture:
        return False
    tags = {descendant.tag for descendant in node.walk()}
    has_article = "h1" in tags and (
        "article" in tags or 2 * node.prose_length() > page_length
    )
    return not (has_article or "main" in tags)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title, self.root = "", Node("body", "body")
        self._open = [self.root]
        self._unread: list[str] = []
        self._pieces: list[str] = []
        self._prose, self._in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self._unread
            and self._unread[0] not in _IGNORED_TAGS
            and self._ends_open_block(tag)
        ):
            self._unread.clear()
        if self._unread:
            if tag == self._unread[0]:
                self._unread.append(tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_text()
        elif tag in _IGNORED_TAGS:
            self._unread.append(tag)
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, *_classify_element(tag, attrs))
        elif attrs and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            _, is_boilerplate = _classify_element(tag, attrs)
            if is_boilerplate and self._open[-1].tag != "pre":
                self._unread.append(tag)
            elif tag == "a":
                self._in_link = True

    def handle_endtag(self, tag: str) -> None:
        if self._unread and tag == self._unread[0]:
            self._unread.pop()
        elif self._unread and self._unread[0] in _IGNORED_TAGS:
            return
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS and any(node.tag == tag for node in self._open):
            self._unread.clear()
            while self._close_block().tag != tag:
                continue
        elif tag in _BLOCK_TAGS:
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._prose += 0 if self._in_link else len(data.strip())
        elif self._unread[0] == "title":
            self.title += data

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises an error for most keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        while len(self._open) > 1:
            self._close_block()
        self._end_text()

    def _ends_open_block(self, tag: str) -> bool:
        innermost = self._open[-1].tag
        return tag in _BLOCK_TAGS and (
            innermost == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ())
        )

    def _open_block(self, tag: str, label: str, is_boilerplate: bool) -> None:
        while self._ends_open_block(tag):
            self._close_block()
        self._end_text()
        if "header" in label and any(
            node.tag in ("article", "main") for node in self._open
        ):
            is_boilerplate = False
        if len(self._open) < MAX_DEPTH:
            self._open.append(Node(tag, label, is_boilerplate))

    def _close_block(self) -> Node:
        node = self._open[-1]
        if node.children:
            self._end_text()
        else:
            self._take_text(node)
        self._open.pop()
        self._attach(node)
        return node

    def _end_text(self) -> None:
        """Flush text buffered between blocks into a leaf node."""
        if self._pieces and self._take_text(leaf := Node("p", "text")):
            self._attach(leaf)

    def _take_text(self, node: Node) -> bool:
        if text := " ".join("".join(self._pieces).split()):
            node.texts.append(text)
            node.prose.append(min(self._prose, len(text)))
        self._pieces, self._prose = [], 0
        return bool(text)

    def _attach(self, node: Node) -> None:
        siblings = self._open[-1].children
        has_same_label = siblings and siblings[-1].label == node.label
        if has_same_label and _is_prose_leaf(siblings[-1]) and _is_prose_leaf(node):
            siblings[-1].texts += node.texts
            siblings[-1].prose += node.prose
        else:
            siblings.append(node)


def _is_prose_leaf(node: Node) -> bool:
    return node.tag in PROSE_TAGS and not node.children and not node.is_furniture


def _classify_element(
    tag: str, attrs: list[tuple[str, str | None]]
) -> tuple[str, bool]:
    """Return an element's label and whether it is hidden or matches a boilerplate keyword."""
    attributes = {name: value or "" for name, value in attrs}
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    name_tokens = [_NAME_TOKEN_PATTERN.findall(name) for name in names]
    is_boilerplate = (
        tag in _BOILERPLATE_NAMES
        or any(
            token.lower() in _BOILERPLATE_NAMES
            for tokens in name_tokens
            for token in tokens
        )
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    return "-".join([tag, *name_tokens[0]]) if name_tokens else tag, is_boilerplate
