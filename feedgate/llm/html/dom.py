"""Parse HTML pages, including malformed ones, into a flat table of block elements and text runs."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

# Node types used by the classifier.
TEXT, BOX, PARAGRAPH, TITLE, HEADING, LIST, TABLE, ARTICLE, HEADER, FORM, FURNITURE = (
    range(11)
)

# Hints derived from a node's class, id and role attributes.
CONTENT_HINT, NO_HINT, BOILERPLATE_HINT = 1, 0, -1

_BLOCK_TAGS = {
    BOX: "div section center details figure fieldset hgroup address hr",
    PARAGRAPH: "p pre blockquote figcaption caption summary legend",
    TITLE: "h1",
    HEADING: "h2 h3 h4 h5 h6",
    LIST: "ul ol li dl dt dd",
    TABLE: "table thead tbody tfoot tr td th",
    ARTICLE: "article main",
    HEADER: "header",
    FORM: "form",
    FURNITURE: "nav aside footer menu dialog search",
}
_KIND_BY_TAG = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}

# Void and document-level tags, which do not open an element.
_NON_CONTAINER_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)

# Open blocks that each start tag implicitly closes. Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Words in class, id and role attributes that usually indicate boilerplate or main content.
BOILERPLATE_WORDS = (
    "ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus feedback foot footer gdpr legal login "
    "masthead menu menubar modal nav navbar navigation newsletter notice notification overlay "
    "pager pagination popular popup promo promotion rail recommended related replies reply respond "
    "responses search share sharing side sidebar signup social sponsor sponsored subscribe tags "
    "teaser toolbar topbar trending widget widgets"
).split()
CONTENT_WORDS = "article body content entry main post prose story text".split()

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


@dataclass(frozen=True)
class Forest:
    """The nodes of a batch of pages in document order, excluding elements with no text.

    Node i's subtree is the index range [i, `end[i]`), and a page's root is its own parent.
    `link_chars` counts a text run's characters inside links or inline boilerplate elements.
    """

    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hint: np.ndarray
    link_chars: np.ndarray
    text: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Forest:
        builder = _ForestBuilder()
        for page in pages:
            builder.add_page(page)
        *numeric_fields, text = zip(*builder.nodes, strict=True)
        return cls(*map(np.array, numeric_fields), list(text))

    def __len__(self) -> int:
        return len(self.text)

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.parent == np.arange(len(self)))

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.parent == np.arange(len(self))) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(self) + 1)[:-1])


@dataclass(slots=True)
class _OpenElement:
    """An unclosed element. `block_at` is the stack index of the nearest block element."""

    tag: str
    node: int
    block_at: int
    in_link: bool = False
    hidden: bool = False


@dataclass
class _ForestBuilder:
    nodes: list[list] = field(default_factory=list)
    stack: list[_OpenElement] = field(default_factory=list)
    open_at: defaultdict[str, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )
    run: list[str] = field(default_factory=list)
    link_chars: int = 0

    def add_page(self, page: str) -> None:
        self._push(_OpenElement("", len(self.nodes), 0))
        self.nodes.append([len(self.nodes), 0, BOX, NO_HINT, 0, ""])
        position = 0
        page = page.removeprefix("\ufeff")
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(page[position:])
        self._pop_to(0)

    def _add_text(self, text: str) -> None:
        if text and not self.stack[-1].hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            self.run.append(text)
            self.link_chars += len(text) * self.stack[-1].in_link

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _KIND_BY_TAG
        if is_block or tag == "br":
            self._end_run()
        while is_block and self.stack[
            self.stack[-1].block_at
        ].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop_to(self.stack[-1].block_at)
        if tag == "a":
            self._end(tag)
        if tag in _NON_CONTAINER_TAGS or (
            tag != "a" and not is_block and attributes.endswith("/")
        ):
            return
        parent = self.stack[-1]
        hint, hidden = _parse_attributes(attributes) if attributes else (NO_HINT, False)
        hidden = hidden or parent.hidden or tag in _UNRENDERED_TAGS
        if is_block:
            self._push(
                _OpenElement(
                    tag, len(self.nodes), len(self.stack), parent.in_link, hidden
                )
            )
            self.nodes.append([parent.node, 0, _KIND_BY_TAG[tag], hint, 0, ""])
        else:
            is_link = (
                tag == "a" and "href" in attributes.lower()
            ) or hint == BOILERPLATE_HINT
            self._push(
                _OpenElement(
                    tag, parent.node, parent.block_at, parent.in_link or is_link, hidden
                )
            )

    def _end(self, tag: str) -> None:
        """Handle an end tag. An inline end tag cannot close a visible block opened inside it."""
        stack_indices = self.open_at.get(tag)
        top = self.stack[-1]
        if stack_indices and (
            tag in _KIND_BY_TAG or top.hidden or stack_indices[-1] > top.block_at
        ):
            self._pop_to(stack_indices[-1])
        elif tag == "p":
            self._end_run()

    def _push(self, element: _OpenElement) -> None:
        self.open_at[element.tag].append(len(self.stack))
        self.stack.append(element)

    def _pop_to(self, depth: int) -> None:
        if self.stack[-1].block_at >= depth:
            self._end_run()
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.open_at[element.tag].pop()
            if element.block_at != len(self.stack):
                continue
            if self.stack and element.node == len(self.nodes) - 1:
                self.nodes.pop()
            else:
                self.nodes[element.node][1] = len(self.nodes)

    def _end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            end = len(self.nodes) + 1
            link_chars = min(self.link_chars, len(text))
            self.nodes.append(
                [self.stack[-1].node, end, TEXT, NO_HINT, link_chars, text]
            )
        self.run, self.link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's content or boilerplate hint and whether it is hidden."""
    words, hidden = set(), False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words.update(map(str.lower, _ATTRIBUTE_WORD.findall(value)))
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hidden = True
    if words and not words.isdisjoint(BOILERPLATE_WORDS):
        return BOILERPLATE_HINT, hidden
    return NO_HINT if words.isdisjoint(CONTENT_WORDS) else CONTENT_HINT, hidden
