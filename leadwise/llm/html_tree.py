"""Parse HTML into a simplified DOM tree of element and text nodes, and compute node features."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

TEXT, INLINE, CUSTOM = "#text", "#inline", "#custom"
BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
""".split()
TAG_CODES = {
    tag: code for code, tag in enumerate(["#page", TEXT, *BLOCK_TAGS, INLINE, CUSTOM])
}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never extracted as text.
SKIPPED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Start tags that implicitly close a skipped element whose end tag is missing.
CLOSED_BY_TAGS = {
    "button": ("article", "main"),
    "select": BLOCK_TAGS,
    "svg": BLOCK_TAGS,
    "title": ("body",),
}
# Open elements that each start tag implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = """
    ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright discussion footer header legal
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended
    related replies reply search share sidebar signup social sponsor sponsored subscribe widget
""".split()
ARTICLE_KEYWORDS = "article body content entry main post prose story text".split()
FRAME_HINT, ARTICLE_HINT, HIDDEN = 1, 2, 4
KEYWORD_HINTS = dict.fromkeys(BOILERPLATE_KEYWORDS, FRAME_HINT) | dict.fromkeys(
    ARTICLE_KEYWORDS, ARTICLE_HINT
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python's int() raises on strings with thousands of digits.
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{1000,};?")
DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")

NUM_FEATURES = 9
FEATURE_CARDINALITY = 64


def _extract_hints(attributes: list[tuple[str, str | None]]) -> int:
    hints = 0
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            for word in NAME_TOKEN_PATTERN.findall(value or ""):
                hints |= KEYWORD_HINTS.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and DISPLAY_NONE_PATTERN.search(value or "")
        ):
            return HIDDEN
    return hints


class _OpenElement(NamedTuple):
    """An entry on the open-element stack. `node` is its own tree node or its nearest ancestor's.

    `block` is the stack index of the nearest block element. `unread` is the stack index of the
    outermost skipped element, or 0 if there is none.
    """

    tag: str
    node: int
    block: int
    unread: int


class PageTree(HTMLParser):
    """A DOM tree as parallel lists in document order; node 0 is the root, parents precede children.

    Block elements, custom elements and elements with a hint become nodes; other markup is
    unwrapped. The text between them becomes leaves, with character references decoded. Leaves not
    separated by a block boundary or line break share a value in `lines`. Any input yields a tree.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parents, self.tags, self.hints = [-1], ["#page"], [0]
        self.texts = [""]
        self.linked = [0]
        self.lines = [0]
        self._spaced: dict[int, str] = {}
        self._stack, self._places = [_OpenElement("#page", 0, 0, 0)], defaultdict(list)
        self._pending, self._pending_links = [], 0
        self._in_link, self._line = False, 0
        self.feed(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
        # Feed a space to flush trailing text. An unterminated tag or comment is dropped, as in a
        # browser; `close` would parse it as text, in time quadratic in its length.
        self.feed(" ")
        self._end_text()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        stack = self._stack
        if (skipped_index := stack[-1].unread) and not self._places["foreignobject"]:
            if tag in CLOSED_BY_TAGS.get(stack[skipped_index].tag, ()):
                self._close(skipped_index)
        _, node, block_index, skipped_index = stack[-1]
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not skipped_index:
                self._end_line()
            return
        if skipped_index or tag in SKIPPED_TAGS:
            skipped_index = skipped_index or len(stack)
        elif tag in TAG_CODES:
            self._end_line()
            while stack[stack[-1].block].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close(stack[-1].block)
            node = self._add(tag, _extract_hints(attrs))
            block_index = len(stack)
        else:
            is_custom = "-" in tag
            hints = _extract_hints([*attrs, ("class", tag)] if is_custom else attrs)
            if is_custom or hints and tag != "html":
                self._end_text()
                node = self._add(CUSTOM if is_custom else INLINE, hints)
            if tag == "a":
                self._in_link = any(name == "href" for name, _ in attrs)
        self._places[tag].append(len(stack))
        stack.append(_OpenElement(tag, node, block_index, skipped_index))

    def handle_endtag(self, tag: str) -> None:
        top, is_block = self._stack[-1], tag in TAG_CODES
        index = self._places[tag][-1] if self._places[tag] else 0
        if top.unread and (not index or index >= top.unread):
            self._close(index or len(self._stack))
            return
        if is_block:
            self._end_line()
        if is_block or tag == "a":
            self._in_link = False
        # As in a browser, a misnested end tag of an unwrapped element doesn't close a block.
        if index and (
            index > top.block or self._stack[index].node != self._stack[index - 1].node
        ):
            self._close(index)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._pending.append(data)
            self._pending_links += len(data) * self._in_link

    def _add(self, tag: str, hints: int, text: str = "", link_chars: int = 0) -> int:
        self.parents.append(self._stack[-1].node)
        self.tags.append(tag)
        self.hints.append(hints)
        self.texts.append(text)
        self.linked.append(link_chars)
        self.lines.append(self._line)
        return len(self.tags) - 1

    def _close(self, index: int) -> None:
        """Close the element at this stack index, along with its open descendants."""
        if self._stack[-1].node != self._stack[index - 1].node:
            self._end_text()
        while len(self._stack) > index:
            self._places[self._stack.pop().tag].pop()

    def _end_text(self) -> None:
        raw = "".join(self._pending)
        if text := " ".join(raw.split()):
            leaf = self._add(TEXT, 0, text, min(self._pending_links, len(text)))
            self._spaced[leaf] = " " * raw[0].isspace() + text + " " * raw[-1].isspace()
            self._pending, self._pending_links = [], 0

    def _end_line(self) -> None:
        if self._pending:
            self._end_text()
        self._pending, self._pending_links, self._line = [], 0, self._line + 1

    def by_line(self, nodes: Iterable[int]) -> list[list[int]]:
        """Group the text leaves in `nodes` by line. The nodes must be in document order."""
        leaves = filter(self.texts.__getitem__, nodes)
        return [list(group) for _, group in groupby(leaves, self.lines.__getitem__)]

    def text_of(self, nodes: Iterable[int]) -> str:
        """Return the text of the leaves in `nodes`, with one line per block."""
        return "\n".join(map(self._joined, self.by_line(nodes)))

    def _joined(self, leaves: list[int]) -> str:
        if len(leaves) == 1:
            return self.texts[leaves[0]]
        return " ".join("".join(map(self._spaced.get, leaves)).split())

    def features(self) -> list[tuple[int, ...]]:
        """Return `NUM_FEATURES` categorical features per node, each below `FEATURE_CARDINALITY`.

        The features are a bias term; the node's tag and hints; its subtree's text length, block
        count and link density; its share of the page's non-link text; its direct paragraph text
        relative to the page maximum; and its position relative to the headline.
        """
        parents, tags = self.parents, self.tags
        chars = [len(text) for text in self.texts]
        link_chars = self.linked.copy()
        block_counts = [int(size > 0) for size in chars]
        paragraph_chars = [0] * len(tags)
        for node in range(len(tags) - 1, 0, -1):
            parent = parents[node]
            chars[parent] += chars[node]
            link_chars[parent] += link_chars[node]
            block_counts[parent] += block_counts[node]
            if tags[node] == "p" or tags[node] == TEXT and tags[parent] != "p":
                paragraph_chars[parent] += chars[node] - link_chars[node]

        headlines = [node for node, tag in enumerate(tags) if tag == "h1"]
        headline = max(
            headlines, key=lambda node: chars[node] - link_chars[node], default=-1
        )
        headline_relation = [
            0 if headline < 0 else 1 + (node > headline) for node in range(len(tags))
        ]
        node, distance = headline, 0
        while node >= 0:
            headline_relation[node], node, distance = (
                3 + min(distance, 3),
                parents[node],
                distance + 1,
            )

        total_non_link_chars = max(chars[0] - link_chars[0], 1)
        max_paragraph_chars = max(*paragraph_chars, 1)
        return [
            (
                0,
                TAG_CODES[tags[node]],
                self.hints[node],
                min(chars[node].bit_length() // 2, 6),
                min(block_counts[node].bit_length(), 4),
                math.ceil(3 * link_chars[node] / (chars[node] or 1)),
                5 * (chars[node] - link_chars[node]) // total_non_link_chars,
                2 * paragraph_chars[node] // max_paragraph_chars,
                headline_relation[node],
            )
            for node in range(len(tags))
        ]

    def declared_text(self) -> str | None:
        """Return the `article` text if exactly one is outside boilerplate, otherwise None."""
        in_boilerplate, article_ids = [False], [None]
        for node in range(1, len(self.tags)):
            parent, tag = self.parents[node], self.tags[node]
            is_boilerplate = tag in BOILERPLATE_TAGS or self.hints[node] & (
                FRAME_HINT | HIDDEN
            )
            is_article_header = tag == "header" and article_ids[parent]
            in_boilerplate.append(
                in_boilerplate[parent] or bool(is_boilerplate and not is_article_header)
            )
            article_ids.append(
                None
                if in_boilerplate[node]
                else node if tag == "article" else article_ids[parent]
            )
        if len(set(article_ids) - {None}) != 1:
            return None
        return self.text_of(
            node for node, article_id in enumerate(article_ids) if article_id
        )
