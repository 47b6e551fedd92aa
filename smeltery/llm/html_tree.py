"""Parse possibly malformed HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Flags derived from an element's tag. Each entry defines one flag.
_TAGS_BY_FLAG = {
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "figure": "figure figcaption",
    "article_tag": "article",
    "main_tag": "main",
    "header_tag": "header",
    "aside_tag": "nav aside footer menu dialog address",
    "form_tag": "form fieldset legend",
    "root": "html body",
}
# Flags derived from keywords in attributes such as class, id and role.
_KEYWORDS_BY_FLAG = {
    "content": "article articlebody content main post entry story prose body text blog",
    "comment": "comment comments commentlist reply replies discussion responses reviews thread feedback",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar skip links",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion partner",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog disclaimer paywall banner",
    "side": "sidebar side aside rail widget complementary related recommended popular trending teaser",
    "footer": "footer foot bottom copyright legal contentinfo colophon",
    "header": "header head masthead top topbar logo brand",
    "extra": "share sharing social newsletter subscribe signup login search tags byline meta",
}
NODE_FLAGS = {
    name: 1 << bit for bit, name in enumerate([*_TAGS_BY_FLAG, *_KEYWORDS_BY_FLAG])
}

_FLAG_BY_TAG = {
    tag: NODE_FLAGS[name]
    for name, tags in _TAGS_BY_FLAG.items()
    for tag in tags.split()
}
_FLAG_BY_KEYWORD = {
    word: NODE_FLAGS[name]
    for name, words in _KEYWORDS_BY_FLAG.items()
    for word in words.split()
}

# Element categories, based on the HTML standard.
_BLOCK_TAGS = {
    *_FLAG_BY_TAG,
    "div",
    "section",
    "center",
    "details",
    "summary",
    "hgroup",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_NON_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "video",
    "audio",
    "canvas",
}
_FORM_CONTROL_TAGS = {"button", "select", "textarea", "label"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() rejects strings with thousands of digits. Eight significant digits already exceed the largest code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element or ``text`` block. Nodes are in document order, and ``end`` is the subtree's exclusive end index."""

    parent: int
    depth: int
    end: int
    marks: int = 0
    text: str = ""
    link_chars: int = 0
    controls: int = 0


@lru_cache(maxsize=1 << 14)
def _get_keyword_flags(names: str) -> int:
    return sum(
        {_FLAG_BY_KEYWORD.get(word.lower(), 0) for word in _NAME_WORD.findall(names)}
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style") or "")
    )


class _TreeBuilder(HTMLParser):
    def __init__(self, nodes: list[Node]):
        super().__init__()
        self._nodes = nodes
        self._blocks = [("", len(nodes))]
        self._open = []
        self._open_counts = Counter()
        self._hidden = 0
        self._pieces, self._link_chars = [], 0
        nodes.append(Node(parent=len(nodes), depth=0, end=0))

    def _add(self, **node_fields) -> None:
        parent = self._blocks[-1][1]
        self._nodes.append(
            Node(parent, len(self._blocks), len(self._nodes) + 1, **node_fields)
        )

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(text=text, link_chars=min(self._link_chars, len(text)))
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag, is_block, hides_text = self._open.pop()
        self._open_counts[tag] -= 1
        self._hidden -= hides_text
        if is_block:
            self._end_text()
            self._nodes[self._blocks.pop()[1]].end = len(self._nodes)
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS or tag == "input":
            self._nodes[self._blocks[-1][1]].controls += 1
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._hidden:
                self._end_text()
            return
        if is_block := tag in _BLOCK_TAGS:
            while (
                parent_tag := self._blocks[-1][0]
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(parent_tag)
            self._end_text()
            names = " ".join(
                [value for name, value in attrs if value and name in _NAMING_ATTRIBUTES]
            )
            self._add(marks=_FLAG_BY_TAG.get(tag, 0) | _get_keyword_flags(names))
            self._blocks.append((tag, len(self._nodes) - 1))
        hides_text = (
            tag in _NON_TEXT_TAGS
            or tag in _FORM_CONTROL_TAGS
            or bool(attrs)
            and _is_hidden(dict(attrs))
        )
        self._open.append((tag, is_block, hides_text))
        self._open_counts[tag] += 1
        self._hidden += hides_text

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._pieces.append(data)
            self._link_chars += len(data) if self._open_counts["a"] else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip from ``<![`` to the next ``>``, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()
        self._end_text()
        self._nodes[self._blocks[0][1]].end = len(self._nodes)


def parse_pages(pages: list[str]) -> list[Node]:
    """Parse HTML pages into a flat list of nodes. Each page has a root at depth 0, which is its own parent.

    Character references are decoded and whitespace is collapsed. A line break tag ends a text block. Text in scripts,
    styles, form controls and hidden elements is ignored.
    """
    nodes = []
    for html in pages:
        builder = _TreeBuilder(nodes)
        builder.feed(_LONG_REFERENCE.sub(r"&#\1", html))
        builder.close()
    return nodes
