"""Tokenize HTML and build a tree of block elements. Inline markup is flattened into the surrounding text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
# Tags nested deeper than this still separate text blocks, but do not create element nodes.
MAX_DEPTH = 60

# HTML tag categories, and the role and class keywords that sites use to mark boilerplate.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form header main section table tbody td tr".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer hgroup li menu nav "
        "ol p pre summary tfoot th thead ul".split()
    )
)
_IGNORED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas label noscript object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "tbody": ("td", "th", "tr", "thead")}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies search share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)

_TOKEN_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe|noframes)(?=[\s>]).*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Numbers this large are not valid code points, and Python refuses to convert thousands of digits to an int.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Prefixes of names that describe an element's topic or features rather than its role.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<![a-z0-9])\d+|\d{2,}$", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A block element, or a text block if the tag is :data:`TEXT_TAG`."""

    tag: str
    label: str
    """The tag followed by its class, id and role names, with serial numbers removed."""
    is_furniture: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))


def parse_page(html: str) -> Node:
    """Parse any markup into a block tree. Unclosed elements end with their parent; unmatched end tags are ignored."""
    builder, position = _TreeBuilder(), 0
    for token in _TOKEN_PATTERN.finditer(html):
        if token.start() > position:
            builder.add_text(html[position : token.start()])
        position = token.end()
        _, is_end_tag, tag, attributes = token.groups()
        if is_end_tag:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    return builder.finish()


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label suffix, whether its names mark it as boilerplate, and whether it is hidden."""
    if not attributes or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return "", False, False
    attr_map = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{attr_map.get('class', '')} {attr_map.get('id', '')} {attr_map.get('role', '')}".split()
    structural_names = " ".join(
        name for name in names if not name.startswith(_DESCRIPTIVE_PREFIXES)
    )
    return (
        "".join(
            sorted(
                "." + _SERIAL_NUMBER_PATTERN.sub("", name)[:40] for name in names[:8]
            )
        ),
        any(
            word.lower() in _BOILERPLATE_WORDS
            for word in _NAME_WORD_PATTERN.findall(structural_names)
        ),
        "hidden" in attr_map
        or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))),
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self._root = Node("body", "body")
        # Stack of open elements: (tag, node receiving its content or None if hidden, depth of the nearest block).
        self._open: list[tuple[str, Node | None, int]] = [("body", self._root, 0)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._n_blocks = 0
        self._after_break = False

    def add_text(self, raw: str) -> None:
        if self._open[-1][1]:
            self._parts.append(
                text := (
                    unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw))
                    if "&" in raw
                    else raw
                )
            )
            self._link_chars += len(text) if self._depths["a"] else 0
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS or (attributes.endswith("/") and tag in _HIDDEN_TAGS):
            self._break_line(tag)
            return
        label_suffix, has_boilerplate_name, is_hidden = _parse_attributes(attributes)
        # Names such as "comment" in code or "header" on a heading denote article content, not boilerplate.
        has_boilerplate_name = has_boilerplate_name and not (
            tag in HEADING_TAGS or self._depths["pre"] or self._depths["code"]
        )
        if tag in _BLOCK_TAGS:
            self._end_text()
            to_close = (
                ("p", *HEADING_TAGS)
                if tag == "p" or tag in HEADING_TAGS
                else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._open[self._open[-1][2]][0] in to_close:
                self._close_from(self._open[-1][2])
        _, node, block_depth = self._open[-1]
        is_boilerplate = has_boilerplate_name or tag in _BOILERPLATE_TAGS
        is_element = tag in _BLOCK_TAGS and self._n_blocks < MAX_DEPTH
        if is_hidden or tag in _HIDDEN_TAGS or (is_boilerplate and not is_element):
            node = None
        elif node and is_element:
            node.children.append(node := Node(tag, tag + label_suffix, is_boilerplate))
        self._n_blocks += tag in _BLOCK_TAGS
        self._depths[tag].append(len(self._open))
        self._open.append(
            (tag, node, len(self._open) if tag in _BLOCK_TAGS else block_depth)
        )

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or depths[-1] > self._open[-1][2]
        ):
            self._close_from(depths[-1])

    def finish(self) -> Node:
        self._end_text()
        return self._root

    def _break_line(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace. End the text block on a second consecutive ``<br>`` or an ``<hr>``."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True

    def _close_from(self, depth: int) -> None:
        if self._open[-1][2] >= depth:
            self._end_text()
        while len(self._open) > depth:
            tag = self._open.pop()[0]
            self._depths[tag].pop()
            self._n_blocks -= tag in _BLOCK_TAGS

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = Node(
                TEXT_TAG,
                TEXT_TAG,
                text=text,
                link_chars=min(self._link_chars, len(text)),
            )
            self._open[self._open[-1][2]][1].children.append(block)
        self._parts, self._link_chars = [], 0
