"""Union-free regular expressions over HTML tags and text, inferred by aligning pages.

Differing texts become a text field, elements present on only one side become optional, and repeats collapse into a
group (Crescenzi, Mecca and Merialdo, "Towards automatic data extraction from large web sites", 2001). A page is itself
such an expression, so the same merge operation works on both pages and wrappers inferred from parts of a site.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from callmart.llm.html_tokens import CONTAINER_TAGS, TEXT_TAG, Node

MAX_GROUP_LENGTH = 3
SKETCH_SIZE = 32


@dataclass(eq=False)
class Pattern:
    """An element, text field or sibling group, with statistics from the pages merged so far."""

    label: str
    children: list[Pattern]
    is_optional: bool = False
    is_repeated: bool = False
    n_pages: int = 1
    n_matches: int = 1
    n_chars: int = 0
    link_chars: int = 0
    sketch: list[int] = field(default_factory=list)
    """K-minimum values (KMV) sketch: the smallest hashes of a text field's values."""
    nodes: list[Node] = field(default_factory=list)
    """The nodes this pattern represents, when built from a single page."""

    @staticmethod
    def of(node: Node) -> Pattern:
        """Build the pattern for a page or subtree."""
        if node.tag == TEXT_TAG:
            sketch = [zlib.crc32(node.text.encode())]
            return Pattern(
                TEXT_TAG,
                [],
                n_chars=len(node.text),
                link_chars=node.link_chars,
                sketch=sketch,
                nodes=[node],
            )
        return Pattern(
            node.label,
            _collapse_repeats([Pattern.of(child) for child in node.children]),
            nodes=[node],
        )

    @staticmethod
    def loads(serialized: str) -> Pattern:
        """Deserialize a pattern from the JSON produced by :meth:`dumps`."""

        def from_list(label: str, children: list, *rest: object) -> Pattern:
            return Pattern(label, [from_list(*child) for child in children], *rest)

        return from_list(*json.loads(serialized))

    def dumps(self) -> str:
        """Serialize the pattern tree and its statistics to JSON."""

        def to_list(p: Pattern) -> list:
            children = [to_list(child) for child in p.children]
            counts = (p.n_pages, p.n_matches, p.n_chars, p.link_chars)
            return [p.label, children, p.is_optional, p.is_repeated, *counts, p.sketch]

        return json.dumps(to_list(self), separators=(",", ":"))

    def walk(self) -> Iterator[Pattern]:
        """Iterate over this pattern and its descendants in breadth-first order."""
        patterns = [self]
        for pattern in patterns:
            patterns.extend(pattern.children)
        return iter(patterns)

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("

    @property
    def shape(self) -> Hashable:
        """The signature used to detect repeated siblings. For an unnamed container it includes the child labels."""
        return (
            (self.label, *(child.label for child in self.children))
            if self.label in CONTAINER_TAGS
            else self.label
        )

    @property
    def freshness(self) -> float:
        """The ratio of distinct to total values in a text field, estimated from the sketch."""
        is_full = len(self.sketch) == SKETCH_SIZE
        return min(
            1.0,
            (
                (SKETCH_SIZE - 1) * 2**32 / self.sketch[-1]
                if is_full
                else len(self.sketch)
            )
            / self.n_matches,
        )

    def absorb(self, other: Pattern, same_page: bool = False) -> Pattern:
        """Merge ``other`` into this pattern in place, generalizing it to match both. Do not reuse ``other``."""
        children = []
        for left, right in align(self.children, other.children):
            children.append(
                left.absorb(right, same_page) if left and right else left or right
            )
            children[-1].is_optional |= not (left and right)
        self.children = children
        self.is_optional |= other.is_optional
        self.is_repeated |= other.is_repeated
        self.n_pages += 0 if same_page else other.n_pages
        self.n_matches += other.n_matches
        self.nodes += other.nodes
        if other.sketch:
            self.n_chars += other.n_chars
            self.link_chars += other.link_chars
            self.sketch = sorted({*self.sketch, *other.sketch})[:SKETCH_SIZE]
        return self

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.label == TEXT_TAG:
            inner = "#fixed" if self.n_pages > 1 and len(self.sketch) == 1 else TEXT_TAG
        elif not self.is_group:
            inner = f"<{self.label}>{inner}</>"
        quantifier = ("", "?", "+", "*")[self.is_optional + 2 * self.is_repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def match(wrapper: Pattern | None, page: Node) -> dict[Node, Pattern]:
    """Map each node of a page to its pattern in the wrapper. An unmatched node maps to its own pattern."""
    pattern_by_node: dict[Node, Pattern] = {}

    def map_nodes(wrapper_pattern: Pattern | None, page_pattern: Pattern) -> None:
        pattern_by_node.update(
            dict.fromkeys(page_pattern.nodes, wrapper_pattern or page_pattern)
        )
        for wrapper_child, child in align(
            wrapper_pattern.children if wrapper_pattern else [], page_pattern.children
        ):
            if child:
                map_nodes(wrapper_child, child)

    map_nodes(wrapper, Pattern.of(page))
    return pattern_by_node


def align(
    left: list[Pattern], right: list[Pattern]
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Align two sibling lists by shape, then align the gaps by label. Unmatched patterns are paired with ``None``."""
    if [pattern.label for pattern in left] == [pattern.label for pattern in right]:
        return list(zip(left, right, strict=True))
    return list(
        _align_by_keys(
            _group_single_occurrences(right, left),
            _group_single_occurrences(left, right),
            ("shape", "label"),
        )
    )


def _align_by_keys(
    left: list[Pattern], right: list[Pattern], keys: Sequence[str]
) -> Iterator[tuple]:
    if not (left and right and keys):
        yield from ((pattern, None) for pattern in left)
        yield from ((None, pattern) for pattern in right)
        return
    left_start = right_start = 0
    for i, j in _longest_common_subsequence(
        *([getattr(pattern, keys[0]) for pattern in side] for side in (left, right))
    ):
        yield from _align_by_keys(left[left_start:i], right[right_start:j], keys[1:])
        yield left[i], right[j]
        left_start, right_start = i + 1, j + 1
    yield from _align_by_keys(left[left_start:], right[right_start:], keys[1:])


def _longest_common_subsequence(
    left: list[Hashable], right: list[Hashable]
) -> Iterator[tuple[int, int]]:
    """Yield the earliest index pairs of an LCS, using a bit-parallel algorithm with one integer per DP table row."""
    match_masks: dict[Hashable, int] = {}
    for bit, key in enumerate(reversed(right)):
        match_masks[key] = match_masks.get(key, 0) | 1 << bit
    dp_rows = [(1 << len(right)) - 1]
    for key in reversed(left):
        matches = dp_rows[-1] & match_masks.get(key, 0)
        dp_rows.append((dp_rows[-1] + matches | dp_rows[-1] - matches) & dp_rows[0])
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            yield i, j
            i, j = i + 1, j + 1
        elif dp_rows[len(left) - i] >> (len(right) - 1 - j) & 1:
            j += 1
        else:
            i += 1


def _collapse_repeats(siblings: list[Pattern]) -> list[Pattern]:
    """Collapse each run of same-shaped siblings, then of short sibling sequences, into one repeated pattern."""
    for period in range(1, MAX_GROUP_LENGTH + 1):
        if len(siblings) < 2 * period:
            break
        shapes, collapsed, pos = [pattern.shape for pattern in siblings], [], 0
        while pos < len(siblings):
            stop = pos + period
            while shapes[stop : stop + period] == shapes[pos : pos + period]:
                stop += period
            if stop == pos + period:
                collapsed.append(siblings[pos])
                pos += 1
                continue
            repeats = (
                _make_group(siblings[start : start + period])
                for start in range(pos, stop, period)
            )
            collapsed.append(
                reduce(
                    lambda acc, pattern: acc.absorb(pattern, same_page=True), repeats
                )
            )
            collapsed[-1].is_repeated, pos = True, stop
        siblings = collapsed
    return siblings


def _group_single_occurrences(
    reference: list[Pattern], siblings: list[Pattern]
) -> list[Pattern]:
    """Group single occurrences of sequences that repeat in ``reference``, so they can align with its groups."""
    group_labels, grouped, pos = (
        {pattern.label for pattern in reference if pattern.is_group},
        [],
        0,
    )
    while group_labels and pos < len(siblings):
        sizes = range(min(MAX_GROUP_LENGTH, len(siblings) - pos), 1, -1)
        size = next(
            (
                size
                for size in sizes
                if _make_group(siblings[pos : pos + size]).label in group_labels
            ),
            1,
        )
        grouped.append(_make_group(siblings[pos : pos + size]))
        pos += size
    return grouped + siblings[pos:]


def _make_group(members: list[Pattern]) -> Pattern:
    if len(members) == 1:
        return members[0]
    n_pages = max(member.n_pages for member in members)
    return Pattern(
        f"({' '.join(member.label for member in members)})",
        members,
        n_pages=n_pages,
        n_matches=n_pages,
    )
