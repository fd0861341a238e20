"""Main content extraction: select the slots of a site's wrapper that contain a page's article."""

from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile

from callmart.llm.html_tokens import CONTAINER_TAGS, HEADING_TAGS, TEXT_TAG, Node
from callmart.llm.wrappers import Pattern, match

# A slot is template text if its freshness (text variety) is at most this fraction of the article's, or it is mostly links.
MAX_TEMPLATE_FRESHNESS = 0.35
MENU_LINK_SHARE = 0.7
# Score multiplier for a branch that contains an h1, article or main element.
LANDMARK_BONUS = 6
# Comments follow the article and may be longer, so after a headline, pick the first branch
# that reaches this fraction of the best branch's weight.
FIRST_BRANCH_SHARE = 0.3
# A container is the article if the weight of its own paragraphs reaches this fraction of its best branch's score.
OWN_TEXT_SHARE = 0.25

_LANDMARKS = ("article", "h1", "main")


def extract_article_blocks(page: Node, wrapper: Pattern | None) -> list[str]:
    """Return the text blocks of a page's article, including its headline, in document order."""
    return [block.text for block in _PageLayout(page, wrapper).article()]


class _PageLayout:
    """A page matched against its wrapper, with a content weight for each node.

    The total weight of a slot's blocks is the slot's average amount of fresh, non-link text per page, so a short article
    still outweighs a long sidebar. A list of records, such as comments or teasers, is weighted as a single record.
    """

    def __init__(self, page: Node, wrapper: Pattern | None) -> None:
        self._page = page
        self._places = match(wrapper, page)
        self._nodes = list(page.walk())
        self._matches = Counter(self._places.values())
        self._weights: dict[Node, float] = {}
        self._with_landmark: set[Node] = set()
        self._furniture: set[Node] = set()
        record_patterns = {
            node: self._places[record]
            for record in self._records(page)
            for node in record.walk()
        }
        page_chars = sum(len(node.text) for node in self._nodes)
        char_counts = {}
        for node in reversed(self._nodes):
            if node.tag == TEXT_TAG:
                char_counts[node], self._weights[node] = len(node.text), self._weigh(
                    self._places[node], record_patterns.get(node)
                )
                continue
            char_counts[node] = sum(map(char_counts.get, node.children))
            has_landmark = not self._with_landmark.isdisjoint(node.children)
            if node.is_furniture and not (
                has_landmark
                and self._frames_page(node, char_counts[node] / max(page_chars, 1))
            ):
                self._furniture.add(node)
            elif has_landmark or node.tag in _LANDMARKS:
                self._with_landmark.add(node)
            weight = sum(map(self._weights.get, node.children)) / (
                LANDMARK_BONUS if node.tag in HEADING_TAGS else 1
            )
            self._weights[node] = 0.0 if node in self._furniture else weight

    def article(self) -> list[Node]:
        """Return the blocks of the article container, plus the headline and lead if they precede it."""
        container = self._container()
        if not self._weights[container]:
            return []
        slot_weights: Counter[Pattern] = Counter()
        for block in self._blocks(container):
            slot_weights[self._places[block]] += self._weights[block]
        body_slot = max(slot_weights, key=slot_weights.get)
        selected = set(self._blocks(container, body_slot))
        container_nodes = set(container.walk())

        body_start = next(
            i for i, node in enumerate(self._nodes) if self._places[node] is body_slot
        )
        for i in reversed(range(body_start)):
            heading = self._nodes[i]
            if heading.tag == "h1" and self._is_headline(heading, body_slot, container):
                if heading not in container_nodes:
                    selected.update(
                        set(self._nodes[i:body_start]).intersection(
                            self._blocks(self._page, body_slot)
                        )
                        - container_nodes
                    )
                selected.update(self._blocks(heading))
                break
        return [node for node in self._nodes if node in selected]

    def _weigh(self, slot: Pattern, record: Pattern | None) -> float:
        weight_per_page = (
            slot.freshness * (slot.n_chars - slot.link_chars) / slot.n_pages
        )
        return (
            weight_per_page
            / self._matches[slot]
            * (record.n_pages / record.n_matches if record else 1)
        )

    @staticmethod
    def _frames_page(node: Node, text_ratio: float) -> bool:
        """Return whether apparent boilerplate wraps the main content, like a page-wide form or a "sidebar-left" layout."""
        has_main_content = text_ratio > 0.5 or any(
            descendant.tag == "main" for descendant in node.walk()
        )
        return (
            has_main_content
            and node.tag in CONTAINER_TAGS
            and node.tag != "header"
            and "comment" not in node.label.lower()
        )

    def _records(self, node: Node) -> Iterator[Node]:
        """Yield the outermost repeated containers that have multiple fields and are not sections with a heading."""
        pattern = self._places[node]
        if pattern.is_repeated and len(pattern.children) > 1:
            child_tags = {child.tag for child in node.children}
            if {
                "article": True,
                "div": "h2" not in child_tags,
                "li": "div" in child_tags,
            }.get(node.tag):
                yield node
                return
        for child in node.children:
            yield from self._records(child)

    def _container(self) -> Node:
        """Descend along the most likely branch to the element that contains the article's paragraphs or sections."""
        node = self._page
        while node.tag != "article" and (branch := self._likeliest_branch(node)):
            own_weight = sum(
                self._weights[c]
                for c in node.children
                if c.tag not in CONTAINER_TAGS and c.tag not in HEADING_TAGS
            )
            shapes = [
                self._places[child].shape
                for child in node.children
                if self._weights[child]
            ]
            is_fragment = shapes.count(
                self._places[branch].shape
            ) > 1 or own_weight >= OWN_TEXT_SHARE * self._appeal(branch)
            if is_fragment and not (
                branch.tag in _LANDMARKS or self._is_whole_article(branch)
            ):
                break
            node = branch
        return node

    def _likeliest_branch(self, node: Node) -> Node | None:
        branches = [
            child
            for child in node.children
            if child.tag in CONTAINER_TAGS and self._weights[child]
        ]
        best = max(branches, key=self._appeal, default=None)
        if not best or best in self._with_landmark:
            return best
        from_headline = dropwhile(
            lambda child: child not in self._with_landmark, node.children
        )
        after_headline = (
            child for child in from_headline if child.tag in CONTAINER_TAGS
        )
        min_weight = FIRST_BRANCH_SHARE * self._weights[best]
        return next(
            (child for child in after_headline if self._weights[child] >= min_weight),
            best,
        )

    def _appeal(self, branch: Node) -> float:
        return self._weights[branch] * (
            LANDMARK_BONUS if branch in self._with_landmark else 1
        )

    def _is_whole_article(self, branch: Node) -> bool:
        """Return whether a branch is a layout row containing the whole article, even if it is named like its siblings."""
        return any(
            child.tag in CONTAINER_TAGS and child in self._with_landmark
            for child in branch.children
        )

    def _blocks(self, node: Node, body_slot: Pattern | None = None) -> Iterator[Node]:
        """Yield the text blocks under a node, skipping boilerplate and, if ``body_slot`` is given, asides."""
        body_indices = [
            i
            for i, child in enumerate(node.children)
            if body_slot and self._holds(child, body_slot)
        ]
        for i, child in enumerate(node.children):
            if child.tag == TEXT_TAG:
                yield child
            elif child not in self._furniture and not (
                body_indices
                and self._is_aside(node.children, i, body_indices, body_slot)
            ):
                yield from self._blocks(child, body_slot if body_indices else None)

    def _is_aside(
        self,
        siblings: list[Node],
        index: int,
        body_indices: list[int],
        body_slot: Pattern,
    ) -> bool:
        """Return whether a sibling of the body is template text, mostly links, a callout box or trailing records."""
        node = siblings[index]
        is_trailing = index > body_indices[-1]
        body_started = index > body_indices[0] or (
            index > 0 and siblings[index - 1].tag == "p"
        )
        if (
            node.label == "p"
            or (node.tag in HEADING_TAGS and not is_trailing)
            or self._holds(node, body_slot)
        ):
            return False
        is_callout = node.label.startswith("div.") and all(
            child.tag == TEXT_TAG for child in node.children
        )
        if (is_callout and body_started and siblings[body_indices[0]].tag == "p") or (
            is_trailing and any(self._records(node))
        ):
            return True
        slots = [self._places[block] for block in self._blocks(node)]
        return all(
            _is_template_slot(slot, body_slot)
            or slot.link_chars > MENU_LINK_SHARE * slot.n_chars
            for slot in slots
        )

    def _is_headline(self, heading: Node, body_slot: Pattern, container: Node) -> bool:
        """Return whether an h1 is the article headline, not the site title. In the page header, its text must vary."""
        if container is not self._page and heading in container.walk():
            return True
        content_blocks = set(self._blocks(self._page))
        non_template_blocks = (
            block
            for block in self._blocks(heading)
            if not _is_template_slot(self._places[block], body_slot)
        )
        return any(
            block in content_blocks or len(self._places[block].sketch) > 1
            for block in non_template_blocks
        )

    def _holds(self, node: Node, slot: Pattern) -> bool:
        return any(self._places[descendant] is slot for descendant in node.walk())


def _is_template_slot(slot: Pattern, body_slot: Pattern) -> bool:
    return (
        slot.n_pages > 1
        and slot.freshness <= MAX_TEMPLATE_FRESHNESS * body_slot.freshness
    )
