"""Collinear chaining of seed matches between two texts, and word-level alignment along each chain."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from callmart.llm.excerpts import Excerpts, Flanks
from callmart.llm.ragged import bounded_slices, owners, run_offsets

_LINK_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for matching passages: spans of at least ``min_words`` words that align with an earlier document.

    A passage may have up to ``error_rate`` edits per word. Text is lowercased and split on whitespace. Every n-gram of
    ``seed_words`` words is a seed, short enough that at least one survives any placement of the edits. Chains incur a
    penalty of ``gap_cost`` per skipped word. Alignment stops when its score drops by ``max_drop`` (X-drop), by default
    after about six consecutive edits. If the result is too short, it is expanded as far as the error rate allows, with
    two matching words at each end.
    """

    min_words: int = 50
    error_rate: float = 0.2
    seed_words: int = 4
    gap_cost: float = 0.05
    max_drop: float = 25.0

    def __post_init__(self) -> None:
        if not (
            0 < self.error_rate * self.seed_words < 1
            and self.fewest_shared(self.seed_words) > 0
        ):
            raise ValueError(
                "Need an error_rate above 0, and seeds so short that every passage keeps one"
            )

    def fewest_shared(self, width: int) -> int:
        """Lower bound on the ``width``-grams a passage shares with its source. Each edit breaks up to ``width``."""
        return math.ceil(
            self.min_words * (1 - width * self.error_rate) + 1 - width - 1e-9
        )

    @property
    def seeds_per_passage(self) -> int:
        """Number of seeds in a minimum-length passage."""
        return self.min_words - self.seed_words + 1

    @property
    def reach(self) -> int:
        """Minimum passage length plus the longest span an alignment can cover without a seed match, in words."""
        return self.min_words + math.ceil(
            self.seed_words * self.max_drop / (1 / self.error_rate - self.seed_words)
        )


class Fragment(NamedTuple):
    """An ungapped word match between a text and its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class FragmentBatch(NamedTuple):
    """Columnar batch of fragments from many text pairs. Fragments in the same chain are contiguous."""

    pair: np.ndarray
    chain: np.ndarray
    start: np.ndarray
    source_start: np.ndarray
    length: np.ndarray

    @property
    def end(self) -> np.ndarray:
        return self.start + self.length

    @property
    def source_end(self) -> np.ndarray:
        return self.source_start + self.length

    def only(self, selector: np.ndarray | slice) -> FragmentBatch:
        """Select fragments by boolean mask, indices or slice."""
        return FragmentBatch(*(column[selector] for column in self))


class Extension(NamedTuple):
    """The number of words an alignment covers in each text, and its edit count."""

    words: int
    source_words: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for O(log n) prefix maximum queries."""

    def __init__(self, size: int, min_entry: tuple) -> None:
        self._tree = [min_entry] * (size + 1)

    def offer(self, position: int, entry: tuple) -> None:
        """Record an entry at a position."""
        position += 1
        while position < len(self._tree):
            self._tree[position] = max(self._tree[position], entry)
            position += position & -position

    def best_up_to(self, position: int) -> tuple:
        """Return the maximum entry at or before ``position``."""
        best, position = self._tree[0], position + 1
        while position:
            best = max(best, self._tree[position])
            position = position & (position - 1)
        return best


def merge_seed_matches(
    pairs: np.ndarray, starts: np.ndarray, source_starts: np.ndarray, length: int
) -> FragmentBatch:
    """Merge each pair's adjacent or overlapping seed matches on the same diagonal into single-fragment chains."""
    order = np.lexsort((starts, source_starts - starts, pairs))
    pairs = pairs[order]
    starts = starts[order]
    source_starts = source_starts[order]
    runs = run_offsets(
        pairs, source_starts - starts, np.cumsum(np.diff(starts, prepend=0) > length)
    )
    first_idx = runs[:-1]
    lengths = starts[runs[1:] - 1] - starts[runs[:-1]] + length
    return FragmentBatch(
        pairs[first_idx],
        np.arange(len(first_idx)),
        starts[first_idx],
        source_starts[first_idx],
        lengths,
    )


def chain_pairs(fragments: FragmentBatch, gap_cost: float) -> FragmentBatch:
    """Apply :func:`chain` to each pair, skipping pairs whose fragments all overlap in one text and so cannot chain."""
    offsets = run_offsets(fragments.pair)
    order = np.arange(len(fragments.pair))
    can_chain = np.ones(len(offsets) - 1, bool)
    is_chain_start = np.ones(len(order), bool)
    for starts, ends in (
        (fragments.start, fragments.end),
        (fragments.source_start, fragments.source_end),
    ):
        can_chain &= np.maximum.reduceat(starts, offsets[:-1]) >= np.minimum.reduceat(
            ends, offsets[:-1]
        )
    for low, high in zip(
        offsets[:-1][can_chain].tolist(), offsets[1:][can_chain].tolist(), strict=True
    ):
        pair_fragments = map(
            Fragment, *(column[low:high].tolist() for column in fragments[2:])
        )
        index_by_fragment = dict(zip(pair_fragments, range(low, high), strict=True))
        chains = chain(index_by_fragment, gap_cost)
        order[low:high] = [
            index_by_fragment[fragment] for members in chains for fragment in members
        ]
        is_chain_start[low:high] = [
            fragment is members[0] for members in chains for fragment in members
        ]
    return fragments.only(order)._replace(chain=np.cumsum(is_chain_start))


def chain(fragments: Iterable[Fragment], gap_cost: float) -> list[list[Fragment]]:
    """Partition fragments into collinear chains, ordered by descending score.

    A chain's score is its total fragment length minus ``gap_cost`` per word skipped in either text. The gap penalty
    separates into one term per fragment, so the best predecessor is a prefix maximum over source end positions.
    """
    ordered = sorted(fragments)
    positions = sorted(
        {
            position
            for fragment in ordered
            for position in (fragment.source_start, fragment.source_end)
        }
    )
    rank_by_position = {position: rank for rank, position in enumerate(positions)}
    score_tree = PrefixMaxTree(len(positions), (0.0, -1))
    pending = sorted(range(len(ordered)), key=lambda index: -ordered[index].end)
    scores, predecessors = [], []
    for fragment in ordered:
        while ordered[pending[-1]].end <= fragment.start:
            index = pending.pop()
            adjusted_score = scores[index] + gap_cost * (
                ordered[index].end + ordered[index].source_end
            )
            score_tree.offer(
                rank_by_position[ordered[index].source_end], (adjusted_score, index)
            )
        adjusted_score, index = score_tree.best_up_to(
            rank_by_position[fragment.source_start]
        )
        prefix_score = adjusted_score - gap_cost * (
            fragment.start + fragment.source_start
        )
        scores.append(fragment.length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(ordered)), key=lambda index: -scores[index]):
        members = []
        while index not in visited:
            visited.add(index)
            members.append(ordered[index])
            index = predecessors[index]
        if members:
            chains.append(members[::-1])
    return chains


def extend(
    words: list[int], source: list[int], error_rate: float, max_drop: float
) -> tuple[Extension, Extension | None]:
    """Align two sequences from the start. Return the best extension and the end-to-end one, or None if not reached."""
    flanks = Flanks(*np.array([[0], [len(words)], [len(words)], [len(source)]]))
    excerpts = Excerpts(np.array([*words, *source], np.uint32))
    *best, global_edits = excerpts.extensions(flanks, error_rate, max_drop)[
        :, 0
    ].tolist()
    return Extension(*best), (
        None if global_edits < 0 else Extension(len(words), len(source), global_edits)
    )


def align_chains(
    excerpts: Excerpts,
    fragments: FragmentBatch,
    bounds: np.ndarray,
    rule: PassageMatchConfig,
    margin: int,
) -> np.ndarray:
    """Return (pair, start, end, edits) for passages within ``margin`` words of a chain, and exact passages inside them.

    ``bounds`` has one column per fragment and four rows of offsets into ``excerpts``: text start, text end, source
    start and source end.
    """
    offsets = run_offsets(fragments.chain)
    results = [np.empty((4, 0), np.int64)]
    first, last = (
        fragments.only(np.repeat(indices, np.diff(offsets)))
        for indices in (offsets[:-1], offsets[1:] - 1)
    )
    windows = np.stack(
        [
            first.start - margin,
            last.end + margin,
            first.source_start - margin,
            last.source_end + margin,
        ]
    )
    bounds = windows.clip(bounds[[0, 0, 2, 2]], bounds[[1, 1, 3, 3]])
    # Seeds were matched by hash only, so verify them against the actual words.
    fragments = fragments._replace(
        length=excerpts.equal_words(
            fragments.start, fragments.source_start, fragments.length
        )
    )
    for batch in bounded_slices(np.diff(offsets), _LINK_BATCH_SIZE):
        selected = slice(offsets[batch.start], offsets[batch.stop])
        fragment_idx, *passages = np.hstack(
            list(
                _iter_passages(
                    excerpts, fragments.only(selected), bounds[:, selected], rule
                )
            )
        )
        results.append(np.stack([fragments.pair[selected][fragment_idx], *passages]))
    pairs, starts, ends, edits = passages = np.hstack(results)
    return passages[:, find_maximal_spans(2 * pairs + (edits > 0), starts, ends, edits)]


def find_maximal_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, *ranks: np.ndarray
) -> np.ndarray:
    """Return the indices of spans not contained in another span of their group. Ties go to the lowest ``ranks``."""
    order = np.lexsort((*ranks[::-1], -ends, starts, groups))
    running_max_end = np.maximum.accumulate(
        (owners(np.diff(run_offsets(groups[order]))) << 32) + ends[order]
    )
    return order[run_offsets(running_max_end)[:-1]]


def _iter_passages(
    excerpts: Excerpts,
    fragments: FragmentBatch,
    bounds: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator[np.ndarray]:
    """Yield passages as (fragment index, start, end, edits) arrays. The fragment identifies the passage's chain."""
    chain_offsets = run_offsets(fragments.chain)
    chain_ids = owners(np.diff(chain_offsets))
    spans = _align_spans(excerpts, fragments, bounds, rule)
    is_long_enough = spans[2] - spans[1] >= rule.min_words
    to_expand = np.flatnonzero(
        np.repeat(~is_long_enough, np.diff(spans[0], prepend=-1))
    )
    expanded = _expand_fragments(
        excerpts, fragments.only(to_expand), bounds[:, to_expand], rule
    )
    expanded[0], spans = to_expand[expanded[0]], spans[:, is_long_enough]

    # Keep an expansion only if the chain's passages so far do not fully cover its fragment.
    is_needed = np.ones(expanded.shape[1], bool)
    current_chain = None
    span_offsets = np.searchsorted(spans[0], chain_offsets)
    for i in np.flatnonzero(np.diff(chain_offsets)[chain_ids[expanded[0]]] > 1):
        fragment_idx, start, end, _ = expanded[:, i].tolist()
        window_start, window_end = bounds[:2, fragment_idx].tolist()
        if chain_ids[fragment_idx] != current_chain:
            current_chain = chain_ids[fragment_idx]
            is_covered = np.zeros(window_end - window_start, bool)
            for low, high in spans[
                1:3, span_offsets[current_chain] : span_offsets[current_chain + 1]
            ].T.tolist():
                is_covered[low - window_start : high - window_start] = True
        is_needed[i] = not is_covered[fragments.start[fragment_idx] - window_start :][
            : fragments.length[fragment_idx]
        ].all()
        is_covered[start - window_start : end - window_start] |= is_needed[i]
    yield (passages := np.hstack([spans, expanded[:, is_needed]]))

    is_exact = np.zeros(len(chain_offsets) - 1, bool)
    is_exact[chain_ids[passages[0]]] = True
    is_exact[chain_ids[passages[0, passages[3] > 0]]] = False
    to_scan = chain_offsets[:-1][~is_exact]
    starts, ends, source_starts, source_ends = bounds[:, to_scan]
    regions = Flanks(starts, ends - starts, source_starts, source_ends - source_starts)
    for flank, match_starts, match_ends in excerpts.common_windows(
        regions, rule.min_words
    ):
        runs = run_offsets(flank, match_ends - np.cumsum(match_ends - match_starts))
        flank = flank[runs[:-1]]
        match_starts = match_starts[runs[:-1]]
        match_ends = match_ends[runs[1:] - 1] - 1 + rule.min_words
        yield np.stack(
            [
                to_scan[flank],
                starts[flank] + match_starts,
                starts[flank] + match_ends,
                np.zeros_like(flank),
            ]
        )


def _align_spans(
    excerpts: Excerpts,
    fragments: FragmentBatch,
    bounds: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Return (last fragment index, start, end, edits) for the spans that align within the error rate.

    Gaps between fragments are aligned end to end. Where that fails, the chain is split and each open end is extended
    to its best-scoring position.
    """
    before_gap = np.flatnonzero(np.diff(fragments.chain) == 0)
    gaps = bounds.copy()
    gaps[::2, before_gap + 1] = (
        fragments.end[before_gap],
        fragments.source_end[before_gap],
    )
    gaps[1::2, before_gap] = (
        fragments.start[before_gap + 1],
        fragments.source_start[before_gap + 1],
    )
    extensions = excerpts.extensions(
        _get_flanks(excerpts, fragments, gaps), rule.error_rate, rule.max_drop
    )
    (left, right), _, (left_edits, right_edits), (_, gap_edits) = extensions.reshape(
        4, 2, -1
    )

    starts = (fragments.start - left).tolist()
    ends = fragments.end.tolist()
    edits = left_edits.tolist()
    is_last = np.ones(len(starts), bool)
    aligned_gaps = before_gap[gap_edits[before_gap] >= 0]
    for i, extra_edits in zip(
        aligned_gaps.tolist(), gap_edits[aligned_gaps].tolist(), strict=True
    ):
        if edits[i] + extra_edits <= rule.error_rate * (ends[i + 1] - starts[i]):
            starts[i + 1], edits[i + 1], is_last[i] = (
                starts[i],
                edits[i] + extra_edits,
                False,
            )
    return np.stack(
        [np.arange(len(starts)), starts, fragments.end + right, right_edits + edits]
    )[:, is_last]


def _expand_fragments(
    excerpts: Excerpts,
    fragments: FragmentBatch,
    bounds: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Expand each fragment to the longest span within the error rate, returning (fragment index, start, end, edits).

    Spans shorter than ``min_words`` are dropped. Unlike an extension, the edit budget applies to the whole span, so
    matches in the middle can offset edits near the ends. Each end needs only two consecutive matching words.
    """
    flanks = _get_flanks(excerpts, fragments, bounds)
    max_edits = int(2 * rule.min_words * rule.error_rate)
    flanks = flanks._replace(length=excerpts.reachable(flanks, max_edits))
    max_lengths = flanks.length.reshape(2, -1).sum(axis=0) + fragments.length
    candidates = np.flatnonzero(max_lengths >= rule.min_words)
    budgets = np.minimum(max_edits, rule.error_rate * max_lengths[candidates]).astype(
        np.int64
    )
    extents = excerpts.reaches(
        flanks.only(np.append(candidates, candidates + len(max_lengths))),
        np.tile(budgets, 2),
    )
    left, right = np.hsplit(extents, 2)

    # Sort by total edits so that ties on length go to the span with the fewest edits.
    left_edits, right_edits = np.indices((len(extents), len(extents))).reshape(2, -1)
    left_edits, right_edits = (
        side[np.argsort(left_edits + right_edits, kind="stable")]
        for side in (left_edits, right_edits)
    )
    lengths = (
        left[left_edits]
        + fragments.length[candidates].astype(np.int32)
        + right[right_edits]
    )
    best = (
        lengths * ((left_edits + right_edits)[:, None] <= rule.error_rate * lengths)
    ).argmax(axis=0)
    left_edits, right_edits, columns = (
        left_edits[best],
        right_edits[best],
        np.arange(len(candidates)),
    )
    starts = fragments.start[candidates] - left[left_edits, columns]
    ends = fragments.end[candidates] + right[right_edits, columns]
    return np.stack([candidates, starts, ends, left_edits + right_edits])[
        :, ends - starts >= rule.min_words
    ]


def _get_flanks(
    excerpts: Excerpts, fragments: FragmentBatch, bounds: np.ndarray
) -> Flanks:
    """Return the fragments' left flanks (reversed) followed by their right flanks, each extending to ``bounds``."""
    starts, ends, source_starts, source_ends = bounds
    return Flanks(
        np.append(excerpts.mirrored(fragments.start), fragments.end),
        np.append(fragments.start - starts, ends - fragments.end),
        np.append(excerpts.mirrored(fragments.source_start), fragments.source_end),
        np.append(
            fragments.source_start - source_starts, source_ends - fragments.source_end
        ),
    )
