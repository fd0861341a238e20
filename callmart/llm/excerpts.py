"""Vectorized alignment of many pairs of word ranges stored in a single array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from callmart.llm.hashing import window_hashes
from callmart.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)

_UNREACHABLE = -(1 << 30)
_MAX_LOOKAHEAD = 128
_WINDOW_BATCH_SIZE = 1 << 18


class Flanks(NamedTuple):
    """Pairs of query and source ranges to align from their start positions."""

    start: np.ndarray
    length: np.ndarray
    source_start: np.ndarray
    source_length: np.ndarray

    def only(self, selection: np.ndarray) -> Flanks:
        """Select pairs by boolean mask or index array."""
        return Flanks(
            *(column[selection].astype(np.int32, copy=False) for column in self)
        )


class Excerpts:
    """Word hashes followed by a reversed copy, so backward alignment can reuse the forward algorithm."""

    def __init__(self, words: np.ndarray) -> None:
        self._mirror = 2 * len(words)
        self._words = np.concatenate(
            [words, words[::-1], np.zeros(_MAX_LOOKAHEAD, words.dtype)]
        )
        runs = run_offsets(self._words[: self._mirror]).astype(np.int32)
        self._run_ends = np.repeat(runs[1:], np.diff(runs))
        self._windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def mirrored(self, ends: np.ndarray) -> np.ndarray:
        """Convert exclusive end offsets to start offsets in the reversed copy."""
        return self._mirror - ends

    def equal_words(
        self, starts: np.ndarray, source_starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return common prefix lengths, capped at ``limits``. Runs of a repeated word are skipped in one step."""
        lookahead = np.lib.stride_tricks.sliding_window_view(
            self._words, _MAX_LOOKAHEAD
        )
        counts, width = np.zeros(len(starts), np.int32), 2
        active = np.flatnonzero(
            (limits > 0) & (self._words[starts] == self._words[source_starts])
        )
        while len(active):
            pos = starts[active] + counts[active]
            source_pos = source_starts[active] + counts[active]
            step = np.minimum(
                self._run_ends[pos] - pos, self._run_ends[source_pos] - source_pos
            )
            mismatches = (
                lookahead[pos + step, :width] != lookahead[source_pos + step, :width]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[:, 0] | (first_mismatch > 0)
            counts[active] += step + np.where(has_mismatch, first_mismatch, width - 1)
            active = active[~has_mismatch & (counts[active] < limits[active])]
            width = min(4 * width, _MAX_LOOKAHEAD)
        return np.minimum(counts, limits)

    def extensions(
        self, flanks: Flanks, error_rate: float, max_drop: float
    ) -> np.ndarray:
        """Return each best extension's length, source length and edit count, plus the end-to-end edit count or -1.

        Each word scores 1 and each edit costs ``1 / error_rate``. X-drop pruning discards a diagonal once it falls
        ``max_drop`` below the best score (Zhang et al., "A greedy algorithm for aligning DNA sequences", 2000).
        """
        active = np.arange(len(flanks.start))
        results = np.zeros((4, len(active)), np.int64)
        best_scores = np.zeros(len(active))
        results[3] = -1
        front = np.zeros((1, len(active)), np.int32)
        for edits in count():
            if not len(active):
                return results
            active_flanks = flanks.only(active)
            front, diagonals = self._slide(front, active_flanks)
            scores = front + np.minimum(diagonals, 0) - edits / error_rate
            running_max = np.vstack([best_scores, scores])
            for row in range(len(scores)):
                np.maximum(running_max[row], scores[row], out=running_max[row + 1])
            front[scores < running_max[:-1] - max_drop] = _UNREACHABLE

            columns = np.arange(len(active))
            end_row = active_flanks.source_length - active_flanks.length + edits
            clipped_row = end_row.clip(0, 2 * edits)
            is_complete = (clipped_row == end_row) & (
                front[clipped_row, columns] == active_flanks.length
            )
            results[3, active[is_complete]] = edits
            new_best = running_max[np.where(is_complete, end_row + 1, -1), columns]
            improved = np.flatnonzero(new_best > best_scores)
            rows = (scores[:, improved] == new_best[improved]).argmax(axis=0)
            results[:2, active[improved]] = (
                front[rows, improved],
                front[rows, improved] + rows - edits,
            )
            results[2, active[improved]] = edits

            keep = ~is_complete & (front.max(axis=0) >= 0)
            active = active[keep]
            best_scores = new_best[keep]
            front = _advance_wavefront(front.compress(keep, axis=1))

    def reaches(self, flanks: Flanks, max_edits: np.ndarray) -> np.ndarray:
        """Return, for each edit budget, the length of the longest alignment that ends in two matching words."""
        active = np.flatnonzero(flanks.length > 0)
        max_lengths = np.zeros((max_edits.max(initial=0) + 1, len(max_edits)), np.int32)
        front = np.zeros((1, len(active)), np.int32)
        for edits in range(len(max_lengths)):
            active_flanks = flanks.only(active)
            front, diagonals = self._slide(front, active_flanks)
            ends = active_flanks.start + front
            source_ends = active_flanks.source_start + front + diagonals
            is_valid_end = front + np.minimum(diagonals, 0) > 1
            for offset in (1, 2):
                is_valid_end &= self._agree(ends - offset, source_ends - offset)
            max_lengths[edits, active] = furthest = (front * is_valid_end).max(axis=0)
            keep = (
                (furthest < active_flanks.length)
                & (edits < max_edits[active])
                & (front.max(axis=0) >= 0)
            )
            active = active[keep]
            front = _advance_wavefront(front.compress(keep, axis=1))
        return np.maximum.accumulate(max_lengths)

    def reachable(self, flanks: Flanks, max_edits: int) -> np.ndarray:
        """Return an upper bound on alignment length from shared bigrams. An edit breaks at most two bigrams."""
        lengths = np.zeros(len(flanks.start), np.int64)
        for flank, starts, stops in self.common_windows(flanks, 2):
            n_shared = lengths_to_offsets(stops - starts)[:-1]
            within_budget = (
                starts - (n_shared - n_shared[np.searchsorted(flank, flank)])
                <= 2 * max_edits
            )
            np.maximum.at(lengths, flank[within_budget], stops[within_budget] + 1)
        return lengths

    def common_windows(
        self, flanks: Flanks, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield flank indices and relative starts and stops for runs of equal windows found in the source range."""
        if width not in self._windows:
            hashes = window_hashes(self._words, width)
            bounds = run_offsets(hashes)
            self._windows[width] = hashes[bounds[:-1]], bounds
        hashes, bounds = self._windows[width]

        def find_runs(
            starts: np.ndarray, lengths: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            lows = np.searchsorted(bounds, starts, "right") - 1
            return lows, np.where(
                lengths < width,
                lows,
                np.searchsorted(bounds, starts + lengths - width, "right"),
            )

        def is_covered(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
            return (
                np.cumsum(
                    np.bincount(lows, minlength=len(bounds))
                    - np.bincount(highs, minlength=len(bounds))
                )
                > 0
            )

        (lows, highs), (source_lows, source_highs) = find_runs(*flanks[:2]), find_runs(
            *flanks[2:]
        )
        in_source = is_covered(source_lows, source_highs)
        used_runs = np.flatnonzero(in_source | is_covered(lows, highs))
        keys = np.zeros(len(bounds), np.int64)
        keys[used_runs] = (
            pa.array(hashes[used_runs])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
            << 32
        )
        index = np.append(
            np.sort(keys[in_source] | np.flatnonzero(in_source)), np.iinfo(np.int64).max
        )
        for batch in bounded_slices(highs - lows, _WINDOW_BATCH_SIZE):
            sizes = highs[batch] - lows[batch]
            flank = owners(sizes) + batch.start
            runs = concat_ranges(lows[batch], sizes)
            is_match = (
                index[np.searchsorted(index, keys[runs] | source_lows[flank])]
                < keys[runs] | source_highs[flank]
            )
            flank, runs = flank[is_match], runs[is_match]
            match_starts = bounds[runs] - flanks.start[flank]
            match_stops = bounds[runs + 1] - flanks.start[flank]
            yield flank, np.maximum(match_starts, 0), np.minimum(
                match_stops, flanks.length[flank] - width + 1
            )

    def _slide(
        self, front: np.ndarray, flanks: Flanks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the wavefront (one row per diagonal, one column per flank) over matching words."""
        diagonals = np.arange(len(front), dtype=np.int32)[:, None] - len(front) // 2
        remaining = np.minimum(flanks.length, flanks.source_length - diagonals) - front
        is_valid = (front >= 0) & (remaining >= 0)
        pos = flanks.start + front
        source_pos = flanks.source_start + front + diagonals
        matches = np.flatnonzero(is_valid & self._agree(pos, source_pos))
        front = np.where(is_valid, front, _UNREACHABLE)
        front.flat[matches] += self.equal_words(
            pos.take(matches), source_pos.take(matches), remaining.take(matches)
        )
        return front, diagonals

    def _agree(self, positions: np.ndarray, source_positions: np.ndarray) -> np.ndarray:
        return self._words.take(positions, mode="clip") == self._words.take(
            source_positions, mode="clip"
        )


def _advance_wavefront(front: np.ndarray) -> np.ndarray:
    next_front = np.full((len(front) + 2, front.shape[1]), _UNREACHABLE, np.int32)
    next_front[:-2] = advanced = front + 1
    np.maximum(next_front[1:-1], advanced, out=next_front[1:-1])
    np.maximum(next_front[2:], front, out=next_front[2:])
    return next_front
