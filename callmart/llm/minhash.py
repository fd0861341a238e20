"""Text similarity over word shingles: MinHash signatures, Bayesian pruning and exact Jaccard similarity."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from callmart.llm.hashing import mix64, window_hashes
from callmart.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
)
from callmart.llm.texts import TokenizedTexts, dense_row_ids

# Signatures keep 16 bits of each MinHash value, so an LSH band fits in one 64-bit integer.
HASHES_PER_BAND = 4
BAND_BYTES = 8
HASHES_PER_STEP = 16

_WORD_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on whitespace and lowercased. A shorter or empty text yields one shingle. With the defaults, a pair
    at the threshold shares no band with probability 5e-8, and is wrongly pruned with probability below 1e-6.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 128
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.n_hashes in range(HASHES_PER_STEP, 513, HASHES_PER_STEP)
        ):
            raise ValueError(
                f"Need a threshold in (0, 1] and up to 512 hashes, a multiple of {HASHES_PER_STEP}"
            )

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each step to remain a candidate.

        With m of n hashes matching and a uniform prior, the similarity has a Beta(m + 1, n - m + 1) posterior. Its mass
        above the threshold is the probability of at most m successes in n + 1 trials (Satuluri and Parthasarathy, 2012).
        """

        def compute_min_matches(n: int) -> int:
            p_match = self.threshold
            p_mismatch = 1 - self.threshold
            posterior = accumulate(
                math.comb(n + 1, m) * p_match**m * p_mismatch ** (n + 1 - m)
                for m in range(n)
            )
            return sum(mass < self.tolerance for mass in posterior)

        return [
            compute_min_matches(n)
            for n in range(HASHES_PER_STEP, self.n_hashes + 1, HASHES_PER_STEP)
        ]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, dropping each candidate pair once its posterior falls below the tolerance."""
        matches = np.zeros(len(left), np.int16)
        for step, min_matches in enumerate(self.fewest_matches):
            step_hashes = signatures[
                :, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP
            ]
            is_match = step_hashes.take(left, axis=0) == step_hashes.take(right, axis=0)
            matches += sum(np.bitwise_count(is_match.view(np.uint64)).T)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


class Shingles:
    """Word shingles for a batch of texts."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig) -> None:
        self._words = TokenizedTexts.of(texts, fold_case=True)
        self._similarity = config
        offsets = self._words.text_offsets
        shingle_size = config.shingle_words
        self.counts = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
        self._starts = concat_ranges(
            offsets[:-1] + shingle_size * np.arange(len(texts)), self.counts
        )

    def signatures(self) -> np.ndarray:
        """Compute the MinHash signatures, one row per text."""
        n_hashes = self._similarity.n_hashes
        shingle_size = self._similarity.shingle_words
        hashes = mix64(
            window_hashes(self._padded(self._words.hashes()), shingle_size)[
                self._starts
            ]
        ).astype(np.uint32)
        multipliers, increments = (
            mix64(np.arange(2 * n_hashes))
            .astype(np.uint32)
            .reshape(2, -1, HASHES_PER_BAND, 1)
        )
        text_starts = lengths_to_offsets(self.counts)[:-1]
        permuted = np.empty((HASHES_PER_BAND, len(hashes)), np.uint32)
        min_hashes = []
        for multiplier, increment in zip(multipliers | 1, increments, strict=True):
            np.add(
                np.multiply(hashes, multiplier, out=permuted), increment, out=permuted
            )
            min_hashes.append(np.minimum.reduceat(permuted, text_starts, axis=1))
        return np.ascontiguousarray(np.concatenate(min_hashes).T, np.uint16)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of texts, comparing words rather than their hashes."""
        sizes, bitsets = self._sets
        intersection_sizes = np.zeros(len(left), np.int64)
        for chunk_slice in bounded_slices(
            np.full(len(left), bitsets.shape[1]), _WORD_BATCH_SIZE
        ):
            intersection_sizes[chunk_slice] = np.bitwise_count(
                bitsets[left[chunk_slice]] & bitsets[right[chunk_slice]]
            ).sum(axis=1)
        return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)

    @cached_property
    def _sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct shingle count, and a bitset of the shingles it shares with other texts."""
        word_ids = self._padded(self._words.ids() + 1)
        shingle_ids = dense_row_ids(
            *(
                word_ids[self._starts + offset]
                for offset in range(self._similarity.shingle_words)
            )
        )
        packed_keys = np.sort(owners(self.counts) << 32 | shingle_ids)
        text_indices, shingles = np.divmod(
            packed_keys[run_starts(packed_keys)], 1 << 32
        )
        is_shared = np.bincount(shingles) > 1
        bit_indices = (np.cumsum(is_shared) - 1)[shingles][is_shared[shingles]].astype(
            np.uint64
        )
        bitsets = np.zeros((len(self.counts), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitsets,
            (text_indices[is_shared[shingles]], bit_indices // 64),
            np.uint64(1) << bit_indices % 64,
        )
        return np.bincount(text_indices), bitsets

    def _padded(self, words: np.ndarray) -> np.ndarray:
        """Insert zero padding after each text so that short texts still fill one shingle."""
        return np.insert(
            words,
            np.repeat(self._words.text_offsets[1:], self._similarity.shingle_words),
            0,
        )
