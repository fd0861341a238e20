"""Count BPE tokens using vectorized, rank-ordered merges.

The distinct pre-tokens in a chunk of texts are stored in one ragged array of symbols. Each iteration merges the
lowest-ranked pair of every pre-token. Once a pre-token has no mergeable pair, its remaining symbols are its tokens.
"""

import heapq
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callmart.llm.batches import make_chunked_udf, text_or_empty
from callmart.llm.hashing import KeyIndex
from callmart.llm.piece_model import PieceModel, PreTokenizer
from callmart.llm.ragged import lengths_to_offsets, sums

# Larger chunks benefit more from pre-token deduplication.
_CHUNK_BYTES = 1 << 21
# Each vectorized iteration is linear in pre-token length, so longer pre-tokens use a heap. The merges are identical.
_MAX_VECTORIZED_LENGTH = 256
_NO_MERGE = (1 << 31) - 1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


def with_token_counts(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add ``output_col`` with the token count of each full text, excluding BOS and EOS tokens. Requires no shuffle.

    Null and empty texts have 0 tokens, and strings such as ``<s>`` are treated as ordinary text. All rows (including
    duplicates) and other columns are preserved. If ``output_col`` already exists, it is overwritten.
    """
    count_udf = make_chunked_udf(TokenCounter(model).count, "long", _CHUNK_BYTES)
    return docs.withColumn(output_col, count_udf(text_or_empty(text_col)))


class TokenCounter:
    """Count tokens using a model's BPE merge table, whose size depends only on the vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        self._pre_tokenizer = PreTokenizer(model)
        self._unknown = len(model.surfaces)
        self._symbols = np.full(
            sys.maxunicode + 1, self._unknown, np.min_scalar_type(self._unknown)
        )
        merges = []
        for piece, piece_id in model.ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
            for split_idx in range(1, len(piece)):
                if piece[:split_idx] in model.ids and piece[split_idx:] in model.ids:
                    pair = self._pair_key(
                        model.ids[piece[:split_idx]], model.ids[piece[split_idx:]]
                    )
                    merges.append((pair, model.ranks[piece], piece_id))
        self._pairs, ranks, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self._index = KeyIndex(self._pairs)
        self._ranks = np.append(ranks, _NO_MERGE)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens = self._pre_tokenizer.split(texts)
        symbols = self._symbols[pre_tokens.points].astype(np.int64)
        offsets = pre_tokens.offsets
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        counts = np.empty(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        if not is_short.all():
            merges = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._ranks.tolist(), self._merged.tolist()),
                )
            )
            for idx in np.flatnonzero(~is_short):
                counts[idx] = self._merge_by_heap(
                    symbols[offsets[idx] : offsets[idx + 1]].tolist(), merges
                )
        is_byte_fallback = symbols[offsets[:-1]] == self._unknown
        counts[is_byte_fallback] = 1 + np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES,
            pre_tokens.points[offsets[:-1][is_byte_fallback]],
            "right",
        )
        return pa.array(sums(counts[pre_tokens.occurrences], pre_tokens.text_offsets))

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE merges and return the token count of each sequence."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        no_pair = self._index.missing
        # For each symbol, store the merge table index of the pair it forms with its right neighbour.
        pairs = self._index.find(self._pair_key(symbols, np.roll(symbols, -1)))
        pairs[lengths_to_offsets(lengths)[1:] - 1] = no_pair
        while len(active):
            offsets = lengths_to_offsets(lengths)
            best_merges = np.minimum.reduceat(
                self._ranks[pairs] << _POSITION_BITS | np.arange(len(pairs)),
                offsets[:-1],
            )
            can_merge = best_merges >> _POSITION_BITS != _NO_MERGE
            merge_pos = best_merges[can_merge] & _POSITION_MASK

            symbols[merge_pos] = self._merged[pairs[merge_pos]]
            pairs[merge_pos] = no_pair
            with_prev = merge_pos[merge_pos > offsets[:-1][can_merge]]
            with_next = merge_pos[merge_pos + 2 < offsets[1:][can_merge]]
            pairs[with_prev - 1] = self._index.find(
                self._pair_key(symbols[with_prev - 1], symbols[with_prev])
            )
            pairs[with_next] = self._index.find(
                self._pair_key(symbols[with_next], symbols[with_next + 2])
            )

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_pos + 1] = False
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            token_counts[active] = lengths
        return token_counts

    def _merge_by_heap(
        self, symbols: list[int], merges: dict[int, tuple[int, int]]
    ) -> int:
        """Apply BPE merges to one long sequence using a min-heap and return its token count."""
        token_count = len(symbols)
        # The unknown symbol never merges, so it serves as a sentinel at both ends and a tombstone for removed symbols.
        symbols.append(self._unknown)
        prev_pos = list(range(-1, token_count))
        next_pos = list(range(1, token_count + 1)) + [0]
        heap: list[int] = []

        def lookup_merge(position: int) -> tuple[int, int] | None:
            return merges.get(
                self._pair_key(symbols[position], symbols[next_pos[position]])
            )

        def push_candidate(position: int) -> None:
            if merge := lookup_merge(position):
                heapq.heappush(heap, merge[0] << _POSITION_BITS | position)

        for position in range(token_count):
            push_candidate(position)
        while heap:
            rank, position = divmod(heapq.heappop(heap), 1 << _POSITION_BITS)
            merge = lookup_merge(position)
            if merge and merge[0] == rank:
                removed_pos = next_pos[position]
                symbols[position], symbols[removed_pos] = merge[1], self._unknown
                next_pos[position], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    position,
                )
                token_count -= 1
                push_candidate(prev_pos[position])
                push_candidate(position)
        return token_count

    def _pair_key(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self._unknown + 1) + right
