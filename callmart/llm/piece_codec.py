"""SentencePiece BPE encoding, using dynamic programming over prefixes, and decoding.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible, meaning that the
pair's concatenated text encodes to exactly those two pieces. Each prefix of a text therefore has a unique last piece:
the one ending there that is compatible with the last piece of the prefix before it. An Aho-Corasick automaton lists
the pieces that end at each position, a forward pass fills the table, and backtracking recovers the ids. Running time
is linear in the text length, regardless of word length.
"""

import math
import re
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.batches import make_chunked_udf, text_or_empty
from callmart.llm.piece_automaton import NO_PIECE, PieceAutomaton
from callmart.llm.piece_model import SPACE_MARK, PieceModel, PreTokenizer
from callmart.llm.ragged import lengths_to_offsets, concat_ranges

# Larger chunks benefit more from pre-token deduplication.
_CHUNK_BYTES = 1 << 21
_PAIR_CACHE_SIZE = 500_000
# A prime, so that pair keys are distributed evenly across slots.
_RESULT_CACHE_SLOTS = 262_139
# Longer pre-tokens are too rare to amortize the cost of a vectorized step, so they are encoded one at a time.
_MAX_VECTORIZED_LENGTH = 32
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def with_piece_ids(
    docs: DataFrame, model: PieceModel, text_col: str = "text", name: str = "ids"
) -> DataFrame:
    """Add column ``name`` with the piece ids of each full text, without BOS or EOS ids. Does not shuffle.

    Null and empty texts produce no ids, and strings such as ``<s>`` are treated as plain text. All rows, including
    duplicates, and all other columns are preserved. An existing column called ``name`` is replaced.
    """
    encode_udf = make_chunked_udf(
        PieceEncoder(model).encode, "array<int>", _CHUNK_BYTES
    )
    return docs.withColumn(name, encode_udf(text_or_empty(text_col)))


def with_decoded_text(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", name: str = "decoded"
) -> DataFrame:
    """Add column ``name`` with the decoded text of each list of ids. Does not shuffle.

    Null and empty lists decode to an empty string, control ids produce no text, and each invalid UTF-8 byte becomes
    U+FFFD. A null or out-of-vocabulary id raises an error. Rows and columns are preserved as in
    :func:`with_piece_ids`.
    """
    return df.withColumn(
        name, make_chunked_udf(PieceDecoder(model).decode, "string")(F.col(ids_col))
    )


def with_round_trip(
    docs: DataFrame, model: PieceModel, text_col: str = "text", name: str = "coded"
) -> DataFrame:
    """Add struct column ``name`` with each text's ``ids`` and their ``decoded`` text.

    Equivalent to :func:`with_piece_ids` followed by :func:`with_decoded_text`, but uses one Python worker instead of two.
    """
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    round_trip_udf = make_chunked_udf(
        encode_and_decode, "struct<ids: array<int>, decoded: string>", _CHUNK_BYTES
    )
    return docs.withColumn(name, round_trip_udf(text_or_empty(text_col)))


class PieceEncoder:
    """Encodes texts to piece ids using an automaton whose size depends only on the vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        self._pre_tokenizer = PreTokenizer(model)
        self._ranks = model.ranks
        self._size = len(model.surfaces)
        self._byte_ids = np.array([model.byte_ids[byte] for byte in range(256)])
        self._pieces = {piece_id: piece for piece, piece_id in model.ids.items()}
        # The extra entry is the length of NO_PIECE: one out-of-vocabulary character.
        self._lengths = np.ones(self._size + 1, np.int64)
        self._lengths[list(self._pieces)] = [
            len(piece) for piece in self._pieces.values()
        ]
        self._array_automaton = PieceAutomaton(model.ids, self._size)
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in model.ids.items():
            self._automaton.add_word(piece, (piece_id, len(piece)))
        self._automaton.make_automaton()
        self._histories = _BoundedCache(self._merge_history, self._size)
        self._compatible = _BoundedCache(self._test_pair, _PAIR_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        pre_tokens = self._pre_tokenizer.split(texts)
        code_points = pre_tokens.points
        starts = pre_tokens.offsets[:-1]
        ends = pre_tokens.offsets[1:]
        is_short = ends - starts <= _MAX_VECTORIZED_LENGTH
        table = self._last_pieces_in_step(code_points, starts[is_short], ends[is_short])
        is_piece_end = self._read_backwards_in_step(
            table, starts[is_short], ends[is_short]
        )
        for start, end in zip(starts[~is_short], ends[~is_short], strict=True):
            table[start:end] = self._last_pieces(
                _decode_code_points(code_points[start:end])
            )
            is_piece_end[start:end][self._read_backwards(table[start:end])] = True

        ids, n_ids = self._with_byte_fallback(
            table[is_piece_end], code_points[is_piece_end]
        )
        offsets = lengths_to_offsets(n_ids)[
            lengths_to_offsets(is_piece_end)[pre_tokens.offsets]
        ]
        lengths = np.diff(offsets)[pre_tokens.occurrences]
        ordered_ids = ids[concat_ranges(offsets[pre_tokens.occurrences], lengths)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[pre_tokens.text_offsets].astype(np.int32),
            ordered_ids,
        )

    def _last_pieces_in_step(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute the last piece of each prefix, vectorized across pre-tokens, one prefix length at a time."""
        table = np.full(len(code_points), NO_PIECE)
        positions = starts
        states = np.zeros(len(starts), np.int64)
        for prefix_length in range(1, (ends - starts).max(initial=0) + 1):
            states = self._array_automaton.step(states, code_points[positions])
            pending = positions
            pieces = self._array_automaton.longest[states]
            while (has_match := pieces != NO_PIECE).any():
                pending = pending[has_match]
                pieces = pieces[has_match]
                lengths = self._lengths[pieces]
                pair_keys = (
                    np.where(
                        lengths < prefix_length, table[pending - lengths], NO_PIECE
                    )
                    * self._size
                    + pieces
                )
                is_compatible = self._are_compatible(pair_keys)
                table[pending[is_compatible]] = pieces[is_compatible]
                pieces = np.where(
                    is_compatible, NO_PIECE, self._array_automaton.shorter[pieces]
                )
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states = states[has_next]
        return table

    def _read_backwards_in_step(
        self, table: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Backtrack through the given pre-tokens together and return a mask of the positions where a piece ends."""
        is_piece_end = np.zeros(len(table), bool)
        positions = ends - 1
        while (in_bounds := positions >= starts).any():
            positions = positions[in_bounds]
            starts = starts[in_bounds]
            is_piece_end[positions] = True
            positions = positions - self._lengths[table[positions]]
        return is_piece_end

    def _last_pieces(self, text: str) -> list[int]:
        """Compute the last piece of each prefix of one pre-token. A temporary sentinel represents the empty prefix."""
        table = [NO_PIECE] * (len(text) + 1)
        compatible = self._compatible
        vocab_size = self._size
        for end, (piece_id, length) in self._automaton.iter(text):
            if (
                table[end] == NO_PIECE
                and compatible[table[end - length] * vocab_size + piece_id]
            ):
                table[end] = piece_id
        return table[:-1]

    def _read_backwards(self, table: np.ndarray) -> list[int]:
        """Backtrack through one pre-token and return the positions where its pieces end."""
        lengths = self._lengths[table].tolist()
        end_positions = []
        position = len(table) - 1
        while position >= 0:
            end_positions.append(position)
            position -= lengths[position]
        return end_positions

    def _with_byte_fallback(
        self, pieces: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand out-of-vocabulary characters to UTF-8 byte ids. Return all ids and the id count per input entry."""
        is_unknown = pieces == NO_PIECE
        n_ids = np.ones(len(pieces), np.int64)
        n_ids[is_unknown] += np.searchsorted(
            _UTF8_LIMITS, code_points[is_unknown], "right"
        )
        ids = np.repeat(pieces.astype(np.int32), n_ids)
        ids[ids == NO_PIECE] = self._byte_ids[
            np.frombuffer(
                _decode_code_points(code_points[is_unknown]).encode(), np.uint8
            )
        ]
        return ids, n_ids

    @cached_property
    def _recent_verdicts(self) -> np.ndarray:
        """A direct-mapped cache storing ``2 * pair_key + is_compatible`` in each slot. Each task allocates its own."""
        return np.full(_RESULT_CACHE_SLOTS, np.iinfo(np.int64).min)

    def _are_compatible(self, pair_keys: np.ndarray) -> np.ndarray:
        slots = pair_keys % _RESULT_CACHE_SLOTS
        entries = self._recent_verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        is_compatible = np.fromiter(
            map(self._compatible.__getitem__, pair_keys[misses].tolist()),
            bool,
            len(misses),
        )
        entries[misses] = self._recent_verdicts[slots[misses]] = (
            2 * pair_keys[misses] + is_compatible
        )
        return entries & 1 == 1

    def _test_pair(self, pair_key: int) -> bool:
        """Replay the merges of two adjacent pieces in rank order and check that no cross-boundary merge takes priority."""
        left_piece, right_piece = divmod(pair_key, self._size)
        right_history = self._histories[right_piece]
        if left_piece == NO_PIECE or not right_history:
            return bool(right_history)
        left_history = self._histories[left_piece]
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, left_symbol), (right_rank, right_symbol, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_rank = self._ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) for each step of building a piece from its characters.

        The list is empty if the piece's own text does not encode to it, which makes it unreachable from any text.
        """
        symbols = list(self._pieces[piece_id])
        history = []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            min_rank = min(ranks, default=math.inf)
            history.append((min_rank, symbols[0], symbols[-1]))
            if min_rank == math.inf:
                return history if len(symbols) == 1 else []
            i = ranks.index(min_rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class PieceDecoder:
    """Decodes piece ids to text using the bytes of a model's pieces."""

    def __init__(self, model: PieceModel) -> None:
        self._bytes = np.frombuffer(b"".join(model.surfaces), np.uint8)
        self._lengths = np.array([len(surface) for surface in model.surfaces])
        self._starts = lengths_to_offsets(self._lengths)
        self._prefixed = {
            model.ids[piece]
            for piece in model.ids
            if model.dummy_prefix and piece[0] == SPACE_MARK
        }

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._lengths):
            raise ValueError(
                f"Piece ids must be between 0 and {len(self._lengths) - 1}"
            )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [self._text(ids[start:end]) for start, end in pairwise(offsets)],
            pa.string(),
        )

    def _text(self, ids: np.ndarray) -> str:
        lengths = self._lengths[ids]
        data = self._bytes[concat_ranges(self._starts[ids], lengths)]
        # Split at control ids so that the bytes on either side cannot combine into one character.
        runs = np.split(data, np.cumsum(lengths)[lengths == 0])
        text = "".join(run.tobytes().decode(errors="surrogateescape") for run in runs)
        if text and ids[np.argmax(lengths > 0)] in self._prefixed:
            text = text[1:]
        return _ESCAPED_BYTE_PATTERN.sub("\ufffd", text)


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


class _BoundedCache(dict):
    """Memoizes a single-argument function, clearing all entries when the cache is full."""

    def __init__(self, func: Callable, capacity: int) -> None:
        super().__init__()
        self._compute, self._capacity = func, capacity

    def __missing__(self, key: int) -> object:
        if len(self) >= self._capacity:
            self.clear()
        self[key] = value = self._compute(key)
        return value
