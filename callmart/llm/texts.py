"""Helpers for representing a chunk of texts as flat arrays of code points or words."""

from __future__ import annotations

import string
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callmart.llm.hashing import span_hashes
from callmart.llm.ragged import lengths_to_offsets, concat_ranges


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a string, for building character class lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def factorize_sequences(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode sequences. Return the id of each sequence, plus the distinct sequences and their offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    distinct, distinct_offsets = flatten_bytes(encoded.dictionary)
    return (
        encoded.indices.to_numpy(),
        distinct.view(values.dtype),
        distinct_offsets // values.itemsize,
    )


def dense_row_ids(*columns: np.ndarray) -> np.ndarray:
    """Assign dense zero-based ids to rows of 32-bit integers. Rows share an id if and only if they are equal."""
    matrix = np.stack(columns, axis=1, dtype=np.int32)
    return factorize_sequences(
        matrix.ravel(), np.arange(len(matrix) + 1) * len(columns)
    )[0]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array, which must not contain nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric sequence into one binary value, which Spark can shuffle and slice without decoding it."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """A chunk of texts split into words, where a word is a maximal run of characters other than ASCII separators."""

    letters: np.ndarray
    """Concatenated UTF-8 bytes of all words."""
    word_offsets: np.ndarray
    """Start offset of each word in ``letters``."""
    text_offsets: np.ndarray
    """Start offset of each text, in words."""

    @staticmethod
    def of(
        texts: pa.Array, fold_case: bool = False, separators: str = string.whitespace
    ) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts) if fold_case else texts)
        is_separator = np.isin(np.arange(256), list(separators.encode())).take(data)
        is_word_start = np.append(True, is_separator)
        is_word_start[offsets] = True
        in_word = ~is_separator
        is_word_start = is_word_start[:-1] & in_word
        word_bytes = data[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        return TokenizedTexts(
            word_bytes,
            word_offsets,
            np.searchsorted(np.flatnonzero(is_word_start), offsets),
        )

    def ids(self) -> np.ndarray:
        """Return an id for each word. Within this chunk, words share an id if and only if they are equal."""
        return factorize_sequences(self.letters, self.word_offsets)[0]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        return span_hashes(self.letters, self.word_offsets[:-1], self.word_offsets[1:])


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each sliding window of size ``width`` that fits in a sequence, and the count per sequence."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts
