"""Vocabulary loading and pre-tokenization for SentencePiece BPE models."""

from __future__ import annotations

import os
import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from callmart.llm.ragged import owners
from callmart.llm.texts import to_code_points, factorize_sequences

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values of the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no input normalization. Other models are rejected on load."""

    ids: dict[str, int]
    """The id of each piece that merging can produce."""
    ranks: dict[str, int]
    """The merge rank of each piece. Lower ranks merge first, with ties broken left to right."""
    byte_ids: list[int]
    surfaces: list[bytes]
    """The decoded bytes of each id. Empty for control ids."""
    dummy_prefix: bool

    @staticmethod
    def load(path: str | None = None) -> PieceModel:
        """Read a ``.model`` file, by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``."""
        model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
        fields = list(_iter_protobuf_fields(model_path.read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        validation_checks = {
            "is not a BPE model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezes white space": normalizer.get(_SQUEEZE_SPACES, 1),
            "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "has user-defined or unused pieces": any(
                piece.get(_TYPE, _NORMAL) not in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)
                for piece in pieces
            ),
        }
        if errors := [error for error, failed in validation_checks.items() if failed]:
            raise ValueError(f"{model_path} {', '.join(errors)}")

        ids = {}
        scores = {}
        byte_ids = [0] * 256
        surfaces = []
        for piece_id, piece in enumerate(pieces):
            text, piece_type = piece[_TEXT].decode(), piece.get(_TYPE, _NORMAL)
            if piece_type == _NORMAL:
                ids[text], scores[text] = (
                    piece_id,
                    struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
                )
                surfaces.append(text.replace(SPACE_MARK, " ").encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes([int(text.strip("<>"), 16)]))
                byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(
                    trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                    if piece_type == _UNKNOWN
                    else b""
                )
        if not ids.keys() >= set("".join(ids)):
            raise ValueError(
                f"{model_path} has pieces with characters that are no pieces themselves"
            )
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {text: rank_by_score[score] for text, score in scores.items()}
        return PieceModel(
            ids, ranks, byte_ids, surfaces, bool(normalizer.get(_DUMMY_PREFIX, 1))
        )


@dataclass(frozen=True)
class PreTokens:
    """A batch of texts as dictionary-encoded sequences of pre-tokens. Each distinct pre-token is stored once."""

    occurrences: np.ndarray
    """The dictionary index of each pre-token, in text order."""
    text_offsets: np.ndarray
    """The start offset of each text in ``occurrences``."""
    points: np.ndarray
    """The code points of the distinct pre-tokens."""
    offsets: np.ndarray
    """The start offset of each distinct pre-token in ``points``."""


class PreTokenizer:
    """Splits texts between any two characters that are never adjacent within a piece.

    No merge can cross such a boundary, so pre-tokens can be encoded independently without changing the result. An
    out-of-vocabulary character always forms its own pre-token.
    """

    def __init__(self, model: PieceModel) -> None:
        self._prefix = SPACE_MARK if model.dummy_prefix else ""
        code_points, offsets = to_code_points(
            [piece for piece in model.ids if len(piece) > 1]
        )
        alphabet, char_ids = np.unique(code_points, return_inverse=True)
        self._letters = np.full(
            sys.maxunicode + 1, len(alphabet), np.min_scalar_type(len(alphabet))
        )
        self._letters[alphabet] = np.arange(len(alphabet))
        in_same_piece = np.diff(owners(np.diff(offsets))) == 0
        self._may_join = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self._may_join[char_ids[:-1][in_same_piece], char_ids[1:][in_same_piece]] = True

    def split(self, texts: pa.Array) -> PreTokens:
        """Replace spaces with ``SPACE_MARK`` and split the texts into pre-tokens. Texts must be non-null."""
        escaped_texts = [
            text and self._prefix + text.replace(" ", SPACE_MARK)
            for text in texts.to_pylist()
        ]
        code_points, text_starts = to_code_points(escaped_texts)
        char_ids = self._letters[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[char_ids[:-1], char_ids[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        occurrences, distinct_code_points, offsets = factorize_sequences(
            code_points, boundaries
        )
        return PreTokens(
            occurrences,
            np.searchsorted(boundaries, text_starts),
            distinct_code_points,
            offsets,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            position, value, shift = (
                position + 1,
                value | (byte & 0x7F) << shift,
                shift + 7,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
