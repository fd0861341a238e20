"""Tests for automaton suffix matching and for SentencePiece parity on pre-tokens of any length."""

import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece

from callmart.llm.piece_automaton import NO_PIECE, PieceAutomaton
from callmart.llm.piece_codec import PieceEncoder
from callmart.llm.piece_model import PieceModel
from tests.llm.support import EDGE_CASE_TEXTS


def test_each_state_lists_suffix_matches_longest_first():
    pieces = ["abcab", "bca", "cab", "aa", "ab", "a", "b"]
    automaton = PieceAutomaton(
        {piece: piece_id for piece_id, piece in enumerate(pieces)}, len(pieces)
    )
    text, state = "", np.zeros(1, np.int64)
    for char in random.Random(0).choices("aabbcx", k=3_000):
        text, state = text + char, automaton.step(state, np.array([ord(char)]))
        matched_ids = [automaton.longest[state[0]]]
        while matched_ids[-1] != NO_PIECE:
            matched_ids.append(automaton.shorter[matched_ids[-1]])
        assert matched_ids[:-1] == [
            piece_id for piece_id, piece in enumerate(pieces) if text.endswith(piece)
        ]


def test_encoding_matches_sentencepiece_across_pre_token_lengths():
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    encoder = PieceEncoder(PieceModel.load())
    rng = random.Random(0)
    alphabets = [" ", "a", "-=", "aeinrst", "a \x7f\x80\u07ff\u0800\uffff\U00010000"]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in [*range(80), 5_000]
    ]
    for batch in (texts + EDGE_CASE_TEXTS[1:], [""], ["a" * 100]):
        assert encoder.encode(
            pa.array(batch)
        ).to_pylist() == reference_tokenizer.encode(batch)
