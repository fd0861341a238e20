"""Tests that token counts, token IDs and decoded text match the SentencePiece library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from callmart.llm import queries
from callmart.llm.piece_codec import (
    PieceDecoder,
    PieceEncoder,
    with_decoded_text,
    with_piece_ids,
)
from callmart.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from callmart.llm.token_counts import TokenCounter, with_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_FILE))
MODEL = PieceModel.load()
COUNTER = TokenCounter(MODEL)
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)

_PIECES = st.sampled_from(list(MODEL.ids)[:3000])
TEXTS = st.text() | st.text(" ae\n=▁") | st.lists(_PIECES).map("".join)


def assert_matches_sentencepiece(texts: list[str]) -> None:
    expected = REFERENCE_TOKENIZER.encode(texts, num_threads=1)
    text_array = pa.array(texts, pa.string())
    assert COUNTER.count(text_array).to_pylist() == [len(ids) for ids in expected]
    assert ENCODER.encode(text_array).to_pylist() == expected


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_counts_and_encoding_match_sentencepiece_for_arbitrary_text(texts):
    assert_matches_sentencepiece(texts)


def test_encoding_matches_sentencepiece_for_every_vocabulary_piece():
    assert_matches_sentencepiece([f"\n{piece}" for piece in MODEL.ids])


def test_encoding_handles_long_words_and_whitespace_merge_ties():
    assert_matches_sentencepiece(
        [
            " " * 50_001 + "x",
            "a" * 50_001,
            "".join(generate_words(5_000, 0)),
            *(" " * n for n in range(300)),
        ]
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 229, 153, 132, 28_705])
    )
)
def test_decoding_matches_sentencepiece_for_arbitrary_ids(ids):
    assert DECODER.decode(pa.array([ids, None], pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids),
        "",
    ]


@pytest.mark.parametrize("ids", [[32_000], [-1], [None]])
def test_decoder_rejects_out_of_vocabulary_ids(ids):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        DECODER.decode(pa.array([ids], pa.list_(pa.int32())))


def test_load_rejects_non_bpe_model(tmp_path):
    unigram_settings = b"\x12\x02\x18\x01"
    (tmp_path / "other.model").write_bytes(MODEL_FILE.read_bytes() + unigram_settings)
    with pytest.raises(ValueError, match="is not a BPE model"):
        PieceModel.load(str(tmp_path / "other.model"))


def test_tokenization_preserves_row_order_and_columns_for_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "repeated",
        "repeated",
        " ".join(generate_words(300, 1)) * 1_200,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    round_trip_df = with_decoded_text(
        with_piece_ids(with_token_counts(docs_df, MODEL), MODEL), MODEL
    )
    expected = [
        (len(ids), ids, REFERENCE_TOKENIZER.decode(ids), "mine")
        for ids in REFERENCE_TOKENIZER.encode([text or "" for text in texts])
    ]
    assert [
        tuple(row)
        for row in round_trip_df.select("n_tokens", "ids", "decoded", "label").collect()
    ] == expected
    assert (
        round_trip_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(round_trip_df)
    )
    assert (
        with_piece_ids(with_token_counts(documents(spark, []), MODEL), MODEL).collect()
        == []
    )


def test_query_counts_and_hashes_match_sentencepiece(spark, sample_folder):
    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_column_by_key(sample_folder, "documents", "doc_id", "text")
    token_ids_by_doc = {
        doc_id: REFERENCE_TOKENIZER.encode(text) for doc_id, text in texts.items()
    }
    assert_same_rows(
        queries.token_counts(spark, sample_folder),
        [
            (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 4096)
            for doc_id, ids in token_ids_by_doc.items()
        ],
    )
    assert_same_rows(
        queries.piece_round_trip(spark, sample_folder),
        [
            (
                doc_id,
                len(ids),
                compute_sha256(",".join(map(str, ids))),
                compute_sha256(REFERENCE_TOKENIZER.decode(ids)),
            )
            for doc_id, ids in token_ids_by_doc.items()
        ],
    )
