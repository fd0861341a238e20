"""Tests that each corpus pipeline stage removes exactly the expected content."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from callmart.llm.piece_codec import PieceDecoder
from callmart.llm.piece_model import PieceModel
from callmart.llm.tables import read_table
from callmart.operators.frames import materialize
from callmart.session import map_concurrently
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_words(30, 1)
# The password is a fake test credential.
WORDS = {
    **{doc_id: generate_words(60 + doc_id, 100 + doc_id) for doc_id in range(30)},
    **{
        doc_id: [f"{word}###" for word in generate_words(60, 100 + doc_id)]
        for doc_id in range(30, 42)
    },
    50: generate_words(49, 2),
    51: edited(generate_words(89, 129), 1, 0),
    52: generate_words(60, 100),
    53: generate_words(40, 3) + BENCHMARK_ITEM,
    54: [*generate_words(60, 4), "password=not-a-real-one"],
}
TEXTS = {doc_id: " ".join(words) for doc_id, words in WORDS.items()}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rows = [*TEXTS.items(), (0, TEXTS[0]), *enumerate(EDGE_CASE_TEXTS, 60)]
    extra_columns = {"n_chars": 0} | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine")
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "lang": "en" if doc_id % 2 else None}
            | extra_columns
            for doc_id, text in rows
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id < 30)} for doc_id in range(5, 39)
        ],
        "benchmark": [{"item_id": 0, "text": " ".join(BENCHMARK_ITEM)}],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), path / f"{name}.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, monkeypatch):
    stage_outputs = {}

    def materialize_and_capture(df, name):
        return stage_outputs.setdefault(name, materialize(df, name))

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    encoded = corpus_pipeline.run(spark, folder).toArrow()

    dirty_ids_by_stage = [[0, 51, 52, 53, 54], [53, 54], [54], [54]]
    for (name, _), remaining_dirty_ids in zip(
        corpus_pipeline.STAGES[:-1], dirty_ids_by_stage, strict=True
    ):
        assert (
            stage_outputs[name].dtypes == read_table(spark, folder, "documents").dtypes
        )
        assert_same_rows(
            stage_outputs[name].select("doc_id"),
            [(doc_id,) for doc_id in [*range(30), *remaining_dirty_ids]],
        )
    expected = {
        doc_id: TEXTS[doc_id].replace("password=not-a-real-one", "[SECRET]")
        for doc_id in [*range(30), 54]
    }
    assert_same_rows(
        stage_outputs["secret_scan"].select("text", "n_chars"),
        [(text, len(text)) for text in expected.values()],
    )
    decoded = PieceDecoder(PieceModel.load()).decode(encoded["ids"].combine_chunks())
    assert (
        dict(zip(encoded["doc_id"].to_pylist(), decoded.to_pylist(), strict=True))
        == expected
    )
    assert all(encoded["is_lossless"].to_pylist())


def test_each_stage_handles_edge_cases_and_empty_input(spark, folder):
    def count_output_rows(stage) -> list[int]:
        return [
            len(stage[1](spark, documents(spark, texts), folder).collect())
            for texts in (EDGE_CASE_TEXTS, [])
        ]

    # The four texts with no words count as duplicates of each other.
    expected_counts = [0, len(EDGE_CASE_TEXTS) - 3, *[len(EDGE_CASE_TEXTS)] * 3]
    assert map_concurrently(spark, count_output_rows, corpus_pipeline.STAGES) == [
        [n, 0] for n in expected_counts
    ]
