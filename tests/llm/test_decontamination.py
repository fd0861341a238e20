"""Test that the q-gram filter gives the same matches as brute-force alignment of every probe with every document."""

import re

import numpy as np
import pytest

from callmart.llm import queries
from callmart.llm.decontamination import BenchmarkMatchConfig, with_benchmark_passages
from callmart.operators.frames import small_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    edited,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

BENCHMARK_ITEMS = [
    " ".join(generate_words(n_words, seed))
    for seed, n_words in enumerate([2, 5, 8, 11, 20, 35])
]


def create_benchmark_df(spark, items):
    return small_frame(spark, items, "item_id long, text string").coalesce(1)


def min_edit_distance(probes: list[str], text: str) -> int:
    """Return the minimum edit distance from any probe to any substring of ``text``. Probes must be equal in length."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    distances = np.zeros((len(probes), len(text) + 1), int)
    for prefix_length, probe_codes in enumerate(
        np.array([[*map(ord, probe)] for probe in probes]).T, 1
    ):
        distances[:, 1:] = np.minimum(
            distances[:, :-1] + (code_points != probe_codes[:, None]),
            distances[:, 1:] + 1,
        )
        distances[:, 0] = prefix_length
        distances = np.minimum.accumulate(distances - offsets, axis=1) + offsets
    return int(distances.min())


def compute_min_probe_distances(
    text: str, rule: BenchmarkMatchConfig
) -> dict[int, int]:
    distance_by_item = {}
    normalized_text = re.sub(" +", " ", text).lstrip()
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        max_start = max(len(item) - rule.probe_chars, 0)
        probes = [
            item[start : start + rule.probe_chars] for start in range(max_start + 1)
        ]
        distance = min_edit_distance(probes, normalized_text)
        if len(item) >= rule.min_chars and distance <= rule.edit_budget(len(probes[0])):
            distance_by_item[item_id] = distance
    return distance_by_item


@pytest.mark.parametrize(
    "rule",
    [
        BenchmarkMatchConfig(),
        BenchmarkMatchConfig(probe_chars=40, min_chars=10, error_rate=0.15),
    ],
)
def test_fuzzy_matches_equal_brute_force_within_edit_budget(spark, rule):
    def make_contaminated_text(seed: int) -> str:
        passage = "".join(
            edited(
                BENCHMARK_ITEMS[seed % len(BENCHMARK_ITEMS)], seed % 23, seed, "abcxyz "
            )
        )
        return " ".join(
            [
                *generate_words(seed % 4 * 5, 100 + seed),
                passage,
                *generate_words(seed % 5 * 3, 1000 + seed),
            ]
        )

    texts = [make_contaminated_text(seed) for seed in range(140)]
    rows = with_benchmark_passages(
        documents(spark, texts),
        create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        rule,
    ).collect()
    actual = [
        {p.item_id: p.edits for p in sorted(row.passages, key=lambda p: -p.edits)}
        for row in rows
    ]
    assert actual == [compute_min_probe_distances(text, rule) for text in texts]
    assert 30 < sum(map(bool, actual)) < 120


def test_single_and_multi_pass_find_same_passages_on_edge_cases(spark, as_if_large):
    reformatted_item = BENCHMARK_ITEMS[5].upper().replace(" ", ",\n ")
    long_text = " ".join(generate_words(80_000, 50)) + " "
    texts = [
        *EDGE_CASE_TEXTS,
        f"🙂 é {reformatted_item}!",
        BENCHMARK_ITEMS[4],
        BENCHMARK_ITEMS[4],
        BENCHMARK_ITEMS[3][:35],
        BENCHMARK_ITEMS[3][35:],
        long_text + BENCHMARK_ITEMS[3],
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    benchmark = create_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (5, BENCHMARK_ITEMS[5]),
            (None, BENCHMARK_ITEMS[4]),
            (8, None),
            (9, ""),
        ],
    )
    duplicate_item_matches = [
        (0, len(BENCHMARK_ITEMS[4]), None, 0),
        (0, len(BENCHMARK_ITEMS[4]), 4, 0),
    ]
    expected = [[]] * len(EDGE_CASE_TEXTS) + [
        [(4, 4 + len(reformatted_item), 5, 0)],
        duplicate_item_matches,
        duplicate_item_matches,
        [],
        [],
    ]
    expected.append([(len(long_text), len(texts[-1]), 3, 0)])

    single_pass_result = with_benchmark_passages(docs, benchmark)
    assert "Exchange" not in get_physical_plan(single_pass_result)
    for result in (
        single_pass_result,
        with_benchmark_passages(docs, benchmark, probes_per_pass=8),
    ):
        assert result.columns == docs.columns
        assert [
            row.passages for row in sorted(result.collect(), key=lambda row: row.doc_id)
        ] == expected


def test_finds_probe_length_excerpt_at_every_offset(spark):
    item = "".join(generate_words(400, 77))
    probe_length = BenchmarkMatchConfig().probe_chars
    texts = [
        *(
            item[start : start + probe_length]
            for start in range(len(item) - probe_length + 1)
        ),
        item,
    ]
    docs = documents(spark, texts)
    benchmark = create_benchmark_df(spark, [(0, item)])
    for result in (
        with_benchmark_passages(docs, benchmark),
        with_benchmark_passages(docs, benchmark, probes_per_pass=12),
    ):
        rows = sorted(result.collect(), key=lambda row: row.doc_id)
        assert [row.passages for row in rows] == [
            [(0, len(text), 0, 0)] for text in texts
        ]


def test_empty_tables(spark):
    assert (
        with_benchmark_passages(
            documents(spark, BENCHMARK_ITEMS[4:]), create_benchmark_df(spark, [])
        )
        .first()
        .passages
        == []
    )
    assert (
        with_benchmark_passages(
            documents(spark, []), create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )


def test_contamination_query_flags_all_exact_matches_and_requires_ngram_overlap(
    spark, sample_folder
):
    def extract_word_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(5)), strict=False))

    items = read_column_by_key(sample_folder, "benchmark", "item_id", "text").values()
    texts = read_column_by_key(sample_folder, "documents", "doc_id", "text")
    benchmark_ngrams = set().union(*map(extract_word_ngrams, items))
    flags = {
        row.doc_id: row.contaminated
        for row in queries.benchmark_contamination(spark, sample_folder).collect()
    }
    assert flags.keys() == texts.keys() and any(flags.values())
    for doc_id, text in texts.items():
        assert (
            extract_word_ngrams(text) & benchmark_ngrams
            if flags[doc_id]
            else not any(item in text for item in items)
        )
