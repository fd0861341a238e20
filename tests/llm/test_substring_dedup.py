"""Tests for chaining and alignment against naive dynamic programming, and passages against a full n-gram index."""

import random
import re

import numpy as np
import pytest

from callmart.llm import occurrences, queries, unsettled
from callmart.llm.chaining import Fragment, chain, extend
from callmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    edited,
    generate_words,
    with_conflicting_columns,
)
from tests.support import counted_records


def find_duplicate_word_offsets(
    texts: dict[int, str], ngram_size: int
) -> dict[int, set[int]]:
    """Return, per document, the start offsets of words in n-grams that also occur in an earlier document."""
    seen_hashes, offsets_by_doc = set(), {}
    for doc_id, text in sorted(texts.items()):
        matches = list(re.finditer(r"\S+", text or "", re.ASCII))
        words = [match[0].lower() for match in matches]
        ngram_hashes = [
            hash(tuple(words[i : i + ngram_size]))
            for i in range(len(words) - ngram_size + 1)
        ]
        offsets_by_doc[doc_id] = {
            m.start()
            for i, key in enumerate(ngram_hashes)
            if key in seen_hashes
            for m in matches[i : i + ngram_size]
        }
        seen_hashes.update(ngram_hashes)
    return offsets_by_doc


def assert_exact_duplicates_removed(texts: dict[int, str], rows) -> None:
    long_match_offsets = find_duplicate_word_offsets(texts, 50)
    short_match_offsets = find_duplicate_word_offsets(texts, 3)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text, removed_offsets = texts[row.doc_id], {
            offset
            for passage in row.passages
            for offset in range(passage.start, passage.end)
        }
        assert long_match_offsets[row.doc_id] <= removed_offsets
        assert row.text == (
            text
            and "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_offsets
            )
        )
        for start, end, n_words, source_id, _ in row.passages:
            assert (
                n_words == len(text[start:end].encode().split()) >= 50
                and source_id < row.doc_id
            )
            assert (
                len(short_match_offsets[row.doc_id].intersection(range(start, end)))
                > 0.6 * n_words
            )


def test_removes_exact_and_near_duplicate_passages_from_later_documents(
    spark, as_if_large
):
    boilerplate = generate_words(50, 1)
    excerpted_doc = generate_words(70, 2)
    story = generate_words(300, 3)
    long_doc = generate_words(40_000, 4)
    cases = {
        "pieces": [excerpted_doc[start : start + 9] for start in range(0, 62, 3)],
        "first": [
            boilerplate,
            excerpted_doc,
            story,
            long_doc,
            ["la"] * 60,
            ["tick", "tock"] * 40,
        ],
        "exact": [boilerplate] * 40
        + [
            excerpted_doc,
            ["la"] * 55,
            ["tock", "tick"] * 25,
            story[200:] + story[:100],
            boilerplate * 2,
        ],
        "edited": [
            edited(story[seed * 9 : seed * 9 + 120], 6, seed) for seed in range(20)
        ]
        + [edited(long_doc, 99, 0)],
        "clean": [
            boilerplate[1:],
            story[:45] + generate_words(30, 5) + story[75:120],
            generate_words(60, 6) * 3,
        ],
    }
    labeled_passages = [
        (kind, words) for kind, word_lists in cases.items() for words in word_lists
    ]
    texts = [
        " ".join(
            generate_words(n % 20, 100 + n) + words + generate_words(n % 7, 500 + n)
        )
        for n, (_, words) in enumerate(labeled_passages)
    ]
    texts += EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, texts[30], texts[30]], [*range(len(texts)), 30, None])
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    rows = deduplicated_df.collect()

    assert sorted(deduplicated_df.columns) == sorted(
        [*docs_df.columns, "shares_passage"]
    )
    assert [(row.text, row.passages) for row in rows if row.doc_id is None] == [
        (texts[30], [])
    ]
    assert_exact_duplicates_removed(
        dict(enumerate(texts)), [row for row in rows if row.doc_id is not None]
    )
    removed_word_counts = {
        row.doc_id: sum(passage.n_words for passage in row.passages) for row in rows
    }
    for doc_id, (kind, words) in enumerate(labeled_passages):
        expected = {
            "exact": len(words),
            "edited": pytest.approx(len(words), abs=12),
        }.get(kind, 0)
        assert removed_word_counts[doc_id] == expected, (kind, doc_id)


def has_near_duplicate_passage(words: list[str], source: list[str]) -> bool:
    """Return whether a span of 50+ words, bounded by matching bigrams, is within 0.2 edits per word of the source."""
    anchors = [
        (i, j)
        for i in range(len(words) - 1)
        for j in range(len(source))
        if words[i : i + 2] == source[j : j + 2]
    ]
    for start, source_start in (
        anchor for anchor in anchors if anchor[0] + 50 <= len(words)
    ):
        distances = [list(range(len(source) - source_start + 1))]
        for row_index, word in enumerate(words[start:], 1):
            prev_row, row = distances[-1], [row_index]
            for col, source_word in enumerate(source[source_start:]):
                row.append(
                    min(
                        prev_row[col] + (word != source_word),
                        prev_row[col + 1] + 1,
                        row[col] + 1,
                    )
                )
            distances.append(row)
        span_lengths = (
            (i + 2 - start, j + 2 - source_start)
            for i, j in anchors
            if j >= source_start
        )
        if any(
            n_words >= 50 and 5 * distances[n_words][n_source] <= n_words
            for n_words, n_source in span_lengths
        ):
            return True
    return False


def test_detection_of_heavily_edited_passages_matches_full_alignment(spark):
    sources = [generate_words(50 + seed % 51, seed) for seed in range(300)]
    copies = []
    for seed, source in enumerate(sources):
        edit_interval = 5 + seed // 2 % 6
        evenly_edited = [
            word + "x" if i % edit_interval == edit_interval // 2 else word
            for i, word in enumerate(source)
        ]
        copies.append(
            evenly_edited
            if seed % 2
            else edited(source, len(source) // edit_interval, seed)
        )
    rows = remove_repeated_passages(
        documents(spark, map(" ".join, sources + copies))
    ).collect()
    expected = {
        300 + seed
        for seed in range(300)
        if has_near_duplicate_passage(copies[seed], sources[seed])
    }
    assert len(expected) > 250
    assert {row.doc_id for row in rows if row.passages} == expected


def test_finds_near_duplicate_despite_earlier_partial_matches(spark):
    passage = generate_words(60, 7)
    texts = [passage[:40], passage[20:]] * 20 + [
        passage,
        [*passage[:30], "changed", *passage[31:]],
    ]
    rows = remove_repeated_passages(documents(spark, map(" ".join, texts))).collect()
    assert {row.doc_id for row in rows if row.shares_passage} == {40, 41}
    assert [
        (row.doc_id, p.n_words, p.source_id, p.edits)
        for row in rows
        for p in row.passages
    ] == [(41, 60, 40, 1)]


def test_unique_text_is_not_shuffled_per_word(spark, tmp_path):
    texts = [generate_words(5_000, seed) for seed in range(20)]
    with counted_records(spark, tmp_path) as record_counts:
        rows = remove_repeated_passages(
            documents(spark, map(" ".join, [*texts, texts[3][100:160]]))
        ).collect()
    assert [
        (row.doc_id, p.n_words, p.source_id, p.edits)
        for row in rows
        for p in row.passages
    ] == [(20, 60, 3, 0)]
    assert record_counts["shuffled"] < 2_000


def test_shared_header_and_footer_do_not_cause_join_explosion(spark, tmp_path):
    header = generate_words(13, 1_000)
    footer = generate_words(12, 1_001)
    texts = [header + generate_words(40, seed) + footer for seed in range(200)]
    with counted_records(spark, tmp_path) as record_counts:
        rows = remove_repeated_passages(
            documents(spark, map(" ".join, [*texts, texts[150]]))
        ).collect()
    assert [
        (row.doc_id, p.n_words, p.source_id, p.edits)
        for row in rows
        for p in row.passages
    ] == [(200, 65, 150, 0)]
    assert record_counts["shuffled"] + record_counts["written"] < 50 * len(texts)


def test_finds_later_source_document_when_group_spans_many_blocks(
    spark, monkeypatch, as_if_large
):
    header = generate_words(20, 1_000)
    footer = generate_words(20, 1_001)
    bodies = [generate_words(20, seed) for seed in range(30)]
    excerpts = [
        excerpt for body in bodies for excerpt in (header + body, body + footer)
    ]
    sources = [header + body + footer for body in bodies]
    copies = [
        [*source[:30], f"changed{i}", *source[31:]] for i, source in enumerate(sources)
    ]
    monkeypatch.setattr(unsettled, "SITES_PER_BLOCK", 8)
    monkeypatch.setattr("callmart.operators.joins.CODE_LIST_MAX_BYTES", 0)
    rows = remove_repeated_passages(
        documents(spark, map(" ".join, excerpts + sources + copies))
    ).collect()
    actual = sorted(
        (row.doc_id, p.n_words, p.source_id, p.edits)
        for row in rows
        for p in row.passages
    )
    assert actual == [(90 + i, 60, 60 + i, 1) for i in range(30)]


def test_finds_first_seed_occurrence_across_blocks_and_buckets(spark, monkeypatch):
    def extract_seeds(batch):
        seed_arrays = [
            np.array(text.split(), np.uint64) for text in batch["text"].to_pylist()
        ]
        counts = np.array([len(doc_seeds) for doc_seeds in seed_arrays])
        return (
            np.concatenate(seed_arrays),
            np.concatenate([np.arange(count) for count in counts]),
            counts,
        )

    rng, postings_by_seed = random.Random(0), {}
    seeds_by_doc = {
        doc_id * 10**16: rng.choices(range(900), k=rng.randrange(60))
        for doc_id in range(40, -40, -1)
    }
    for doc_id in sorted(seeds_by_doc):
        for start, seed in enumerate(seeds_by_doc[doc_id]):
            postings_by_seed.setdefault(seed, []).append((doc_id, start))
    expected = [
        (*posting, *postings[0], len(postings))
        for postings in postings_by_seed.values()
        if postings[0][0] < postings[-1][0]
        for posting in postings
    ]

    monkeypatch.setattr(occurrences, "BLOCK_BYTES", 500)
    docs_df = documents(
        spark,
        (" ".join(map(str, doc_seeds)) for doc_seeds in seeds_by_doc.values()),
        seeds_by_doc,
    )
    rows = sorted(
        occurrences.shared_seeds(
            docs_df, "text", extract_seeds, 5 * occurrences.SEEDS_PER_BUCKET
        ).collect()
    )
    unpacked = ((row.doc_id, occurrences.SharedSeeds.of(row.seeds)) for row in rows)
    assert [
        (doc_id, *seed)
        for doc_id, doc_seeds in unpacked
        for seed in zip(*doc_seeds, strict=True)
    ] == sorted(expected)


def test_empty_input_returns_no_passages(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_passage_deduplication_query_removes_all_exact_duplicates(spark, sample_folder):
    rows = queries.passage_deduplication(spark, sample_folder).collect()
    assert_exact_duplicates_removed(
        read_column_by_key(sample_folder, "documents", "doc_id", "text"), rows
    )
    source_ids = {passage.source_id for row in rows for passage in row.passages}
    assert source_ids and all(
        row.shares_passage == (row.n_passages > 0 or row.doc_id in source_ids)
        for row in rows
    )


def test_first_chain_has_optimal_score():
    def compute_gap_penalty(previous: Fragment, current: Fragment) -> float:
        gaps = (
            current.start - previous.end,
            current.source_start - previous.source_end,
        )
        return 0.1 * sum(gaps) if min(gaps) >= 0 else float("inf")

    rng = random.Random(0)
    for size in range(1, 60):
        fragments = sorted(
            {
                Fragment(*rng.choices(range(200), k=2), rng.randint(1, 20))
                for _ in range(size)
            }
        )
        best_scores = {}
        for fragment in fragments:
            best_scores[fragment] = fragment.length + max(
                [
                    0,
                    *(
                        score - compute_gap_penalty(previous, fragment)
                        for previous, score in best_scores.items()
                    ),
                ]
            )
        chains = chain(fragments, 0.1)
        score = sum(frag.length for frag in chains[0]) - sum(
            map(compute_gap_penalty, chains[0], chains[0][1:])
        )
        assert score == pytest.approx(max(best_scores.values()))
        assert (
            sorted(frag for chain_fragments in chains for frag in chain_fragments)
            == fragments
        )


def test_global_alignment_matches_edit_distance():
    rng = random.Random(0)
    for _ in range(300):
        words, source = (rng.choices(range(3), k=rng.randint(0, 12)) for _ in range(2))
        row = list(range(len(source) + 1))
        for row_index, word in enumerate(words, 1):
            prev_row, row = row, [row_index]
            for col, source_word in enumerate(source):
                row.append(
                    min(
                        prev_row[col] + (word != source_word),
                        prev_row[col + 1] + 1,
                        row[col] + 1,
                    )
                )
        assert extend(words, source, 0.2, max_drop=1_000)[1].edits == row[-1]
